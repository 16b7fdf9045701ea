"""Synthetic edge-case texts and helpers for building small test DataFrames."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence

from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featuremill.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "a ",
    "a  ",
    "b",
    "  two  spaces   and a tail \n\n",
    "it's they're I'LL 'tis o'd ''s don't.",
    "naïve café é\u0301 ﬁ Ünïcödé ǅ ẞ İstanbul",
    "日本語のテキスト、句読点。 한국어 Привет, мир. مرحبا",
    "😀👩\u200d👩\u200d👧 \U0010ffff \x00 \x1c\x1f \x85 x \xa0y  \u2003z \u3000",
    "▁marked ▁▁ spaces▁",
    "<s> </s> <unk> <|endoftext|> a<|endoftext|>b <0x0A>",
    "12345678901 3.14, 1e-9 x2,y.z",
    "a" * 700 + " " * 70 + "=" * 300,
]

edge_case_text = strategies.lists(
    strategies.sampled_from(
        [*"aeinst hT  '.,\n\t0é▁=\xa0\u2003日😀", "the", "ing", "'s", "<|endoftext|>"]
    ),
    max_size=30,
).map("".join)


def vocabulary_path(filename: str) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = tuple("ba de ki lo mu na re si to vu".split()),
) -> str:
    """Generate random pseudo-words separated by single spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    columns = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return table(spark, enumerate(texts))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect one column as a list ordered by ``doc_id``."""
    return df.toArrow().sort_by("doc_id")[column].to_pylist()
