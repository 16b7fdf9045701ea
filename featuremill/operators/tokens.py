"""Corpus tokenisation and per-batch padding removal."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from featuremill.operators.matrices import to_lists
from featuremill.sources.storage import read_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a vocabulary, or set TOKENIZER_DIR")
    return "file:" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def tokenize_corpus(
    df: DataFrame, text_col: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenise the lower-cased, non-null ``text_col``, adding ``token_ids`` and their ``starts`` and ``ends`` offsets.

    Offsets count code points of the original text and include a token's leading space. There is no padding or
    truncation. No special tokens are added, and any that appear in the input are encoded as ordinary text.
    """
    spark = df.sparkSession
    content = read_bytes(
        spark, vocabulary_path or default_vocabulary(), MAX_VOCABULARY_BYTES
    )
    tokenizer_json = spark.sparkContext.broadcast(content.decode())

    @F.arrow_udf("struct<token_ids: array<int>, starts: array<int>, ends: array<int>>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.normalizer = normalizers.Lowercase()
        tokenizer.post_processor = None
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            encoded = tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            lengths = np.fromiter(map(len, encoded), np.int64)
            ids = np.fromiter(chain.from_iterable(row.ids for row in encoded), np.int32)
            offsets = np.fromiter(
                chain.from_iterable(pair for row in encoded for pair in row.offsets),
                np.int32,
            )
            lists = [
                to_lists(values, lengths)
                for values in (ids, offsets[0::2], offsets[1::2])
            ]
            yield pa.StructArray.from_arrays(lists, ["token_ids", "starts", "ends"])

    return (
        df.withColumn("_tokens", encode(text_col))
        .select("*", "_tokens.*")
        .drop("_tokens")
    )


def trim_padding(
    df: DataFrame,
    batch_col: str,
    columns: Sequence[str],
    mask_col: str = "attention_mask",
) -> DataFrame:
    """Truncate array ``columns`` to the longest sequence in each mini-batch, and add ``n_tokens`` and ``batch_len``."""
    with_counts = df.withColumn("n_tokens", F.size(F.array_remove(mask_col, 0)))
    with_batch_len = with_counts.withColumn(
        "batch_len", F.max("n_tokens").over(Window.partitionBy(batch_col))
    )
    return with_batch_len.withColumns(
        {name: F.slice(name, 1, F.col("batch_len")) for name in columns}
    )
