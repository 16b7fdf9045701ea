"""Prefix token counts match encoding each prefix separately with the tokenizer library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from featuremill.llm.queries import document_token_counts
from featuremill.llm.token_counts import (
    DEFAULT_MODEL,
    PrefixTokenCounter,
    max_prefix_length,
    count_prefix_tokens,
    with_prefix_counts,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    documents,
    collect_by_doc_id,
    generate_text,
    vocabulary_path,
)
from tests.support import stored


@pytest.fixture(scope="module")
def counter():
    counter = PrefixTokenCounter(Path(vocabulary_path(DEFAULT_MODEL)).read_bytes())
    counter.steps.max_bytes = 2000
    return counter


def reference_prefix_token_counts(counter, text):
    return [
        len(counter.library.encode((text or "")[:length]))
        for length in range(len(text or "") + 1)
    ]


@settings(deadline=None, max_examples=200)
@given(texts=strategies.lists(edge_case_text, min_size=1, max_size=4))
def test_prefix_counts_match_reference(counter, texts):
    assert counter.count(pa.array(texts)).to_pylist() == [
        reference_prefix_token_counts(counter, text) for text in texts
    ]


def test_handles_edge_case_texts_and_overwrites_existing_column(spark, counter):
    docs_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .withColumn("prefix_tokens", F.lit("taken"))
    )
    assert collect_by_doc_id(with_prefix_counts(docs_df), "prefix_tokens") == [
        reference_prefix_token_counts(counter, text) for text in EDGE_CASE_TEXTS
    ]
    assert with_prefix_counts(documents(spark, [])).collect() == []


def test_token_budget_lookups_use_prefix_counts(spark, counter):
    text = "Internationalization notwithstanding, 龘 understanding"
    counts = reference_prefix_token_counts(counter, text)
    assert counts != sorted(counts)
    counts_col = F.col("prefix_tokens")
    budgets = range(-1, max(counts) + 2)
    lookup_exprs = [
        F.array(*(max_prefix_length(counts_col, budget) for budget in budgets))
    ]
    lookup_exprs += [
        count_prefix_tokens(counts_col, 9),
        count_prefix_tokens(counts_col, 99),
    ]
    max_lengths = [
        max(
            (length for length, count in enumerate(counts) if count <= budget),
            default=-1,
        )
        for budget in budgets
    ]
    assert with_prefix_counts(documents(spark, [text])).select(
        lookup_exprs
    ).first() == (max_lengths, counts[9], counts[-1])


def test_query_counts_tokens_per_document(spark, counter, shared_dir, tmp_path):
    texts = [
        *stored(shared_dir, "documents").text,
        None,
        "x" * 200_001,
        generate_text(0, 300_000),
        "a " * 4095,
        "a " * 4096,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    token_counts = [len(counter.library.encode(text or "")) for text in texts]
    expected = [
        (doc_id, len((texts[doc_id] or "").encode()), count, count > 4096)
        for doc_id, count in enumerate(token_counts)
    ]
    assert sorted(document_token_counts(spark, str(tmp_path)).collect()) == expected
