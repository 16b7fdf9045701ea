"""Tests for tokenization, training arrays and span models, validated against the source text."""

import json

import numpy as np
import pytest
from onnxruntime import InferenceSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featuremill.models.encoder import score_batches
from featuremill.operators.tokens import default_vocabulary
from featuremill.plans.spans import dataset
from featuremill.plans.spans.extraction import (
    span_encoder_scoring,
    span_extractor_training,
)
from featuremill.sources.tables import read_table
from tests.support import to_sorted_pandas, on_odd_and_shared_tables, stored


@pytest.fixture(scope="module")
def tokenizer():
    loaded = Tokenizer.from_file(default_vocabulary().removeprefix("file:"))
    loaded.encode_special_tokens = True
    return loaded


def normalize_whitespace(text: str | None) -> str:
    return " ".join((text or "").split())


def tokenize_with_offsets(
    tokenizer: Tokenizer, text: str
) -> list[tuple[int, int, int]]:
    """Return ``(token_id, start, end)`` for each token, converting byte offsets to character offsets."""
    byte_to_char = [
        index
        for index, character in enumerate(text)
        for _ in character.lower().encode()
    ]
    encoded = tokenizer.encode("".join(character.lower() for character in text))
    byte_ends = np.cumsum([len(token) for token in encoded.tokens])
    return [
        (token_id, byte_to_char[start], byte_to_char[end - 1] + 1)
        for token_id, start, end in zip(encoded.ids, [0, *byte_ends], byte_ends)
    ]


@pytest.mark.parametrize("tables", ["odd_dir", "shared_dir"])
def test_token_ids_and_offsets_match_reference_tokenizer(
    spark, request, tokenizer, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = to_sorted_pandas(dataset.span_tokenize(spark, data_dir), "text_id").merge(
        stored(data_dir, "span_texts"), how="right"
    )
    for row in rows.itertuples():
        assert list(zip(row.token_ids, row.starts, row.ends)) == tokenize_with_offsets(
            tokenizer, " " + normalize_whitespace(row.text)
        )


@on_odd_and_shared_tables
def test_batch_trimming_removes_only_padding(spark, data_dir):
    sentiment_df = read_table(spark, data_dir, "span_texts").where(
        dataset.HAS_SENTIMENT
    )
    untrimmed = to_sorted_pandas(dataset.with_encoded_arrays(sentiment_df), "text_id")
    trimmed = to_sorted_pandas(dataset.span_trim_batches(spark, data_dir), "text_id")
    assert list(trimmed.batch_no) == list(untrimmed.index // 32)
    assert list(trimmed.n_tokens) == [mask.sum() for mask in untrimmed.attention_mask]
    assert list(trimmed.batch_len) == list(
        trimmed.groupby("batch_no").n_tokens.transform("max")
    )
    for column in dataset.ARRAY_COLUMNS:
        assert list(trimmed[column].map(len)) == list(trimmed.batch_len)
        padded = [
            np.pad(
                values, (0, 310 - len(values)), constant_values=column == "input_ids"
            )
            for values in trimmed[column]
        ]
        np.testing.assert_array_equal(padded, np.stack(untrimmed[column]))


def test_encoder_scores_are_normalized_over_batch_length_and_zero_padded(
    spark, odd_dir
):
    def load_encoder():
        return lambda inputs: (
            inputs["input_ids"] % 7,
            np.zeros(inputs["input_ids"].shape),
        )

    batches_df = dataset.build_trimmed_batches(
        read_table(spark, odd_dir, "span_texts"), batch_size=5
    )
    scores_df = score_batches(batches_df, ["text_id"], load_encoder, 310)
    rows = to_sorted_pandas(scores_df.join(batches_df, "text_id"), "text_id")
    assert len(rows) == 12
    for row in rows.itertuples():
        weights = np.pad(np.exp(row.input_ids % 7), (0, 310 - row.batch_len))
        np.testing.assert_allclose(row.start_probs, weights / weights.sum())
        np.testing.assert_allclose(row.end_probs, (weights > 0) / row.batch_len)


def test_tagger_extracts_synthetic_spans_from_held_out_posts(spark, planted_dir):
    result_df = span_extractor_training(spark, planted_dir).withColumn(
        "length", F.length("predicted_text")
    )
    rows = to_sorted_pandas(result_df, "text_id").merge(
        stored(planted_dir, "span_texts")
    )
    assert len(rows) == 602 and rows.held_out.sum() == 121
    assert all(
        prediction in normalize_whitespace(text)
        for prediction, text in zip(rows.predicted_text, rows.text)
    )
    assert list(rows.length == 0) == list(rows.text.isna())
    assert rows[rows.held_out].jaccard.mean() > 0.95
