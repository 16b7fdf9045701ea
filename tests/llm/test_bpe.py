"""Tests for the SQL BPE codec: parity with tiktoken and encode/decode round trips."""

from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from featuremill.llm.bpe import (
    DEFAULT_RANKS,
    BytePairEncoding,
    SqlCodec,
    build_merge_table,
    parse_ranks,
)
from featuremill.llm.queries import document_bpe_digests
from featuremill.llm.words import SPLIT_PATTERN
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    documents,
    collect_by_doc_id,
    generate_text,
    vocabulary_path,
)
from tests.support import stored


def load_ranks(name):
    return parse_ranks(Path(vocabulary_path(name)).read_bytes())


def build_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def library():
    return build_reference_encoder(load_ranks(DEFAULT_RANKS))


@pytest.fixture(scope="module")
def codec():
    return SqlCodec(ranks := load_ranks(DEFAULT_RANKS), build_merge_table(ranks))


@settings(deadline=None, max_examples=150)
@given(texts=strategies.lists(edge_case_text, min_size=1, max_size=6))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_encoding_matches_tiktoken_for_very_long_words(codec, library):
    texts = [
        " " + "a" * 50_001,
        "ab" * 9_000,
        "-" * 999,
        "0" * 257,
        " " * 3000 + "x",
        generate_text(0, 300).replace(" ", ""),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library(text) for text in texts
    ]


@pytest.mark.parametrize("token", [-1, None, 50_256, 1 << 30])
def test_decode_rejects_unknown_token_ids(codec, token):
    with pytest.raises(ValueError, match="no token"):
        codec.decode(pa.array([[5, token]], pa.list_(pa.int32())))


def test_rejects_ranks_with_invalid_merge_order():
    with pytest.raises(ValueError, match="merge order"):
        build_merge_table(
            {bytes([value]): value for value in range(256)} | {b"abc": 256, b"ab": 257}
        )


def test_edge_case_texts_round_trip_with_custom_vocabulary(spark):
    vocabulary_name = "byte_bpe_multi_50k.tiktoken"
    encoding = BytePairEncoding(spark, vocabulary_path(vocabulary_name))
    reference_encoder = build_reference_encoder(load_ranks(vocabulary_name))
    encoded_df = (
        documents(spark, EDGE_CASE_TEXTS)
        .coalesce(1)
        .withColumn("ids", encoding.encode(F.col("text")))
    )
    assert collect_by_doc_id(encoded_df, "ids") == [
        reference_encoder(text or "") for text in EDGE_CASE_TEXTS
    ]
    decoded_df = encoded_df.withColumn(
        "text", encoding.decode(F.when(F.col("text").isNotNull(), F.col("ids")))
    )
    assert collect_by_doc_id(decoded_df, "text") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert (
        documents(spark, []).select(encoding.round_trip(F.col("text"))).collect() == []
    )


def test_query_digests_whole_documents(spark, library, shared_dir, tmp_path):
    texts = [*stored(shared_dir, "documents").text, "", generate_text(0, 300_000)]
    documents(spark, [text or None for text in texts]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in enumerate(map(library, texts))
    ]
    assert sorted(document_bpe_digests(spark, str(tmp_path)).collect()) == expected
