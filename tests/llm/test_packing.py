"""Tests that sequence packing preserves all tokens, places pieces contiguously and is close to optimal."""

import zlib
from collections import Counter
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from featuremill.llm import packing
from featuremill.llm.packing import (
    DEFAULT_VOCABULARY,
    ChunkTokenizer,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from featuremill.llm.packing_plan import SubsetSumIndex, plan_patterns
from featuremill.llm.queries import document_packing
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    edge_case_text,
    documents,
    generate_text,
    table,
    vocabulary_path,
)
from tests.support import to_sorted_pandas, stored


@pytest.fixture(scope="module")
def tokenizer():
    return ChunkTokenizer(Path(vocabulary_path(DEFAULT_VOCABULARY)).read_bytes())


def reference_token_ids(tokenizer, text):
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces, capacity):
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset == end_offsets - pieces.length
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=200)
@given(texts=strategies.lists(edge_case_text, min_size=1, max_size=6))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_tokenizer = ChunkTokenizer(
        Path(vocabulary_path("word_bpe_49k.json")).read_bytes()
    )
    assert word_tokenizer.encode(pa.array(EDGE_CASE_TEXTS[1:])).to_pylist() == [
        reference_token_ids(word_tokenizer, text) for text in EDGE_CASE_TEXTS[1:]
    ]


@settings(deadline=None, max_examples=300)
@given(
    strategies.dictionaries(
        strategies.integers(1, 40), strategies.sampled_from([1, 1, 2, 3, 7, 10**12])
    )
)
def test_plan_packs_every_piece_exactly_once(counts):
    packed_counts = Counter()
    for gap, copies, lengths in plan_patterns(counts, 40):
        assert copies > 0 and 0 <= gap == 40 - sum(lengths.elements()) < 40
        packed_counts.update(
            {length: copies * count for length, count in lengths.items()}
        )
    assert packed_counts == Counter(counts)


def test_complement_uses_only_available_pieces():
    index = SubsetSumIndex(np.bincount([3, 5, 5, 11], minlength=31))
    assert [index.complement(gap) for gap in (11, 10, 6, 19, 15, 0)] == [
        (11,),
        (5, 5),
        None,
        (11, 5, 3),
        None,
        (),
    ]


def test_exact_complements_outperform_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for this input.
    assert (
        sum(
            pattern.copies
            for pattern in plan_patterns({51: 6, 27: 6, 26: 6, 23: 12}, 100)
        )
        == 9
    )
    with pytest.raises(ValueError, match="between 1 and 100"):
        plan_patterns({101: 1}, 100)


def test_documents_round_trip_through_packing(spark, tokenizer):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                " a" * 63,
                " a" * 64,
                " a" * 127,
            ]
        ),
        (None, "no id"),
    ]
    rows += [(doc_id, "a copy of a text") for doc_id in range(100, 2100)] + [
        (99, "twice")
    ] * 2
    docs_df = (
        table(spark, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(["length", "piece"], F.lit("x")))
    )
    conflicting_columns = dict.fromkeys(["offset", "rank", "row", "lane"], F.lit("x"))
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, 64).withColumns(conflicting_columns), 64
    )
    pieces = to_sorted_pandas(packed_df, "sequence_id", "offset").fillna({"doc_id": -1})
    assert_contiguous(pieces, 64)
    assert (pieces.length[pieces.piece > 0] == 64).all()

    token_bytes_by_doc = pieces.sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    for (doc_id, text), copies in Counter(rows).items():
        ids = np.frombuffer(token_bytes_by_doc[-1 if doc_id is None else doc_id], "<u4")
        assert ids.tolist() == [*reference_token_ids(tokenizer, text), 0] * copies
    sequences = to_sorted_pandas(assemble_sequences(packed_df), "sequence_id")
    assert list(sequences.ids) == list(pieces.groupby("sequence_id").ids.agg(b"".join))
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []


def test_query_packing_is_near_optimal(spark, tokenizer, shared_dir):
    pieces = to_sorted_pandas(
        document_packing(spark, shared_dir), "sequence_id", "offset"
    )
    assert_contiguous(pieces, 2048)
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 2048 + 1
    ids_by_doc = {
        row.doc_id: [*reference_token_ids(tokenizer, row.text), 0]
        for row in stored(shared_dir, "documents").itertuples()
    }
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4")
        )


def test_identical_pieces_are_spread_across_salt_buckets(spark, monkeypatch):
    checkpoint = packing.checkpoint
    max_bucket_sizes = []

    def checkpoint_spy(sizes_df):
        max_bucket_sizes.append(sizes_df.groupBy().max("count").first()[0])
        return checkpoint(sizes_df)

    monkeypatch.setattr(packing, "checkpoint", checkpoint_spy)
    pieces_df = spark.range(9000).selectExpr(
        "if(id < 6000, 0, id) AS doc_id", "if(id < 6000, 3L, 4L) AS length"
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "'clash' AS _metadata"), 10)
    assert (
        packed_df.select("sequence_id", "offset").distinct().count()
        == packed_df.count()
        == 9000
    )
    assert packed_df.groupBy().max("sequence_id").first()[0] == 2999
    assert (
        max_bucket_sizes[0] == 6000
        and max_bucket_sizes[-1] < packing.SALT_BUCKET_SKEW_THRESHOLD
    )


@given(strategies.lists(strategies.integers(1, 12), max_size=9))
def test_subset_sum_index_matches_brute_force_as_pieces_are_removed(lengths):
    index = SubsetSumIndex(np.bincount(np.array(lengths, int), minlength=37))
    while lengths:
        for size, total in product((1, 2, 3), range(1, 37)):
            valid_subsets = {
                subset
                for subset in combinations(sorted(lengths), size)
                if sum(subset) == total
            }
            found = index.find(size, total)
            assert tuple(sorted(found)) in valid_subsets if found else not valid_subsets
        index.stock[lengths.pop()] -= 1


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(documents(spark, []), 16), 16)
        ).collect()
        == []
    )
