"""Tests for the Jaccard similarity join against a brute-force, all-pairs set comparison."""

import random
import re
from fractions import Fraction
from functools import partial
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featuremill.llm import jaccard
from featuremill.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)
from featuremill.llm.prefix_filters import ORDERS, find_similar_pairs_in_cell
from featuremill.llm.queries import document_similarity_groups
from featuremill.llm.sql import SIMILARITY_GROUPS_SQL
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    collect_by_doc_id,
    generate_text,
    table,
)
from tests.support import assert_same_rows, stored


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], ["zz"], [f"q{seed}"], [words[index], "yy"]]
        )
    return " ".join(words)


def corpus():
    """Return near-duplicates above and below the threshold, a similarity chain, shared boilerplate and short texts."""
    chain_words = generate_text(1, 300).split()
    return [
        *(
            apply_random_edits(generate_text(0, 120), seed, seed % 5)
            for seed in range(90)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            f"{generate_text(2, 60)} {generate_text(100 + seed, seed)}"
            for seed in range(40)
        ),
        *(
            apply_random_edits(
                generate_text(200 + seed // 3, 10 + seed), seed, seed % 3
            )
            for seed in range(120)
        ),
        *(
            " ".join(random.Random(seed).choices("ab", k=seed % 40))
            for seed in range(120)
        ),
        *("ONE two\tThree", "one  TWO three", "one two", "É b c", "é b c"),
        *EDGE_CASE_TEXTS * 2,
    ]


def brute_force_similar_pairs(texts, width, threshold):
    tokenized = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    similarities = {
        (a, b): Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    }
    return shingle_sets, {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(threshold))
    }


@pytest.mark.parametrize(
    ("width", "threshold", "tile_weight", "as_at_scale"),
    [(5, 0.8, 2048, False), (2, 0.5, 1 << 17, False), (4, 0.85, 4096, True)],
)
def test_groups_match_brute_force(
    spark, monkeypatch, width, threshold, tile_weight, as_at_scale
):
    if as_at_scale:
        monkeypatch.setattr(
            jaccard, "lookup_join", partial(jaccard.lookup_join, max_broadcast_bytes=-1)
        )
        monkeypatch.setattr(jaccard, "POSTINGS_PER_LANE", 3)
    texts = corpus()
    shingle_sets, pairs = brute_force_similar_pairs(texts, width, threshold)
    labels = np.arange(len(texts))
    for a, b in pairs:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    groups_df = similarity_groups(
        documents(spark, texts), width, threshold, tile_weight=tile_weight
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, sum(labels == label))
        for doc_id, label in enumerate(labels)
    ]
    assert sorted(groups_df.collect()) == expected


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    texts = corpus()
    canonical_ids = [texts.index(text) for text in texts]
    pairs = brute_force_similar_pairs(texts, 4, 0.85)[1]
    expected = [
        (a, b, similarity)
        for (a, b), similarity in pairs.items()
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    assert (
        sorted(
            similar_pairs(documents(spark, texts), 4, 0.85, tile_weight=2048).collect()
        )
        == expected
    )


def test_link_counts_match_brute_force(spark):
    texts = [*corpus(), *corpus()[:200:7] * 2]
    endpoints = np.array(list(brute_force_similar_pairs(texts, 4, 0.85)[1])).ravel()
    groups_df = similarity_groups(
        documents(spark, texts), 4, 0.85, tile_weight=2048, count_links=True
    )
    assert collect_by_doc_id(groups_df, "n_links") == list(
        np.bincount(endpoints, minlength=len(texts))
    )


def test_frequent_texts_are_deduplicated_before_shingling_even_with_duplicate_ids(
    spark, monkeypatch
):
    map_shingle_sets = jaccard.map_shingle_sets
    row_counts = []

    def map_shingle_sets_spy(texts_df, *args):
        row_counts.append(texts_df.count())
        return map_shingle_sets(texts_df, *args)

    monkeypatch.setattr(jaccard, "map_shingle_sets", map_shingle_sets_spy)
    rows = [(7, generate_text(0, 40)), (None, generate_text(1, 40))] * 500 + [
        (doc_id, generate_text(2, 40)) for doc_id in range(600, 100, -1)
    ]
    groups_df = similarity_groups(
        table(spark, [*rows, (9, generate_text(3, 40)), (8, generate_text(3, 40))])
    )
    assert dict(groups_df.groupBy("component_id").count().collect()) == {
        7: 500,
        None: 500,
        101: 500,
        8: 2,
    }
    assert row_counts == [5]


@pytest.mark.parametrize("missing", [None, *range(ORDERS)])
def test_pair_must_pass_prefix_filter_for_every_ordering(missing):
    prefix_mask = bytes(
        [sum(1 << order for order in range(ORDERS) if order != missing)]
    )
    cell = pa.table(
        {
            "side": [0, 0],
            "size": [1, 1],
            "shared": [b"12345678"] * 2,
            "in_prefix": [b"\x07", prefix_mask],
        }
    )
    assert len(find_similar_pairs_in_cell(cell, Fraction(4, 5))[0]) == (missing is None)


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    compare_cells = jaccard._compare_cells
    row_counts = []

    def compare_cells_spy(cells_df, *args, **kwargs):
        row_counts.append(cells_df.count())
        return compare_cells(cells_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_compare_cells", compare_cells_spy)
    texts = [
        generate_text(0, 150),
        *(apply_random_edits(generate_text(0, 150), seed, 2) for seed in range(2000)),
    ]
    groups_df = similarity_groups(documents(spark, texts), tile_weight=4096)
    assert groups_df.select("component_id").distinct().collect() == [(0,)]
    assert sum(row_counts) < 5 * len(texts)


def test_shuffle_size_scales_linearly_when_texts_only_share_paragraphs(
    spark, monkeypatch
):
    compare_cells = jaccard._compare_cells
    shuffle_bytes = []

    def compare_cells_spy(cells_df, *args, **kwargs):
        shuffle_bytes.append(cells_df.selectExpr("sum(length(shared))").first()[0])
        return compare_cells(cells_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_compare_cells", compare_cells_spy)
    paragraphs = [generate_text(seed, 40) for seed in range(400)]
    texts = [
        "\n".join(random.Random(seed).sample(paragraphs, 5)) for seed in range(4000)
    ]
    for n_docs in (2000, 4000):
        similar_pairs(documents(spark, texts[:n_docs]), 4, 0.85)
    assert (
        shuffle_bytes[1] < 2.2 * shuffle_bytes[0]
        and shuffle_bytes[1] < 1.1 * 4000 * 200 * 8
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = generate_text(0, 60_000)
    other_text = generate_text(1, 50)
    rows = [
        (7, long_text),
        (3, long_text + " tail"),
        (None, long_text),
        (4, other_text),
        (4, other_text),
        (5, None),
        (6, None),
        (8, ""),
    ]
    rows += [
        (None, "no id"),
        (None, "no id"),
        (None, "another"),
        (9, long_text[: len(long_text) // 2]),
    ]
    conflicting_columns = dict.fromkeys(
        ["node", "row", "key", "id", "size", "root"], F.lit("x")
    )
    deduplicated_df = drop_near_duplicates(
        table(spark, rows).withColumns(conflicting_columns)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *conflicting_columns]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        {*rows[1:]} - {(None, long_text)}, key=str
    )


def test_empty_table(spark):
    assert similarity_groups(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, shared_dir):
    expected = duckdb.from_df(stored(shared_dir, "documents")).query(
        "documents", SIMILARITY_GROUPS_SQL
    )
    assert_same_rows(
        document_similarity_groups(spark, shared_dir), expected.to_arrow_table()
    )
