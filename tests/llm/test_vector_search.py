"""Compare collision-counting nearest neighbor search with brute-force search."""

import math

import numpy as np
import pytest

from featuremill.llm import vector_search
from featuremill.llm.queries import embedding_neighbors
from featuremill.llm.vector_search import (
    CollisionIndex,
    CollisionRule,
    nearest_by_inner_product,
)
from tests.llm.texts import table
from tests.support import data_folder, to_sorted_pandas, stored

SCHEMA = "vec_id bigint, embedding array<float>, score string"


@pytest.mark.parametrize(
    ("dimension", "spread", "norms"),
    [(64, 0.3, 0), (64, 100, 0), (3, 1, 0.5), (200, 1, 0.2)],
)
def test_index_has_high_recall_with_few_candidates(dimension, spread, norms):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, dimension))[rng.integers(40, size=8000)]
    vectors += spread * rng.normal(size=(8000, dimension))
    vectors *= rng.lognormal(0, norms, (8000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    index = CollisionIndex(vectors, 20, CollisionRule())
    candidates = [index.verified(query, 20)[0] for query in vectors[:50]]
    assert (
        np.mean(
            [
                np.isin(np.argsort(-vectors @ query)[:20], rows)
                for query, rows in zip(vectors, candidates)
            ]
        )
        > 0.9
    )
    assert np.mean(list(map(len, candidates))) < 2000


def test_widening_windows_reads_only_newly_covered_entries():
    vectors = np.random.default_rng(0).normal(size=(3000, 8))
    index = CollisionIndex(vectors, 20, CollisionRule())
    query = vectors[0]
    augmented = (
        np.column_stack(
            [vectors, np.sqrt(np.abs(index.scale**2 - np.square(vectors).sum(axis=1)))]
        )
        / index.scale
    )
    distances = np.abs(
        (augmented - np.append(query / np.linalg.norm(query), 0)) @ index.directions.T
    )
    for narrow, wide in [(0, 0), (0, 0.01), (0.01, 0.1), (0.1, 1)]:
        entries = index.newly_covered(
            index.windows(query, narrow), index.windows(query, wide)
        )
        np.testing.assert_array_equal(
            index.collisions(index.windows(query, wide)), (distances <= wide).sum(1)
        )
        np.testing.assert_array_equal(
            np.bincount(entries, minlength=3000),
            ((narrow < distances) & (distances <= wide)).sum(1),
        )


def test_recall_across_multiple_shards(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 32)).astype(np.float32)
    df = table(spark, enumerate(vectors.tolist()), SCHEMA)
    result = to_sorted_pandas(
        nearest_by_inner_product(df.where("vec_id < 60"), df, rows_per_shard=500),
        "query_id",
        "rank",
    )
    expected = np.argsort(
        np.where(np.eye(60, 3000), np.inf, -vectors[:60] @ vectors.T), axis=1
    )[:, :20]
    assert (
        np.mean(
            list(map(np.isin, expected, result.neighbor_id.to_numpy().reshape(60, 20)))
        )
        > 0.9
    )


def test_handles_ties_and_invalid_vectors_across_shards(spark):
    valid_rows = [(key, [2.0, 0.0]) for key in range(1, 30)] + [
        (0, [1.0, 0.0]),
        (30, [3.0, 1.0]),
        (30, [3.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [9.0, None],
        [9.0, math.nan],
        [math.inf, 1.0],
    ]
    edge_case_rows = [
        (None, [9.0, 0.0]),
        (50, [1.0, 1.0, 1.0]),
        (51, [-1.0, -1.0, 0.0]),
        (52, [5.0]),
    ]
    df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 40), *edge_case_rows], SCHEMA
    )
    result_df = nearest_by_inner_product(
        df.where("vec_id = 0 OR vec_id >= 30"), df, k=3, rows_per_shard=8
    )
    assert sorted(result_df.collect()) == [
        *[(0, 1, 30, 3), (0, 2, 1, 2), (0, 3, 2, 2)],
        *[(30, 1, 1, 6), (30, 2, 2, 6), (30, 3, 3, 6)],
        *[(50, 1, 51, -2), (51, 1, 50, -2)],
    ]
    empty_df = table(spark, [], SCHEMA)
    assert (
        nearest_by_inner_product(df, empty_df).isEmpty()
        and nearest_by_inner_product(empty_df, df).isEmpty()
    )


def test_cell_size_is_bounded_with_skewed_key_and_duplicate_queries(spark, monkeypatch):
    original_search_cell = vector_search._search_cell

    def search_with_size_limit(queries, rows, *args):
        if len(queries) > 1 or len(rows) > 100:
            raise MemoryError
        return original_search_cell(queries, rows, *args)

    monkeypatch.setattr(vector_search, "_search_cell", search_with_size_limit)
    df = table(
        spark,
        [(1, [1.0, float(i)]) for i in range(400)] + [(0, [0.0, 1.0])] * 200,
        SCHEMA,
    )
    assert nearest_by_inner_product(
        df.where("vec_id = 0"), df, rows_per_shard=50
    ).collect() == [(0, 1, 1, 399)]


def test_query_has_exact_scores_and_high_recall(spark):
    embeddings = stored(data_folder("sf0.1"), "embeddings").sort_values("vec_id")
    vectors = np.stack(embeddings.embedding).astype(float)
    ids = embeddings.vec_id.to_numpy()
    result = to_sorted_pandas(
        embedding_neighbors(spark, data_folder("sf0.1")), "query_id", "rank"
    )
    assert list(result.query_id.unique()) == list(ids[ids % 20 == 0])
    recalls = []
    for query_id, hits in result.groupby("query_id"):
        scores = np.where(
            ids == query_id, -np.inf, vectors @ vectors[ids == query_id][0]
        )
        np.testing.assert_allclose(
            hits.score, scores[np.searchsorted(ids, hits.vec_id)], rtol=1e-12
        )
        assert (
            list(hits["rank"]) == list(range(1, 21))
            and hits.score.is_monotonic_decreasing
        )
        recalls.append(np.isin(ids[np.argsort(-scores)[:20]], hits.vec_id).mean())
    assert np.mean(recalls) > 0.95
