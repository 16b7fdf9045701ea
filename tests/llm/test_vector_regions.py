"""Cone bounds never prune a region with a qualifying row, and prune most regions for clustered vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from featuremill.llm import vector_search
from featuremill.llm.vector_regions import (
    MAX_AXIS_COMPONENTS,
    RegionBounds,
    assign_region,
    fit_region_axes,
)
from featuremill.llm.vector_search import nearest_by_inner_product
from featuremill.sources.tables import create_local_dataframe

K = 10


def table(spark, vectors):
    rows = [{"id": i, "vector": vector} for i, vector in enumerate(vectors)]
    return create_local_dataframe(spark, rows, "id bigint, vector array<double>")


def make_clustered_vectors(num_clusters, cluster_size, spread):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, 32)).repeat(cluster_size, axis=0)
    return (centroids + spread * rng.normal(size=centroids.shape)) * rng.uniform(
        0.8, 1.2, (len(centroids), 1)
    )


def measure_recall_and_candidates(spark, vectors):
    """Return the recall against brute-force search and the mean number of candidate rows per query."""
    df = table(spark, vectors)
    candidate_counts = []
    original_visit = vector_search._visit

    def spy_visit(visits_df, assigned_df, shares, search):
        candidate_counts.extend(
            100 * shares[row.region] for row in visits_df.select("region").collect()
        )
        return original_visit(visits_df, assigned_df, shares, search)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(vector_search, "_visit", spy_visit)
        neighbors_df = nearest_by_inner_product(
            df.where("id % 20 = 0"), df, K, "id", "vector", rows_per_shard=100
        )
    scores = np.einsum("ij,kj->ik", vectors[::20], vectors)
    scores[np.arange(len(scores)), 20 * np.arange(len(scores))] = -np.inf
    expected = {
        (20 * i, row)
        for i, query_scores in enumerate(scores)
        for row in np.argsort(-query_scores, kind="stable")[:K]
    }
    pairs = [(row.query_id, row.neighbor_id) for row in neighbors_df.collect()]
    assert len(pairs) == len(set(pairs)) == len(expected)
    return len(expected.intersection(pairs)) / len(expected), sum(
        candidate_counts
    ) / len(scores)


@pytest.mark.parametrize("clusters", [4, 16])
def test_candidates_per_query_do_not_grow_with_cluster_count(spark, clusters):
    recall, mean_candidates = measure_recall_and_candidates(
        spark, make_clustered_vectors(clusters, 200, spread=0.1)
    )
    assert recall >= 0.9 and mean_candidates < 400


def test_recall_stays_high_for_unclustered_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(1200, 1, spread=0)
    vectors[::3] = vectors[0]
    recall, mean_candidates = measure_recall_and_candidates(spark, vectors)
    assert recall >= 0.9 and round(mean_candidates) <= len(vectors)


def test_region_is_not_pruned_when_a_row_meets_the_score_threshold(spark):
    rng = np.random.default_rng(1)
    dimensions = [1, 2, 3, MAX_AXIS_COMPONENTS + 9] * 20
    vectors = [
        rng.normal(size=dimension) * 10.0 ** rng.integers(-2, 3)
        for dimension in dimensions
    ]
    df = table(spark, vectors)
    axes = fit_region_axes(df, len(vectors), 30)
    assigned_df = df.select(
        "id", assign_region(F.col("vector"), axes).alias("place")
    ).select("id", "place.*")
    cases = [
        {"query": query, "floor": query @ vectors[row.id], "region": row.region}
        for row in assigned_df.collect()
        for query in vectors[row.id % 4 :: 4]
    ]
    candidate_regions = RegionBounds.around(assigned_df, axes).reaching(
        F.col("query"), F.col("floor")
    )
    result_df = create_local_dataframe(
        spark, cases, "query array<double>, floor double, region int"
    ).select("region", candidate_regions)
    assert all(region in regions for region, regions in result_df.collect())


def test_handles_duplicate_rows_and_empty_queries(spark):
    df = table(spark, [[1.0, 2.0]] * 300).withColumn("id", F.lit(7))
    queries_df = table(spark, [[-1.0, 0.0], [1.0]])
    neighbors_df = nearest_by_inner_product(
        queries_df, df, K, "id", "vector", rows_per_shard=75
    )
    assert list(map(tuple, neighbors_df.collect())) == [(0, 1, 7, -1.0)]
    assert nearest_by_inner_product(
        queries_df.limit(0), df, K, "id", "vector", rows_per_shard=75
    ).isEmpty()
