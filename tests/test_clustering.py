"""Test PCA, k-means and Ward clustering against NumPy reference implementations."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from featuremill.operators.clustering import fit_kmeans, fit_ward, ward_merge
from featuremill.operators.principal import pca_project, rotate_coordinates
from featuremill.plans.market import structure as market
from featuremill.plans.market.panel import ABSORPTION_LAG_COLUMNS
from featuremill.sources.schemas import INDICATORS
from tests.support import (
    pairwise_distances,
    to_finite_matrix,
    to_sorted_pandas,
    on_odd_and_shared_tables,
    stored,
)


def principal_scores(points: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    mean = points[train_mask].mean(axis=0)
    axes = np.linalg.svd(points[train_mask] - mean, full_matrices=False)[2]
    return (points - mean) @ np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]
    ).T


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return pd.DataFrame(points).groupby(np.asarray(labels)).mean().to_numpy()


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    return float(
        np.square(
            points - pd.DataFrame(points).groupby(np.asarray(labels)).transform("mean")
        )
        .sum()
        .sum()
    )


def best_kmeans_error(points: np.ndarray, k: int) -> float:
    """Return the lowest sum of squared errors over ten converged runs with k-means++ initialization."""
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        previous = None
        while not np.array_equal(labels, previous):
            labels, previous = (
                pairwise_distances(points, cluster_means(points, labels)).argmin(
                    axis=1
                ),
                labels,
            )
        errors.append(squared_error(points, labels))
    return min(errors)


def assert_converged(points: np.ndarray, labels: np.ndarray) -> None:
    nearest = np.unique(labels)[
        pairwise_distances(points, cluster_means(points, labels)).argmin(axis=1)
    ]
    assert (nearest == labels).mean() >= 0.95


def exact_ward_labels(points: np.ndarray, k: int) -> np.ndarray:
    """Return cluster labels from exact Ward linkage using the Lance-Williams update."""
    cost = pairwise_distances(points, points) ** 2
    sizes = np.ones(len(points))
    labels = np.arange(len(points))
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(points) - k):
        first, second = np.unravel_index(cost.argmin(), cost.shape)
        merged = (sizes + sizes[first]) * cost[first] + (sizes + sizes[second]) * cost[
            second
        ]
        sizes[first] += sizes[second]
        cost[first] = cost[:, first] = (merged - sizes * cost[first, second]) / (
            sizes + sizes[first]
        )
        cost[second] = cost[:, second] = np.inf
        labels[labels == second] = first
    return labels


def load_panel(data_dir: str) -> pd.DataFrame:
    return stored(data_dir, "broker_flows").sort_values("row_no", ignore_index=True)


@on_odd_and_shared_tables
def test_behaviour_clusters(spark, data_dir):
    panel = load_panel(data_dir)
    is_labelled = panel.surge.isin([0, 1])
    points = to_finite_matrix(
        panel[is_labelled], [name for name in INDICATORS if name.endswith("_pct")]
    )
    clusters = to_sorted_pandas(
        market.market_behavior_clusters(spark, data_dir), "row_no"
    )[is_labelled]
    assert_converged(points, clusters.cluster_id)
    assert np.square(clusters.distance).sum() <= 1.25 * best_kmeans_error(points, 10)


@on_odd_and_shared_tables
def test_family_components_and_windows(spark, data_dir):
    panel = load_panel(data_dir)
    components = to_sorted_pandas(
        market.market_family_components(spark, data_dir), "family_no", "row_no"
    )
    windows = to_sorted_pandas(
        market.market_family_cluster_windows(spark, data_dir), "family_no", "row_no"
    )
    np.testing.assert_allclose(windows.score, components.score, atol=1e-9)
    is_labelled = panel.surge.isin([0, 1]).to_numpy()
    for family_no, suffix in enumerate(
        ["_strength", "_absorb_pct", "_turnover_pct"], 1
    ):
        points = to_finite_matrix(
            panel, [name for name in INDICATORS if name.endswith(suffix)]
        )
        family = windows[windows.family_no == family_no]
        grouped_scores = family.groupby([family.cluster_id, is_labelled]).score
        assert_converged(points[is_labelled], family.cluster_id[is_labelled])
        np.testing.assert_allclose(
            family.score, principal_scores(points, is_labelled)[:, 0], atol=1e-8
        )
        np.testing.assert_allclose(family.cluster_log, np.log1p(family.cluster_id))
        np.testing.assert_array_equal(family.lag_2, grouped_scores.shift(2).fillna(0))
        np.testing.assert_allclose(
            family.rolling_mean,
            grouped_scores.transform(lambda scores: scores.rolling(10).mean()),
        )


@on_odd_and_shared_tables
def test_profile_clusters_are_close_to_exact_ward(spark, data_dir):
    panel = load_panel(data_dir)
    values = to_finite_matrix(panel, ABSORPTION_LAG_COLUMNS)
    is_labelled = panel.surge.isin([0, 1]).to_numpy()
    scale = np.where(
        np.ptp(values[is_labelled], axis=0), values[is_labelled].std(axis=0), 1
    )
    points = (values - values[is_labelled].mean(axis=0)) / scale
    labels = to_sorted_pandas(
        market.market_ward_clusters(spark, data_dir), "row_no"
    ).cluster_id.to_numpy()
    train_points = points[is_labelled]
    assert set(labels[is_labelled]) == set(range(5))
    assert squared_error(train_points, labels[is_labelled]) <= 1.15 * squared_error(
        train_points, exact_ward_labels(train_points, 5)
    )
    nearest = pairwise_distances(
        points[~is_labelled], cluster_means(train_points, labels[is_labelled])
    ).argmin(axis=1)
    np.testing.assert_array_equal(labels[~is_labelled], nearest)


def test_weighted_merge_matches_exact_ward_linkage():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 3))
    weights = rng.integers(1, 5, 40)
    labels = exact_ward_labels(np.repeat(points, weights, axis=0), 5)[
        np.cumsum(weights) - 1
    ]
    expected = sorted(np.flatnonzero(labels == label).tolist() for label in set(labels))
    assert sorted(map(sorted, ward_merge(points, weights, 5))) == expected


def test_fewer_distinct_points_than_k_yields_one_cluster_per_point(spark):
    df = spark.range(30).selectExpr("id", "double(id % 3) AS x")
    assert fit_kmeans(df, ["x"], 10).points.tolist() == [[0.0], [1.0], [2.0]]
    labelled_df = df.withColumn("label", fit_ward(df, ["x"]).label(df, F.lit(True)))
    assert labelled_df.where("label != id % 3").isEmpty()


def test_models_fitted_on_empty_input_return_nulls(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    empty_df = df.where("x > 5")
    columns = ["x", "y"]
    results = [
        pca_project(empty_df, columns).score(),
        rotate_coordinates(empty_df, *columns).score(1),
        fit_kmeans(empty_df, columns, 3).nearest(df)["cluster_id"],
        fit_ward(empty_df, columns).label(df, F.lit(False)),
    ]
    assert df.select(*results).first() == (None,) * 4


def test_equal_variance_preserves_original_axes(spark):
    square_df = spark.createDataFrame(
        [(0.1, 0.1), (0.1, 0.3), (0.3, 0.1), (0.3, 0.3)], "lat double, lon double"
    )
    assert rotate_coordinates(square_df, "lat", "lon").axes == [[1, 0], [0, 1]]
