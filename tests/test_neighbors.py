"""Test nearest-neighbour search, connected components and density clustering against brute force."""

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from featuremill.operators import projections
from featuremill.operators.distances import close_pairs
from featuremill.operators.graphs import connected_components
from featuremill.sources.schemas import SEGMENT_KEYS
from tests.support import pairwise_distances, to_sorted_pandas, stored


def brute_force_knn(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each point's k nearest neighbours: itself first, then by distance and index."""
    distances = pairwise_distances(points, points)
    indices = np.argsort(distances - np.eye(len(points)), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels, previous = np.arange(len(adjacency)), None
    while not np.array_equal(labels, previous):
        labels, previous = (
            np.minimum(labels, np.where(adjacency, labels, len(labels)).min(axis=1)),
            labels,
        )
    return labels


def reference_density_clusters(
    points: np.ndarray, min_size: int = 10
) -> tuple[pd.DataFrame, float]:
    core_distances = brute_force_knn(points, min_size)[1][:, -1]
    radius = np.sort(core_distances)[(len(core_distances) - 1) // 2]
    adjacency = (
        (pairwise_distances(points, points) <= radius)
        & (core_distances <= radius)
        & (core_distances <= radius)[:, None]
    )
    labels = component_labels(adjacency)
    large_components = [
        label for label, size in enumerate(np.bincount(labels)) if size >= min_size
    ]
    cluster_ids = [
        large_components.index(component) if component in large_components else -1
        for component in labels
    ]
    pdf = pd.DataFrame({"core_distance": core_distances, "cluster_id": cluster_ids})
    pdf["tightest"] = pdf.groupby("cluster_id").core_distance.transform("min")
    pdf["strength"] = (
        (pdf.tightest / pdf.core_distance).fillna(1.0).where(pdf.cluster_id >= 0, 0.0)
    )
    return pdf, radius


def make_points_df(spark, points: np.ndarray, **extra_columns):
    return spark.createDataFrame(
        pd.DataFrame(points, columns=["x", "y"]).assign(
            id=range(len(points)), **extra_columns
        )
    )


def segments_by_dataset(data_dir: str) -> dict[str, pd.DataFrame]:
    return dict(
        list(
            stored(data_dir, "swing_segments")
            .sort_values(SEGMENT_KEYS)
            .groupby("dataset")
        )
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    arrays(
        float,
        (25, 3),
        elements=st.sampled_from([0.0, 1.0, 1 + 1e-9, -3.0, 1e12, 1e12 + 1]),
    ),
    st.integers(1, 30),
)
def test_close_pairs_handles_ties_and_large_offsets(points, k):
    _, indices, distances = map(np.concatenate, zip(*close_pairs(points, points, k=k)))
    distance_matrix = pairwise_distances(points, points)
    np.testing.assert_array_equal(
        indices, np.argsort(distance_matrix, axis=1, kind="stable")[:, :k].ravel()
    )
    np.testing.assert_array_equal(
        distances, np.sort(distance_matrix, axis=1)[:, :k].ravel()
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    edges = [
        *((node, node + 1) for node in range(999)),
        *((5000, node) for node in range(5001, 5600)),
        (-1, -1),
    ]
    result = to_sorted_pandas(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), edges_per_task=250
        ),
        "node",
    )
    components = sorted(list(nodes) for _, nodes in result.groupby("component").node)
    assert components == [[-1], list(range(1000)), list(range(5000, 5600))]
