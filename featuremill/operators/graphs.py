"""Connected components of graphs that are too large for one task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremill.operators.joins import lookup_join
from featuremill.runtime import checkpoint, checkpoint_as_table

EDGES_PER_TASK = 500_000


def merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of ``left[i]`` and ``right[i]``, labelling each component with its lowest node."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (grandparents := labels[labels])).any():
            labels = grandparents
    return labels


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find components within a partition, using the node with the lowest hash (``draw``) as each one's ``root``."""
    if batches := [batch for batch in batches if batch.num_rows]:
        a, b, a_hash, b_hash = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        nodes, first_idx, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hashes = np.concatenate([a_hash, b_hash])[first_idx]
        hash_order = np.argsort(hashes, kind="stable")
        roots = hash_order[
            merge_components(
                np.arange(len(nodes)), *np.split(np.argsort(hash_order)[endpoints], 2)
            )
        ]
        yield pa.record_batch(
            {"node": nodes[hash_order], "root": nodes[roots], "draw": hashes[roots]}
        )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of the bigint edges ``a``-``b`` with a ``component``, identified by one of its nodes.

    In each iteration, every task finds the components of a bounded partition of the edges. Each node then merges
    into the lowest-hash root that any task found for it. Reseeding the hash every iteration shrinks even long
    chains geometrically (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges = checkpoint(edges.select("a", "b").distinct())
    parent_maps = []
    while True:
        n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        hashed_df = edges.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(parent_maps)}, {endpoint}) AS {endpoint}_draw"
                for endpoint in "ab"
            ),
        )
        partitioned_df = (
            hashed_df.repartition(n_partitions, "a", "b")
            if n_partitions > 1
            else hashed_df.repartition(1)
        )
        local_roots = checkpoint(
            partitioned_df.mapInArrow(
                _local_components, "node bigint, root bigint, draw bigint"
            )
        )
        if n_partitions == 1:
            break
        parents = checkpoint(
            local_roots.groupBy("node").agg(F.min_by("root", "draw").alias("parent"))
        )
        parent_maps.append(parents)
        parent_root_edges = (
            local_roots.join(parents, "node")
            .selectExpr("parent AS a", "root AS node")
            .distinct()
        )
        contracted = lookup_join(
            parent_root_edges, parents, ["node"], spread_by=["a"]
        ).where("a != parent")
        canonical_edges = contracted.selectExpr(
            "least(a, parent) AS a", "greatest(a, parent) AS b"
        )
        edges = checkpoint_as_table(canonical_edges.distinct())

    labels = local_roots.selectExpr("node", "root AS component")
    for parents in reversed(parent_maps):
        resolved = lookup_join(
            parents,
            labels.withColumnRenamed("node", "parent"),
            ["parent"],
            "left",
            ["node"],
        )
        labels = resolved.selectExpr("node", "coalesce(component, parent) AS component")
    return labels
