"""Approximate nearest neighbours using a bucket join on random projection trees (Dasgupta and Freund, 2008).

Each tree recursively splits the rows at the median of their projection onto the line between two random rows, so
buckets are balanced regardless of feature scales. Rows are compared only within their bucket, and keep their nearest
neighbours across several trees. The cost per tree is linear in the row count, even with high intrinsic dimensionality.
Trees are added until the recall, measured by brute force on a few probe rows, reaches the target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuremill.operators.distances import close_pairs, nearest_among
from featuremill.operators.matrices import from_matrix, to_matrix
from featuremill.operators.splits import SEED, seeded_uniform
from featuremill.runtime import checkpoint, get_shuffle_partitions

BUCKET_ROWS = 512
TABLES_PER_ROUND = 8
MAX_ROUNDS = 16
PROBES = 512

# The top tree levels are fitted on a sample and define the shuffle cells; tasks then split each cell locally.
CELL_ROWS = 8192
SAMPLES_PER_CELL = 32
MAX_SHUFFLE_LEVELS = 12
ROWS_PER_TASK = 500_000


def _jitter_points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the points with their group marker replaced by a tiny random value, to break ties between duplicates."""
    points = to_matrix(rows["point"]).copy()
    points[:, 0] = (
        1e-9 * rows["draw"].to_numpy() * (np.abs(points[:, 1:]).max(axis=1) + 1e-100)
    )
    return points


def _split_by_random_projection(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, list[np.ndarray]]:
    """Split two or more points along a random direction; return the direction, the median and each half's indices."""
    direction = np.subtract(*points[rng.choice(len(points), 2, replace=False)])
    direction = np.append(1, direction[1:] / (np.abs(direction[1:]).max() or 1))
    projected = points @ direction
    left, right = np.array_split(projected.argsort(), 2)
    return direction, projected[left[-1]] / 2 + projected[right[0]] / 2, [left, right]


def _split_into_buckets(
    points: np.ndarray, indices: np.ndarray, max_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    if len(indices) <= max_size:
        yield indices
    else:
        for half in _split_by_random_projection(points[indices], rng)[2]:
            yield from _split_into_buckets(points, indices[half], max_size, rng)


class ProjectionTree(NamedTuple):
    """A complete binary tree of median splits, in which node i has children 2i and 2i + 1."""

    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def through(
        cls, sample: np.ndarray, depth: int, rng: np.random.Generator
    ) -> ProjectionTree:
        """Fit a tree of the given ``depth`` to ``sample``."""
        tree = cls(np.zeros((2**depth, sample.shape[1])), np.zeros(2**depth))
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            tree.directions[node], tree.medians[node], halves = (
                _split_by_random_projection(points, rng)
            )
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[half] for half in halves
            )
        return tree

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell (leaf node) ID of each point."""
        nodes = np.ones(len(points), np.int64)
        while nodes[0] < len(self.medians):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", points, self.directions[nodes])
                > self.medians[nodes]
            )
        return nodes


def _bucket_neighbors(
    df: DataFrame,
    trees: dict[int, ProjectionTree],
    k: int,
    bucket_rows: int,
    n_partitions: int,
) -> DataFrame:
    """Return one row per tree and ``key``, with the nearest ``neighbors`` within that key's bucket."""

    @F.arrow_udf("array<bigint>")
    def assign_cells(points: pa.Array, draws: pa.Array) -> pa.Array:
        jittered = _jitter_points(pa.record_batch({"point": points, "draw": draws}))
        return from_matrix(
            np.column_stack(
                [
                    tree_id << 32 | tree.cells(jittered)
                    for tree_id, tree in trees.items()
                ]
            )
        )

    def search_cell(cell: pa.Table) -> pa.Table:
        cell, rng = cell.sort_by("draw"), np.random.default_rng(cell["cell"][0].as_py())
        buckets = map(
            cell.take,
            _split_into_buckets(
                _jitter_points(cell), np.arange(len(cell)), bucket_rows, rng
            ),
        )
        results = (
            pa.table({"key": rows["key"], "neighbors": nearest_among(rows, rows, k)[0]})
            for rows in buckets
        )
        return pa.concat_tables(results).cast(arrow_schema)

    key_type = df.schema["key"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"key {key_type}, neighbors array<struct<distance: double, key: {key_type}>>"
    )
    arrow_schema = to_arrow_schema(schema)
    partitioned = df.withColumn(
        "cell", F.explode(assign_cells("point", "draw"))
    ).repartition(n_partitions, "group", "cell")
    return partitioned.groupBy("group", "cell").applyInArrow(search_cell, schema)


def _true_radii(df: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Compute the count (``wanted``) and maximum distance (``radius``) of exact neighbours per probe ``draw``."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in set(pc.unique(batch["group"])) & set(probes["group"]):
                queries, candidates = (
                    table.filter(pc.equal(table["group"], group))
                    for table in (probes, batch)
                )
                for idx, _, distance in close_pairs(
                    to_matrix(queries["point"]), to_matrix(candidates["point"]), k=k
                ):
                    yield pa.record_batch(
                        {"draw": queries["draw"].to_numpy()[idx], "distance": distance}
                    )

    rank = F.row_number().over(Window.partitionBy("draw").orderBy("distance"))
    top_k = (
        df.mapInArrow(compute_distances, "draw double, distance double")
        .withColumn("rank", rank)
        .where(f"rank <= {k}")
    )
    return checkpoint(
        top_k.groupBy("draw").agg(
            F.count("*").alias("wanted"), F.max("distance").alias("radius")
        )
    )


def projected_neighbors(
    points: DataFrame,
    k: int,
    min_recall: float,
    bucket_rows: int = BUCKET_ROWS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame | None:
    """Find up to ``k`` approximate same-group ``neighbors``, with exact distances, for each ``key`` of ``as_points``.

    Stops once at least ``min_recall`` of the probes' neighbours, excluding self-matches, are as close as the true ones.
    Returns None if the input is empty or that recall is not reached within ``MAX_ROUNDS``.
    """
    draw = seeded_uniform(["key"], SEED)
    df = checkpoint(points.withColumn("draw", draw))
    if not (n_rows := df.count()):
        return None
    depth = min(MAX_SHUFFLE_LEVELS, math.ceil(math.log2(max(1, n_rows / cell_rows))))
    sample_size = max(PROBES, SAMPLES_PER_CELL << depth)
    sample = (
        df.where(F.col("draw") <= 2 * sample_size / n_rows)
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    radii = F.broadcast(
        _true_radii(df, sample.take(np.arange(min(PROBES, len(sample)))), k)
    )
    n_partitions = max(
        get_shuffle_partitions(points.sparkSession),
        TABLES_PER_ROUND * (2 + n_rows // ROWS_PER_TASK),
    )

    hits_sql = "size(filter(neighbors, neighbor -> neighbor.distance <= radius))"
    top_k = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbors")))), 1, k
    )
    best = None
    for first_id in range(0, MAX_ROUNDS * TABLES_PER_ROUND, TABLES_PER_ROUND):
        tree_ids = range(first_id, first_id + TABLES_PER_ROUND)
        trees = {
            i: ProjectionTree.through(
                _jitter_points(sample), depth, np.random.default_rng(i)
            )
            for i in tree_ids
        }
        candidates = _bucket_neighbors(
            df, trees, k, max(bucket_rows, 4 * k), n_partitions
        )
        best = checkpoint(
            (best.union(candidates) if best else candidates)
            .groupBy("key")
            .agg(top_k.alias("neighbors"))
        )
        probe_results = best.withColumn("draw", draw).join(radii, "draw")
        if probe_results.selectExpr(
            f"sum({hits_sql} - 1) >= {min_recall} * sum(wanted - 1)"
        ).first()[0]:
            return best
    return None
