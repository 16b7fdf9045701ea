"""Approximate maximum inner product search using LSH collision counting (Huang et al., 2015 and 2018).

Rows are partitioned into regions by direction, and regions are split into shards of bounded size. Each task indexes
one shard and searches it for one block of queries. A query first searches its own region. Its k-th score there is a
lower bound (``floor``), used to prune regions that cannot reach it and to stop the search early in the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, literal
from featuremill.llm.batches import value_lengths
from featuremill.llm.vector_regions import (
    MAX_REGIONS,
    RegionBounds,
    assign_region,
    fit_region_axes,
)
from featuremill.operators.joins import lookup_join
from featuremill.operators.matrices import to_matrix
from featuremill.runtime import checkpoint

ROWS_PER_SHARD = 32_768
SHARDS_PER_REGION = 2
QUERIES_PER_BLOCK = 4096
ARRAYS_PER_STEP = 8

# Counting one entry incrementally costs about as much as this many position comparisons in a full scan.
PLACES_PER_ENTRY = 16

# Radii are distances on the unit sphere. A window extends one radius to either side of the query's projection.
COLLISION_PROBABILITY = math.erf(1 / math.sqrt(2))
MIN_RADIUS = 1 / 64
RADIUS_GROWTH = 2
RADIUS_PROBES = 9
FIRST_RADIUS_SHARE = 0.92

HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "neighbor_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CollisionRule:
    """LSH parameters: the number of ``projections`` and the allowed miss probability for a row at the search radius."""

    projections: int = 128
    miss_probability: float = 0.1
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a row to be scored exactly."""
        n, p = self.projections, COLLISION_PROBABILITY
        binomial_pmf = (
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n)
        )
        return sum(cdf <= self.miss_probability for cdf in accumulate(binomial_pmf))

    def directions(self, dimension: int) -> np.ndarray:
        """Generate Gaussian projection directions, orthogonalised in blocks to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        size = min(dimension, self.projections)
        blocks = [
            np.linalg.qr(rng.normal(size=(dimension, size)))[0].T
            for _ in range(0, self.projections, size)
        ]
        return np.vstack(blocks)[: self.projections] * np.sqrt(
            rng.chisquare(dimension, (self.projections, 1))
        )


class CollisionIndex:
    """An LSH index with one sorted array of rows per projection, tuned for searches of about ``k`` neighbours.

    An extra coordinate maps all rows onto a sphere, where the largest inner product is the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, k: int, rule: CollisionRule):
        self.vectors = vectors
        self.threshold = rule.threshold
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        augmented = np.column_stack(
            [vectors / self.scale, np.sqrt(1 - np.square(norms / self.scale))]
        )
        self.directions = rule.directions(augmented.shape[1])
        self.reach = 2 * np.linalg.norm(self.directions, axis=1).max() + 1

        # Store the arrays contiguously, offset into disjoint key ranges, so one binary search covers them all.
        self.shifts = 3 * self.reach * np.arange(rule.projections)
        self.keys = self.directions @ augmented.T + self.shifts[:, None]
        self.rows, self.places = np.empty(
            (2, *self.keys.shape), np.min_scalar_type(len(vectors))
        )
        for keys, rows, positions in zip(self.keys, self.rows, self.places):
            rows[:] = keys.argsort()
            positions[rows] = np.arange(len(keys))
            keys.sort()

        # Start searches slightly below the median radius needed by a sample of the shard's own rows.
        probes = vectors[:: 1 + len(vectors) // RADIUS_PROBES]
        median_radius = np.median(
            [self._radius_of(vectors @ probe, k, probe) for probe in probes]
        )
        self.first_radius = max(MIN_RADIUS, FIRST_RADIUS_SHARE * median_radius)

    def _radius_of(
        self, scores: np.ndarray, k: int, query: np.ndarray, floor: float = -math.inf
    ) -> float:
        """Convert the k-th best score, or ``floor`` if higher, to a radius. With neither, it covers all rows."""
        min_score = (
            floor if len(scores) < k else max(floor, np.partition(scores, -k)[-k])
        )
        return min(
            self.reach,
            math.sqrt(
                max(0.0, 2 - 2 * min_score / (np.linalg.norm(query) * self.scale))
            ),
        )

    def windows(self, query: np.ndarray, radius: float) -> np.ndarray:
        """Return the start and end offsets of the window around the query for each projection."""
        centres = (
            self.directions[:, :-1] @ (query / np.linalg.norm(query)) + self.shifts
        )
        return np.searchsorted(self.keys.ravel(), [centres - radius, centres + radius])

    def newly_covered(self, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Return the row indices of entries in the ``outer`` but not the ``inner`` windows, reading no other entry."""
        ranges = zip(
            np.append(outer[0], inner[1]).tolist(),
            np.append(inner[0], outer[1]).tolist(),
        )
        entries = self.rows.ravel()
        return np.concatenate([entries[start:stop] for start, stop in ranges])

    def collisions(self, windows: np.ndarray) -> np.ndarray:
        """Count how many of the ``windows`` contain each row, in one full scan of the arrays."""
        low, high = (windows - len(self.vectors) * np.arange(len(self.keys))).astype(
            self.places.dtype
        )[:, :, None]
        counts = np.zeros(len(self.vectors), np.min_scalar_type(len(self.keys)))
        for start in range(0, len(self.keys), ARRAYS_PER_STEP):
            # Unsigned subtraction wraps around for positions below the window, so one comparison checks both bounds.
            batch = slice(start, start + ARRAYS_PER_STEP)
            in_window = self.places[batch] - low[batch] < high[batch] - low[batch]
            counts += in_window.view(np.uint8).sum(axis=0, dtype=np.uint8)
        return counts

    def verified(
        self, query: np.ndarray, k: int, floor: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact inner products of rows that meet the collision threshold for ``query``.

        Uses virtual rehashing: windows over the same arrays widen until the radius reaches the k-th best row found.
        Small expansions count only the new entries, so the cost scales with the windows and is capped at a full scan.
        The windows never widen for rows that score below ``floor``.
        """
        is_unscored = np.ones(len(self.vectors), bool)
        collisions = np.zeros(len(self.vectors), np.intp)
        windows = self.windows(query, 0.0)
        rows, scores = np.empty(0, np.intp), np.empty(0)
        radius = min(
            self.first_radius, max(MIN_RADIUS, self._radius_of(scores, k, query, floor))
        )
        while True:
            previous = windows
            windows = self.windows(query, radius)
            if (
                np.diff(windows - previous, axis=0).sum() * PLACES_PER_ENTRY
                < self.places.size
            ):
                collisions = collisions + np.bincount(
                    self.newly_covered(previous, windows), minlength=len(is_unscored)
                )
            else:
                collisions = self.collisions(windows)
            candidates = np.flatnonzero(is_unscored & (collisions >= self.threshold))
            is_unscored[candidates] = False
            rows = np.append(rows, candidates)
            scores = np.append(
                scores,
                np.einsum("ij,j->i", self.vectors.take(candidates, axis=0), query),
            )
            required_radius = self._radius_of(scores, k, query, floor)
            if radius >= required_radius:
                return rows, scores
            radius = min(RADIUS_GROWTH * radius, required_radius)


def _search_cell(
    queries: pa.Table, rows: pa.Table, k: int, rule: CollisionRule, skip_own: bool
) -> pa.Table:
    """Return the top ``k`` rows of one shard for each query in a block, excluding scores below its ``floor``."""
    rows = rows.sort_by("id")
    row_dims, query_dims = (
        value_lengths(table["vector"].combine_chunks()) for table in (rows, queries)
    )
    hits = []
    for dimension in np.intersect1d(row_dims, query_dims):
        shard = rows.filter(row_dims == dimension)
        block = queries.filter(query_dims == dimension)
        ids = shard["id"].to_numpy()
        index = CollisionIndex(
            to_matrix(shard["vector"]).astype(np.float64), k + 1, rule
        )
        query_vectors = to_matrix(block["vector"]).astype(np.float64)
        for query_id, query, floor in zip(
            block["id"].to_pylist(), query_vectors, block["floor"].to_pylist()
        ):
            is_self_match = (ids == query_id) & skip_own
            candidates, scores = index.verified(
                query, k + np.count_nonzero(is_self_match), floor
            )
            is_eligible = ~is_self_match[candidates] & (scores >= floor)
            candidates = candidates[is_eligible]
            scores = scores[is_eligible]
            top_with_ties = np.flatnonzero(
                scores >= np.sort(scores)[-k:].min(initial=np.inf)
            )
            top_k = top_with_ties[
                np.lexsort((candidates[top_with_ties], -scores[top_with_ties]))[:k]
            ]
            hits.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return (
        pa.table(list(map(np.concatenate, zip(*hits))), schema=HITS_SCHEMA)
        if hits
        else HITS_SCHEMA.empty_table()
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors_df = df.select(
        column(key).cast("bigint").alias("id"), column(vector).alias("vector")
    )
    is_finite = "forall(vector, value -> coalesce(abs(value) < double('inf'), false))"
    return vectors_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, value -> value != 0)"
    )


def _visit(
    visits: DataFrame,
    rows: DataFrame,
    shares: Sequence[float],
    search: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Search all shards of the ``region`` of each query in ``visits``. ``shares`` gives each region's size in shards.

    Rows in regions with no queries are not shuffled.
    """
    query_counts = dict(visits.groupBy("region").count().collect())
    shards = [max(1, math.ceil(share)) for share in shares]
    # Queries are independent, so extra blocks increase parallelism without changing the results.
    min_blocks = math.ceil(
        rows.sparkSession.sparkContext.defaultParallelism / sum(shards)
    )
    blocks = [
        (
            max(min_blocks, math.ceil(query_counts[i] / QUERIES_PER_BLOCK))
            if i in query_counts
            else 0
        )
        for i in range(len(shards))
    ]
    cell_offsets = list(accumulate(map(math.prod, zip(shards, blocks)), initial=0))
    layout = {"shards": shards, "blocks": blocks, "base": cell_offsets}

    def partition_by_cell(df: DataFrame, cells_expr: str) -> DataFrame:
        layout_df = df.withColumns(
            {
                name: literal(values, "array<bigint>")[df.region]
                for name, values in layout.items()
            }
        )
        cell_id_expr = f"explode(transform({cells_expr}, no -> int(base + no))) AS cell"
        replicated_df = layout_df.where("blocks > 0").selectExpr(
            *df.drop("region").columns, cell_id_expr
        )
        return replicated_df.repartitionById(
            max(1, cell_offsets[-1]), "cell"
        ).distinct()

    # Hash both key and vector to avoid skew from either. Identical rows share a cell, where they are deduplicated.
    shard_expr = "pmod(xxhash64(id, vector), shards)"
    block_expr = "pmod(xxhash64(id, vector, 1), blocks)"
    visits = visits.select("id", "vector", "floor", "region")
    rows = rows.select("id", "vector", "region")
    query_cells_df = partition_by_cell(
        visits, f"sequence({block_expr}, shards * blocks - 1, blocks)"
    )
    row_cells_df = partition_by_cell(
        rows, f"sequence({shard_expr} * blocks, ({shard_expr} + 1) * blocks - 1)"
    )
    cogrouped = query_cells_df.groupBy("cell").cogroup(row_cells_df.groupBy("cell"))
    return cogrouped.applyInArrow(
        search, "query_id bigint, neighbor_id bigint, score double"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "neighbor_id")
    top_k_df = hits.withColumn("rank", F.dense_rank().over(rank_window)).where(
        F.col("rank") <= k
    )
    deduplicated_df = top_k_df.groupBy("query_id", "neighbor_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated_df.select(
        "query_id",
        F.row_number().over(rank_window).alias("rank"),
        "neighbor_id",
        "score",
    )


def nearest_by_inner_product(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 20,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    rule: CollisionRule = CollisionRule(),
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``neighbor_id`` and exact ``score``.

    Ties go to the smaller key, and a query gets fewer than ``k`` rows only if no more exist. With ``skip_own``, rows
    with the query's key are excluded. Null keys, and vectors that are null, zero or have a null or non-finite
    component, are dropped. Only vectors of the same dimension are compared. Keys should be unique; a duplicate key
    appears once per query, with its best score, and may reduce the number of results. Other columns are ignored
    regardless of their names, and the result is empty if either input is empty.
    """
    queries = _select_valid_vectors(queries, key, vector)
    rows = _select_valid_vectors(rows, key, vector)
    n_rows, no_floor = rows.count(), F.lit(-math.inf)
    n_regions = min(MAX_REGIONS, n_rows // (SHARDS_PER_REGION * rows_per_shard))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(block, shard, k, rule, skip_own)

    if n_regions < 2:
        visits = queries.withColumns({"region": F.lit(0), "floor": no_floor})
        return _rank_top_k(
            _visit(
                visits,
                rows.withColumn("region", F.lit(0)),
                [n_rows / rows_per_shard],
                search,
            ),
            k,
        )

    axes = fit_region_axes(rows, n_rows, n_regions)
    assignment = assign_region(F.col("vector"), axes)
    rows = checkpoint(
        rows.withColumn("place", assignment).select("id", "vector", "place.*")
    )
    queries = checkpoint(queries.withColumn("region", assignment["region"]))
    bounds = RegionBounds.around(rows, axes)
    shares = bounds.n_rows / rows_per_shard
    initial_hits_df = checkpoint(
        _rank_top_k(
            _visit(queries.withColumn("floor", no_floor), rows, shares, search), k
        )
    )

    floors_df = initial_hits_df.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    with_floor_df = lookup_join(queries, floors_df, ["id"], "left", ["vector"]).fillna(
        -math.inf, ["floor"]
    )
    other_regions = F.array_remove(
        bounds.reaching(F.col("vector"), F.col("floor")), F.col("region")
    )
    visits = checkpoint(with_floor_df.withColumn("others", other_regions)).withColumn(
        "region", F.explode("others")
    )
    return _rank_top_k(
        initial_hits_df.drop("rank").union(_visit(visits, rows, shares, search)), k
    )
