"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), in native expressions.

Each shard owns many points on a hash ring, and a key belongs to the arc that ends at the next point. Rows are counted
per arc, overflow from full shards is reassigned clockwise using only those counts, and a row's rank within its arc then
determines its shard. Rows are therefore shuffled once, no matter how many full shards they skip. A row with weight n
counts as n rows and is assigned to the shard of the first.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, literal
from featuremill.operators.joins import union_tables
from featuremill.operators.ordering import with_position, with_running_aggregates
from featuremill.runtime import checkpoint
from featuremill.sources.tables import write_table

VIRTUAL_NODES = 128

# The ring is broadcast, with about two rows of 40 bytes per point.
MAX_POINTS = 1 << 18

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def build_hash_ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """Return each ``arc`` with its end ``point`` and ``owner`` shard. Adding a shard never moves existing points."""
    if min(shards, virtual_nodes) < 1 or shards * virtual_nodes > MAX_POINTS:
        raise ValueError(
            f"a ring needs between 1 and {MAX_POINTS} points, which are shards times virtual nodes"
        )
    arcs = spark.range(shards * virtual_nodes, numPartitions=1)
    arc_owners = arcs.selectExpr(
        "id AS arc",
        f"int(id DIV {virtual_nodes}) AS owner",
        f"id % {virtual_nodes} AS replica",
    )
    return arc_owners.withColumn("point", F.xxhash64("owner", "replica"))


def shard_capacities(row_count: int, shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. With no ``slack``, capacities sum to ``row_count`` and differ by at most 1."""
    if slack < 0:
        raise ValueError("the slack cannot be negative")
    base_capacity, remainder = divmod(
        math.ceil(row_count * (1 + Fraction(str(slack)))), shards
    )
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def _with_arc(hashed: DataFrame, ring: DataFrame, point_count: int) -> DataFrame:
    """Add the ``arc`` containing each ``hash``, using an equi-join on equal-width sectors, about one per point."""
    shift = 64 - point_count.bit_length()
    previous_point = F.lag("point").over(
        Window.partitionBy(F.lit(0)).orderBy("point", "arc")
    )
    # Hashes after the last point wrap around to the first point.
    hash_ranges = ring.select(
        "arc", F.coalesce(previous_point + 1, F.lit(LOWEST)), "point"
    ).union(ring.agg(F.min_by("arc", "point"), F.max("point") + 1, F.lit(HIGHEST)))
    sector = F.explode(
        F.sequence(F.shiftright("low", shift), F.shiftright("high", shift))
    )
    sectors = hash_ranges.toDF("arc", "low", "high").withColumn("sector", sector)
    candidates = hashed.withColumn("sector", F.shiftright("hash", shift)).join(
        F.broadcast(sectors), "sector"
    )
    return candidates.where("hash BETWEEN low AND high").select(*hashed.columns, "arc")


def _allocate_pending_rows(
    arcs: DataFrame, remaining_capacities: list[int]
) -> DataFrame:
    """Allocate as many of each arc's ``waiting`` rows as fit to the next ``shard`` clockwise with spare capacity.

    Shards accept arcs with low replica numbers first, so the same arcs overflow as the data or the ring changes.
    """
    free_capacity = literal(remaining_capacities, "array<bigint>")
    reverse_window = Window.partitionBy(F.lit(0)).orderBy(
        F.desc("point"), F.desc("arc")
    )
    next_shard = F.last(
        F.when(free_capacity[F.col("owner")] > 0, F.col("owner")), ignorenulls=True
    )
    wraparound_shard = next_shard.over(
        reverse_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_shard = arcs.withColumn(
        "shard", F.coalesce(next_shard.over(reverse_window), wraparound_shard, "owner")
    )
    preceding_rows = F.sum("waiting").over(
        Window.partitionBy("shard").orderBy("replica", "arc")
    ) - F.col("waiting")
    with_capacity = with_shard.withColumn(
        "room", free_capacity[F.col("shard")] - preceding_rows
    )
    return with_capacity.withColumn(
        "admitted", F.greatest(F.least("waiting", "room"), F.lit(0))
    )


def _allocate_arcs_to_shards(
    ring: DataFrame, arc_sizes: DataFrame, capacities: list[int], row_count: int
) -> DataFrame:
    """Return, per arc and shard, the ``admitted`` row count and the ``first_rank`` and ``first_slot`` of those rows.

    Every round except the last fills at least one shard, and in practice about half of those with spare capacity.
    """
    arcs = ring.join(arc_sizes, "arc", "left").selectExpr(
        *ring.columns, "0L AS first_rank", "coalesce(count, 0) waiting"
    )
    first_slot = (
        literal(capacities, "array<bigint>")[F.col("shard")] - F.col("room")
    ).alias("first_slot")
    remaining_capacities = list(capacities)
    rounds = []
    while not rounds or sum(capacities) - sum(remaining_capacities) < row_count:
        allocations = checkpoint(
            _allocate_pending_rows(arcs.coalesce(1), remaining_capacities)
        )
        rounds.append(
            allocations.where("admitted > 0").select(
                "arc", "first_rank", "admitted", "shard", first_slot
            )
        )
        for shard, admitted in allocations.groupBy("shard").sum("admitted").collect():
            remaining_capacities[shard] -= admitted
        arcs = allocations.selectExpr(
            *ring.columns,
            "first_rank + admitted AS first_rank",
            "waiting - admitted AS waiting",
        )
    return union_tables(rounds)


def _weights_to_row_counts(
    allocations: DataFrame, weights: DataFrame, sort_keys: list[str]
) -> DataFrame:
    """Convert ``allocations`` from weight units to row counts."""
    with_offsets = with_running_aggregates(
        weights, ["arc"], sort_keys, start=("sum", "weight")
    ).join(F.broadcast(allocations), "arc")
    matched = with_offsets.where(
        "coalesce(start, 0) - first_rank BETWEEN 0 AND admitted - 1"
    )
    return (
        matched.groupBy(*allocations.columns)
        .count()
        .selectExpr(
            "arc",
            "sum(count) OVER (PARTITION BY arc ORDER BY first_rank) - count AS first_rank",
            "count AS admitted",
            "shard",
            "sum(count) OVER (PARTITION BY shard ORDER BY first_slot) - count AS first_slot",
        )
    )


def assign_shards(
    df: DataFrame,
    key: str,
    shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
    weight: Column | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    A row goes to the owner of the first point at or after the hash of its ``key``, moving clockwise only past shards
    that end up full. With no ``slack``, shard sizes differ by at most one row; a slack of 0.1 lets each shard exceed
    its share by 10%, so fewer rows move when a shard is added. The result is independent of how ``df`` is partitioned.

    With a ``weight``, such as a row's byte or token count, the bounds apply to total weight instead: a shard can exceed
    its capacity by less than its last row's weight. Weights are truncated to integers; nulls and values below 1 count
    as 1.

    Null is treated like any other key. Rows with the same key, including duplicates, get distinct slots ordered by
    content hash and overflow like other rows. Nulls and texts of any length are preserved. Existing ``shard`` and
    ``slot`` columns are replaced and all others are kept. Empty input produces empty output.
    """
    ring = build_hash_ring(df.sparkSession, shards, virtual_nodes)
    row = F.struct(*map(column, df.drop("shard", "slot").columns))
    sort_keys = {
        "hash": F.xxhash64(column(key)),
        "tie": F.xxhash64(F.to_json(row)),
        "no": F.monotonically_increasing_id(),
    }
    row_weight = (
        F.lit(1) if weight is None else F.greatest(weight.try_cast("bigint"), F.lit(1))
    )
    hashed = df.select(
        row.alias("row"),
        row_weight.alias("weight"),
        *(value.alias(name) for name, value in sort_keys.items()),
    )
    with_arcs = checkpoint(_with_arc(hashed, ring, shards * virtual_nodes))

    arc_sizes = checkpoint(with_arcs.groupBy("arc").agg(F.sum("weight").alias("count")))
    total_weight = arc_sizes.agg(F.sum("count")).first()[0] or 0
    allocations = _allocate_arcs_to_shards(
        ring, arc_sizes, shard_capacities(total_weight, shards, slack), total_weight
    )
    if weight is not None:
        allocations = checkpoint(
            _weights_to_row_counts(allocations, with_arcs.drop("row"), list(sort_keys))
        )
    ranked = with_position(with_arcs, ["arc"], list(sort_keys)).join(
        F.broadcast(allocations), "arc"
    )
    assigned = ranked.where(
        "position >= first_rank AND position < first_rank + admitted"
    )
    return assigned.selectExpr(
        "row.*", "shard", "first_slot + position - first_rank AS slot"
    )


def write_shards(assigned: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard and sorted by slot across files."""
    return write_table(
        assigned.orderBy("shard", "slot"), output_dir, partition_by=["shard"]
    )
