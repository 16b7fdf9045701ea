"""Row order within groups of any size.

A window gives each group to a single task. Here a long group is cut into consecutive blocks at sampled values of
its order, windows run per block, and a small table of block lengths ties the blocks together. The sample only
decides where work is divided; results never depend on it. Inputs are read more than once, so checkpoint costly ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from featuremill.functions.expressions import column, literal, quoted
from featuremill.runtime import get_shuffle_partitions

BLOCK = "_block"

MIN_BLOCK_ROWS = 256
MAX_BLOCK_ROWS = 2_000_000
MAX_BLOCKS = 32_768
BLOCKS_PER_TASK = 2
SAMPLES_PER_BLOCK = 16

# How an aggregate's results for two runs of rows combine; either may be null.
MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class BlockBoundaries:
    """Where the groups of a table are cut.

    A row's ``place`` is SQL for the hash of its group followed by its order, and ``cuts`` are sorted places of that
    ``schema``. ``has_heavy_copies`` tells whether rows with one and the same place would fill a block.
    """

    place: list[str]
    schema: StructType
    cuts: list[tuple]
    has_heavy_copies: bool

    @property
    def is_cut(self) -> str:
        """SQL for whether a row's group has several blocks."""
        hashes = ", ".join(sorted({f"{cut[0]}L" for cut in self.cuts}))
        return f"{self.place[0]} IN ({hashes})" if self.cuts else "false"

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``BLOCK`` number, which is consecutive along a group.

        This is a binary search among the cuts, unrolled into one projection per halving so that it is compiled.
        """
        place = F.struct(
            *(
                F.expr(sql).alias(name)
                for sql, name in zip(self.place, self.schema.names)
            )
        )
        is_cut = F.expr(self.is_cut)
        block = F.col(BLOCK)
        blocked = df.withColumn(BLOCK, F.lit(0))
        for power in reversed(range(len(self.cuts).bit_length())):
            middles = [
                dict(zip(self.schema.names, cut))
                for cut in self.cuts[2**power - 1 :: 2 ** (power + 1)]
            ]
            beyond = is_cut & (
                place >= F.get(literal(middles, ArrayType(self.schema)), block)
            )
            blocked = blocked.withColumn(
                BLOCK, 2 * block + F.when(beyond, 1).otherwise(0)
            )
        return blocked


def plan_blocks(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], min_rows: int = 0
) -> BlockBoundaries:
    """Choose about ``MAX_BLOCKS`` cuts at most. Every block but a group's last has at least ``min_rows`` rows."""
    place = [
        f"xxhash64({', '.join(map(quoted, by))})" if by else "0L",
        *map(quoted, order_by),
    ]
    places = df.selectExpr(
        *(f"{sql} AS part_{index}" for index, sql in enumerate(place))
    )

    rows = df.count()
    stride = max(SAMPLES_PER_BLOCK, min_rows)
    even_share = rows / (BLOCKS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    block_rows = max(
        MIN_BLOCK_ROWS, 4 * stride, rows / MAX_BLOCKS, min(MAX_BLOCK_ROWS, even_share)
    )
    sample: Counter[tuple] = Counter()
    if rows > block_rows:
        sample.update(
            map(tuple, places.sample(stride / block_rows, seed=0).na.drop().collect())
        )
    cuts = [
        cut
        for _, members in groupby(sorted(sample), itemgetter(0))
        for cut in list(members)[stride::stride]
    ]
    return BlockBoundaries(
        place,
        places.schema,
        cuts,
        has_heavy_copies=max(sample.values(), default=0) >= stride,
    )


def number_within_blocks(
    blocked: DataFrame, by: Sequence[str], order_by: Sequence[str], drop_copies: bool
) -> DataFrame:
    """Add ``position`` and ``group_size`` as if each ``BLOCK`` were a whole group."""
    block = Window.partitionBy(*map(column, by), BLOCK).orderBy(*map(column, order_by))
    if drop_copies:
        # Copies are neighbours after the window's sort, which spares them a shuffle of their own unless they are many.
        is_first = F.row_number().over(block) == F.rank().over(block)
        blocked = (
            blocked.withColumn("_is_first", is_first)
            .where("_is_first")
            .drop("_is_first")
        )
    length = F.count("*").over(
        block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return blocked.withColumns(
        {
            "position": F.row_number().over(block).cast("bigint") - 1,
            "group_size": length,
        }
    )


def apply_block_offsets(
    numbered: DataFrame, lengths: DataFrame, by: Sequence[str], join_hint: str
) -> DataFrame:
    """Make numbers within blocks run through their group, given the ``_length`` of each block of the cut groups."""
    whole = Window.partitionBy(*map(column, by))
    block_key = F.struct(*map(column, by), BLOCK).alias("_block_key")
    offsets = lengths.select(
        block_key,
        (F.sum("_length").over(whole.orderBy(BLOCK)) - F.col("_length")).alias(
            "_offset"
        ),
        F.sum("_length").over(whole).alias("_total"),
    )
    shifted = [
        "coalesce(_offset, 0) + position AS position",
        "coalesce(_total, group_size) AS group_size",
    ]
    joined = numbered.select("*", block_key).join(
        offsets.hint(join_hint), "_block_key", "left"
    )
    return joined.selectExpr(
        *map(quoted, numbered.drop(BLOCK, "position", "group_size").columns), *shifted
    )


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], drop_copies: bool = False
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the ``group_size``, with one shuffle of the rows.

    ``order_by`` must be unique within a group, after ``drop_copies`` has removed exact repeats if asked to.
    An empty ``by`` numbers the whole table.
    """
    blocks = plan_blocks(df, by, order_by)
    blocked = blocks.assign(
        df.distinct() if drop_copies and blocks.has_heavy_copies else df
    )
    numbered = number_within_blocks(blocked, by, order_by, drop_copies)
    if not blocks.cuts:
        return numbered.drop(BLOCK)

    # Only groups that were cut appear here, so there are at most two rows per cut.
    places = df.where(blocks.is_cut).select(*map(column, [*by, *order_by]))
    counted = blocks.assign(places.distinct() if drop_copies else places).groupBy(
        *map(column, by), BLOCK
    )
    return apply_block_offsets(
        numbered, counted.agg(F.count("*").alias("_length")), by, "broadcast"
    )


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    **running: tuple[str, str],
) -> DataFrame:
    """Add aggregates over all earlier rows of a row's group, null if there are none; ``order_by`` must be unique there.

    Each is named by its keyword and given as ``sum``, ``min`` or ``max`` with the SQL of its argument.
    """
    blocks = plan_blocks(df, by, order_by)
    group = [column(name) for name in by]
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    rows_before = earlier.partitionBy(*group, BLOCK).orderBy(*map(column, order_by))
    values = {
        name: F.expr(f"{function}({sql})") for name, (function, sql) in running.items()
    }
    blocked = blocks.assign(df)
    within = blocked.withColumns(
        {name: value.over(rows_before) for name, value in values.items()}
    )
    if not blocks.cuts:
        return within.drop(BLOCK)

    # Only groups that were cut appear here, so there are at most two rows per cut.
    totals = (
        blocked.where(blocks.is_cut)
        .groupBy(*group, BLOCK)
        .agg(*(values[name].alias(name) for name in values))
    )
    blocks_before = earlier.partitionBy(*group).orderBy(BLOCK)
    block_key = F.struct(*group, BLOCK).alias("_block_key")
    carried, combined = [], []
    for name, (function, _) in running.items():
        carried.append(
            F.call_function(function, column(name))
            .over(blocks_before)
            .alias(f"_{name}")
        )
        combined.append(
            F.expr(
                MERGE_EXPRESSIONS[function].format(quoted(f"_{name}"), quoted(name))
            ).alias(name)
        )
    joined = within.select("*", block_key).join(
        F.broadcast(totals.select(block_key, *carried)), "_block_key", "left"
    )
    return joined.select(*map(column, df.columns), *combined)


def get_keys_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int]
) -> dict[int, Row]:
    """The values of the unique ``order_by`` at a few zero-based positions; positions beyond the end are left out."""
    numbered = with_position(df.select(*map(column, order_by)), [], order_by)
    wanted = numbered.where(F.col("position").isin(*positions)).select(
        *map(column, order_by), "position"
    )
    return {row["position"]: row for row in wanted.collect()}


def with_batch_number(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Add ``batch_no``, from 0, to consecutive runs of ``size`` rows."""
    numbered = with_position(df, [], order_by)
    return numbered.selectExpr(
        *map(quoted, df.columns), f"position DIV {size} AS batch_no"
    )
