"""Tree ensembles that scale with the data, stored as a table and scored in shards without collecting to the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from featuremill.models.binning import quantise
from featuremill.models.blocks import (
    BLOCK_BYTES,
    DRAW,
    ROW_ID,
    concat_blocks,
    pack_blocks,
    read_blocks,
)
from featuremill.models.tree_growth import Tree, read_trees
from featuremill.operators.joins import union_tables
from featuremill.operators.matrices import from_matrix
from featuremill.runtime import checkpoint, get_shuffle_partitions
from featuremill.sources.tables import create_local_dataframe

BUNDLE_KEYS = ["grove", "bundle"]
ROUTER_BUNDLE = -1
SCORING_COLUMNS = list(Tree._fields[:4])
VOTES_SCHEMA = pa.schema({ROW_ID: pa.int64(), "votes": pa.list_(pa.float64())})

# A shard (the "stand" column) lists, per tree group, the bundles that share one copy of the input rows.
# It holds up to roughly TREES_PER_SHARD trees or BLOCK_BYTES bytes.
TreeShard = dict[int, list[int]]
TREES_PER_SHARD = 64


def group_by_bundle(
    bundles: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Group ``rows`` by bundle, returning (bundle ID, rows) pairs."""
    order = bundles.argsort(kind="stable")
    bundle_ids, starts = np.unique(bundles[order], return_index=True)
    return zip(map(int, bundle_ids), np.split(rows[order], starts)[1:])


def _rows_for_shard(
    stand: TreeShard, routers: Mapping[int, Tree], columns: np.ndarray
) -> np.ndarray:
    """Return the indices of the rows routed to any bundle in the shard."""
    in_shard = np.zeros(columns.shape[1], bool)
    for group_id, bundles in stand.items():
        if not in_shard.all():
            in_shard |= np.isin(routers[group_id].value[0], bundles).take(
                routers[group_id].leaves(columns)
            )
    return np.flatnonzero(in_shard)


def _route_to_shards(
    blocks: DataFrame,
    shards: Sequence[TreeShard],
    routers: Mapping[int, Tree],
    preprocess: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Build, for each shard, blocks containing the rows routed to it."""

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches):
            block = block._replace(columns=preprocess(block.columns))
            for shard_id, shard in enumerate(shards):
                if len(rows := _rows_for_shard(shard, routers, block.columns)):
                    yield block.take(rows).to_batch(stand=shard_id, source=block.ids[0])

    return blocks.mapInArrow(
        route_partition, "stand bigint, source bigint, block binary"
    )


@dataclass(frozen=True)
class TreeTable:
    """A distributed additive tree ensemble that predicts ``outputs`` values per row.

    If ``limits`` is set, the trees split on features binned with those bin edges.

    A tree group (``grove``) is either a few small trees or one large tree split into ``bundle``s of subtrees, so each
    bundle always fits in a task. ``pieces`` has one row per ``tree_no`` and bundle, which includes the top of the tree.
    The ``ROUTER_BUNDLE`` bundle is a routing tree that predicts each row's bundle ID. Groups are batched into ``waves``
    whose routers are small enough to broadcast.
    """

    pieces: DataFrame
    outputs: int
    waves: Sequence[int] = (0,)
    limits: np.ndarray | None = None

    @classmethod
    def of_whole_trees(
        cls, trees_df: DataFrame, grove: Column, outputs: int
    ) -> TreeTable:
        """Build an ensemble from a table with one row per tree. Each ``grove`` must have a bounded node count."""
        pieces_df = trees_df.select(
            F.lit(0).alias("wave"),
            grove.alias("grove"),
            F.lit(0).alias("bundle"),
            *SCORING_COLUMNS,
        )
        router_exprs = ["array(0L)", "array(double('inf'))", "array(0L)", "array(0D)"]
        routers_df = (
            pieces_df.select("wave", "grove")
            .distinct()
            .selectExpr("*", f"{ROUTER_BUNDLE}L", *router_exprs)
        )
        return cls(pieces_df.union(routers_df), outputs)

    @property
    def _tree_columns(self) -> list[str]:
        return ["packed"] if "packed" in self.pieces.columns else SCORING_COLUMNS

    def importances(self) -> np.ndarray:
        """Return a forest's feature importances: gains normalised per tree, averaged over trees that have a split."""
        gains_df = self.pieces.select(
            "tree_no", F.posexplode("feature_gains").alias("feature", "gain")
        )
        shares_df = gains_df.groupBy("tree_no", "feature").agg(
            F.expr(
                "try_divide(sum(gain), sum(sum(gain)) OVER (PARTITION BY tree_no)) AS share"
            )
        )
        return np.array(
            [
                share or 0.0
                for _, share in sorted(
                    shares_df.groupBy("feature").avg("share").collect()
                )
            ]
        )

    def _routers(self, wave: int) -> dict[int, Tree]:
        table = (
            self.pieces.where(f"wave = {wave} AND bundle = {ROUTER_BUNDLE}")
            .select("grove", *self._tree_columns)
            .toArrow()
        )
        return dict(zip(table["grove"].to_pylist(), read_trees(table)))

    def _stands(self, wave: int) -> list[TreeShard]:
        """Pack a wave's bundles into consecutive shards. The number of bundles per wave is bounded."""
        size = (
            F.length("packed")
            if "packed" in self.pieces.columns
            else 8 * (3 + self.outputs) * F.size("child")
        )
        stats_df = (
            self.pieces.where(f"wave = {wave} AND bundle != {ROUTER_BUNDLE}")
            .groupBy(*BUNDLE_KEYS)
            .agg(F.count("*"), F.sum(size))
        )
        shards, n_trees, n_bytes = [], 0, 0
        for group_id, bundle, bundle_trees, bundle_bytes in sorted(stats_df.collect()):
            if (
                not shards
                or n_bytes + bundle_bytes > BLOCK_BYTES
                or (bundle == 0 and n_trees >= TREES_PER_SHARD)
            ):
                shards.append({})
                n_trees = n_bytes = 0
            shards[-1].setdefault(group_id, []).append(bundle)
            n_trees = n_trees + bundle_trees * (bundle == 0)
            n_bytes = n_bytes + bundle_bytes
        return shards

    def _partial_votes(
        self,
        blocks: DataFrame,
        wave: int,
        preprocess: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        """Sum each row's predictions per shard.

        To handle skew, rows are salted and each shard is replicated to one ``lane`` per ``BLOCK_BYTES`` of its input.
        """
        spark = blocks.sparkSession
        outputs = self.outputs
        routers = self._routers(wave)
        shards = self._stands(wave)

        def score_shard(rows: pa.Table, trees: pa.Table) -> pa.Table:
            if not len(rows):
                return VOTES_SCHEMA.empty_table()
            block = concat_blocks(read_blocks(rows.to_batches()))
            votes = np.zeros((outputs, len(block.ids)))
            get_bundle_ids = lru_cache(1)(
                lambda grove: routers[grove].predict(block.columns)[0]
            )
            for group_id, bundle, tree in zip(
                trees["grove"].to_pylist(),
                trees["bundle"].to_pylist(),
                read_trees(trees),
            ):
                if routers[group_id].value.any():
                    indices = np.flatnonzero(get_bundle_ids(group_id) == bundle)
                    for total, values in zip(
                        votes,
                        tree.value.take(tree.leaves(block.columns, indices), axis=1),
                    ):
                        total[indices] += values
                else:
                    votes += tree.predict(block.columns)
            return pa.table([block.ids, from_matrix(votes.T)], schema=VOTES_SCHEMA)

        routed_df = _route_to_shards(blocks, shards, routers, preprocess)
        salt_counts_df = routed_df.groupBy("stand").agg(
            F.ceil(F.sum(F.length("block")) / BLOCK_BYTES).alias("lanes")
        )
        rows = routed_df.join(F.broadcast(salt_counts_df), "stand")
        rows = rows.selectExpr(
            "stand", "pmod(xxhash64(source), lanes) AS lane", "block"
        )
        assignments = [
            {"stand": shard_id, "grove": group_id, "bundle": bundle}
            for shard_id, shard in enumerate(shards)
            for group_id, bundles in shard.items()
            for bundle in bundles
        ]
        shards_df = F.broadcast(
            create_local_dataframe(
                spark, assignments, "stand bigint, grove bigint, bundle bigint"
            )
        )
        pieces_df = (
            self.pieces.where(f"wave = {wave}")
            .join(shards_df, BUNDLE_KEYS)
            .join(F.broadcast(salt_counts_df), "stand")
        )
        trees = pieces_df.selectExpr(
            "stand",
            "explode(sequence(0L, lanes - 1)) AS lane",
            *BUNDLE_KEYS,
            *self._tree_columns,
        )
        n_partitions = get_shuffle_partitions(spark)
        rows, trees = (
            df.repartition(n_partitions, "stand", "lane").groupBy("stand", "lane")
            for df in (rows, trees)
        )
        return rows.cogroup(trees).applyInArrow(
            score_shard, from_arrow_schema(VOTES_SCHEMA)
        )

    def votes(
        self,
        blocks: DataFrame,
        preprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Sum ``votes`` per ``ROW_ID`` in ``blocks``. ``preprocess`` converts features to the trees' input format."""
        partial_df = union_tables(
            self._partial_votes(blocks, wave, preprocess) for wave in self.waves
        )
        totals = F.array(
            *(F.sum(F.col("votes")[index]) for index in range(self.outputs))
        )
        return partial_df.groupBy(ROW_ID).agg(totals.alias("votes"))

    def with_votes(self, df: DataFrame, vector: Column, name: str) -> DataFrame:
        """Add the summed predictions of all trees to ``df`` as the column ``name``."""
        indexed_df = checkpoint(df.withColumn(ROW_ID, F.monotonically_increasing_id()))
        features = vector if self.limits is None else quantise(vector, self.limits)
        blocks = checkpoint(
            pack_blocks(indexed_df.withColumn(DRAW, F.col(ROW_ID)), features)
        )
        return indexed_df.join(
            self.votes(blocks).toDF(ROW_ID, name).hint("merge"), ROW_ID
        ).drop(ROW_ID)
