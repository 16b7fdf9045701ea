"""Distributed training of large, deep random forests, where each split uses all of a node's rows (Panda et al., 2009).

The top levels of many trees are grown together, one level per pass, from histograms aggregated over all partitions.
Once a node's rows fit in one task, it becomes a subtree root. Bundles of subtrees are then completed by the same
algorithm, in tasks that hold only their rows, and written to a table. Only the top levels are held on the driver, for
one bounded batch (``wave``) of trees at a time.

Each tree partitions the rows differently, so a shuffle would write them once per tree. Instead, tasks scan and filter
a single materialised copy, unless it is so large that they would discard nearly all of it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featuremill.models.blocks import (
    BINS,
    TASK_BLOCK_SCHEMA,
    LEARN,
    Block,
    FitPlan,
    FitSpec,
    coalesce_partitions,
    in_own_tasks,
    concat_blocks,
    pack_blocks,
    read_blocks,
    row_bytes,
    task_bytes,
)
from featuremill.models.histograms import split_level
from featuremill.models.tree_growth import (
    PACKED_COLUMNS,
    GradientBatch,
    TreeConstraints,
    TreeBuilder,
    Tree,
    hash_to_uniform,
)
from featuremill.models.tree_table import ROUTER_BUNDLE, TreeTable, group_by_bundle
from featuremill.operators.joins import union_tables
from featuremill.runtime import cached, checkpoint, map_concurrently, new_scratch_path
from featuremill.sources.tables import write_large_rows

SUBTREE_SCHEMA = f"fit bigint, grove bigint, bundle bigint, tree_no bigint, feature_gains array<double>, {PACKED_COLUMNS}"

# Small trees are trained and stored in groups, limited by total training rows and by tree count.
ROWS_PER_TREE_GROUP = 1 << 21
TREES_PER_GROUP = 64

# Task-sized row shards per wave, summed over its trees. The top levels hold a few nodes per shard.
SHARES_PER_WAVE = 1 << 12

# Maximum bundles a task collects per scan, and the largest dataset (in task-sized shards) to scan rather than shuffle.
BUNDLES_PER_SCAN = 6
MAX_SCANNED_SHARES = 64

# Leaf predictions are quantised to this relative step so that their sums are order-independent.
VOTE_STEP = 2.0**-36

# Bootstrap counts follow Poisson(1), the limiting distribution of sampling with replacement.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])


def _create_tree_builder(spec: FitSpec, tree_no: int) -> TreeBuilder:
    cfg, n_features = spec.settings, len(spec.lookup)
    rng = np.random.default_rng([cfg.seed, tree_no])
    n_sampled = math.ceil(
        math.sqrt(n_features) if spec.class_weights else n_features / 3
    )
    params = TreeConstraints(
        cfg.n_bins,
        cfg.max_depth,
        cfg.min_leaf,
        n_sampled,
        per_node=True,
        min_split=cfg.min_split,
    )
    params = params._replace(by_class=bool(spec.class_weights))
    return TreeBuilder(
        params,
        rng.permutation(n_features),
        len(spec.class_weights) or 1,
        rng.integers(1 << 63),
    )


def _select_training_rows(block: Block, fit: int, spec: FitSpec) -> Block:
    train_block = block.take(np.flatnonzero(block.roles[fit] == LEARN), fit)
    return train_block._replace(columns=spec.own_bins(train_block.columns))


def _materialise_training_rows(
    blocks: DataFrame, goals: Sequence[FitSpec], fit: int
) -> DataFrame:
    """Checkpoint the training rows of one fit, remapped to its fit-specific bins."""
    spec = goals[fit]

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _select_training_rows(block, fit, spec).to_batch()
            for block in read_blocks(batches)
        )

    return checkpoint(blocks.mapInArrow(filter_partition, blocks.schema))


def _bootstrap_counts(
    row_hashes: np.ndarray, spec: FitSpec, tree_no: int
) -> np.ndarray:
    uniforms = hash_to_uniform(row_hashes, spec.settings.seed, tree_no)
    counts = np.zeros(len(row_hashes), np.uint8)
    for threshold in POISSON_CDF[POISSON_CDF < uniforms.max(initial=0)]:
        counts += (uniforms > threshold).view(np.uint8)
    return counts


def _bootstrap_sample(block: Block, spec: FitSpec, tree_no: int) -> GradientBatch:
    """Draw one tree's bootstrap sample from a block of training rows.

    Gradients are defined so that split gain is the reduction in Gini impurity or squared error.
    """
    counts = _bootstrap_counts(block.draws, spec, tree_no)
    indices = np.flatnonzero(counts > 0)
    if not spec.class_weights:
        centred = spec.rounded(block.labels[0, indices] - spec.base)
        return GradientBatch(
            block.columns,
            indices,
            np.vstack([counts[indices], counts[indices] * centred]),
        )
    labels = block.labels[0, indices].astype(np.intp)
    weights = counts[indices] * spec.rounded(np.array(spec.class_weights))[labels]
    weights_by_class = weights * (labels == np.arange(len(spec.class_weights))[:, None])
    return GradientBatch(block.columns, indices, np.vstack([weights, weights_by_class]))


def _with_leaf_predictions(tree: Tree, spec: FitSpec) -> Tree:
    """Return the tree with quantised class probabilities or mean labels as its leaf values."""
    scale = (
        1.0
        if spec.class_weights
        else 2.0 ** math.frexp(abs(spec.base) + spec.magnitude / spec.n_rows)[1]
    )
    step = VOTE_STEP * scale
    return tree._replace(
        value=np.rint((spec.base + tree.value) / step) * step * np.isinf(tree.threshold)
    )


def _feature_gains(tree: Tree, shared: np.ndarray, width: int) -> np.ndarray:
    """Sum split gains per feature, excluding the ``shared`` nodes, which are counted in another bundle."""
    return np.bincount(
        np.delete(tree.feature, shared), np.delete(tree.gain, shared), width
    )


@dataclass
class TreeGroup:
    """A group of ``trees`` from one fit that are trained together.

    ``crown`` builds the top levels of the first tree, and ``branches`` holds the node indices of its subtree roots.
    """

    fit: int
    trees: range
    crown: TreeBuilder
    branches: np.ndarray

    def release(self, node_sizes: np.ndarray, capacity: int) -> None:
        """Turn open nodes that fit in one task into subtree roots, moving them from ``crown`` to ``branches``."""
        self.branches = np.concatenate(
            [self.branches, self.crown.open[node_sizes <= capacity]]
        )
        self.crown.open = self.crown.open[node_sizes > capacity]

    def router(self, capacity: int) -> Tree:
        """Return the top levels as a routing tree whose leaf values are bundle IDs. Final leaves map to bundle 0."""
        top_tree = self.crown.finished()
        subtree_sizes = top_tree.n_rows[self.branches]
        bundle_ids = np.zeros((1, len(top_tree.child)))
        bundle_ids[0, self.branches] = (
            subtree_sizes.cumsum() - subtree_sizes
        ) // capacity
        return top_tree._replace(value=bundle_ids)


def _iter_group_rows(
    groves: Mapping[int, TreeGroup], goals: Sequence[FitSpec], block: Block
) -> Iterator[tuple[int, Block]]:
    """Yield each tree group's key with the training rows of its fit in ``block``."""
    for fit, keys in groupby(groves, lambda key: groves[key].fit):
        train_block = _select_training_rows(block, fit, goals[fit])
        yield from ((key, train_block) for key in keys)


def _iter_gradient_batches(
    groves: Mapping[int, TreeGroup], goals: Sequence[FitSpec], block: Block
) -> Iterator[tuple[int, GradientBatch]]:
    for key, train_block in _iter_group_rows(groves, goals, block):
        yield key, _bootstrap_sample(
            train_block, goals[groves[key].fit], groves[key].trees[0]
        )


def _grow_top_levels(
    blocks: DataFrame,
    groves: Mapping[int, TreeGroup],
    goals: Sequence[FitSpec],
    capacity: int,
) -> None:
    for group in groves.values():
        group.release(np.array([goals[group.fit].n_rows]), capacity)
    while active := {
        key: group for key, group in groves.items() if len(group.crown.open)
    }:
        split_level(
            blocks,
            {key: group.crown for key, group in active.items()},
            partial(_iter_gradient_batches, active, goals),
        )
        for group in active.values():
            group.release(group.crown.sums[0, group.crown.open], capacity)


def _grow_subtrees(
    train_df: DataFrame, groves: Sequence[TreeGroup], spec: FitSpec, capacity: int
) -> DataFrame:
    """Grow the subtrees of one fit's tree groups and return ``SUBTREE_SCHEMA`` rows. Each bundle gets a task ID."""
    spark = train_df.sparkSession
    routers = [group.router(capacity) for group in groves]
    task_offsets = np.cumsum([0, *(int(router.value.max()) + 1 for router in routers)])
    tasks = range(task_offsets[-1])
    bundles_per_core = len(tasks) // spark.sparkContext.defaultParallelism
    bundles_per_scan = (
        max(1, min(BUNDLES_PER_SCAN, bundles_per_core)) if spec.n_rows > capacity else 1
    )

    def get_group_index(task: int) -> int:
        return int(task_offsets.searchsorted(task, side="right")) - 1

    def route_rows(block: Block, task_range: range) -> Iterator[tuple[int, Block]]:
        for group_index in range(
            get_group_index(task_range[0]), get_group_index(task_range[-1]) + 1
        ):
            group = groves[group_index]
            router = routers[group_index]
            task_ids = np.full(len(router.child), -1)
            task_ids[group.branches] = (
                task_offsets[group_index] + router.value[0, group.branches]
            )
            task_ids = task_ids.take(router.leaves(block.columns))
            rows = np.flatnonzero(
                (task_ids >= task_range.start) & (task_ids < task_range.stop)
            )
            if len(group.trees) == 1:
                rows = rows.compress(
                    _bootstrap_counts(block.draws[rows], spec, group.trees[0]) > 0
                )
            # Bundle 0 must be written even if the top levels make up the whole tree.
            rows_by_task = {
                int(task_offsets[group_index]): rows[:0],
                **dict(group_by_bundle(task_ids[rows], rows)),
            }
            yield from (
                (task, block.take(indices))
                for task, indices in rows_by_task.items()
                if task in task_range
            )

    def key_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shard.to_batch(task=task)
            for block in read_blocks(batches)
            for task, shard in route_rows(block, tasks)
        )

    def scan_and_grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards_by_task = defaultdict(list)
        for batch in filter(len, batches):
            task_range = tasks[batch["id"][0].as_py() :][:bundles_per_scan]
            for task, shard in (
                routed
                for block in read_blocks([batch])
                for routed in route_rows(block, task_range)
            ):
                shards_by_task[task].append(shard)
        for task in sorted(shards_by_task):
            yield from grow_bundle(task, concat_blocks(shards_by_task.pop(task)))

    def grow_bundle(task: int, block: Block) -> Iterator[pa.RecordBatch]:
        group_index = get_group_index(task)
        group = groves[group_index]
        router = routers[group_index]
        bundle = task - int(task_offsets[group_index])
        keys = {"fit": group.fit, "grove": group.trees[0]}
        width = len(spec.lookup)
        shared_nodes = np.flatnonzero(router.gain * (bundle > 0))
        if bundle == 0:
            yield router.to_packed(
                **keys,
                bundle=ROUTER_BUNDLE,
                tree_no=group.trees[0],
                feature_gains=np.zeros(width),
            )
        for tree_no in group.trees:
            builder = (
                deepcopy(group.crown)
                if tree_no == group.trees[0]
                else _create_tree_builder(spec, tree_no)
            )
            builder.open = group.branches[router.value[0, group.branches] == bundle]
            builder.grow(_bootstrap_sample(block, spec, tree_no))
            tree = _with_leaf_predictions(builder.finished(), spec)
            gains = _feature_gains(tree, shared_nodes, width)
            yield tree.to_packed(
                **keys, bundle=bundle, tree_no=tree_no, feature_gains=gains
            )

    if spec.n_rows > MAX_SCANNED_SHARES * capacity:
        return in_own_tasks(
            train_df.mapInArrow(key_by_task, TASK_BLOCK_SCHEMA),
            len(tasks),
            grow_bundle,
            SUBTREE_SCHEMA,
        )
    scans_df = spark.range(
        0, len(tasks), bundles_per_scan, numPartitions=len(tasks[::bundles_per_scan])
    )
    return (
        train_df.coalesce(1)
        .crossJoin(scans_df.hint("shuffle_replicate_nl"))
        .mapInArrow(scan_and_grow, SUBTREE_SCHEMA)
    )


def fit_forests(rows: DataFrame, fits: Sequence[FitPlan]) -> list[TreeTable]:
    """Train and store one forest per fit on binned ``rows``. Trees predict class probabilities or a mean label."""
    spark = rows.sparkSession
    specs = [fit.goal for fit in fits]
    capacity = max(1, task_bytes(spark) // row_bytes(len(specs[0].lookup), outputs=0))

    def iter_tree_groups() -> Iterator[TreeGroup]:
        for fit, spec in enumerate(specs):
            size = (
                max(1, min(TREES_PER_GROUP, ROWS_PER_TREE_GROUP // spec.n_rows))
                if spec.n_rows <= capacity
                else 1
            )
            for start in range(0, spec.settings.n_trees, size):
                trees = range(start, min(start + size, spec.settings.n_trees))
                yield TreeGroup(
                    fit, trees, _create_tree_builder(spec, start), np.zeros(0, np.intp)
                )

    path = new_scratch_path(spark, "forests")
    waves = [[] for _ in fits]
    max_rows = max(spec.n_rows for spec in specs)
    n_shards = math.ceil(max_rows / capacity)
    n_bytes = max_rows * row_bytes(len(specs[0].lookup), 0, len(fits))
    with cached(
        coalesce_partitions(pack_blocks(rows, F.col(BINS), fits), n_bytes)
    ) as blocks:
        train_dfs = map_concurrently(
            spark, partial(_materialise_training_rows, blocks, specs), range(len(fits))
        )
        for wave, wave_groups in enumerate(
            batched(iter_tree_groups(), max(1, SHARES_PER_WAVE // n_shards))
        ):
            groups_by_key = dict(enumerate(wave_groups))
            _grow_top_levels(blocks, groups_by_key, specs, capacity)
            by_fit = {
                fit: list(groups)
                for fit, groups in groupby(wave_groups, lambda group: group.fit)
            }
            wave_df = union_tables(
                _grow_subtrees(train_dfs[fit], groups, specs[fit], capacity)
                for fit, groups in by_fit.items()
            )
            write_large_rows(wave_df, f"{path}/wave={wave}")
            for fit in by_fit:
                waves[fit].append(wave)
    trees_df = spark.read.schema(f"{SUBTREE_SCHEMA}, wave bigint").parquet(path)
    return [
        TreeTable(
            trees_df.where(F.col("fit") == i).drop("fit"),
            len(fit.goal.class_weights) or 1,
            waves[i],
            fit.limits,
        )
        for i, fit in enumerate(fits)
    ]
