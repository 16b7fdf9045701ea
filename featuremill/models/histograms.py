"""Grow one level of many trees in a single pass over the rows, using histograms aggregated across all partitions."""

from __future__ import annotations

import gc
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from operator import itemgetter

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame

from featuremill.models.blocks import Block, blocks_to_rdd, coalesce_blocks
from featuremill.models.tree_growth import (
    VALUES_PER_STEP,
    SplitSearchResult,
    Histogram,
    GradientBatch,
    TreeBuilder,
)

# Each tree's histogram is partitioned by feature to spread aggregation and split search across tasks.
FEATURES_PER_PART = 4
CELLS_PER_PART = 1 << 14
FAN_IN = 64

# Each task combines the histograms of its blocks and flushes them whenever the buffer exceeds this size.
MAX_BUFFER_BYTES = 64 << 20

# Up to this total size across all tasks, collecting the histograms to the driver is cheaper than a shuffle.
FETCHED_BYTES = 48 << 20

# When histograms are collected, blocks are sized so that they and their working arrays fit in a worker's retained memory.
MAX_SWEEP_BYTES = 16 << 20
KEPT_ARRAY_BYTES = 31 << 20

# This code is shipped again with every task, so workers store their initialization flag in an environment variable.
WORKER_INITIALISED_ENV_VAR = "FEATUREMILL_WORKER_SETTLED"

GradientBatchFn = Callable[[Block], Iterator[tuple[int, GradientBatch]]]
HistogramPart = tuple[tuple[int, int], Histogram]
ParentHistograms = Mapping[int, np.ndarray | None]


def _part_width(builder: TreeBuilder) -> int:
    return max(
        1,
        min(
            FEATURES_PER_PART,
            CELLS_PER_PART // (len(builder.open) * builder.rules.n_bins),
        ),
    )


def _dense_shape(builder: TreeBuilder) -> tuple[int, int, int]:
    """Return the shape of a level's dense histogram: (terms, directly aggregated nodes, candidate splits)."""
    return (
        len(builder.sums),
        len(builder.open) - len(builder.larger),
        builder.rules.n_drawn * builder.rules.n_bins,
    )


def combine_histograms(
    parts: Iterable[HistogramPart], max_bytes: int = MAX_BUFFER_BYTES
) -> Iterator[HistogramPart]:
    """Merge histograms by key, flushing whenever the buffer exceeds ``max_bytes``, so a key may be emitted repeatedly."""
    buffer, n_bytes = {}, 0
    for key, histogram in parts:
        if key in buffer:
            n_bytes = n_bytes - buffer[key].sums.nbytes
            histogram = buffer[key].plus(histogram)
        buffer[key] = histogram
        if (n_bytes := n_bytes + histogram.sums.nbytes) > max_bytes:
            yield from buffer.items()
            buffer, n_bytes = {}, 0
    yield from buffer.items()


def _settle_worker() -> None:
    """Run one-time worker initialization to reduce the overhead of many short tasks.

    Freezing excludes loaded modules from the full garbage collection that follows each task. Allocating and freeing one
    large array makes glibc reuse the memory of smaller arrays instead of requesting new pages from the OS each time.
    """
    if WORKER_INITIALISED_ENV_VAR in os.environ:
        return
    os.environ[WORKER_INITIALISED_ENV_VAR] = "1"
    gc.collect()
    gc.freeze()
    np.empty(KEPT_ARRAY_BYTES, np.uint8)


def _find_splits_on_driver(
    block_rdd: RDD[Block],
    builders: Mapping[int, TreeBuilder],
    gradient_fn: GradientBatchFn,
    parents: ParentHistograms,
) -> dict[int, list[SplitSearchResult]]:
    """Find the splits of a small level in a single stage by collecting one dense histogram per task and tree."""

    def aggregate_partition(
        partition: Iterator[Block],
    ) -> Iterable[tuple[int, np.ndarray]]:
        _settle_worker()
        sums = {
            tree: np.zeros(_dense_shape(builder)) for tree, builder in builders.items()
        }
        for tree, batch in (
            item
            for block in coalesce_blocks(partition, MAX_SWEEP_BYTES)
            for item in gradient_fn(block)
        ):
            builder, width = builders[tree], max(
                1, VALUES_PER_STEP // max(1, len(batch.rows))
            )
            nodes = builder.tree.leaves(batch.bins, batch.rows)
            if builder.is_dense(len(nodes)):
                sums[tree] += builder.dense_histograms(batch, nodes)
                continue
            for offset, histogram in builder.histograms(batch, nodes, width):
                part = sums[tree][
                    :,
                    :,
                    offset
                    * builder.rules.n_bins : (offset + width)
                    * builder.rules.n_bins,
                ]
                part += np.delete(
                    histogram.to_dense(len(builder.open), part.shape[2]),
                    builder.larger,
                    axis=1,
                )
        return sums.items()

    totals = dict.fromkeys(builders, 0)
    for tree, sums in block_rdd.mapPartitions(aggregate_partition).collect():
        totals[tree] += sums
    results = {}
    for tree, builder in builders.items():
        n_terms, _, n_candidates = _dense_shape(builder)
        dense = np.zeros((n_terms, len(builder.open), n_candidates))
        dense[:, builder.counted()] = totals[tree]
        merged = Histogram.from_dense(dense)
        results[tree] = (
            [builder.examine(0, builder.rules.n_drawn, merged, parents[tree])]
            if len(merged.cells)
            else []
        )
    return results


def _find_splits_on_executors(
    block_rdd: RDD[Block],
    builders: Mapping[int, TreeBuilder],
    gradient_fn: GradientBatchFn,
    parents: ParentHistograms,
    fan_in: int,
) -> dict[int, list[SplitSearchResult]]:
    """Find the splits of a level of any size on the executors, a few features at a time."""

    def iter_block_histograms(partition: Iterator[Block]) -> Iterator[HistogramPart]:
        for tree, batch in (
            item for block in coalesce_blocks(partition) for item in gradient_fn(block)
        ):
            nodes = builders[tree].tree.leaves(batch.bins, batch.rows)
            for offset, histogram in builders[tree].histograms(
                batch, nodes, _part_width(builders[tree])
            ):
                yield (tree, offset), histogram

    def aggregate_partition(
        partition_id: int, partition: Iterator[Block]
    ) -> Iterator[tuple[tuple, Histogram]]:
        _settle_worker()
        return (
            ((*key, partition_id), histogram)
            for key, histogram in combine_histograms(iter_block_histograms(partition))
        )

    def rekey_for_merge(part: tuple[tuple, Histogram]) -> tuple[tuple, Histogram]:
        (tree, offset, group_id), histogram = part
        return (tree, offset, group_id // fan_in), histogram

    def find_best_splits(
        part: tuple[tuple, Histogram],
    ) -> tuple[int, int, SplitSearchResult]:
        (tree, offset, _), histogram = part
        return (
            tree,
            offset,
            builders[tree].examine(
                offset, _part_width(builders[tree]), histogram, parents[tree]
            ),
        )

    parts = block_rdd.mapPartitionsWithIndex(aggregate_partition)
    n_partitions = block_rdd.getNumPartitions()
    n_merged = 1
    while n_merged < max(2, n_partitions):
        parts = parts.map(rekey_for_merge).reduceByKey(Histogram.plus, n_partitions)
        n_merged = n_merged * fan_in
    results = {tree: [] for tree in builders}
    for tree, _, result in sorted(
        parts.map(find_best_splits).collect(), key=itemgetter(0, 1)
    ):
        results[tree].append(result)
    return results


def split_level(
    blocks: DataFrame | RDD[Block],
    builders: Mapping[int, TreeBuilder],
    gradient_fn: GradientBatchFn,
    fan_in: int = FAN_IN,
) -> None:
    """Split the open nodes of all ``builders``; ``gradient_fn`` yields a block's gradient batches by builder key.

    Histograms are aggregated within each task and collected to the driver if they total at most ``FETCHED_BYTES``.
    Otherwise they are merged ``fan_in`` partitions at a time, and only the best splits are collected, along with up to
    ``MAX_KEPT_CELLS`` cells per tree for histogram subtraction at the next level.
    """
    block_rdd = blocks_to_rdd(blocks)
    parents = {tree: builder.take_parents() for tree, builder in builders.items()}
    n_partitions = block_rdd.getNumPartitions()
    n_bytes = sum(8 * np.prod(_dense_shape(builder)) for builder in builders.values())
    if n_partitions <= fan_in and n_partitions * n_bytes <= FETCHED_BYTES:
        results = _find_splits_on_driver(block_rdd, builders, gradient_fn, parents)
    else:
        results = _find_splits_on_executors(
            block_rdd, builders, gradient_fn, parents, fan_in
        )
    for tree, tree_results in results.items():
        builders[tree].split(tree_results)
