"""Columnar blocks of binned rows for vectorised processing, with per-fit labels, roles and margins."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.models.binning import MAX_BORDERS
from featuremill.models.settings import TreeSettings
from featuremill.models.tree_growth import Tree
from featuremill.operators.matrices import to_matrix

ROW_ID = "_row_id"
DRAW = "_row_draw"
BINS = "_bins"

# The role of a row in a fit.
IGNORE, LEARN, VALIDATE, PREDICT = range(4)

TASK_BLOCK_SCHEMA = "task bigint, block binary"

# Spark copies a row several times before it reaches a task, so blocks are stored in small chunks.
BLOCK_BYTES = 32 << 20
STORED_BLOCK_BYTES = 128 << 10
CACHED_BLOCK_BYTES = 1 << 20
HISTOGRAM_TASK_BYTES = 256 << 20

TASK_BYTES_SETTING = "spark.featuremill.trees.taskBytes"


def task_bytes(spark: SparkSession) -> int:
    """Return the maximum size of binned data for which a fit or subtree is trained in a single task.

    Larger inputs use level-wise histogram aggregation. Both strategies produce identical trees.
    """
    return int(spark.conf.get(TASK_BYTES_SETTING, str(BLOCK_BYTES)))


@dataclass(frozen=True)
class FitSpec:
    """The parameters of a fit that are needed on the executors.

    Empty ``class_weights`` means regression, with ``base`` as the initial prediction. ``magnitude`` is an approximate
    upper bound on the sum of absolute gradients over the ``n_rows`` training rows. ``lookup`` maps each feature's
    shared bins to fit-specific bins, and ``has_own_bins`` is true if the blocks are already remapped.
    """

    settings: TreeSettings
    class_weights: Sequence[float]
    n_rows: int
    magnitude: float
    lookup: np.ndarray
    base: float = 0.0
    has_own_bins: bool = False

    def own_bins(
        self, shared_bins: np.ndarray, features: Iterable[int] | None = None
    ) -> np.ndarray:
        """Remap shared bins to this fit's bins if needed. When only some ``features`` are remapped, the rest are 0."""
        if self.has_own_bins:
            return shared_bins
        fit_bins = np.zeros(shared_bins.shape, np.uint8)
        for feature in range(len(shared_bins)) if features is None else features:
            fit_bins[feature] = np.frombuffer(
                shared_bins[feature].tobytes().translate(self.lookup[feature]), np.uint8
            )
        return fit_bins

    def over_shared_bins(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from this fit's bins to the shared bins, so that blocks need no remapping."""
        if self.has_own_bins:
            return tree
        goes_left = (
            self.lookup[tree.feature]
            <= tree.threshold.clip(max=MAX_BORDERS).astype(np.uint8)[:, None]
        )
        return tree._replace(threshold=(goes_left.sum(axis=1) - 1).astype(np.uint8))

    def rounded(self, values: np.ndarray) -> np.ndarray:
        """Quantise ``values`` to the finest step that keeps sums over the rows exact and order-independent."""
        step = 2.0 ** (math.frexp(self.magnitude)[1] - 48)
        return np.rint(values / step) * step


class FitPlan(NamedTuple):
    """A fit's spec (``goal``), bin upper bounds (``limits``) and label, role and offset column expressions."""

    goal: FitSpec
    limits: np.ndarray
    label: Column
    role: Column
    offset: Column


class Block(NamedTuple):
    """A columnar batch with rows along the last axis of every array.

    The first axis indexes features in ``columns``, and fits in ``labels``, ``roles`` and ``margins``.
    """

    ids: np.ndarray
    draws: np.ndarray
    columns: np.ndarray
    labels: np.ndarray
    roles: np.ndarray
    margins: np.ndarray

    def take(
        self, indices: np.ndarray, fit: int = 0, features: Iterable[int] | None = None
    ) -> Block:
        """Select the rows at ``indices`` for one fit. If ``features`` is given, all other features are zero-filled."""
        if features is not None:
            columns = np.zeros((len(self.columns), len(indices)), self.columns.dtype)
            for feature in features:
                self.columns[feature].take(indices, out=columns[feature], mode="wrap")
            return (
                self._replace(columns=self.columns[:0])
                .take(indices, fit)
                ._replace(columns=columns)
            )
        arrays = [*self[:3], *(array[fit : fit + 1] for array in self[3:])]
        return Block(*(array.take(indices, axis=-1) for array in arrays))

    def for_fit(self, fit: int) -> Block:
        """Select all rows for one fit. Only the margins are copied."""
        labels, roles, margins = (array[fit : fit + 1] for array in self[3:])
        return Block(*self[:3], labels, roles, margins.copy())

    @property
    def n_bytes(self) -> int:
        """The total size of all arrays in bytes."""
        return sum(array.nbytes for array in self)

    def pieces(self, max_bytes: int) -> Iterator[Block]:
        """Split the rows into one or more blocks of at most roughly ``max_bytes`` each."""
        splits = (
            np.array_split(array, 1 + self.n_bytes // max_bytes, axis=-1)
            for array in self
        )
        return (Block(*map(np.ascontiguousarray, arrays)) for arrays in zip(*splits))

    def to_batch(self, **keys: int) -> pa.RecordBatch:
        """Serialise to a record batch with one row per chunk of at most roughly ``STORED_BLOCK_BYTES``.

        The batch has a bigint column for each of ``keys`` and a binary ``block`` column.
        """
        pickled = [
            pickle.dumps(tuple(chunk)) for chunk in self.pieces(STORED_BLOCK_BYTES)
        ]
        return pa.record_batch(
            {
                **{name: [int(key)] * len(pickled) for name, key in keys.items()},
                "block": pickled,
            }
        )


def coalesce_blocks(
    blocks: Iterable[Block], target_bytes: int = BLOCK_BYTES
) -> Iterator[Block]:
    """Concatenate consecutive ``blocks`` into blocks of about ``target_bytes``. The data is always copied."""
    buffer, buffered_bytes = [], 0
    for block in blocks:
        buffer.append(block)
        if (buffered_bytes := buffered_bytes + block.n_bytes) >= target_bytes:
            yield concat_blocks(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield concat_blocks(buffer)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialise the output of :meth:`Block.to_batch` and coalesce it into blocks of about ``BLOCK_BYTES``."""
    return coalesce_blocks(
        Block(*pickle.loads(pickled.as_buffer()))
        for batch in batches
        for pickled in batch["block"]
    )


def blocks_to_rdd(blocks: DataFrame | RDD[Block]) -> RDD[Block]:
    """Convert a ``block`` column to an RDD of blocks of about ``CACHED_BLOCK_BYTES``, so jobs skip query planning."""
    if not isinstance(blocks, DataFrame):
        return blocks
    return blocks.rdd.mapPartitions(
        lambda rows: coalesce_blocks(
            (Block(*pickle.loads(data)) for (data,) in rows), CACHED_BLOCK_BYTES
        )
    )


def blocks_to_dataframe(spark: SparkSession, rdd: RDD[Block]) -> DataFrame:
    """Serialise an RDD of blocks to a DataFrame. This is the inverse of :func:`blocks_to_rdd`."""
    return spark.createDataFrame(
        rdd.flatMap(lambda block: zip(block.to_batch()["block"].to_pylist())),
        "block binary",
    )


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate the rows of one or more blocks."""
    return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


def in_own_tasks(
    blocks_df: DataFrame,
    n_tasks: int,
    func: Callable[[int, Block], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition by ``task`` and call ``func(task, block)`` on each partition's concatenated blocks.

    Task IDs must be less than ``n_tasks``, and each task's blocks must fit in memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if task_batches := list(filter(len, batches)):
            yield from func(
                task_batches[0]["task"][0].as_py(),
                concat_blocks(read_blocks(task_batches)),
            )

    return blocks_df.repartitionById(n_tasks, F.col("task").cast("int")).mapInArrow(
        process_partition, schema
    )


def coalesce_partitions(blocks_df: DataFrame, total_bytes: int) -> DataFrame:
    """Coalesce, without a shuffle, to the fewest partitions per core that stay within ``HISTOGRAM_TASK_BYTES`` each.

    A task's startup overhead and histogram output size are the same regardless of its row count.
    """
    n_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    return blocks_df.coalesce(
        n_cores * max(1, math.ceil(total_bytes / (n_cores * HISTOGRAM_TASK_BYTES)))
    )


def row_bytes(n_features: int, outputs: int, n_fits: int = 1) -> int:
    """Return the size in bytes of one binned row in a block."""
    return n_features + 16 + n_fits * (9 + 8 * outputs)


def _decode_bin_columns(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return np.ascontiguousarray(to_matrix(values).T)
    return (
        np.frombuffer(b"".join(values.to_pylist()), np.uint8)
        .reshape(len(values), -1)
        .T.copy()
    )


def pack_blocks(
    df: DataFrame, features_col: Column, fits: Sequence[FitPlan] = (), outputs: int = 0
) -> DataFrame:
    """Pack the rows of ``df`` into a binary ``block`` column. ``features_col`` holds binned or raw features."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids, hashes, features, *fit_columns = batch.columns
            labels, roles, offsets = (
                np.array(fit_columns[i::3], float).reshape(-1, len(ids))
                for i in range(3)
            )
            arrays = [
                np.nan_to_num(labels),
                np.nan_to_num(roles).astype(np.int8),
                offsets[:, None].repeat(outputs, 1),
            ]
            yield Block(
                ids.to_numpy(),
                hashes.to_numpy().view(np.uint64),
                _decode_bin_columns(features),
                *arrays,
            ).to_batch()

    cols = [
        ROW_ID,
        DRAW,
        features_col,
        *(col for fit in fits for col in (fit.label, fit.role, fit.offset)),
    ]
    return (
        df.select(*cols)
        .toDF(*(f"part_{i}" for i in range(len(cols))))
        .mapInArrow(pack_batches, "block binary")
    )
