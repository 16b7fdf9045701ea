"""Helpers for processing ``array<double>`` columns as NumPy matrices within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def batch_infer(
    vectors: Column,
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 4096,
) -> Column:
    """Apply a matrix-to-matrix model to an array column in batches, loading the model once per task."""

    @F.arrow_udf("array<double>")
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                yield from_matrix(
                    np.asarray(
                        model(to_matrix(batch.slice(start, batch_size))),
                        dtype=np.float64,
                    )
                )

    return infer(vectors)


def sum_over_partitions(
    df: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    fan_in: int = 64,
) -> np.ndarray:
    """Compute one fixed-length vector per partition and sum them by tree aggregation, ``fan_in`` at a time."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = summarise(batch for batch in batches if batch.num_rows)
        yield pa.record_batch(
            {"part": from_matrix(summary.astype(np.float64).reshape(1, -1))}
        )

    summaries = df.mapInArrow(summarise_partition, "part array<double>")
    partial_sums = summaries.select(
        F.spark_partition_id().alias("branch"), array_to_vector("part").alias("part")
    )
    sum_expr = Summarizer.sum(F.col("part")).alias("part")
    n_branches = df.rdd.getNumPartitions()
    while n_branches > fan_in:
        partial_sums = partial_sums.groupBy(
            F.expr(f"branch DIV {fan_in} AS branch")
        ).agg(sum_expr)
        n_branches = n_branches / fan_in
    return partial_sums.agg(sum_expr).first()[0].toArray()
