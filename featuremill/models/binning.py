"""Quantile binning of features into one byte each, computed once and shared by all trees, trials and folds."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.operators.matrices import sum_over_partitions, to_matrix

MAX_BORDERS = 255

# Limits on the rows and total values collected to generate candidate bin borders.
MAX_PIVOTS = 4096
MAX_PIVOT_VALUES = 1 << 20


def equal_frequency_cuts(counts: np.ndarray, max_cuts: int) -> np.ndarray:
    """Return up to ``max_cuts`` bucket indices after which to split a histogram into equal-frequency bins.

    A bucket that exceeds the target bin size counts as one full bin.
    """
    non_empty = np.flatnonzero(counts)
    if len(non_empty) <= max_cuts + 1:
        return non_empty[:-1]
    top_counts = np.sort(counts)[::-1][: max_cuts + 1]
    candidate_sizes = (counts.sum() - top_counts.cumsum() + top_counts) / np.arange(
        max_cuts + 1, 0, -1
    )
    bin_size = candidate_sizes[np.argmax(top_counts <= candidate_sizes)]
    capped_counts = np.minimum(counts[non_empty], bin_size)
    positions = (
        np.searchsorted(
            capped_counts.cumsum() - capped_counts / 2,
            bin_size * np.arange(1, max_cuts + 1),
        )
        - 1
    )
    return non_empty[np.unique(positions.clip(0, len(non_empty) - 2))]


class BinBorders(NamedTuple):
    """Per-feature bin upper bounds (``limits``, padded with infinity) and row ``counts`` per bin."""

    limits: np.ndarray
    counts: np.ndarray

    def thinned(self, max_borders: int) -> BinBorders:
        """Merge adjacent bins into roughly equal-frequency bins, with at most ``max_borders`` borders per feature."""
        limits = np.full((len(self.limits), max_borders + 1), np.inf)
        counts = np.zeros((len(self.limits), max_borders + 1))
        for feature, histogram in enumerate(self.counts):
            cuts = equal_frequency_cuts(histogram, max_borders)
            limits[feature, : len(cuts)] = self.limits[feature, cuts]
            counts[feature, : len(cuts) + 1] = np.add.reduceat(
                histogram, [0, *(cuts + 1)]
            )
        return BinBorders(limits, counts)


def assign_bins(limits: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the bin index of every value in a matrix with one row per feature."""
    return np.array(
        [
            edges[:-1].searchsorted(values)
            for edges, values in zip(limits, columns, strict=True)
        ],
        np.uint8,
    )


def quantise(vector: Column, limits: np.ndarray) -> Column:
    """Encode a feature vector as a binary column with a one-byte bin index per feature."""

    @F.arrow_udf("binary")
    def bin_vectors(vectors: pa.Array) -> pa.Array:
        bins = pa.py_buffer(assign_bins(limits, to_matrix(vectors).T).T.tobytes())
        return pa.Array.from_buffers(
            pa.binary(len(limits)), len(vectors), [None, bins]
        ).cast(pa.binary())

    return bin_vectors(vector)


def _candidate_limits(sample: np.ndarray) -> np.ndarray:
    """Return bin edges just below the minimum, midway between distinct values and at the maximum, padded with inf."""
    values = np.unique(sample)
    limits = np.concatenate(
        [
            np.nextafter(values[:1], -np.inf),
            values[:-1] / 2 + values[1:] / 2,
            values[-1:],
        ]
    )
    return np.pad(limits, (0, len(sample) + 2 - len(limits)), constant_values=np.inf)


def fit_borders(df: DataFrame, vector: Column, row_hash: Column) -> BinBorders:
    """Compute equal-frequency bin borders for every feature, independent of how ``df`` is partitioned or ordered.

    Candidate borders come from the rows with the smallest 64-bit ``row_hash``. A histogram of all rows then determines
    which candidates to keep, so a value outside the sampled range, such as a rare flag, can still get its own bin.
    """
    vectors_df = df.select(vector.alias("vector"), row_hash.alias("draw"))
    n_rows, n_features = vectors_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_rows:
        raise ValueError("trees need training rows")
    sample_size = max(MAX_BORDERS, min(MAX_PIVOTS, MAX_PIVOT_VALUES // n_features))
    sample_df = vectors_df.where(
        F.col("draw") / 2.0**64 + 0.5 <= 2 * sample_size / n_rows
    )
    sample = to_matrix(sample_df.orderBy("draw").limit(sample_size).toArrow()["vector"])
    limits = np.array([_candidate_limits(values) for values in sample.T])

    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(limits.shape)
        for batch in batches:
            for histogram, edges, values in zip(
                counts, limits, to_matrix(batch["vector"]).T
            ):
                histogram += np.diff(
                    np.sort(values).searchsorted(edges, side="right"), prepend=0
                )
        return counts

    return BinBorders(
        limits,
        sum_over_partitions(vectors_df, compute_histograms).reshape(limits.shape),
    ).thinned(MAX_BORDERS)
