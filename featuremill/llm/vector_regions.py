"""Cluster vectors by direction into regions, each with a cone that bounds its inner products (Ram and Gray, 2012).

The axes are fitted on a bounded sample. The cones are then computed over all rows, so the bounds hold for every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.llm.batches import value_lengths

# The sample is capped at 16,384 vectors of 512 components. Axes are 0 in all remaining components.
MAX_REGIONS = 512
SAMPLE_PER_REGION = 32
MAX_AXIS_COMPONENTS = 512
CENTROID_ITERATIONS = 5

# For angles near 0, arccos keeps only half the significant digits of its argument.
ANGLE_TOLERANCE = 1e-6


def _normalise_vectors(
    vectors: pa.Array, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit vectors truncated or zero-padded to ``n_components``, and the input norms, which must be non-zero."""
    sizes = value_lengths(vectors)
    values = vectors.flatten().to_numpy().astype(float)
    starts = sizes.cumsum() - sizes
    row_indices = np.arange(len(sizes)).repeat(sizes)
    norms = np.hypot.reduceat(np.abs(values), starts)
    col_indices = np.arange(len(values)) - starts[row_indices]
    directions = np.zeros((len(sizes), n_components))
    directions[np.arange(n_components) < sizes[:, None]] = (
        values / norms[row_indices]
    )[col_indices < n_components]
    return directions, norms


def _compute_angles(
    vectors: pa.Array, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    directions, norms = _normalise_vectors(vectors, axes.shape[1])
    return np.arccos((directions @ axes.T).clip(-1, 1)), norms


def fit_region_axes(df: DataFrame, n_rows: int, n_regions: int) -> np.ndarray:
    """Fit unit axes to a sample of (``id``, ``vector``) rows, using spherical k-means with farthest-point seeding."""
    sample_size = SAMPLE_PER_REGION * n_regions
    row_hash = F.xxhash64("id", "vector")
    sampled_df = (
        df.where(row_hash / 2.0**64 + 0.5 <= 2 * sample_size / n_rows)
        .orderBy(row_hash)
        .limit(sample_size)
    )
    truncated_df = sampled_df.select(
        F.slice("vector", 1, MAX_AXIS_COMPONENTS).alias("head")
    )
    sample = (
        truncated_df.where("exists(head, value -> value != 0)")
        .toArrow()["head"]
        .combine_chunks()
    )
    if not len(sample):
        return np.ones((1, 1))
    directions = _normalise_vectors(sample, value_lengths(sample).max())[0]
    axes = np.empty((n_regions, directions.shape[1]))
    max_similarity = np.full(len(directions), -np.inf)
    for axis in axes:
        axis[:] = directions[max_similarity.argmin()]
        max_similarity = np.maximum(max_similarity, directions @ axis)
    for _ in range(CENTROID_ITERATIONS):
        sums = np.zeros(axes.shape)
        np.add.at(sums, (directions @ axes.T).argmax(axis=1), directions)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=axes, where=norms > 0)
    return axes


def assign_region(vector: Column, axes: np.ndarray) -> Column:
    """Return a struct of the vector's ``region`` (its nearest axis), its ``angle`` from that axis and its ``norm``."""

    @F.arrow_udf("region int, angle double, norm double")
    def find_nearest_region(vectors: pa.Array) -> pa.Array:
        angles, norms = _compute_angles(vectors, axes)
        fields = [angles.argmin(axis=1).astype(np.int32), angles.min(axis=1), norms]
        return pa.StructArray.from_arrays(fields, ["region", "angle", "norm"])

    return find_nearest_region(vector)


@dataclass(frozen=True)
class RegionBounds:
    """Each region's axis, row count, maximum angle from the axis (``apertures``) and maximum norm (``longest``)."""

    axes: np.ndarray
    n_rows: np.ndarray
    apertures: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, assigned_df: DataFrame, axes: np.ndarray) -> RegionBounds:
        """Compute the tightest bounding cones. The input must have the fields of :func:`assign_region` as columns."""
        stats = np.zeros((len(axes), 3))
        for region, *values in (
            assigned_df.groupBy("region")
            .agg(F.count("*"), F.max("angle"), F.max("norm"))
            .collect()
        ):
            stats[region] = values
        return cls(axes, *stats.T)

    def reaching(self, query: Column, min_score: Column) -> Column:
        """Return the regions whose upper bound on the inner product with ``query`` is at least ``min_score``."""

        @F.arrow_udf("array<int>")
        def find_candidate_regions(queries: pa.Array, min_scores: pa.Array) -> pa.Array:
            angles, norms = _compute_angles(queries, self.axes)
            bounds = (
                np.cos((angles - self.apertures - ANGLE_TOLERANCE).clip(0, np.pi / 2))
                * self.longest
            )
            is_candidate = (
                bounds * (1 + ANGLE_TOLERANCE)
                >= (min_scores.to_numpy() / norms)[:, None]
            )
            offsets = np.append(0, is_candidate.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, is_candidate.nonzero()[1].astype(np.int32)
            )

        return find_candidate_regions(query, min_score)
