"""Principal component analysis (PCA), fitted on training data and applied to any DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, dot, feature_array
from featuremill.operators.matrices import sum_over_partitions, to_matrix
from featuremill.operators.scaling import column_statistics

# Relative tolerance for treating loadings or variances as tied.
TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Projection:
    """Principal axes centred on the training ``mean``, by descending variance. Yields nulls if fitted on no rows."""

    columns: list[str]
    mean: list[float | None]
    axes: list[list[float]]

    def score(self, axis: int = 0) -> Column:
        """Project each centred row onto the given axis."""
        return dot(self.columns, self.axes[axis], origin=self.mean)


def _normalise_sign(axis: Sequence[float]) -> list[float]:
    """Orient the axis so that its largest-magnitude loading (the first, if tied) is positive."""
    magnitudes = np.abs(axis)
    dominant = axis[
        int(np.argmax(magnitudes >= magnitudes.max() * (1 - TIE_TOLERANCE)))
    ]
    return [math.copysign(1.0, dominant) * float(loading) for loading in axis]


def pca_by_group(
    train: DataFrame, groups: Sequence[Sequence[str]], k: int = 1
) -> list[Projection]:
    """Fit the top ``k`` principal axes per group of finite columns, in two passes: means, then scatter matrices.

    MLlib's PCA is not used because its pure-Java solver can fail when several fits run concurrently.
    """
    columns = [name for group in groups for name in group]
    widths = np.array(list(map(len, groups)))
    (means,) = column_statistics(train, columns, "avg")
    centre = np.array(means, dtype=float)
    ends = np.cumsum(widths)

    def compute_scatter(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        centred = (
            np.split(to_matrix(batch.column(0)) - centre, ends[:-1], axis=1)
            for batch in batches
        )
        products = (
            np.concatenate([(matrix.T @ matrix).ravel() for matrix in matrices])
            for matrices in centred
        )
        return sum(products, np.zeros(widths @ widths))

    totals = sum_over_partitions(
        train.select(feature_array(train, columns).alias("point")), compute_scatter
    )
    projections = []
    for group, end, scatter in zip(
        groups, ends, np.split(totals, np.cumsum(widths**2)[:-1])
    ):
        _, axes = np.linalg.eigh(scatter.reshape(len(group), -1))
        projections.append(
            Projection(
                list(group),
                means[end - len(group) : end],
                list(map(_normalise_sign, axes.T[::-1][:k])),
            )
        )
    return projections


def pca_project(train: DataFrame, columns: Sequence[str], k: int = 1) -> Projection:
    """Fit the top ``k`` principal axes of ``columns``, whose values must be finite."""
    return pca_by_group(train, [columns], k)[0]


def rotate_coordinates(train: DataFrame, lat: str, lon: str) -> Projection:
    """Fit both principal axes of finite 2D coordinates in closed form; isotropic data keeps its original axes."""
    x, y = column(lat), column(lon)
    *mean, var_x, var_y, covariance = train.agg(
        F.avg(x), F.avg(y), F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    ).first()
    angle = 0.0
    if covariance is not None and math.hypot(
        2 * covariance, var_x - var_y
    ) > TIE_TOLERANCE * (var_x + var_y):
        angle = math.atan2(2 * covariance, var_x - var_y) / 2
    axes = [(math.cos(angle), math.sin(angle)), (-math.sin(angle), math.cos(angle))]
    return Projection([lat, lon], mean, [_normalise_sign(axis) for axis in axes])
