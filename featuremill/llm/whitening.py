"""PCA whitening of embeddings using a pivoted Cholesky factorisation and one-sided Jacobi rotations.

Each task aggregates the centred scatter matrix of its rows, so it only emits about d x d values. Applying Jacobi
rotations to the Cholesky factor computes even the smallest variances to high relative accuracy (Demmel and Veselic,
1992), which matters because whitening divides by their square roots.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.expressions import literal
from featuremill.operators.matrices import batch_infer, sum_over_partitions, to_matrix
from featuremill.sources.model_folders import load_model, save_model
from featuremill.sources.tables import create_local_dataframe

# A scatter matrix with this many dimensions takes 32 MB.
MAX_DIMENSIONS = 2048
MAX_SWEEPS = 60
EPSILON = np.finfo(float).eps

# Column pairs rotated per step, chosen so that the working set fits in the CPU cache.
PAIRS_PER_STEP = 32


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def padded(vector: Column, dimensions: int) -> Column:
    """Zero-pad or truncate a vector to ``dimensions`` elements."""
    return F.slice(
        F.concat(vector, F.array_repeat(F.lit(0).cast("byte"), dimensions)),
        1,
        dimensions,
    )


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Return a factor L with ``L @ L.T == scatter`` that has rank(scatter) columns and is triangular in pivot order.

    A dimension is skipped once its residual is within rounding error, relative to its original diagonal entry.
    """
    n_dims = len(scatter)
    factor = np.zeros((n_dims, n_dims), order="F")
    residual_diag = scatter.diagonal().copy()
    tolerance = 16 * n_dims * EPSILON * residual_diag
    for rank in range(n_dims):
        residual_diag[residual_diag <= tolerance] = 0
        pivot = residual_diag.argmax()
        if not residual_diag[pivot]:
            return factor[:, :rank]
        residual_column = scatter[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]
        factor[:, rank] = np.where(
            residual_diag > 0, residual_column / np.sqrt(residual_diag[pivot]), 0
        )
        residual_diag -= np.square(factor[:, rank])
        residual_diag[pivot] = 0
    return factor


def _round_robin_pairs(count: int) -> Iterator[np.ndarray]:
    """Yield rounds of disjoint index pairs in round-robin order, covering every pair exactly once."""
    indices = np.arange(count + count % 2)
    for _ in range(len(indices) - 1):
        pairs = np.column_stack([indices, indices[::-1]])[: len(indices) // 2]
        yield pairs[pairs.max(axis=1) < count]
        indices[1:] = np.roll(indices[1:], 1)


def _apply_jacobi_rotations(
    columns: np.ndarray, pairs: np.ndarray, tolerance: float
) -> np.ndarray:
    """Orthogonalise disjoint ``pairs`` of ``columns`` (stored as rows) in place and return the rotated pairs."""
    paired = columns[pairs]
    (left_sq, right_sq), products = (
        np.vecdot(paired, paired).T,
        paired[:, 0] * paired[:, 1],
    )
    dots = products.sum(axis=1)
    # Compare against the dot product's rounding error rather than the norms, so that tiny entries stay accurate too.
    needs_rotation = np.abs(dots) > tolerance * (
        np.abs(products).sum(axis=1) + EPSILON * np.minimum(left_sq, right_sq)
    )
    ratio = (right_sq - left_sq)[needs_rotation] / (2 * dots[needs_rotation])
    tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
    cosine = 1 / np.hypot(1, tangent)
    rotations = np.column_stack(
        [cosine, -cosine * tangent, cosine * tangent, cosine]
    ).reshape(-1, 2, 2)
    columns[pairs[needs_rotation]] = rotations @ paired[needs_rotation]
    return pairs[needs_rotation]


def orthogonalise(factor: np.ndarray) -> np.ndarray:
    """Orthogonalise the columns of ``factor`` with Jacobi rotations, preserving ``factor @ factor.T``.

    A pair is skipped if neither column was rotated in the current or previous sweep.
    """
    columns = factor.T.copy()
    last_rotated = np.full(factor.shape[1], -1)
    tolerance = EPSILON * max(4, np.sqrt(len(factor)))
    for sweep in range(MAX_SWEEPS):
        for pairs in _round_robin_pairs(len(columns)):
            active = pairs[last_rotated[pairs].max(axis=1) >= sweep - 1]
            for i in range(0, len(active), PAIRS_PER_STEP):
                last_rotated[
                    _apply_jacobi_rotations(
                        columns, active[i : i + PAIRS_PER_STEP], tolerance
                    )
                ] = sweep
        if sweep not in last_rotated:
            return columns.T
    raise ArithmeticError(f"the rotations did not settle in {MAX_SWEEPS} sweeps")


def _centred_scatter(
    vectors_df: DataFrame, mean: np.ndarray, basis: np.ndarray | None = None
) -> np.ndarray:
    """Compute the scatter matrix, optionally projected onto ``basis``, correcting for rounding error in ``mean``."""
    n_dims = len(mean) if basis is None else basis.shape[1]

    def compute_gram_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            centred = to_matrix(batch["vector"]) - mean
            augmented = np.column_stack(
                [np.ones(len(centred)), centred if basis is None else centred @ basis]
            )
            gram += augmented.T @ augmented
        return gram

    sums = sum_over_partitions(vectors_df, compute_gram_matrix).reshape(
        n_dims + 1, n_dims + 1
    )
    return sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]


def _select_finite_vectors(df: DataFrame, vector: Column, dimensions: int) -> DataFrame:
    return df.where(is_finite_vector(vector)).select(
        padded(vector.cast("array<double>"), dimensions).alias("vector")
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening transform fitted on ``n_vectors`` vectors.

    The columns of ``components`` are unit vectors sorted by descending population ``variances`` (divisor n).
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def basis(self) -> np.ndarray:
        """The whitening matrix for centred row vectors."""
        return self.components / np.sqrt(self.variances)

    def leading(self, n_components: int) -> Whitening:
        """Return a copy truncated to at most the top ``n_components`` components."""
        return replace(
            self,
            components=self.components[:, :n_components],
            variances=self.variances[:n_components],
        )

    def transform(self, vector: Column) -> Column:
        """Return the whitened vector, or null if the input is null or has null or non-finite elements."""
        if not len(self.variances):
            return F.when(is_finite_vector(vector), F.array().cast("array<double>"))
        mean, basis = self.mean, self.basis
        sanitised = F.when(
            is_finite_vector(vector), vector.cast("array<double>")
        ).otherwise(F.array())
        whitened = batch_infer(
            padded(sanitised, len(mean)), lambda: lambda rows: (rows - mean) @ basis
        )
        return F.when(is_finite_vector(vector), whitened)

    def identity_error(self, df: DataFrame, vector: Column) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix.

        ``df`` must contain at least one valid vector.
        """
        if not len(self.variances):
            return 0.0
        vectors_df = _select_finite_vectors(df, vector, len(self.mean))
        covariance = (
            _centred_scatter(vectors_df, self.mean, self.basis) / vectors_df.count()
        )
        return float(np.abs(covariance - np.eye(len(covariance))).max())


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for whitening: the ``mean`` and centred ``scatter`` matrix of ``n_vectors`` vectors.

    Moments are mergeable, so whitening can be refitted incrementally without rereading earlier vectors.
    """

    n_vectors: int
    mean: np.ndarray
    scatter: np.ndarray

    def plus(self, other: Moments) -> Moments:
        """Merge two sets of moments (Chan, Golub and LeVeque, 1979), zero-padding the one with fewer dimensions."""
        count = self.n_vectors + other.n_vectors
        n_dims = max(len(self.mean), len(other.mean))
        self_mean, other_mean = (
            np.pad(moments.mean, (0, n_dims - len(moments.mean)))
            for moments in (self, other)
        )
        scatter_sum = sum(
            np.pad(moments.scatter, (0, n_dims - len(moments.mean)))
            for moments in (self, other)
        )
        diff = other_mean - self_mean
        weight = other.n_vectors / (count or 1)
        return Moments(
            count,
            self_mean + weight * diff,
            scatter_sum + self.n_vectors * weight * np.outer(diff, diff),
        )

    def whitening(self) -> Whitening:
        """Compute the whitening transform. The largest-magnitude entry of each component is positive."""
        count = self.n_vectors
        if not np.isfinite(self.scatter).all():
            raise OverflowError("the scatter of the vectors exceeds double precision")
        if not len(self.mean):
            return Whitening(count, self.mean, self.scatter, np.zeros(0), 0.0)
        columns = orthogonalise(pivoted_cholesky(self.scatter))
        norms = np.linalg.norm(columns, axis=0)
        # n centred vectors have rank at most n - 1; any further components are rounding error.
        order = np.argsort(-norms, kind="stable")[: count - 1]
        components = columns[:, order] / norms[order]
        variances = np.square(norms[order]) / count
        signs = np.sign(
            components[np.abs(components).argmax(axis=0), np.arange(len(order))]
        )
        return Whitening(
            count,
            self.mean,
            components * signs,
            variances,
            float(self.scatter.trace() / count),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the moments losslessly as a table with one row per dimension."""
        rows = [
            {"dimension": i, "mean": mean, "scatter": self.scatter[i]}
            for i, mean in enumerate(self.mean)
        ]
        moments_df = create_local_dataframe(
            spark, rows, "dimension int, mean double, scatter array<double>"
        )
        save_model(spark, path, [moments_df.coalesce(1)], n_vectors=self.n_vectors)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        """Load the moments most recently written by :meth:`save`."""
        (moments_df,), metadata = load_model(spark, path)
        table = moments_df.toArrow().sort_by("dimension")
        scatter = to_matrix(table["scatter"]) if len(table) else np.zeros((0, 0))
        return cls(metadata["n_vectors"], table["mean"].to_numpy(), scatter)


def compute_moments(df: DataFrame, vector: Column) -> Moments:
    """Compute the moments of the valid vectors in ``df``. See :func:`fit_whitening` for how inputs are handled."""
    count, dimensions = (
        df.where(is_finite_vector(vector))
        .agg(F.count("*"), F.max(F.size(vector)))
        .first()
    )
    if not dimensions:
        return Moments(count, np.zeros(0), np.zeros((0, 0)))
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(f"vectors may have {MAX_DIMENSIONS} dimensions at most")

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (to_matrix(batch["vector"]).sum(axis=0) for batch in batches),
            np.zeros(dimensions),
        )

    vectors_df = _select_finite_vectors(df, vector, dimensions)
    mean = sum_over_partitions(vectors_df, sum_vectors) / count
    return Moments(count, mean, _centred_scatter(vectors_df, mean))


def fit_whitening(df: DataFrame, vector: Column) -> Whitening:
    """Fit a whitening transform on the valid vectors in ``df``.

    Null vectors and vectors with null or non-finite elements are ignored. Shorter or empty vectors are zero-padded,
    and rows are not deduplicated. No other column is read, regardless of its name.

    The largest-magnitude entry of each component is positive. Zero-variance directions are dropped, so an empty table
    or a single vector yields no components. Components with equal variances form an arbitrary orthogonal basis.
    """
    return compute_moments(df, vector).whitening()


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each element to fixed point as ``floor(x * scale)``, so that sums and comparisons are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def scaled_squared_deviation(
    df: DataFrame, vector: Column, whitening: Whitening
) -> Column:
    """Return n^2 times the squared distance of an integer vector from the mean of the n vectors in ``df``.

    The result is null on 64-bit overflow.
    """
    by_dimension = df.select(F.posexplode(vector)).groupBy("pos")
    sums = sorted(
        by_dimension.agg(
            F.sum(F.col("col").cast("decimal(28, 0)")).try_cast("bigint")
        ).collect()
    )

    def square_diff(element: Column, total: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(element, F.lit(whitening.n_vectors)), total
        )
        return F.try_multiply(diff, diff)

    squares = F.zip_with(
        padded(vector, len(sums)),
        literal([total for _, total in sums], "array<bigint>"),
        square_diff,
    )
    return F.aggregate(
        squares, F.lit(0).cast("bigint"), lambda acc, x: F.try_add(acc, x)
    )
