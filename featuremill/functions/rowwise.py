"""Row-wise statistics across named columns."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, evaluate_once, dot, quoted, total


def _total(columns: Sequence[str]) -> str:
    return total([f"double({quoted(name)})" for name in columns])


def _array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(map(quoted, columns))})"


def abs_sum(columns: Sequence[str]) -> Column:
    """Return the absolute value of the row sum as a double. Integers are summed exactly unless they overflow."""
    exact_sum = quoted(columns[0])
    for name in columns[1:]:
        exact_sum = f"try_add({exact_sum}, {quoted(name)})"
    return F.expr(f"abs(coalesce(double({exact_sum}), {_total(columns)}))")


def l2_norm(columns: Sequence[str]) -> Column:
    """Return the row-wise Euclidean norm."""
    return F.sqrt(
        F.expr(" + ".join(f"double({name}) * {name}" for name in map(quoted, columns)))
    )


def value_range(max_col: str, min_col: str) -> Column:
    """Return ``max_col`` minus ``min_col``."""
    return column(max_col) - column(min_col)


def pairwise_interactions(columns: Sequence[str]) -> list[Column]:
    """Return the product of each pair of distinct columns, e.g. ``ab, ac, bc`` for ``a, b, c``."""
    return [column(left) * column(right) for left, right in combinations(columns, 2)]


def gaussian_weights(count: int, sigma: float = 2.0) -> list[float]:
    """Return Gaussian weights centered on index ``count // 2`` and normalized to sum to 1."""
    weights = [
        math.exp(-0.5 * ((index - count // 2) / sigma) ** 2) for index in range(count)
    ]
    return [weight / math.fsum(weights) for weight in weights]


def gaussian_weighted(columns: Sequence[str], sigma: float = 2.0) -> Column:
    """Return the row-wise mean weighted by :func:`gaussian_weights`."""
    return dot(columns, gaussian_weights(len(columns), sigma))


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum."""
    return F.expr(_total(columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean."""
    return row_sum(columns) / len(columns)


def row_median(columns: Sequence[str]) -> Column:
    """Return the row-wise median, averaging the two middle values for an even number of columns."""
    sorted_sql = f"sort_array({_array_sql(columns)})"
    count = len(columns)
    return F.expr(
        f"{sorted_sql}[{(count - 1) // 2}] / 2 + {sorted_sql}[{count // 2}] / 2"
    )


def row_std(columns: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation, computed from squared deviations from the mean."""
    if len(columns) < 2:
        raise ValueError("a sample standard deviation needs at least two columns")

    def sum_squared_deviations(mean: Column) -> Column:
        return F.aggregate(
            F.expr(_array_sql(columns)),
            F.lit(0.0),
            lambda acc, value: acc + (value - mean) ** 2,
        )

    return F.sqrt(
        evaluate_once(row_mean(columns), sum_squared_deviations) / (len(columns) - 1)
    )


def row_stats(columns: Sequence[str]) -> dict[str, Column]:
    """Return the row-wise mean, sum, median, max, min and sample standard deviation, keyed by name."""
    return {
        "mean": row_mean(columns),
        "sum": row_sum(columns),
        "median": row_median(columns),
        "max": F.expr(f"array_max({_array_sql(columns)})"),
        "min": F.expr(f"array_min({_array_sql(columns)})"),
        "std": row_std(columns),
    }


def row_pct_rank(columns: Sequence[str]) -> Column:
    """Return each value's percentile rank in its row: ascending rank (ties averaged) divided by the column count."""
    names = [quoted(name) for name in columns]
    ranks = [
        " + ".join(
            f"CASE WHEN {other} < {name} THEN 1D WHEN {other} = {name} THEN 0.5D ELSE 0D END"
            for other in names
        )
        for name in names
    ]
    return F.expr(
        "array(" + ", ".join(f"(0.5D + {rank}) / {len(names)}" for rank in ranks) + ")"
    )
