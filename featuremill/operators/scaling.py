"""Feature scaling, fitted on training data and applied to any DataFrame by column name."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from featuremill.functions.expressions import number, quoted, with_sql_columns


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(value - origin) / unit``. Yields nulls if fitted on no rows."""

    columns: list[str]
    origins: list[float | None]
    units: list[float]

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression for each scaled column."""
        params = zip(self.columns, self.origins, self.units, strict=True)
        return {
            name: f"({quoted(name)} - {number(offset)}) / {number(scale)}"
            for name, offset, scale in params
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values, without clipping."""
        return with_sql_columns(df, self.expressions())

    def narrowed(self, columns: Sequence[str]) -> Scaler:
        """Return a scaler for a subset of the fitted columns."""
        indices = [self.columns.index(name) for name in columns]
        return Scaler(
            list(columns),
            [self.origins[i] for i in indices],
            [self.units[i] for i in indices],
        )


def column_statistics(
    df: DataFrame, columns: Sequence[str], *aggregates: str
) -> list[list[float | None]]:
    """Compute the named SQL aggregates for every column in one pass, returning one list per aggregate."""
    arrays = [
        ", ".join(f"{aggregate}(double({quoted(name)}))" for name in columns)
        for aggregate in aggregates
    ]
    return list(df.selectExpr(*(f"array({values})" for values in arrays)).first())


def minmax_scale(train: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps each column's training range to [0, 1]; a constant column becomes 0."""
    lows, highs = column_statistics(train, columns, "min", "max")
    return Scaler(
        list(columns),
        lows,
        [1.0 if low == high else high - low for low, high in zip(lows, highs)],
    )


def standard_scale(train: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a z-score scaler using the population standard deviation; a constant column becomes 0."""
    offsets, scales = [], []
    for low, high, mean, stddev in zip(
        *column_statistics(train, columns, "min", "max", "avg", "stddev_pop")
    ):
        offsets.append(low if low == high else mean)
        scales.append(1.0 if low == high or not stddev else stddev)
    return Scaler(list(columns), offsets, scales)
