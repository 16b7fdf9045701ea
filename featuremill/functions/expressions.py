"""Builders for expressions over many columns.

Wide expressions are built as SQL strings, so a single parse replaces thousands of Py4J calls.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as struct field access."""
    return F.col(quoted(name))


def number(value: float | None) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def string(value: str) -> str:
    """Format a string as an escaped SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested constant that the optimizer folds into a single literal."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once per row even if it is referenced repeatedly."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(terms: Sequence[str]) -> str:
    """Build SQL that sums ``terms`` pairwise, keeping the expression tree shallow for thousands of columns."""
    middle = len(terms) // 2
    return (
        f"({total(terms[:middle])} + {total(terms[middle:])})" if middle else terms[0]
    )


def dot(
    columns: Sequence[str],
    weights: Iterable[float],
    origin: Iterable[float] | None = None,
) -> Column:
    """Return the dot product of ``columns`` and ``weights``, first centering the columns on ``origin`` if given."""
    terms = [quoted(name) for name in columns]
    if origin is not None:
        terms = [
            f"({term} - {number(offset)})"
            for term, offset in zip(terms, origin, strict=True)
        ]
    return F.expr(
        total(
            [
                f"{term} * {number(weight)}"
                for term, weight in zip(terms, weights, strict=True)
            ]
        )
    )


def feature_array(df: DataFrame, columns: Sequence[str]) -> Column:
    """Assemble columns, resolved by name, into one ``array<double>``: scalar columns first, then array columns."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"missing feature columns: {', '.join(missing_cols)}")
    array_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    ]
    scalar_exprs = [
        f"double({quoted(name)})" for name in columns if name not in array_cols
    ]
    array_exprs = [f"array({', '.join(scalar_exprs)})"] if scalar_exprs else []
    array_exprs += [f"CAST({quoted(name)} AS array<double>)" for name in array_cols]
    return F.expr(
        array_exprs[0] if len(array_exprs) == 1 else f"concat({', '.join(array_exprs)})"
    )


def feature_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the length of the :func:`feature_array` without evaluating its scalar columns."""
    array_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, ArrayType)
    ]
    return F.expr(
        total(
            [
                str(len(columns) - len(array_cols)),
                *(f"array_size({quoted(name)})" for name in array_cols),
            ]
        )
    )


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    projection = {name: quoted(name) for name in df.columns}
    projection.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*projection.values())
