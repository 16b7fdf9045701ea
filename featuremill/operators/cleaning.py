"""Column selection, deduplication, and replacement of missing, infinite and sentinel values."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from featuremill.functions.expressions import number, quoted, string, with_sql_columns

DECIMAL_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def select_features(
    df: DataFrame, drop: Sequence[str] = (), contains: str = ""
) -> DataFrame:
    """Select columns whose names include the substring ``contains``, excluding those in ``drop``."""
    return df.selectExpr(
        *(quoted(name) for name in df.columns if contains in name and name not in drop)
    )


def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def deduplicate(
    df: DataFrame, keys: Sequence[str], map_side_dedup: bool = False
) -> DataFrame:
    """Keep one row per key in a batch or streaming DataFrame with scalar columns.

    Spark partially deduplicates before the shuffle in batch queries but not in streaming ones, where a heavily
    duplicated row can overload one task. In that case, set ``map_side_dedup`` to drop exact duplicates within each
    Arrow batch in Python first.
    """
    input_df = (
        df.mapInArrow(_distinct_within_batches, df.schema) if map_side_dedup else df
    )
    return input_df.dropDuplicates(list(keys))


def fill_non_finite(
    df: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Cast ``columns`` to double, replacing null, NaN and infinite values with ``value``."""
    template = "coalesce(if(abs(double({0})) < double('inf'), double({0}), NULL), {1})"
    return with_sql_columns(
        df, {name: template.format(quoted(name), number(value)) for name in columns}
    )


def fill_missing(
    df: DataFrame,
    numeric: float = 0,
    text: str = "",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fill missing numeric and string values in ``columns``, or in all columns by default."""
    subset = [quoted(name) for name in (df.columns if columns is None else columns)]
    return df.na.fill(numeric, subset).na.fill(text, subset)


def parse_numeric_columns(
    df: DataFrame, columns: Sequence[str], sentinels: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Parse plain decimal strings as doubles. Exact ``sentinels`` become ``value``; other text becomes null."""

    def build_parse_sql(column_sql: str) -> str:
        fallback_sql = f"if({column_sql} IN ({', '.join(['NULL', *map(string, sentinels)])}), {number(value)}, NULL)"
        return f"if({column_sql} RLIKE {string(DECIMAL_NUMBER)}, try_cast({column_sql} AS double), {fallback_sql})"

    return with_sql_columns(
        df, {name: build_parse_sql(quoted(name)) for name in columns}
    )
