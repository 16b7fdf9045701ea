"""Reshape wide tables based on patterns in their column names."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import feature_array, literal, quoted
from featuremill.functions.rowwise import row_stats

Families = Mapping[int, Sequence[str]]

# <group>_d<days>_<metric>, or in Chinese exports <group>_前<days>天分點<metric>; the days are optional.
METRIC_NAME = re.compile(
    r"(?P<group>[^_]*)_(?:d(?P<days>[0-9]+)_|前(?P<days_zh>[0-9]+)天)?(?:分點)?(?P<metric>.*)"
)


class MetricName(NamedTuple):
    """The parsed components of a panel column name."""

    broker_group: str | None
    days_back: int
    metric: str


def parse_metric_name(name: str) -> MetricName:
    """Parse a column name into its components. A name without an underscore is treated as an ungrouped metric."""
    match = METRIC_NAME.fullmatch(name)
    if match is None:
        return MetricName(None, 0, name)
    return MetricName(
        match["group"], int(match["days"] or match["days_zh"] or 0), match["metric"]
    )


def unpivot_metrics(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into rows with ``column_name``, its parsed components and the original ``metric_value``."""
    parsed_names = literal(
        [
            {"column_name": name, **parse_metric_name(name)._asdict()}
            for name in columns
        ],
        "array<struct<column_name: string, broker_group: string, days_back: int, metric: string>>",
    )
    long_df = df.select(
        *keys, F.posexplode(feature_array(df, columns)).alias("_place", "metric_value")
    )
    return long_df.withColumn("_name", F.get(parsed_names, F.col("_place"))).select(
        *keys, "_name.*", "metric_value"
    )


def column_families(
    columns: Sequence[str], threshold: float = 0.75
) -> dict[int, list[str]]:
    """Group similarly named columns into families of two or more, keyed by family ID.

    Each column gets the lowest ID among earlier columns whose name similarity (Ratcliff-Obershelp) is at least
    ``threshold``. If there are none, it gets the next unused ID, starting from 1.
    """
    family_ids: dict[str, int] = {}
    for name in columns:
        matching_ids = (
            family_id
            for other, family_id in family_ids.items()
            if SequenceMatcher(a=name, b=other).ratio() >= threshold
        )
        family_ids[name] = min(
            matching_ids, default=max(family_ids.values(), default=0) + 1
        )
    families = {
        family_id: [name for name in columns if family_ids[name] == family_id]
        for family_id in sorted(set(family_ids.values()))
    }
    return {family_id: names for family_id, names in families.items() if len(names) > 1}


def aggregate_by_family(
    df: DataFrame,
    keys: Sequence[str],
    families: Families,
    build_columns: Callable[[int], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and ``family_no``, with that family's columns from ``build_columns``."""
    exprs = {family_id: build_columns(family_id) for family_id in families}
    wide_df = df.select(
        *keys,
        *(
            value.alias(f"{name}_{family_id}")
            for family_id in families
            for name, value in exprs[family_id].items()
        ),
    )
    structs = [
        f"struct({family_id} AS family_no, {', '.join(f'{name}_{family_id} AS {name}' for name in exprs[family_id])})"
        for family_id in families
    ]
    return wide_df.selectExpr(
        *map(quoted, keys), f"inline(array({', '.join(structs)}))"
    )


def family_stats(df: DataFrame, keys: Sequence[str], families: Families) -> DataFrame:
    """Compute each family's column count and row-wise mean, sum, median, max, min and standard deviation."""

    def build_stats(family_id: int) -> dict[str, Column]:
        statistics = {
            f"family_{name}": value
            for name, value in row_stats(families[family_id]).items()
        }
        return {"n_columns": F.lit(len(families[family_id])), **statistics}

    return aggregate_by_family(df, keys, families, build_stats)
