"""Deterministic splits into training and evaluation sets.

Random values are seeded hashes of keys, so they do not depend on row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuremill.functions.expressions import column, quoted
from featuremill.operators.ordering import get_keys_at_positions, with_position
from featuremill.runtime import checkpoint

SEED = 42


def seeded_uniform(keys: Sequence[str], seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the keys and the seed."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *map(column, keys)), 11
    ) / float(1 << 53)


def _to_fraction(value: float) -> Fraction:
    return Fraction(str(value))


def _label_key_ranges(
    df: DataFrame, order_by: Mapping[str, Column], sizes: Mapping[str, int], rest: str
) -> Column:
    """Label consecutive key ranges by comparing rows with each range's upper bound. Only the bounds are collected."""
    ends = {
        name: end - 1
        for name, end in zip(sizes, accumulate(sizes.values()))
        if sizes[name]
    }
    last_keys = (
        get_keys_at_positions(df, list(order_by), list(ends.values())) if ends else {}
    )
    sort_key = F.struct(*(value.alias(field) for field, value in order_by.items()))
    split_label = F.lit(rest)
    for name, end in reversed(ends.items()):
        bound = F.struct(
            *(
                F.lit(last_keys[end][key]).cast(df.schema[key].dataType).alias(key)
                for key in order_by
            )
        )
        split_label = F.when(sort_key <= bound, name).otherwise(split_label)
    return split_label


def sequential_split(
    df: DataFrame, order_by: str, fit_fraction: float = 0.85
) -> Column:
    """Label the first ``fit_fraction`` of rows ``fit``, half the remainder ``valid`` and the rest ``calibration``."""
    n_rows = df.count()
    n_fit = math.floor(_to_fraction(fit_fraction) * n_rows)
    return _label_key_ranges(
        df,
        {order_by: column(order_by)},
        {"fit": n_fit, "valid": (n_rows - n_fit) // 2},
        "calibration",
    )


def group_split(
    df: DataFrame,
    group_col: str,
    fractions: Mapping[str, float],
    rest: str,
    seed: int = SEED,
) -> Column:
    """Randomly assign whole groups to splits, so that no group spans two splits.

    Each split in ``fractions`` gets exactly its fraction, rounded up, of the groups not assigned to earlier splits.
    """
    draw = seeded_uniform([group_col], seed)
    groups = checkpoint(
        df.select(column(group_col)).distinct().withColumn("_draw", draw)
    )
    remaining, sizes = groups.count(), {}
    for name, fraction in fractions.items():
        sizes[name] = math.ceil(_to_fraction(fraction) * remaining)
        remaining -= sizes[name]
    return _label_key_ranges(
        groups, {"_draw": draw, group_col: column(group_col)}, sizes, rest
    )


def random_split(
    keys: Sequence[str], fractions: Mapping[str, float], rest: str, seed: int = SEED
) -> Column:
    """Assign rows independently, without a shuffle. Each split gets about its fraction of the remaining rows."""
    draw = seeded_uniform(keys, seed)
    cumulative = 0.0
    thresholds = {}
    for name, fraction in fractions.items():
        cumulative += fraction * (1 - cumulative)
        thresholds[name] = cumulative
    return F.coalesce(
        *(F.when(draw < threshold, name) for name, threshold in thresholds.items()),
        F.lit(rest),
    )


def stratified_folds(
    df: DataFrame, keys: Sequence[str], label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a randomly assigned ``fold``; within each label, fold sizes differ by at most one row."""
    numbered = with_position(
        df.withColumn("_draw", seeded_uniform(keys, seed)), [label], ["_draw", *keys]
    )
    return numbered.selectExpr(
        *map(quoted, df.columns), f"int(position % {n_folds}) AS fold"
    )
