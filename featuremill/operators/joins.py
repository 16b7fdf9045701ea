"""Joins and unions that attach labels, predictions and summaries to large tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from featuremill.functions.expressions import column, quoted
from featuremill.runtime import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 << 20

# Any key outside the 4,096 most frequent has less than 1/4,096 of the rows, so it is joined without salting.
MAX_SALTED_KEYS = 4096


def _size_in_bytes(df: DataFrame) -> int:
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    size_exprs = [
        str(8 * len(df.columns)),
        *(
            f"coalesce(octet_length(string({quoted(name)})), 0)"
            for name in non_numeric_cols
        ),
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` many-to-one; ``how`` is inner, left, left_semi or left_anti.

    The lookup is broadcast if its estimated size is at most ``max_broadcast_bytes``. Otherwise a sort-merge join is
    used, and skewed keys are salted with a hash of the ``spread_by`` columns. Omit those if no key can be skewed.
    """
    on, lookup = list(on), checkpoint(lookup)
    if _size_in_bytes(lookup) <= max_broadcast_bytes:
        return facts.join(F.broadcast(lookup), on, how)
    if not spread_by:
        return facts.join(lookup.hint("merge"), on, how)
    return _salted_join(facts, lookup, on, how, spread_by)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    counts = checkpoint(facts.groupBy(*on).agg(F.count("*").alias("_rows")))
    rows_per_salt = 1 + (counts.agg(F.sum("_rows")).first()[0] or 0) // (
        4 * get_shuffle_partitions(facts.sparkSession)
    )
    salt_counts = counts.select(
        *on, F.ceil(F.col("_rows") / rows_per_salt).alias("_salts")
    )
    skewed_keys = F.broadcast(
        checkpoint(
            salt_counts.where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_SALTED_KEYS)
        )
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_facts = facts.join(skewed_keys, on, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*map(column, spread_by)), n_salts)
    )
    salted_lookup = lookup.join(skewed_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(salted_lookup.drop("_salts").hint("merge"), [*on, "_salt"], how)
        .drop("_salt")
    )


def attach_labels(
    features: DataFrame,
    metadata: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Join deduplicated ``metadata`` to the feature rows, dropping keys that have no metadata."""
    return lookup_join(features, metadata.distinct(), on, spread_by=spread_by)


def filter_by_membership(
    df: DataFrame, members: DataFrame, on: Sequence[str], keep: bool = True
) -> DataFrame:
    """Return rows whose key is in ``members`` (semi join), or is not if ``keep=False`` (anti join)."""
    how = "left_semi" if keep else "left_anti"
    return lookup_join(
        df, members.select(*on).distinct(), on, how, spread_by=df.columns
    )


def key_range_predicate(members: DataFrame, key: str) -> Column:
    """Build a filter on the min-max range of ``key`` in ``members``. Apply it before a join to prune row groups."""
    return column(key).between(
        *members.agg(F.min(column(key)), F.max(column(key))).first()
    )


def attach_predictions(
    template: DataFrame, predictions: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``predictions`` onto ``template``, replacing its placeholder columns. Unmatched rows get null."""
    placeholders = [name for name in predictions.columns if name not in on]
    return template.drop(*placeholders).join(predictions, list(on), "left")


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union ``tables`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
