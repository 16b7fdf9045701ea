"""Evaluation metrics. Each takes grouping columns ``by``, so that many models can be evaluated in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featuremill.operators.ordering import BLOCK, plan_blocks
from featuremill.runtime import checkpoint

MIN_PROBABILITY = 1e-15

# Bins per unit of log-odds. After clipping, probabilities in [0, 1] map to fewer than 20,000 bins.
BINS_PER_LOG_ODDS = 256


def _count_wins(counts: DataFrame, by: Sequence[str], order_by: str) -> DataFrame:
    """Sum ``n_pos``, ``n_neg`` and ``wins`` per group, adding each positive's wins over negatives in preceding rows."""
    preceding = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = counts.withColumn(
        "beaten", F.coalesce(F.sum("n_neg").over(preceding), F.lit(0))
    )
    return cumulative.groupBy(*by).agg(
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        F.expr("sum(wins + double(n_pos) * beaten)").alias("wins"),
    )


def _count_by_level(
    df: DataFrame, is_positive: Column, level: Column, by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Count positives and negatives per ``level``, treating pairs within a level as ties when computing ``wins``."""
    counts = df.groupBy(*by, level.alias("level")).agg(
        F.count_if(is_positive).alias("n_pos"),
        F.count_if(~is_positive).alias("n_neg"),
        *aggs,
    )
    return checkpoint(counts.withColumn("wins", F.expr("double(n_pos) * n_neg / 2")))


def _auc_from_wins() -> Column:
    return F.expr("try_divide(wins, double(n_pos) * n_neg)").alias("auc")


def roc_auc(
    df: DataFrame, is_positive: Column, score: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pos``, ``n_neg`` and the exact ``auc``, which is null if either count is 0. Ties count as 0.5.

    Rows are first aggregated to counts per distinct score. These are ranked within blocks of the score range and
    the blocks are then combined, so that no task sorts a whole group.
    """
    counts = _count_by_level(df.where(score.isNotNull()), is_positive, score, by)
    blocked = plan_blocks(counts, by, ["level"]).assign(counts)
    totals = _count_wins(_count_wins(blocked, [*by, BLOCK], "level"), by, BLOCK)
    return totals.select(*by, "n_pos", "n_neg", _auc_from_wins())


def roc_auc_approx(
    df: DataFrame,
    is_positive: Column,
    prob: Column,
    by: Sequence[str] = (),
    tolerance: float = 0.003,
) -> DataFrame:
    """Approximate :func:`roc_auc` to within ``tolerance``, using a bounded-size probability histogram per group.

    Only pairs in the same bin can be misranked, which bounds the error. Falls back to the exact AUC if the
    probabilities are so tightly clustered that this bound exceeds ``tolerance``.
    """
    log_odds = F.log((prob + MIN_PROBABILITY) / (1 - prob + MIN_PROBABILITY))
    is_mixed = (F.max(prob) > F.min(prob)).alias("is_mixed")
    bins = _count_by_level(
        df.where(prob.isNotNull()),
        is_positive,
        F.floor(log_odds * BINS_PER_LOG_ODDS),
        by,
        is_mixed,
    )
    error = F.expr(
        "try_divide(sum(wins) FILTER (WHERE is_mixed), double(sum(n_pos)) * sum(n_neg)) AS error"
    )
    if not bins.groupBy(*by).agg(error).where(F.col("error") > tolerance).isEmpty():
        return roc_auc(df, is_positive, prob, by)
    return _count_wins(bins, by, "level").select(
        *by, "n_pos", "n_neg", _auc_from_wins()
    )


def explode_class_probs(
    df: DataFrame, class_idx: Column, by: Sequence[str]
) -> DataFrame:
    """Explode ``probs`` into one row per class, with its index (``place``), ``prob`` and a ``positive`` flag."""
    labeled = df.select(
        *by, class_idx.alias("_true"), F.size("probs").alias("n_classes"), "probs"
    )
    exploded = labeled.select(
        *by, "_true", "n_classes", F.posexplode("probs").alias("place", "prob")
    )
    return exploded.withColumn("positive", F.col("place") == F.col("_true")).drop(
        "_true"
    )


def one_vs_rest_auc(
    df: DataFrame, class_idx: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_scores``, ``auc_micro`` (all classes pooled) and ``auc_macro`` (mean of the per-class AUCs)."""
    exploded = explode_class_probs(df, class_idx, by).withColumn(
        "scope", F.explode(F.array("place", F.lit(None)))
    )
    per_scope = roc_auc(exploded, F.col("positive"), F.col("prob"), [*by, "scope"])
    return per_scope.groupBy(*by).agg(
        F.expr("max(n_pos) FILTER (WHERE scope IS NULL)").alias("n_scores"),
        F.expr("max(auc) FILTER (WHERE scope IS NULL)").alias("auc_micro"),
        F.expr("avg(auc) FILTER (WHERE scope IS NOT NULL)").alias("auc_macro"),
    )


def classifier_auc(
    df: DataFrame, class_idx: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``auc`` per group: for class 1 if binary, otherwise micro-averaged one-vs-rest."""
    exploded = explode_class_probs(df, class_idx, by).where(
        "n_classes != 2 OR place = 1"
    )
    totals = roc_auc(exploded, F.col("positive"), F.col("prob"), [*by, "n_classes"])
    return totals.selectExpr(
        *by, "(n_pos + n_neg) DIV if(n_classes = 2, 1, n_classes) AS n_rows", "auc"
    )


def log_loss(df: DataFrame, class_idx: Column, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_scores`` and the mean ``log_loss``, clipping the true class's probability to avoid log(0)."""
    row_loss = 0.0 - F.log(
        F.greatest(F.get("probs", class_idx), F.lit(MIN_PROBABILITY))
    )
    return df.groupBy(*by).agg(
        F.count("*").alias("n_scores"), F.avg(row_loss).alias("log_loss")
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy, plus precision, recall, F1 and support per ``entry``: each class, ``macro`` and ``weighted``."""
    confusion = df.groupBy(
        *by, F.col(label).alias("truth"), F.col(prediction).alias("guess")
    ).count()
    actual_sql = "truth, count, 0L, if(truth = guess, count, 0L)"
    predicted_sql = "guess, 0L, count, 0L"
    unpivoted = confusion.selectExpr(
        *by, f"stack(2, {actual_sql}, {predicted_sql}) AS (label, real, said, hit)"
    )
    per_class = unpivoted.groupBy(*by, "label").agg(
        F.expr("coalesce(try_divide(sum(hit), sum(said)), 0) AS precision_score"),
        F.expr("coalesce(try_divide(sum(hit), sum(real)), 0) AS recall_score"),
        F.expr("2 * sum(hit) / sum(said + real) AS f1_score"),
        F.expr("sum(real) AS support"),
        F.expr("sum(hit) AS hit"),
    )
    window = Window.partitionBy(*by)
    entries = per_class.withColumn(
        "accuracy", F.sum("hit").over(window) / F.sum("support").over(window)
    ).selectExpr(
        "*",
        "stack(3, string(label), 1L, 'macro', 1L, 'weighted', support) AS (entry, weight)",
    )
    means = [
        F.expr(f"sum({name}_score * weight) / sum(weight) {name}_score")
        for name in ("precision", "recall", "f1")
    ]
    return entries.groupBy(*by, "entry").agg(
        *means, F.sum("support").alias("support"), F.max("accuracy").alias("accuracy")
    )


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_pairs``, ``rmse`` and ``r2`` per group; ``r2`` is null if the label is constant."""
    mse = F.avg((F.col(prediction) - F.col(label)) ** 2)
    r2 = F.when(F.max(label) > F.min(label), 1 - F.try_divide(mse, F.var_pop(label)))
    return df.groupBy(*by).agg(
        F.count(label).alias("n_pairs"), F.sqrt(mse).alias("rmse"), r2.alias("r2")
    )
