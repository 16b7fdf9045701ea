"""Incremental batch training of a surge classifier, with per-batch validation and resumable runs."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.functions.expressions import feature_array
from featuremill.models.incremental import (
    add_log_odds,
    fit_next_stage,
    load_stage,
    save_stage,
)
from featuremill.models.settings import BoostingSettings
from featuremill.operators.ordering import with_batch_number
from featuremill.operators.splits import SEED, seeded_uniform
from featuremill.plans.market.panel import IS_LABELLED, read_panel, with_row_features
from featuremill.plans.market.surge import SURGE_BOOSTING
from featuremill.runtime import checkpoint, new_scratch_path
from featuremill.sources.keyed_table import KeyedTable
from featuremill.sources.schemas import DOUBLE, LONG, struct
from featuremill.sources.tables import write_table

BATCH_ROWS = 75_000
VALID_SHARE = 0.25
BATCH_BOOSTING = replace(SURGE_BOOSTING, n_trees=100, learning_rate=0.1)

BATCH_METRICS = {
    "n_rows": "count(*)",
    "first_row_no": "min(row_no)",
    "last_row_no": "max(row_no)",
    "n_valid": "count_if(is_valid)",
    "tp": "count_if(is_valid AND log_odds > 0 AND surge = 1)",
    "fp": "count_if(is_valid AND log_odds > 0 AND surge = 0)",
    "fn": "count_if(is_valid AND log_odds <= 0 AND surge = 1)",
}
BATCH_LOG_SCHEMA = struct(
    batch_no=LONG, **dict.fromkeys(BATCH_METRICS, LONG), f1=DOUBLE
)


def _open_batch_log(spark: SparkSession, model_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{model_dir}/batches", BATCH_LOG_SCHEMA, ["batch_no"], buckets=1
    )


def score_with_stages(
    panel: DataFrame, model_dir: str, n_stages: int | None = None
) -> DataFrame:
    """Add features and surge ``log_odds`` to a cleaned panel, using the first ``n_stages`` stages (default: all)."""
    n_completed = _open_batch_log(panel.sparkSession, model_dir).read().count()
    features_df = with_row_features(panel)[0].withColumn("log_odds", F.lit(0.0))
    return add_log_odds(features_df, model_dir, range(n_completed)[:n_stages])


def _pending_batches(
    labelled: DataFrame, first_batch_no: int, batch_rows: int
) -> DataFrame:
    """Add ``batch_no`` and ``is_valid``, and write the rows partitioned by batch to allow partition pruning."""
    batched = with_batch_number(labelled, ["row_no"], batch_rows)
    window = Window.partitionBy("batch_no")
    random_rank = F.row_number().over(
        window.orderBy(seeded_uniform(["row_no"], SEED), "row_no")
    )
    df = batched.withColumn(
        "is_valid", random_rank <= F.ceil(VALID_SHARE * F.count("*").over(window))
    )
    df = df.withColumn("batch_no", F.col("batch_no") + first_batch_no)
    return write_table(
        df,
        new_scratch_path(labelled.sparkSession, "batches"),
        partition_by=["batch_no"],
    )


def train_in_batches(
    panel: DataFrame,
    model_dir: str,
    batch_rows: int = BATCH_ROWS,
    settings: BoostingSettings = BATCH_BOOSTING,
) -> DataFrame:
    """Continue training the model in ``model_dir`` on unseen labelled rows, and return the metrics of all batches.

    A batch is complete once its metrics are in the batch log, after its trees are saved, reloaded and validated. A
    rerun, after an interruption or with rows appended to the panel, resumes after the last completed row.
    """
    spark = panel.sparkSession
    batch_log = _open_batch_log(spark, model_dir)
    n_completed, last_row_no = (
        batch_log.read().agg(F.count("*"), F.max("last_row_no")).first()
    )
    unseen = panel.where(IS_LABELLED)
    if n_completed:
        unseen = unseen.where(F.col("row_no") > last_row_no)
    df, feature_cols = with_row_features(unseen)
    vectors = checkpoint(
        df.select("row_no", "surge", feature_array(df, feature_cols).alias("vector"))
    )
    pending = _pending_batches(vectors, n_completed, batch_rows)
    vector = F.col("vector")

    for batch_no in range(
        n_completed, n_completed + math.ceil(pending.count() / batch_rows)
    ):
        batch_input = pending.where(F.col("batch_no") == batch_no).withColumn(
            "log_odds", F.lit(0.0)
        )
        # Score the batch with the previous stages once; fitting and validation both reuse the result.
        batch = checkpoint(
            add_log_odds(batch_input, model_dir, range(batch_no), vector)
        )
        stage = fit_next_stage(
            batch.where("NOT is_valid"), ["row_no"], ["vector"], "surge", settings
        )
        save_stage(spark, model_dir, batch_no, stage, feature_cols)
        metric_exprs = [F.expr(sql).alias(name) for name, sql in BATCH_METRICS.items()]
        stage_log_odds = (
            load_stage(spark, model_dir, batch_no).score(vector)[0] if stage else 0.0
        )
        scored = batch.withColumn("log_odds", F.col("log_odds") + stage_log_odds)
        metrics = scored.groupBy("batch_no").agg(*metric_exprs)
        batch_log.upsert(
            metrics.selectExpr(
                "*", "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"
            ),
            batch_no,
        )
    return batch_log.read()


def market_batchwise_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_rows: int = BATCH_ROWS,
    trees_per_batch: int = BATCH_BOOSTING.n_trees,
) -> DataFrame:
    """Train and save a surge classifier incrementally, and return each batch's validation metrics."""
    model_dir = output_dir or new_scratch_path(spark, "staged-booster")
    settings = replace(BATCH_BOOSTING, n_trees=trees_per_batch)
    return train_in_batches(
        read_panel(spark, data_dir), model_dir, batch_rows, settings
    )
