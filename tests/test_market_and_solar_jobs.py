"""End-to-end tests for the market and solar jobs, from CSV to results, on synthetic data with known patterns."""

import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from featuremill.models.settings import BoostingSettings
from featuremill.plans.market import batchwise
from featuremill.plans.market.panel import chinese_headers, read_panel, read_panel_csv
from featuremill.plans.market.surge import run_surge_scoring, run_surge_training
from featuremill.sources.tables import read_table
from tests.support import to_sorted_pandas, stored


def test_chinese_export_without_row_numbers_loads_in_file_order(
    spark, planted_dir, tmp_path
):
    flows = (
        stored(planted_dir, "broker_flows")
        .dropna(subset="surge")
        .astype({"surge": int})
    )
    export = flows.drop(columns="row_no").rename(
        columns={name: header for header, name in chinese_headers().items()}
    )
    assert {"飆股", "外資券商_分點買賣力", "主力券商_前5天分點吃貨比(%)"} <= set(
        export.columns
    )
    export[:9].to_csv(tmp_path / "labelled.csv", index=False)
    export[9:12].drop(columns="飆股").to_csv(tmp_path / "public.csv", index=False)
    panel = to_sorted_pandas(
        read_panel_csv(spark, f"{tmp_path}/labelled.csv", f"{tmp_path}/public.csv"),
        "row_no",
    )
    assert (
        list(panel.major_d5_absorb_pct) == list(flows.major_d5_absorb_pct[:12])
        and panel.row_no.is_unique
    )


def test_batchwise_training_resumes_without_refitting_completed_batches(
    spark, planted_dir, tmp_path, monkeypatch
):
    panel = read_panel(spark, planted_dir)
    settings = BoostingSettings(n_trees=2, max_depth=2, learning_rate=0.3)
    attempted_batches = []
    original_fit = batchwise.fit_next_stage

    def fail_once(batch, *args):
        attempted_batches.append(batch.first().batch_no)
        if attempted_batches == [0, 1]:
            raise InterruptedError
        return original_fit(batch, *args)

    monkeypatch.setattr(batchwise, "fit_next_stage", fail_once)
    with pytest.raises(InterruptedError):
        batchwise.train_in_batches(panel, str(tmp_path), 250, settings)
    metrics = to_sorted_pandas(
        batchwise.train_in_batches(panel, str(tmp_path), 250, settings), "batch_no"
    )
    assert attempted_batches == [0, 1, 1, 2]
    assert list(metrics.n_rows) == [250, 250, 100] and list(metrics.n_valid) == [
        63,
        63,
        25,
    ]
    assert (
        metrics.first_row_no[1:].to_numpy() > metrics.last_row_no[:-1]
    ).all() and metrics.f1.min() > 0.7

    scored_dfs = (
        batchwise.score_with_stages(panel.where("surge >= 0"), str(tmp_path), n_stages)
        for n_stages in (1, None)
    )
    errors = [
        df.selectExpr("avg(abs(surge - 1 / (1 + exp(-log_odds))))").first()[0]
        for df in scored_dfs
    ]
    assert errors[1] < 0.7 * errors[0]


def test_spark_jobs_per_batch_do_not_grow_with_model_stages(
    spark, planted_dir, tmp_path, monkeypatch
):
    original_fit = batchwise.fit_next_stage
    job_ids = []

    def record_job_id_and_fit(*args):
        job_ids.append(max(spark.sparkContext.statusTracker().getJobIdsForGroup()))
        return original_fit(*args)

    monkeypatch.setattr(batchwise, "fit_next_stage", record_job_id_and_fit)
    batchwise.train_in_batches(
        read_panel(spark, planted_dir),
        str(tmp_path),
        100,
        BoostingSettings(n_trees=1, max_depth=1),
    )
    assert len(job_ids) == 6 and np.ptp(np.diff(job_ids)) <= 1


def test_batch_columns_are_pruned_and_metrics_match_saved_stages(
    spark, planted_dir, tmp_path, monkeypatch
):
    panel = read_panel(spark, planted_dir)
    original_fit = batchwise.fit_next_stage
    batches = []
    monkeypatch.setattr(
        batchwise,
        "fit_next_stage",
        lambda *args: batches.append(args[0]) or original_fit(*args),
    )
    settings = BoostingSettings(n_trees=2, max_depth=1)
    last_metrics = max(
        batchwise.train_in_batches(panel, str(tmp_path), 300, settings).collect()
    )
    assert set(batches[1].columns) == {
        "row_no",
        "surge",
        "vector",
        "batch_no",
        "is_valid",
        "log_odds",
    }
    validation_df = panel.where(
        f"surge IN (0, 1) AND row_no >= {last_metrics.first_row_no}"
    ).join(batches[1], "row_no", "left_anti")
    metric_exprs = [
        batchwise.BATCH_METRICS[name] for name in ("n_valid", "tp", "fp", "fn")
    ]
    scored_df = batchwise.score_with_stages(validation_df, str(tmp_path)).selectExpr(
        "*", "true AS is_valid"
    )
    assert tuple(scored_df.selectExpr(*metric_exprs).first()) == (
        last_metrics.n_valid,
        last_metrics.tp,
        last_metrics.fp,
        last_metrics.fn,
    )


def test_training_and_saved_model_scoring_support_arbitrary_columns(spark, tmp_path):
    names = ["dealer 前1天 net.flow(%)", "dealer 前2天 net.flow(%)", "`odd` one"]
    panel = pd.DataFrame(
        np.random.default_rng(0).normal(size=(700, 3)), columns=names
    ).rename_axis("ID")
    labels = (panel[names[2]] > 0.8).astype(int)
    panel.assign(surge=labels)[:600].to_csv(tmp_path / "labelled.csv")
    panel[names[::-1]].assign(note="x")[600:].to_csv(tmp_path / "public.csv")
    panel[names[1:]].to_csv(tmp_path / "short.csv")
    job_dirs = [f"{tmp_path}/model", f"{tmp_path}/out"]

    run_surge_training(spark, f"{tmp_path}/labelled.csv", *job_dirs)
    predictions = to_sorted_pandas(
        run_surge_scoring(spark, f"{tmp_path}/public.csv", *job_dirs), "row_no"
    )
    assert (predictions.predicted == labels[600:].to_numpy()).mean() > 0.95
    assert json.loads((tmp_path / "out" / "unused_columns.json").read_text()) == [
        "note"
    ]
    with pytest.raises(ValueError, match="lacks the columns dealer 前1天"):
        run_surge_scoring(spark, f"{tmp_path}/short.csv", *job_dirs)
