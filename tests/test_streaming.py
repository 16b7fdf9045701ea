"""Tests that streaming output matches batch output despite out-of-order input, restarts and micro-batch replay."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featuremill.models.trees import TreeModel
from featuremill.sources.keyed_table import KeyedTable
from featuremill.sources.tables import read_table, stream_table
from featuremill.streaming import market, sensor, solar, sql
from featuremill.streaming.upserts import STATE_STORE_PROVIDER_KEY
from tests.planted_tables import is_surge
from tests.support import assert_same_rows, to_sorted_pandas, run_sql, stored

STREAMS = [
    (sensor.stream_sensor_file_features, "swing_files", sql.FILE_FEATURES),
    (sensor.stream_recording_summary, "swing_samples", sql.RECORDING_SUMMARY),
    (sensor.stream_score_pooling, "swing_scores", sql.POOLED_SCORES),
    (solar.stream_solar_features, "solar_days", sql.PLANT_DAY_FEATURES),
    (solar.stream_forecast_upsert, "solar_forecasts", sql.FORECAST_RESIDUALS),
]


def write_input_batch(
    data_dir: str, table_name: str, input_dir: Path, part_index: int, parts: int = 2
) -> None:
    """Write every ``parts``-th row of a table to the stream's input directory, starting at row ``part_index``."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.take(np.arange(part_index, table.num_rows, parts)),
        table_dir / f"{part_index}.parquet",
    )


@pytest.mark.parametrize(
    ("stream", "name", "expected"), STREAMS, ids=[name for _, name, _ in STREAMS]
)
def test_stream_resumes_after_a_crash(
    spark, odd_dir, tmp_path, monkeypatch, stream, name, expected
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    original_upsert = KeyedTable.upsert
    if name == "solar_forecasts":
        write_input_batch(odd_dir, "solar_days", input_dir, 0, parts=1)

    def crash_after_upsert(table, df, batch_id, **options):
        original_upsert(table, df, batch_id, **options)
        raise InterruptedError("crashed before the progress was saved")

    write_input_batch(odd_dir, name, input_dir, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_upsert)
        stream(spark, str(input_dir), output_dir)
    write_input_batch(odd_dir, name, input_dir, 0)
    assert_same_rows(
        stream(spark, str(input_dir), output_dir), run_sql(expected, odd_dir)
    )


def test_unbounded_state_uses_rocksdb_without_changing_session_config(
    spark, shared_dir, tmp_path
):
    summary_stream = sensor.maintain_recording_summary(
        stream_table(spark, shared_dir, "swing_samples"), str(tmp_path)
    )
    assert_same_rows(
        summary_stream.caught_up(), run_sql(sql.RECORDING_SUMMARY, shared_dir)
    )
    assert (
        "rocksdb" in summary_stream.query.lastProgress.json
        and spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None
    )


def test_reports_without_valid_date_or_coordinates_are_quarantined(
    spark, shared_dir, tmp_path
):
    features_df = solar.stream_solar_features(spark, shared_dir, str(tmp_path))
    assert_same_rows(features_df, run_sql(sql.PLANT_DAY_FEATURES, shared_dir))
    invalid_ids_sql = f"SELECT id FROM ({sql.DATED_REPORTS}) WHERE obs_day IS NULL OR isfinite(lat + lon) IS NOT TRUE"
    assert_same_rows(
        solar.open_report_quarantine(spark, str(tmp_path)).read().select("id"),
        run_sql(invalid_ids_sql, shared_dir),
    )


def test_streaming_scores_match_batch_scores_without_refitting(
    spark, planted_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/output"
    write_input_batch(planted_dir, "broker_flows", input_dir, 1)
    market.stream_market_scoring(spark, str(input_dir), output_dir)
    model = TreeModel.load(spark, f"{output_dir}/model")
    write_input_batch(planted_dir, "broker_flows", input_dir, 0)
    result_df = market.stream_market_scoring(spark, str(input_dir), output_dir)
    expected_df = market.score_unlabelled(
        read_table(spark, planted_dir, "broker_flows"), model
    )
    assert_same_rows(result_df, expected_df.toArrow(), tolerance=0)
    rows = to_sorted_pandas(result_df, "row_no").merge(
        stored(planted_dir, "broker_flows")
    )
    assert len(rows) == 100 and (rows.predicted == is_surge(rows)).mean() > 0.9
