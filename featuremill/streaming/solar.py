"""Solar tables updated incrementally from streams of reports and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

from featuremill.functions.dates import parse_date
from featuremill.functions.values import is_finite
from featuremill.operators.joins import filter_by_membership, key_range_predicate
from featuremill.plans.solar.forecasts import RECENCY_COLUMNS, get_latest_forecasts
from featuremill.plans.solar.geography import is_located
from featuremill.plans.solar.reports import WEATHER, parse_readings, with_weather
from featuremill.runtime import checkpoint, new_scratch_path
from featuremill.sources.keyed_table import KeyedTable
from featuremill.sources.schemas import DOUBLE, LONG, SCHEMAS, struct
from featuremill.sources.tables import read_table, stream_table
from featuremill.streaming.upserts import StreamingTable, start_upserts

PLANT_DAY_KEYS = ["lat", "lon", "obs_day"]
PLANT_DAY_FEATURES_SCHEMA = struct(
    id=LONG,
    lat=DOUBLE,
    lon=DOUBLE,
    obs_day=DateType(),
    **dict.fromkeys(WEATHER, DOUBLE),
)
CURRENT_FORECASTS_SCHEMA = struct(
    id=LONG,
    forecast_id=LONG,
    issued_at=TimestampNTZType(),
    predicted=DOUBLE,
    generation=DOUBLE,
    residual=DOUBLE,
)


def open_report_quarantine(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the quarantine table for streamed reports with an invalid date or coordinates."""
    return KeyedTable(spark, f"{folder}/quarantine", SCHEMAS["solar_days"], ["id"])


def maintain_weather_features(reports: DataFrame, folder: str) -> StreamingTable:
    """Maintain weather features for each plant and day, using the report with the highest ``id``."""
    table = KeyedTable(
        reports.sparkSession,
        f"{folder}/features",
        PLANT_DAY_FEATURES_SCHEMA,
        PLANT_DAY_KEYS,
        precedence=["id"],
    )
    quarantine = open_report_quarantine(reports.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_reports = batch_df.withColumn("obs_day", parse_date(F.col("obs_date")))
        is_valid = F.coalesce(is_located() & F.isnotnull("obs_day"), F.lit(False))
        quarantine.upsert(dated_reports.where(~is_valid), batch_id)
        plant_days = with_weather(
            parse_readings(dated_reports.where(is_valid))
        ).groupBy(*PLANT_DAY_KEYS)
        table.upsert(
            plant_days.agg(
                *(F.max_by(name, "id").alias(name) for name in ["id", *WEATHER])
            ),
            batch_id,
        )

    return StreamingTable(start_upserts(reports, folder, write_batch), table)


def maintain_current_forecasts(
    forecasts: DataFrame, reports: DataFrame, folder: str
) -> StreamingTable:
    """Maintain the latest forecast for each report, along with the actual ``generation`` and the ``residual``."""
    table = KeyedTable(
        forecasts.sparkSession,
        f"{folder}/forecasts",
        CURRENT_FORECASTS_SCHEMA,
        ["id"],
        precedence=RECENCY_COLUMNS,
    )
    actuals = reports.where(is_finite("generation")).select("id", "generation")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = checkpoint(get_latest_forecasts(batch_df))
        # Filter to this batch's ids before the join to avoid shuffling all reports.
        batch_actuals = filter_by_membership(
            actuals.where(key_range_predicate(latest, "id")), latest, ["id"]
        )
        joined = latest.join(batch_actuals, "id", "left")
        table.upsert(
            joined.withColumn("residual", F.col("predicted") - F.col("generation")),
            batch_id,
        )

    return StreamingTable(start_upserts(forecasts, folder, write_batch), table)


def stream_solar_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the daily reports into one row of weather features per plant and day."""
    folder = output_dir or new_scratch_path(spark, "report-stream")
    return maintain_weather_features(
        stream_table(spark, data_dir, "solar_days"), folder
    ).caught_up()


def stream_forecast_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the forecast stream and return the latest forecast for each report."""
    forecasts = stream_table(spark, data_dir, "solar_forecasts")
    reports = read_table(spark, data_dir, "solar_days")
    folder = output_dir or new_scratch_path(spark, "forecast-stream")
    return maintain_current_forecasts(forecasts, reports, folder).caught_up()
