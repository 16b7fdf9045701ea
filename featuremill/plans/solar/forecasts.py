"""Evaluation of an external service's forecasts against reported generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.values import is_finite
from featuremill.operators.metrics import regression_metrics
from featuremill.runtime import checkpoint
from featuremill.sources.tables import read_table

# Forecasts are ordered by issue time, with nulls treated as oldest; ties go to the highest forecast id.
RECENCY_COLUMNS = ["issued_at", "forecast_id"]


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest finite forecast for each report ``id``."""
    latest = F.max(F.struct(*RECENCY_COLUMNS, "predicted")).alias("latest")
    return (
        forecasts.where(is_finite("predicted"))
        .groupBy("id")
        .agg(latest)
        .select("id", "latest.*")
    )


def solar_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R-squared for the latest forecasts, per site and overall."""
    actuals = read_table(spark, data_dir, "solar_days").where(is_finite("generation"))
    forecasts = get_latest_forecasts(read_table(spark, data_dir, "solar_forecasts"))
    joined = checkpoint(
        forecasts.join(actuals, "id").select("site", "generation", "predicted")
    )
    per_site = regression_metrics(
        joined, "generation", "predicted", ["site"]
    ).selectExpr("'site' AS scope", "*")
    overall = regression_metrics(joined, "generation", "predicted").selectExpr(
        "'all' AS scope", "*"
    )
    return per_site.unionByName(overall, allowMissingColumns=True)
