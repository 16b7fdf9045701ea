"""Streaming inference on panel rows with a saved surge classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from featuremill.models.settings import BoostingSettings
from featuremill.models.trees import TrainingSet, TreeModel, fit_classifier
from featuremill.operators.cleaning import fill_non_finite
from featuremill.plans.market.batchwise import BATCH_BOOSTING
from featuremill.plans.market.panel import IS_LABELLED, read_panel, with_row_features
from featuremill.plans.market.surge import SURGE_CLASSES
from featuremill.runtime import new_scratch_path
from featuremill.sources.model_folders import model_exists
from featuremill.sources.schemas import DOUBLE, INDICATORS, INT, LONG, STRING, struct
from featuremill.sources.tables import stream_table
from featuremill.streaming.upserts import drain_and_stop

PREDICTIONS_SCHEMA = struct(row_no=LONG, id=STRING, prob=DOUBLE, predicted=INT)


def fit_row_classifier(
    panel: DataFrame, settings: BoostingSettings = BATCH_BOOSTING
) -> TreeModel:
    """Fit a surge classifier on row-level features only, so streaming inference is stateless."""
    rows, features = with_row_features(panel.where(IS_LABELLED))
    return fit_classifier(
        TrainingSet.of(rows, ["row_no"], features, ["surge"]),
        "surge",
        settings,
        SURGE_CLASSES,
    )


def score_unlabelled(flows: DataFrame, model: TreeModel) -> DataFrame:
    """Predict the surge probability and label for each unlabelled row of a raw batch or streaming DataFrame."""
    rows, _ = with_row_features(
        fill_non_finite(flows.where(f"NOT {IS_LABELLED}"), INDICATORS)
    )
    scored = model.transform(rows).selectExpr("row_no", "id", "probs[1] AS prob")
    return scored.selectExpr("*", "if(prob > 0.5, 1, 0) AS predicted")


def maintain_surge_predictions(
    flows: DataFrame, model_dir: str, folder: str
) -> StreamingQuery:
    """Append the saved model's predictions to the ``predictions`` table with exactly-once semantics."""
    scored = score_unlabelled(flows, TreeModel.load(flows.sparkSession, model_dir))
    return scored.writeStream.start(
        f"{folder}/predictions", "parquet", checkpointLocation=f"{folder}/progress"
    )


def stream_market_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the panel as a stream, first fitting a classifier if the output folder has no saved model."""
    folder = output_dir or new_scratch_path(spark, "market-stream")
    model_dir = f"{folder}/model"
    if not model_exists(spark, model_dir):
        fit_row_classifier(read_panel(spark, data_dir)).save(spark, model_dir)
    drain_and_stop(
        maintain_surge_predictions(
            stream_table(spark, data_dir, "broker_flows"), model_dir, folder
        )
    )
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")
