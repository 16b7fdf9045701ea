"""Evaluation metrics for the player trait predictions of each model and of the soft-voting ensemble."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.functions.arrays import arg_max
from featuremill.operators import metrics
from featuremill.operators.pooling import pool_best_instance
from featuremill.plans.scores.pooling import (
    BINARY_TRAITS,
    MAX_CLASSES,
    MULTICLASS_TRAITS,
    read_scores,
    segment_votes,
)
from featuremill.plans.sensor.labels import get_trait_classes, join_metadata
from featuremill.sources.schemas import TRAITS
from featuremill.sources.tables import read_table

MODEL_KEYS = ["trait", "model_name"]

# Votes are means over three or four models, so sums that should tie can differ by rounding.
VOTE_TOLERANCE = 1e-9


def join_labels(scores: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``label`` and ``class_idx`` to the scores, dropping rows whose label is not a known class of their trait."""
    label = F.expr(
        "CASE trait "
        + " ".join(f"WHEN '{trait}' THEN {trait}" for trait in TRAITS)
        + " END"
    )
    labelled = join_metadata(scores, metadata.select("unique_id", *TRAITS)).select(
        *scores.columns, label.alias("label")
    )
    class_idx = F.array_position(get_trait_classes(F.col("trait")), F.col("label")) - 1
    return labelled.withColumn("class_idx", class_idx.cast("int")).where(
        "class_idx >= 0"
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, traits: Sequence[str] = tuple(TRAITS)
) -> DataFrame:
    return join_labels(
        read_scores(spark, data_dir, traits), read_table(spark, data_dir, "swing_info")
    )


def scores_binary_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact segment-level AUC per model and binary trait, and each trait's mean across models."""
    labelled = _read_labelled_scores(spark, data_dir, BINARY_TRAITS)
    per_model = metrics.roc_auc(
        labelled, F.col("class_idx") == 1, F.get("probs", 1), MODEL_KEYS
    )
    return per_model.withColumn(
        "mean_auc", F.avg("auc").over(Window.partitionBy("trait"))
    )


def scores_multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact micro and macro one-vs-rest AUC per model and multiclass trait."""
    return metrics.one_vs_rest_auc(
        _read_labelled_scores(spark, data_dir, MULTICLASS_TRAITS),
        F.col("class_idx"),
        MODEL_KEYS,
    )


def scores_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC per model and class from histograms, for monitoring tables that are expensive to rank."""
    class_probs = metrics.explode_class_probs(
        _read_labelled_scores(spark, data_dir), F.col("class_idx"), MODEL_KEYS
    )
    per_class = metrics.roc_auc_approx(
        class_probs, F.col("positive"), F.col("prob"), [*MODEL_KEYS, "place"]
    )
    label = F.get(get_trait_classes(F.col("trait")), F.col("place"))
    return per_class.select(*MODEL_KEYS, label.alias("label"), "n_pos", "n_neg", "auc")


def scores_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean log loss per model and trait."""
    return metrics.log_loss(
        _read_labelled_scores(spark, data_dir), F.col("class_idx"), MODEL_KEYS
    )


def scores_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy of the argmax predictions per model and trait."""
    predicted = F.get(get_trait_classes(F.col("trait")), arg_max(F.col("probs")))
    labelled = _read_labelled_scores(spark, data_dir).withColumn("predicted", predicted)
    return metrics.classification_report(labelled, "label", "predicted", MODEL_KEYS)


def scores_ensemble_recording_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recording-level AUC per trait after soft voting across models and best-segment pooling."""
    votes = segment_votes(read_scores(spark, data_dir))
    pooled = pool_best_instance(
        votes, ["unique_id", "trait"], "segment", MAX_CLASSES, VOTE_TOLERANCE
    )
    labelled = join_labels(
        pooled.drop("class_idx"), read_table(spark, data_dir, "swing_info")
    )
    return metrics.classifier_auc(
        labelled, F.col("class_idx"), ["trait"]
    ).withColumnRenamed("n_rows", "n_recordings")
