"""Metrics that compare predicted spans with labelled spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.arrays import is_probability_array
from featuremill.functions.sequences import PREFIX_LENGTH, smoothed_cross_entropy
from featuremill.functions.text import set_overlap, word_index_at, word_set
from featuremill.plans.spans.dataset import with_spans
from featuremill.sources.tables import read_table


def span_word_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word-level Jaccard similarity between each post's predicted and labelled spans."""
    predictions = (
        read_table(spark, data_dir, "span_scores")
        .select("text_id", "predicted_text")
        .dropDuplicates(["text_id"])
    )
    word_sets = (
        read_table(spark, data_dir, "span_texts")
        .join(predictions, "text_id")
        .select(
            "text_id",
            word_set(F.col("selected_text")).alias("marked"),
            word_set(F.col("predicted_text")).alias("guessed"),
        )
    )
    return word_sets.withColumns(set_overlap(F.col("marked"), F.col("guessed"))).drop(
        "marked", "guessed"
    )


def span_smoothed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean label-smoothed cross-entropy of the start and end word predictions, per sentiment."""
    predictions = read_table(spark, data_dir, "span_scores").drop("predicted_text")
    for probs in (F.col("start_probs"), F.col("end_probs")):
        predictions = predictions.where(
            is_probability_array(probs) & (F.array_max(probs) > 0)
        )
    text = F.col("clean_text")
    targets = with_spans(read_table(spark, data_dir, "span_texts")).select(
        "text_id",
        "sentiment",
        (word_index_at(text, F.col("span_start")) + PREFIX_LENGTH).alias(
            "start_target"
        ),
        (word_index_at(text, F.col("span_end") - 1) + PREFIX_LENGTH).alias(
            "end_target"
        ),
    )
    losses = [
        F.avg(
            smoothed_cross_entropy(
                F.col(f"{boundary}_probs"), F.col(f"{boundary}_target")
            )
        ).alias(f"{boundary}_loss")
        for boundary in ("start", "end")
    ]
    # Posts without a span have no loss. Filtering them out first would make Spark recompute each span's offsets.
    joined = targets.join(predictions.dropDuplicates(["text_id"]), "text_id")
    return (
        joined.groupBy("sentiment")
        .agg(F.count("end_target").alias("n_texts"), *losses)
        .where("n_texts > 0")
    )
