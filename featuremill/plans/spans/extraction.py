"""Span tagger training, and span prediction with either the tagger or a supplied encoder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.sequences import PREFIX_LENGTH
from featuremill.functions.text import word_jaccard
from featuremill.models.encoder import OUTPUTS, onnx_encoder, score_batches
from featuremill.models.span_tagger import SpanTagger, fit_span_tagger
from featuremill.operators.joins import union_tables
from featuremill.operators.splits import group_split
from featuremill.plans.spans.dataset import (
    HAS_SENTIMENT,
    LAYOUT,
    quarantine_unknown_sentiments,
    build_trimmed_batches,
    with_spans,
)
from featuremill.runtime import checkpoint, new_scratch_path, spread
from featuremill.sources.csv_files import read_csv
from featuremill.sources.schemas import SCHEMAS, drop_fields
from featuremill.sources.storage import write_bytes, write_report
from featuremill.sources.tables import read_table, write_table

HOLDOUT_FRACTION = 0.2
HOLDOUT_SEED = 88888


def span_extractor_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a span tagger on 80% of the posts, then return predictions and Jaccard scores for both splits."""
    model_dir = f"{output_dir or new_scratch_path(spark, 'span-tagger')}/model"
    valid_posts = read_table(spark, data_dir, "span_texts").where(HAS_SENTIMENT)
    split = group_split(
        valid_posts,
        "text_id",
        {"holdout": HOLDOUT_FRACTION},
        rest="fit",
        seed=HOLDOUT_SEED,
    )
    located = with_spans(spread(valid_posts)).drop("text", "selected_text")
    posts = checkpoint(located.withColumn("held_out", split == "holdout"))
    fit_span_tagger(posts.where("NOT held_out"), "text_id").save(spark, model_dir)
    predictions = SpanTagger.load(spark, model_dir).transform(posts)
    jaccard = word_jaccard(F.col("predicted_text"), F.col("clean_selected"))
    return predictions.select(
        "text_id", "sentiment", "held_out", "predicted_text", jaccard.alias("jaccard")
    )


def score_with_encoder(
    posts: DataFrame,
    encoder_path: str,
    vocabulary: str | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Predict start and end probabilities with an ONNX encoder for each post with a known sentiment."""
    batches = build_trimmed_batches(
        posts.withColumn("selected_text", F.lit("")), vocabulary, keep=extra_columns
    )
    return score_batches(
        batches,
        ["text_id", *extra_columns],
        onnx_encoder(posts.sparkSession, encoder_path),
        LAYOUT.length,
    )


def extract_spans(
    posts: DataFrame, encoder_path: str, vocabulary: str | None = None
) -> DataFrame:
    """Predict each post's span with the encoder and compute its word-level Jaccard score against the labelled span.

    The start and end tokens are the argmax positions among the text tokens, with ties going to the first. The span
    covers both tokens, even if the end precedes the start. ``span_start`` and ``span_end`` are code point offsets
    into the normalised text. Posts with an unknown sentiment get nulls.
    """
    extra_columns = ["sentiment", "marked", "clean_text", "starts", "ends"]
    scores = score_with_encoder(
        posts.withColumnRenamed("selected_text", "marked"),
        encoder_path,
        vocabulary,
        extra_columns,
    )
    text_probs = (
        f"slice({name}, {PREFIX_LENGTH + 1}, least(size(starts), {LAYOUT.capacity}))"
        for name in OUTPUTS
    )
    argmax_sql = ", ".join(
        f"int(array_position({probs}, array_max({probs}))) - 1" for probs in text_probs
    )
    spans = scores.selectExpr("*", f"array({argmax_sql}) AS tokens").selectExpr(
        "*",
        "array_min(transform(tokens, token -> starts[token])) AS span_start",
        "array_max(transform(tokens, token -> ends[token])) AS span_end",
        "trim(substr(clean_text, span_start + 1, span_end - span_start)) AS predicted_text",
    )
    jaccard = word_jaccard(F.col("predicted_text"), F.col("marked")).alias("jaccard")
    predictions = spans.select(
        "text_id", "sentiment", "span_start", "span_end", "predicted_text", jaccard
    )
    return union_tables(
        [
            predictions,
            posts.where(f"({HAS_SENTIMENT}) IS NOT TRUE").select(
                "text_id", "sentiment"
            ),
        ]
    )


def export_encoder(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Write the latest supplied encoder to an ONNX file in ``output_dir`` and return its path."""
    latest = (
        read_table(spark, data_dir, "span_encoder").orderBy(F.desc("model_no")).first()
    )
    if latest is None:
        raise ValueError("the table span_encoder holds no model")
    write_bytes(spark, f"{output_dir}/encoder.onnx", latest.onnx)
    return f"{output_dir}/encoder.onnx"


def span_encoder_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each post's start and end probabilities with the latest encoder; unknown sentiments get nulls."""
    encoder_path = export_encoder(
        spark, data_dir, output_dir or new_scratch_path(spark, "encoder")
    )
    posts = read_table(spark, data_dir, "span_texts")
    invalid_posts = posts.where(f"({HAS_SENTIMENT}) IS NOT TRUE").select("text_id")
    return union_tables([score_with_encoder(posts, encoder_path), invalid_posts])


def run_span_extraction(
    spark: SparkSession,
    posts_csv: str,
    encoder: str,
    output_dir: str,
    vocabulary: str | None = None,
) -> DataFrame:
    """Extract a ``spans`` table from CSV files of posts with an ONNX encoder and report the mean Jaccard score."""
    posts = checkpoint(
        read_csv(
            spark,
            posts_csv,
            SCHEMAS["span_texts"],
            multiline=True,
            row_number="text_id",
        )
    )
    spans = write_table(
        extract_spans(posts, encoder, vocabulary), f"{output_dir}/spans"
    )
    metrics = spans.selectExpr(
        "count(*) AS n_posts",
        "count(jaccard) AS n_scored",
        "avg(jaccard) AS mean_jaccard",
    )
    write_report(spark, output_dir, "overlap", metrics.first().asDict())
    return spans


def run_encoder_scoring(
    spark: SparkSession,
    posts_csv: str,
    encoder: str,
    output_dir: str,
    vocabulary: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Score CSV files of posts with an ONNX encoder and write ``scores``; unknown sentiments go to ``quarantine``."""
    schema = drop_fields(SCHEMAS["span_texts"], ["selected_text"])
    posts = checkpoint(
        read_csv(spark, posts_csv, schema, multiline, row_number="text_id")
    )
    scores = score_with_encoder(
        quarantine_unknown_sentiments(posts, output_dir), encoder, vocabulary
    )
    return write_table(scores, f"{output_dir}/scores")
