"""Sensor tables updated incrementally from streams of files, samples and model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.moments import channel_means, magnitude_summary
from featuremill.operators.cleaning import deduplicate
from featuremill.operators.pooling import average_probabilities
from featuremill.plans.scores.pooling import MAX_CLASSES, segment_votes, usable_scores
from featuremill.plans.sensor.ingest import upsert_features
from featuremill.plans.sensor.signals import IS_COMPLETE, magnitudes
from featuremill.runtime import checkpoint, new_scratch_path
from featuremill.sources.keyed_table import KeyedTable
from featuremill.sources.recordings import unpack_delivery
from featuremill.sources.schemas import (
    CHANNELS,
    DOUBLE,
    DOUBLE_ARRAY,
    FEATURES,
    INT,
    LONG,
    SIGNALS,
    STRING,
    struct,
)
from featuremill.sources.tables import stream_table, write_table
from featuremill.streaming.upserts import StreamingTable, start_upserts

FILE_FEATURES_SCHEMA = struct(
    unique_id=LONG, segment=INT, file_no=LONG, **dict.fromkeys(FEATURES, DOUBLE)
)
POOLED_SCORES_SCHEMA = struct(
    unique_id=LONG, trait=STRING, n_scores=LONG, n_segments=LONG, probs=DOUBLE_ARRAY
)


def maintain_file_features(files: DataFrame, folder: str) -> StreamingTable:
    """Maintain each recording's features from the file with the highest ``file_no``.

    A file that is too short deletes its recording; the tombstone also overrides lower-numbered files that arrive late.
    """
    table = KeyedTable(
        files.sparkSession,
        f"{folder}/features",
        FILE_FEATURES_SCHEMA,
        ["unique_id"],
        precedence=["file_no"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_features(table, unpack_delivery(batch_df), batch_id)

    return StreamingTable(start_upserts(files, folder, write_batch), table)


def maintain_recording_summary(
    samples: DataFrame, folder: str, pre_dedup: bool = False
) -> StreamingTable:
    """Maintain each recording's sample count, channel means and magnitude statistics over deduplicated samples."""
    deduped = deduplicate(
        samples.where(IS_COMPLETE), ["unique_id", "sample_idx"], pre_dedup
    ).select("*", *magnitudes())
    summary = deduped.groupBy("unique_id").agg(
        F.count("*").alias("n_samples"),
        F.max("sample_idx").alias("last_sample_idx"),
        *channel_means(CHANNELS),
        *magnitude_summary(list(SIGNALS)),
    )
    table = KeyedTable(
        samples.sparkSession, f"{folder}/summary", summary.schema, ["unique_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize a replayed batch even if it is already committed, or the state store would fall behind.
        table.upsert(checkpoint(batch_df), batch_id)

    return StreamingTable(start_upserts(summary, folder, write_batch, "update"), table)


def maintain_pooled_scores(scores: DataFrame, folder: str) -> StreamingTable:
    """Maintain the mean segment vote for each recording and trait.

    Per-segment votes are held in streaming state. Each micro-batch upserts the changed votes and re-aggregates
    only the affected recordings.
    """
    spark = scores.sparkSession
    keys = ["unique_id", "trait"]
    vote_updates = segment_votes(usable_scores(scores))
    votes_table = KeyedTable(
        spark, f"{folder}/votes", vote_updates.schema, [*keys, "segment"]
    )
    table = KeyedTable(spark, f"{folder}/recordings", POOLED_SCORES_SCHEMA, keys)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_votes = checkpoint(batch_df)
        votes_table.upsert(changed_votes, batch_id)
        counts = F.sum("n_models").alias("n_scores"), F.count("*").alias("n_segments")
        affected_votes = votes_table.read(only=changed_votes.select(*keys).distinct())
        table.upsert(
            average_probabilities(affected_votes, keys, MAX_CLASSES, *counts), batch_id
        )

    return StreamingTable(
        start_upserts(vote_updates, folder, write_batch, "update"), table
    )


def stream_sensor_file_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract segment features from the file stream, and write recordings with no features to ``rejected``."""
    folder = output_dir or new_scratch_path(spark, "file-stream")
    streaming_table = maintain_file_features(
        stream_table(spark, data_dir, "swing_files"), folder
    )
    features = streaming_table.caught_up()
    write_table(
        streaming_table.table.deleted().select("unique_id", "file_no"),
        f"{folder}/rejected",
    )
    return features


def stream_recording_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the sample stream into one running summary per recording."""
    folder = output_dir or new_scratch_path(spark, "sample-stream")
    return maintain_recording_summary(
        stream_table(spark, data_dir, "swing_samples"), folder
    ).caught_up()


def stream_score_pooling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the stream of per-model segment scores into ensemble probabilities for each recording."""
    folder = output_dir or new_scratch_path(spark, "score-stream")
    return maintain_pooled_scores(
        stream_table(spark, data_dir, "swing_scores"), folder
    ).caught_up()
