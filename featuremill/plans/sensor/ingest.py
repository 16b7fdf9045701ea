"""Ingestion of raw recording files, and upserts into the sample and feature stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.operators.ordering import with_position
from featuremill.plans.sensor.signals import segment_features
from featuremill.runtime import checkpoint, new_scratch_path
from featuremill.sources.feature_files import read_feature_files, write_feature_files
from featuremill.sources.keyed_table import KeyedTable
from featuremill.sources.recordings import Delivery, read_delivery, unpack_delivery
from featuremill.sources.schemas import (
    CHANNELS,
    DOUBLE,
    FEATURES,
    INT,
    LONG,
    STRING,
    struct,
)
from featuremill.sources.tables import read_table, write_table

SAMPLE_STORE_SCHEMA = struct(
    unique_id=LONG, sample_idx=LONG, **dict.fromkeys(CHANNELS, LONG), origin=STRING
)
FEATURE_STORE_SCHEMA = struct(
    unique_id=LONG, segment=INT, origin=STRING, **dict.fromkeys(FEATURES, DOUBLE)
)
EXTRACTED_FEATURES_SCHEMA = struct(
    unique_id=LONG, file_path=STRING, segment=INT, **dict.fromkeys(FEATURES, DOUBLE)
)


def parse_incoming_samples(delivery: Delivery) -> DataFrame:
    """Parse the incoming samples and index them from 0 within each recording, in line order."""
    indexed = with_position(checkpoint(delivery.samples()), ["unique_id"], ["line_no"])
    return indexed.selectExpr("unique_id", "position AS sample_idx", *CHANNELS)


def extract_incoming_features(delivery: Delivery) -> DataFrame:
    """Compute segment features for the incoming recordings."""
    return segment_features(
        checkpoint(delivery.samples()), order_by="line_no", drop_copies=False
    )


def run_file_parsing(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse a directory tree of recording files into a ``samples`` table; malformed lines go to ``quarantine``."""
    delivery = read_delivery(spark, input_dir)
    write_table(delivery.malformed_lines(), f"{output_dir}/quarantine")
    return write_table(parse_incoming_samples(delivery), f"{output_dir}/samples")


def upsert_features(
    store: KeyedTable, delivery: Delivery, batch_id: int | None = None
) -> DataFrame:
    """Upsert the incoming features, delete recordings that produced none, and return those recordings' files."""
    features = checkpoint(extract_incoming_features(delivery))
    rejected = delivery.files.join(
        features.where("segment = 0"), "unique_id", "left_anti"
    )
    store.upsert(features.join(delivery.files, "unique_id"), batch_id, deleted=rejected)
    return rejected


def open_extracted_features(
    spark: SparkSession, output_dir: str, buckets: int = KeyedTable.buckets
) -> KeyedTable:
    """Open the table shared by all :func:`run_feature_extraction` runs. Its deleted keys are rejected recordings."""
    return KeyedTable(
        spark,
        f"{output_dir}/features",
        EXTRACTED_FEATURES_SCHEMA,
        ["unique_id"],
        buckets=buckets,
    )


def run_feature_extraction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    buckets: int = KeyedTable.buckets,
) -> DataFrame:
    """Upsert ``features`` from a directory tree of recordings; those without features are listed in ``rejected``.

    An incoming recording replaces its existing rows, and other recordings are unchanged. Returns the stored rows
    of the incoming recordings, reading only the ``buckets`` that contain them.
    """
    delivery = read_delivery(spark, input_dir)
    store = open_extracted_features(spark, output_dir, buckets)
    write_table(upsert_features(store, delivery), f"{output_dir}/rejected")
    return store.read(only=delivery.files.select("unique_id")).drop("file_path")


def open_sample_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the sample table, where an upsert replaces all rows of a recording."""
    return KeyedTable(spark, path, SAMPLE_STORE_SCHEMA, ["unique_id"])


def open_feature_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the segment feature table, where an upsert replaces all rows of a recording."""
    return KeyedTable(spark, path, FEATURE_STORE_SCHEMA, ["unique_id"])


def _initialize_and_upsert(
    store: KeyedTable, initial_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Load ``initial_df`` unless the store already exists, then upsert the recordings in ``incoming_df``."""
    store.upsert(initial_df.withColumn("origin", F.lit("stored")), number=0)
    store.upsert(incoming_df.withColumn("origin", F.lit("delivered")))
    return store.read()


def sensor_merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the incoming files into the sample store. A file without samples leaves its recording unchanged."""
    store = open_sample_store(spark, output_dir or new_scratch_path(spark, "samples"))
    incoming_df = parse_incoming_samples(
        unpack_delivery(read_table(spark, data_dir, "swing_files"))
    )
    return _initialize_and_upsert(
        store, read_table(spark, data_dir, "swing_samples").distinct(), incoming_df
    )


def sensor_feature_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute features for the incoming recordings only, and upsert them into the feature store."""
    store = open_feature_store(spark, output_dir or new_scratch_path(spark, "features"))
    incoming_df = extract_incoming_features(
        unpack_delivery(read_table(spark, data_dir, "swing_files"))
    )
    return _initialize_and_upsert(
        store, read_table(spark, data_dir, "swing_segments"), incoming_df
    )


def sensor_feature_files_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the segment features as one CSV file per recording, and read them back."""
    export_dir = output_dir or new_scratch_path(spark, "feature-files")
    write_feature_files(read_table(spark, data_dir, "swing_segments"), export_dir)
    return read_feature_files(spark, export_dir)
