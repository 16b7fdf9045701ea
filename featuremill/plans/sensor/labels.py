"""Labelled segment tables, with their splits, folds and class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.expressions import literal
from featuremill.operators.categories import balanced_weights, label_encode
from featuremill.operators.cleaning import fill_non_finite
from featuremill.operators.joins import (
    union_tables,
    attach_labels,
    filter_by_membership,
)
from featuremill.operators.splits import group_split, stratified_folds
from featuremill.runtime import checkpoint, map_concurrently
from featuremill.sources.schemas import FEATURES, SEGMENT_KEYS, TRAIT_CLASSES, TRAITS
from featuremill.sources.tables import read_table

IS_TRAINING = "dataset = 'train'"
HOLDOUT_FRACTION = 0.2
N_FOLDS = 3


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all segments, replacing missing and infinite feature values with 0."""
    return fill_non_finite(read_table(spark, data_dir, "swing_segments"), FEATURES)


def join_metadata(segments: DataFrame, metadata: DataFrame) -> DataFrame:
    """Inner join segments to recording metadata. Each recording has few segments, so the join key is not skewed."""
    return attach_labels(segments, metadata, ["unique_id"], spread_by=[])


def read_labelled_segments(
    spark: SparkSession, data_dir: str, metadata_filter: Column | str = "true"
) -> DataFrame:
    """Read training segments with their player and traits, for recordings that match ``metadata_filter``."""
    metadata = read_table(spark, data_dir, "swing_info").where(metadata_filter)
    return join_metadata(read_segments(spark, data_dir).where(IS_TRAINING), metadata)


def get_trait_classes(trait: Column) -> Column:
    """Return the trait's classes in the order used by probability arrays, or null for an unknown trait."""
    return F.try_element_at(literal(TRAIT_CLASSES, "map<string, array<int>>"), trait)


def unpivot_traits(df: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot the four trait columns into rows of ``trait`` and ``label``."""
    return df.unpivot(keys, TRAITS, "trait", "label")


def assign_player_splits(labelled: DataFrame, with_validation: bool = False) -> Column:
    """Assign 20% of players to ``holdout``, optionally 20% of the remainder to ``valid``, and the rest to ``fit``."""
    split_names = ["holdout", "valid"] if with_validation else ["holdout"]
    return group_split(
        labelled, "player_id", dict.fromkeys(split_names, HOLDOUT_FRACTION), rest="fit"
    )


def sensor_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: one row per segment with its player, labels, class codes and cleaned features."""
    labelled = read_labelled_segments(spark, data_dir)
    trait_combinations = checkpoint(labelled.select(*TRAITS).distinct())
    for encoder in map_concurrently(
        spark, lambda trait: label_encode(trait_combinations, trait), TRAITS
    ):
        labelled = encoder.transform(labelled)
    return labelled.selectExpr(
        *SEGMENT_KEYS,
        "player_id",
        *TRAITS,
        *(f"{trait}_code" for trait in TRAITS),
        *FEATURES,
    )


def sensor_label_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recordings and distinct players per trait and label, along with the number of classes per trait."""
    labels = unpivot_traits(
        read_table(spark, data_dir, "swing_info").distinct(), ["player_id"]
    )
    label_counts = checkpoint(
        labels.groupBy("trait", "label").agg(
            F.count("*").alias("n_recordings"),
            F.count_distinct("player_id").alias("n_players"),
        )
    )
    # Safe to broadcast: there is only one row per trait.
    class_counts = F.broadcast(
        label_counts.groupBy("trait").agg(F.count("label").alias("n_classes"))
    )
    return label_counts.join(class_counts, "trait")


def sensor_unmatched_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings that the label join silently drops because they lack either metadata or features."""
    segment_counts = (
        read_table(spark, data_dir, "swing_segments")
        .groupBy("unique_id")
        .agg(F.count("*").alias("n_segments"))
    )
    metadata_ids = (
        read_table(spark, data_dir, "swing_info").select("unique_id").distinct()
    )
    missing_metadata = filter_by_membership(
        segment_counts, metadata_ids, ["unique_id"], keep=False
    )
    missing_features = filter_by_membership(
        metadata_ids, segment_counts, ["unique_id"], keep=False
    )
    return union_tables(
        [
            missing_metadata.selectExpr(
                "unique_id", "'metadata' AS missing", "n_segments"
            ),
            missing_features.selectExpr(
                "unique_id", "'features' AS missing", "0L AS n_segments"
            ),
        ]
    )


def sensor_player_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments to ``train`` or ``holdout`` so that no player appears in both splits."""
    labelled = read_labelled_segments(spark, data_dir, "player_id IS NOT NULL")
    split = group_split(
        labelled, "player_id", {"holdout": HOLDOUT_FRACTION}, rest="train"
    )
    return labelled.select(*SEGMENT_KEYS, "player_id", split.alias("side"))


def sensor_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign segments to three shuffled folds, stratified by skill level."""
    labelled = read_labelled_segments(spark, data_dir, "level IS NOT NULL").selectExpr(
        *SEGMENT_KEYS, "level AS label"
    )
    return stratified_folds(labelled, SEGMENT_KEYS, "label", N_FOLDS)


def sensor_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balanced class weight of each segment for each trait."""
    return balanced_weights(
        unpivot_traits(read_labelled_segments(spark, data_dir), SEGMENT_KEYS),
        "label",
        by=["trait"],
    )
