"""A boosted binary classifier trained incrementally on new batches, without reprocessing earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.functions.expressions import feature_array
from featuremill.models.boosting import Booster, fit_boosters
from featuremill.models.settings import BoostingSettings
from featuremill.models.tree_growth import TREE_COLUMNS
from featuremill.models.tree_table import TreeTable
from featuremill.models.trees import TrainingSet, plan_classifier
from featuremill.sources.storage import read_json, write_json
from featuremill.sources.tables import write_table

# Number of stages scored together in one task.
STAGES_PER_TREE_GROUP = 32


def fit_next_stage(
    batch: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: BoostingSettings,
) -> Booster | None:
    """Fit the next stage on ``batch``, or return ``None`` if it is empty.

    The ``log_odds`` column must hold the predictions of the earlier stages, which are used as the base margin.
    """
    training_set = TrainingSet.of(batch, keys, features, [label, "log_odds"])
    n_rows, n_positives = training_set.rows.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    if not n_rows:
        return None
    fit = plan_classifier(
        training_set,
        label,
        {0: max(1, n_rows - n_positives), 1: max(1, n_positives)},
        settings,
    )
    return fit_boosters(
        training_set.binned(), [fit._replace(offset=F.col("log_odds"))]
    )[0][0]


def save_stage(
    spark: SparkSession,
    model_dir: str,
    stage: int,
    booster: Booster | None,
    features: Sequence[str],
) -> None:
    """Write a stage's trees to its partition of the table in ``model_dir``, overwriting any earlier attempt."""
    trees_df = (
        booster.to_table(spark)
        if booster
        else spark.createDataFrame([], f"tree_no bigint, {TREE_COLUMNS}")
    )
    write_table(trees_df, f"{model_dir}/trees/stage={stage}")
    if stage == 0:
        write_json(spark, f"{model_dir}/features.json", list(features))


def load_stage(spark: SparkSession, model_dir: str, stage: int) -> Booster:
    """Load the booster of a saved stage, which must not be empty."""
    trees_df = spark.read.schema(f"tree_no bigint, {TREE_COLUMNS}").parquet(
        f"{model_dir}/trees/stage={stage}"
    )
    return Booster.from_table(trees_df)


def add_log_odds(
    df: DataFrame, model_dir: str, stages: range, vector: Column | None = None
) -> DataFrame:
    """Add the margins of the saved ``stages`` to ``log_odds``, without collecting their trees to the driver.

    The saved features are resolved by column name, unless an assembled feature ``vector`` is provided.
    """
    if not stages:
        return df
    spark = df.sparkSession
    trees_df = spark.read.schema(f"{TREE_COLUMNS}, stage bigint").parquet(
        f"{model_dir}/trees"
    )
    selected_df = trees_df.where(F.col("stage").between(stages[0], stages[-1]))
    table = TreeTable.of_whole_trees(
        selected_df, F.expr(f"stage DIV {STAGES_PER_TREE_GROUP}"), outputs=1
    )
    if vector is None:
        vector = feature_array(df, read_json(spark, f"{model_dir}/features.json"))
    scored_df = table.with_votes(df, vector, "_margins")
    return scored_df.withColumn(
        "log_odds", F.col("log_odds") + F.col("_margins")[0]
    ).drop("_margins")
