"""Test that boosting passes scan only the training rows."""

from pyspark.sql import functions as F

from featuremill.models import boosting
from featuremill.models.blocks import TASK_BYTES_SETTING
from featuremill.models.histograms import split_level
from featuremill.models.settings import BoostingSettings
from featuremill.models.trees import TrainingSet, fit_classifier
from tests.support import setting
from tests.test_tree_learning import assert_same_trees


def test_validation_rows_are_evaluated_but_excluded_from_training_passes(
    spark, monkeypatch
):
    df = spark.range(1000).selectExpr(
        "id", "sin(id) AS a", "int(sin(id) > cos(1.7 * id)) AS y"
    )
    data = TrainingSet.of(df, ["id"], ["a"], ["y"], valid=F.col("id") % 4 == 0)
    settings = BoostingSettings(n_trees=3, max_depth=1, stop_by_auc=True)
    row_counts = []

    def count_rows_and_split(blocks_rdd, *args):
        row_counts.append(blocks_rdd.map(lambda block: len(block.ids)).sum())
        split_level(blocks_rdd, *args)

    single_task_model = fit_classifier(data, "y", settings)
    monkeypatch.setattr(boosting, "split_level", count_rows_and_split)
    monkeypatch.setattr(boosting, "PASSES_PER_RUN", 2)
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_model = fit_classifier(data, "y", settings)
    assert row_counts == [750] * 3
    assert [metrics["valid_auc"] for metrics in distributed_model.curve] == [
        metrics["valid_auc"] for metrics in single_task_model.curve
    ]
    assert_same_trees(distributed_model, single_task_model)
