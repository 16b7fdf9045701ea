"""Test for label leakage: corrupting holdout labels must not change a job's predictions."""

import numpy as np
from pyspark.sql import functions as F

from featuremill.models.settings import BoostingSettings
from featuremill.models.span_tagger import SpanTagger
from featuremill.operators.splits import group_split
from featuremill.plans.market.panel import holdout_split, read_panel
from featuremill.plans.market.surge import train_surge_classifier
from featuremill.plans.spans.extraction import (
    HOLDOUT_SEED,
    HOLDOUT_FRACTION,
    span_extractor_training,
)
from featuremill.runtime import map_concurrently
from featuremill.sources.tables import read_table
from tests.support import to_sorted_pandas


def test_surge_classifier_ignores_holdout_labels(spark, planted_dir, tmp_path):
    panel = read_panel(spark, planted_dir).selectExpr(
        "row_no", "id", "price", "int(price > 40) AS surge"
    )
    flipped_label = F.when(holdout_split() == "valid", 1 - F.col("surge")).otherwise(
        F.col("surge")
    )
    panels = {"true": panel, "false": panel.withColumn("surge", flipped_label)}
    # Weight the positive class heavily so that even a few flipped labels leaking into training would change predictions.
    settings = BoostingSettings(
        n_trees=5, max_depth=2, learning_rate=0.5, positive_weight=20.0
    )

    def train_and_predict(name):
        return to_sorted_pandas(
            train_surge_classifier(
                panels[name], ["price"], *[f"{tmp_path}/{name}"] * 2, settings
            ),
            "row_no",
        )

    baseline, corrupted = map_concurrently(spark, train_and_predict, panels)
    assert list(corrupted.surge != baseline.surge) == list(baseline.split == "valid")
    assert list(corrupted.predicted) == list(baseline.predicted) and set(
        baseline.predicted
    ) == {0, 1}


def test_span_tagger_ignores_holdout_labels(spark, planted_dir, tmp_path):
    posts = read_table(spark, planted_dir, "span_texts")
    split = group_split(
        posts, "text_id", {"holdout": HOLDOUT_FRACTION}, rest="fit", seed=HOLDOUT_SEED
    )
    corrupted_label = F.when(
        split == "holdout", F.substring_index("text", " ", 1)
    ).otherwise(F.col("selected_text"))
    posts.withColumn("selected_text", corrupted_label).write.parquet(
        f"{tmp_path}/span_texts.parquet"
    )
    data_dirs = {"true": planted_dir, "false": str(tmp_path)}

    def train_and_evaluate(name):
        holdout = to_sorted_pandas(
            span_extractor_training(spark, data_dirs[name], f"{tmp_path}/{name}").where(
                "held_out"
            ),
            "text_id",
        )
        heads = SpanTagger.load(spark, f"{tmp_path}/{name}/model").heads
        return holdout.jaccard.mean(), [head.coefficients.toArray() for head in heads]

    (jaccard, weights), (corrupted_jaccard, corrupted_weights) = map_concurrently(
        spark, train_and_evaluate, data_dirs
    )
    assert corrupted_jaccard < 0.5 < jaccard
    np.testing.assert_allclose(corrupted_weights, weights, atol=1e-9)
