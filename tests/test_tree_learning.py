"""Tests that trees train on all rows under any partitioning, with per-level histogram aggregation or in-task fitting."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featuremill.models import bagging, boosting, trees
from featuremill.models.binning import assign_bins, equal_frequency_cuts, fit_borders
from featuremill.models.blocks import BINS, TASK_BYTES_SETTING, pack_blocks, row_bytes
from featuremill.models.histograms import split_level
from featuremill.models.settings import (
    UNLIMITED_DEPTH,
    BoostingSettings,
    LargeForestSettings,
)
from featuremill.models.tree_growth import (
    GradientBatch,
    TreeConstraints,
    TreeBuilder,
    read_trees,
)
from featuremill.models.tree_table import ROUTER_BUNDLE
from featuremill.models.trees import (
    TrainingSet,
    TreeModel,
    cross_validate,
    fit_classifier,
    fit_classifiers,
    fit_regressor,
)
from featuremill.operators.rank_summaries import exact_aucs
from tests.support import to_sorted_pandas, pairwise_auc, setting

FEATURES = ["a", "b", "flag"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with a noisy 3-class label ``y`` and a label ``rare``, set in about one row in each of 32 partitions."""
    ids_df = spark.range(6400, numPartitions=2)
    features_df = ids_df.selectExpr(
        "id", "sin(id) AS a", "cos(1.7 * id) AS b", "int(id % 200 = 7) AS flag"
    )
    label_expr = "if(hash(id) % 9 = 0, int(id % 3), int(a * a + b * b > 0.5) + int(a > b + 0.8)) AS y"
    return features_df.selectExpr("*", label_expr, "flag AS rare", "id % 2 AS fold")


def make_partitioned_data(df, n_partitions, **options):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            trees, "MAX_VALUES_PER_TASK", len(FEATURES) * 6400 // n_partitions
        )
        data = TrainingSet.of(df, ["id"], FEATURES, ["y", "rare", "fold"], **options)
    assert data.binned().rdd.getNumPartitions() == n_partitions
    return data


def assert_same_trees(left_model, right_model):
    for left_tree, right_tree in zip(
        left_model.member.trees, right_model.member.trees, strict=True
    ):
        for left_field, right_field in zip(left_tree, right_tree):
            np.testing.assert_array_equal(left_field, right_field)


def test_distributed_fit_matches_single_partition_and_learns_rare_label(spark, rows):
    settings = BoostingSettings(n_trees=2, max_depth=2, min_leaf=20, learning_rate=0.5)
    single_task_model = fit_classifier(make_partitioned_data(rows, 1), "rare", settings)
    partitioned_data = make_partitioned_data(rows, 32)
    assert (
        partitioned_data.rows.groupBy(F.spark_partition_id())
        .sum("rare")
        .agg(F.max("sum(rare)"))
        .first()[0]
        < 20
    )
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_model = fit_classifier(partitioned_data, "rare", settings)
    assert_same_trees(single_task_model, distributed_model)
    assert list(distributed_model.member.trees[0].n_rows) == [6400, 6368, 32]
    assert distributed_model.curve[-1]["train_loss"] == pytest.approx(
        single_task_model.curve[-1]["train_loss"], rel=1e-12
    )
    assert (
        distributed_model.transform(rows)
        .where("(probs[1] > 0.5) != (rare = 1)")
        .isEmpty()
    )


def test_shared_passes_preserve_sampling_early_stopping_and_auc(
    spark, rows, monkeypatch
):
    data = make_partitioned_data(rows, 4, valid=F.col("id") % 5 == 0)
    candidates = [
        BoostingSettings(
            n_trees=3,
            max_depth=4,
            max_leaves=6,
            row_share=0.5,
            level_share=0.6,
            balanced=True,
        ),
        BoostingSettings(
            n_trees=12,
            max_depth=1,
            learning_rate=9.0,
            patience=2,
            max_bins=255,
            stop_by_auc=True,
        ),
    ]
    single_task_models = fit_classifiers(data, "y", candidates)
    trees_per_pass = []
    monkeypatch.setattr(boosting, "PASSES_PER_RUN", 5)
    monkeypatch.setattr(
        boosting,
        "split_level",
        lambda *args: trees_per_pass.append(len(args[1])) or split_level(*args),
    )
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_models = fit_classifiers(data, "y", candidates)
    for expected, actual in zip(single_task_models, distributed_models):
        assert_same_trees(expected, actual)
        pd.testing.assert_frame_equal(
            pd.DataFrame(expected.curve), pd.DataFrame(actual.curve), rtol=1e-12, atol=0
        )
    assert (
        trees_per_pass[0] == 2
        and len(trees_per_pass) <= 12
        and len(distributed_models[1].curve) < 12
    )
    assert {
        np.isinf(tree.threshold).sum() for tree in distributed_models[0].member.trees
    } == {6}


def test_forest_trained_as_subtrees_matches_whole_tree_training(
    spark, rows, tmp_path, monkeypatch
):
    data = make_partitioned_data(rows, 4)
    settings = LargeForestSettings(n_trees=3, max_depth=60, balanced=True)
    whole_tree_model = fit_classifier(data, "y", settings)
    monkeypatch.setattr(bagging, "SHARES_PER_WAVE", 14)
    with setting(spark, TASK_BYTES_SETTING, 1000 * row_bytes(len(FEATURES), 0)):
        fit_classifier(data, "y", settings).save(spark, str(tmp_path))
    subtree_model = TreeModel.load(spark, str(tmp_path))
    assert (
        subtree_model.member.waves == [0, 1]
        and subtree_model.member.pieces.agg(F.max("bundle")).first()[0] >= 3
    )
    root_sizes = [
        tree.n_rows[0]
        for tree in read_trees(
            subtree_model.member.pieces.where(f"bundle != {ROUTER_BUNDLE}").toArrow()
        )
    ]
    assert root_sizes == pytest.approx(
        [6400 * (1 - np.exp(-1))] * len(root_sizes), rel=0.05
    )
    expected, actual = (
        np.stack(to_sorted_pandas(model.transform(rows), "id").probs)
        for model in (whole_tree_model, subtree_model)
    )
    np.testing.assert_array_equal(expected, actual)


def test_subtree_training_preserves_regression_predictions_and_importances(
    spark, rows, tmp_path
):
    labelled_df = rows.withColumn("y", F.expr("1e6 + 30 * a + 5 * b * b"))
    data = make_partitioned_data(labelled_df, 4, valid=F.col("fold") == 1)
    settings = LargeForestSettings(n_trees=3, max_depth=UNLIMITED_DEPTH, max_bins=255)
    whole_tree_model = fit_regressor(data.narrowed(["b", "a"]), "y", settings)
    with setting(spark, TASK_BYTES_SETTING, 600 * row_bytes(2, 0)):
        fit_regressor(data.narrowed(["b", "a"]), "y", settings).save(
            spark, str(tmp_path)
        )
    subtree_model = TreeModel.load(spark, str(tmp_path))
    assert subtree_model.member.pieces.agg(F.max("bundle")).first()[0] >= 2
    expected, actual = (
        to_sorted_pandas(model.transform(labelled_df.where("fold = 1")), "id")
        for model in (whole_tree_model, subtree_model)
    )
    assert (
        expected.equals(actual)
        and np.square(expected.predicted - expected.y).mean() < 0.01 * expected.y.var()
    )
    assert subtree_model.importances() == pytest.approx(
        whole_tree_model.importances(), rel=1e-12
    )
    assert whole_tree_model.importances()["a"] > 0.95 and sum(
        whole_tree_model.importances().values()
    ) == pytest.approx(1)


def test_forest_predicts_constant_target_with_zero_feature_importances(rows):
    constant_df = rows.withColumn("y", F.lit(-2.5))
    model = fit_regressor(
        make_partitioned_data(constant_df, 2).where("id < 2"),
        "y",
        LargeForestSettings(n_trees=40),
    )
    assert set(to_sorted_pandas(model.transform(constant_df), "id").predicted) == {-2.5}
    assert model.importances() == dict.fromkeys(FEATURES, 0.0)


def test_feature_subset_reuses_bins_and_matches_new_training_set(rows, monkeypatch):
    settings, calls = BoostingSettings(n_trees=3), []
    expected = fit_classifier(
        TrainingSet.of(rows, ["id"], ["flag", "a"], ["y", "fold"]).where("fold = 0"),
        "y",
        settings,
    )
    monkeypatch.setattr(
        trees, "fit_borders", lambda *args: calls.append(args) or fit_borders(*args)
    )
    reordered = (
        make_partitioned_data(rows, 2).where("fold = 0").narrowed(["b", "flag", "a"])
    )
    fit_classifier(reordered, "y", settings)
    assert_same_trees(
        fit_classifier(reordered.narrowed(["flag", "a"]), "y", settings), expected
    )
    assert len(calls) == 1


def test_forest_trained_without_subtree_tasks_matches_whole_tree_training(spark, rows):
    data = make_partitioned_data(rows, 2)
    settings = LargeForestSettings(n_trees=2, max_depth=2)
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_model = fit_classifier(data, "y", settings)
    assert (
        distributed_model.transform(rows)
        .exceptAll(fit_classifier(data, "y", settings).transform(rows))
        .isEmpty()
    )
    assert distributed_model.transform(rows.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("settings", "task_bytes"),
    [
        (BoostingSettings(n_trees=2, max_depth=2), 0),
        (BoostingSettings(n_trees=9), 1 << 20),
        (LargeForestSettings(n_trees=70), 1 << 20),
    ],
)
def test_cross_validation_with_shared_passes_matches_separate_fits(
    spark, rows, settings, task_bytes
):
    data = make_partitioned_data(rows, 2)
    with setting(spark, TASK_BYTES_SETTING, task_bytes):
        cv_predictions_df = cross_validate(
            data, "y", [0, 1, 2], [replace(settings, seed=1), settings], folds=2
        )
    expected_df = fit_classifier(data.where("fold = 1"), "y", settings).transform(
        rows.where("fold = 0")
    )
    actual = to_sorted_pandas(cv_predictions_df.where("trial = 1 AND fold = 0"), "id")
    assert cv_predictions_df.count() == 2 * 6400
    np.testing.assert_allclose(
        np.stack(actual.probs),
        np.stack(to_sorted_pandas(expected_df, "id").probs),
        rtol=1e-12,
    )


def test_histograms_are_merged_by_tree_aggregation(rows):
    def gradient_batches(block):
        row_indices = np.arange(len(block.ids))
        yield 0, GradientBatch(
            block.columns,
            row_indices,
            np.vstack([np.ones(len(row_indices)), block.columns[1] > 99]),
        )

    blocks = pack_blocks(make_partitioned_data(rows, 5).binned(), F.col(BINS))
    builder = TreeBuilder(
        TreeConstraints(n_bins=256, max_depth=1, min_leaf=1, n_drawn=3),
        np.arange(3),
        outputs=1,
        seed=0,
    )
    split_level(blocks, {0: builder}, gradient_batches, fan_in=2)
    tree = builder.finished()
    assert (
        tree.feature[0],
        tree.threshold[0],
        tree.n_rows[0],
        list(tree.value[0, 1:]),
    ) == (1, 99, 6400, [0, 1])


def test_bin_borders_are_equal_frequency_and_separate_rare_values(spark):
    features_expr = "array(exp(20 * sin(id)), 0.5 + 1e-9 * cos(id), -int(id = 77), if(id % 10 = 0, id, 0), 3) AS v"
    df = spark.range(60_000, numPartitions=3).selectExpr("id", features_expr)
    borders, repartitioned_borders = (
        fit_borders(input_df, F.col("v"), F.xxhash64("id"))
        for input_df in (df, df.repartition(7))
    )
    np.testing.assert_array_equal(borders.limits, repartitioned_borders.limits)
    bins = assign_bins(borders.limits, np.stack(to_sorted_pandas(df, "id").v).T)
    np.testing.assert_array_equal(
        borders.counts,
        [np.bincount(feature_bins, minlength=256) for feature_bins in bins],
    )
    assert borders.counts[:2].max() < 1.4 * 60_000 / 256 and list(
        borders.counts[2, :2]
    ) == [1, 59_999]
    assert (
        np.count_nonzero(borders.counts[3]) > 200 and np.isinf(borders.limits[4]).all()
    )
    assert list(equal_frequency_cuts(np.array([1, 1, 0, 90, 1, 1]), 2)) == [1, 3]


@pytest.mark.parametrize("cases_per_task", [1 << 20, 50])
def test_aucs_from_rank_summaries_are_exact(spark, cases_per_task):
    def make_scores_and_labels(ids):
        labels = ids % 3 == 0
        noisy_scores = np.sin(ids) + labels
        score_variants = [
            1 / (1 + np.exp(-noisy_scores)),
            0.5 + 1e-12 * noisy_scores.round(2),
            1e6 * noisy_scores,
            0.0 * ids,
            1.0 * labels,
        ]
        return [
            *((scores, labels) for scores in score_variants),
            (noisy_scores, ids < 0),
        ]

    def score_batches(batches):
        return (
            (key, *pair)
            for batch in batches
            for key, pair in enumerate(make_scores_and_labels(batch["id"].to_numpy()))
        )

    expected = [
        pairwise_auc(labels, scores)
        for scores, labels in make_scores_and_labels(np.arange(3000))[:-1]
    ]
    aucs = exact_aucs(spark.range(3000, numPartitions=4), score_batches, cases_per_task)
    assert aucs == pytest.approx(dict(enumerate([*expected, None])), abs=1e-14)
