"""Tests that tree models on large datasets use few Spark stages and avoid shuffling rows once per tree."""

import numpy as np
import pytest

from featuremill.models import (
    bagging,
    boosting,
    histograms,
    tree_growth,
    tree_table,
    trees,
)
from featuremill.models.blocks import (
    BINS,
    TASK_BYTES_SETTING,
    coalesce_partitions,
    in_own_tasks,
    pack_blocks,
    row_bytes,
)
from featuremill.models.settings import BoostingSettings, LargeForestSettings
from featuremill.models.trees import TrainingSet, fit_classifier
from tests.support import setting
from tests.test_tree_growth import TREE_PARAMS, build_tree, make_training_data
from tests.test_tree_learning import assert_same_trees


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "sin(id) AS a", "cos(1.7 * id) AS b"
    )
    return features_df.selectExpr(
        "*",
        "if(hash(id) % 9 = 0, int(id % 3), int(a * a + b * b > 0.5) + int(a > b)) AS y",
    )


@pytest.fixture(scope="module")
def data(rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "MAX_VALUES_PER_TASK", 2000)
        return TrainingSet.of(rows, ["id"], ["a", "b"], ["y"])


def test_small_level_runs_in_one_stage_and_matches_shuffle_aggregation(
    spark, data, monkeypatch
):
    settings = BoostingSettings(n_trees=3, max_depth=2)
    tracker = spark.sparkContext.statusTracker()
    stage_counts = []

    def split_and_count_stages(*args):
        previous_job_ids = set(tracker.getJobIdsForGroup())
        histograms.split_level(*args)
        stage_counts.append(
            sum(
                len(tracker.getJobInfo(job_id).stageIds)
                for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
            )
        )

    single_task_model = fit_classifier(data, "y", settings)
    monkeypatch.setattr(boosting, "split_level", split_and_count_stages)
    with setting(spark, TASK_BYTES_SETTING, 0):
        assert_same_trees(fit_classifier(data, "y", settings), single_task_model)
        assert stage_counts == [1] * 6
        monkeypatch.setattr(histograms, "FETCHED_BYTES", 0)
        monkeypatch.setattr(boosting, "PASSES_PER_RUN", 2)
        monkeypatch.setattr(boosting, "RUNS_PER_CHECKPOINT", 2)
        assert_same_trees(fit_classifier(data, "y", settings), single_task_model)


@pytest.mark.parametrize("kind", [np.uint8, float])
@pytest.mark.parametrize("chosen", [None, np.arange(5, 600, 3), np.arange(0)])
def test_scan_based_leaf_lookup_matches_stepwise_traversal(kind, chosen, monkeypatch):
    batch = make_training_data(0)
    tree = build_tree(TREE_PARAMS._replace(max_depth=7), batch)
    columns = batch.bins.astype(kind)
    row_indices = batch.rows if chosen is None else chosen
    expected = np.zeros_like(row_indices)
    for _ in range(7):
        expected = tree.step(columns, row_indices, expected)
    for scan_bytes_per_row in (0, 1 << 30):
        monkeypatch.setattr(tree_growth, "SWEPT_BYTES_PER_ROW", scan_bytes_per_row)
        np.testing.assert_array_equal(tree.leaves(columns, chosen), expected)


def test_subtrees_trained_without_shuffle_match_shuffled_subtrees(
    spark, rows, data, monkeypatch
):
    settings = LargeForestSettings(n_trees=9, max_depth=30)
    shuffle_calls = []
    monkeypatch.setattr(
        bagging,
        "in_own_tasks",
        lambda *args: shuffle_calls.append(args) or in_own_tasks(*args),
    )
    with setting(spark, TASK_BYTES_SETTING, 700 * row_bytes(2, 0)):
        scanned_df = fit_classifier(data, "y", settings).member.pieces
        assert not shuffle_calls
        monkeypatch.setattr(bagging, "MAX_SCANNED_SHARES", 2)
        shuffled_df = fit_classifier(data, "y", settings).member.pieces
    assert len(shuffle_calls) == 1 and sorted(scanned_df.collect()) == sorted(
        shuffled_df.collect()
    )


def test_large_trees_share_one_copy_of_input_rows_when_scoring(
    spark, rows, data, monkeypatch
):
    with setting(spark, TASK_BYTES_SETTING, 700 * row_bytes(2, 0)):
        model = fit_classifier(
            data, "y", LargeForestSettings(n_trees=5, max_depth=30, max_bins=255)
        )
    blocks = pack_blocks(data.binned(), BINS)
    assert model.member._partial_votes(blocks, 0, np.asarray).count() == 3000
    expected = sorted(model.transform(rows).collect())
    monkeypatch.setattr(tree_table, "BLOCK_BYTES", 2000)
    assert model.member._partial_votes(blocks, 0, np.asarray).count() > 4 * 3000
    assert sorted(model.transform(rows).collect()) == expected


def test_tree_growth_skips_unit_hessian_sums_and_rows_in_final_leaves(monkeypatch):
    batch = make_training_data(2)
    term_counts = []
    traversed_row_counts = []
    batch.terms[0] = 1
    rules = TREE_PARAMS._replace(penalty=0.0)
    build_histogram = tree_growth.Histogram.of
    original_step = tree_growth.Tree.step
    reference_tree = build_tree(rules, batch._replace(terms=2 * batch.terms))
    monkeypatch.setattr(
        tree_growth.Histogram,
        "of",
        lambda *args: term_counts.append(len(args[1])) or build_histogram(*args),
    )
    monkeypatch.setattr(
        tree_growth.Tree,
        "step",
        lambda *args: traversed_row_counts.append(len(args[2])) or original_step(*args),
    )
    np.testing.assert_equal(build_tree(rules, batch)[:5], reference_tree[:5])
    assert set(term_counts) == {1} and traversed_row_counts[-1] < len(batch.rows) / 2


def test_coalesces_to_one_partition_per_core_up_to_size_limit_regardless_of_shuffle_partitions(
    spark,
):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 50 * n_cores)
    df = session.range(1000, numPartitions=4 * n_cores)
    assert [
        coalesce_partitions(df, size_bytes).rdd.getNumPartitions()
        for size_bytes in (0, n_cores << 29)
    ] == [n_cores, 2 * n_cores]


def test_bundles_share_scans_regardless_of_shuffle_partitions(spark):
    session = spark.newSession()
    n_trees = 3 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", 20 * n_trees)
    session.conf.set(TASK_BYTES_SETTING, 150 * row_bytes(1, 0))
    data = TrainingSet.of(
        session.range(200).selectExpr("id", "sin(id) AS a", "cos(id) AS y"),
        ["id"],
        ["a"],
        ["y"],
    )
    subtrees_df = trees.fit_regressor(
        data, "y", LargeForestSettings(n_trees=n_trees, max_depth=3)
    ).member.pieces
    assert (
        subtrees_df.where("bundle = 0").count() == n_trees
        and len(subtrees_df.inputFiles()) <= n_trees / 3
    )
