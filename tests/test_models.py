"""Test tree models, model selection and the operators that support them."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from featuremill.models import trees
from featuremill.models.settings import (
    BoostingSettings,
    ForestSettings,
    LargeForestSettings,
    best_score_index,
)
from featuremill.models.tree_growth import GradientBatch, TreeConstraints, TreeBuilder
from featuremill.models.trees import (
    TrainingSet,
    TreeModel,
    fit_classifier,
    fit_regressor,
)
from featuremill.operators.matrices import sum_over_partitions
from featuremill.operators.metrics import roc_auc, roc_auc_approx
from tests.support import to_sorted_pandas, pairwise_auc


@pytest.fixture(scope="module")
def examples(spark):
    ids_df = spark.range(300, numPartitions=2)
    return ids_df.selectExpr(
        "id", "sin(id) AS noise", "id / 100 AS x", "id DIV 100 * 2 AS y"
    )


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(n_trees=9, balanced=True),
        LargeForestSettings(n_trees=30),
        BoostingSettings(n_trees=2),
    ],
)
def test_saved_classifier_resolves_columns_by_name_and_zeroes_unseen_classes(
    spark, examples, tmp_path, settings
):
    data = TrainingSet.of(examples, ["id"], ["noise", "x"], ["y"], scale=True)
    model = fit_classifier(data, "y", settings, classes=[0, 1, 2, 4])
    model.save(spark, str(tmp_path))
    scored = to_sorted_pandas(
        TreeModel.load(spark, str(tmp_path)).transform(
            examples.select("x", "y", "noise", "id")
        ),
        "id",
    )
    probs = np.stack(scored.probs)
    np.testing.assert_array_equal(
        probs, np.stack(to_sorted_pandas(model.transform(examples), "id").probs)
    )
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (
        not probs[:, 1].any()
        and (np.array([0, 1, 2, 4])[probs.argmax(axis=1)] == scored.y).mean() > 0.95
    )


def test_fit_is_independent_of_input_partitioning(examples):
    def fit_and_predict(df):
        model = fit_regressor(
            TrainingSet.of(df, ["id"], ["noise", "x"], ["y"]),
            "y",
            ForestSettings(n_trees=3, max_depth=3),
        )
        return to_sorted_pandas(model.transform(examples), "id")

    assert fit_and_predict(examples).equals(fit_and_predict(examples.repartition(5)))


def test_classifier_handles_single_class_and_empty_input(examples):
    data = TrainingSet.of(examples, ["id"], ["x"], ["y"])
    assert fit_classifier(
        data.where("y = 2"), "y", BoostingSettings(), [0, 2]
    ).transform(examples).first().probs == [0, 1]
    assert (
        fit_classifier(data.where("y = 9"), "y", ForestSettings())
        .transform(examples)
        .first()
        .probs
        is None
    )


def test_boosting_stops_early_on_validation_loss(examples):
    data = TrainingSet.of(
        examples, ["id"], ["x"], ["noise"], valid=F.col("id") % 3 == 0
    )
    assert (
        len(
            fit_regressor(
                data, "noise", BoostingSettings(n_trees=40, patience=1)
            ).member.trees
        )
        < 10
    )
    model = fit_regressor(data, "noise", BoostingSettings(patience=7))
    assert len(model.curve) == len(model.member.trees) + 7
    scored = to_sorted_pandas(model.transform(examples.where("id % 3 = 0")), "id")
    assert np.square(scored.predicted - scored.noise).mean() == pytest.approx(
        min(r["valid_loss"] for r in model.curve)
    )


@pytest.mark.parametrize("n_bins", [12, 256])
def test_splits_match_brute_force_search(n_bins):
    rng = np.random.default_rng(0)
    rows = rng.integers(12, size=(400, 200)).astype(float)
    is_sampled = rng.random(400) < 0.8
    terms = np.vstack([rng.random(400), rng.normal(size=(2, 400))])
    features = np.arange(5, 200)
    bins = rows.T.astype(np.uint8, order="C")
    sampled_indices = np.flatnonzero(is_sampled)
    builder = TreeBuilder(
        TreeConstraints(n_bins, max_depth=3, min_leaf=15, n_drawn=195, penalty=1.0),
        features,
        outputs=2,
        seed=0,
    )
    builder.grow(GradientBatch(bins, sampled_indices, terms[:, sampled_indices]))
    tree = builder.finished()

    def check_subtree(node, node_mask, depth):
        def score(mask):
            return np.square(terms[1:, mask].sum(axis=1)).sum() / (
                terms[0, mask].sum() + 1
            )

        def compute_gain(is_left):
            child_masks = [node_mask & is_left, node_mask & ~is_left]
            return (
                sum(map(score, child_masks)) - score(node_mask)
                if min(map(np.count_nonzero, child_masks)) >= 15
                else 0
            )

        best_gain = (
            max(
                compute_gain(rows[:, feature] <= threshold)
                for feature in features
                for threshold in range(12)
            )
            if depth < 3
            else 0
        )
        is_left = rows[:, tree.feature[node]] <= tree.threshold[node]
        assert (
            compute_gain(is_left) == pytest.approx(best_gain) == tree.gain[node]
            and tree.n_rows[node] == node_mask.sum()
        )
        if best_gain:
            check_subtree(tree.child[node], node_mask & is_left, depth + 1)
            check_subtree(tree.child[node] + 1, node_mask & ~is_left, depth + 1)
        else:
            assert (tree.leaves(bins, np.flatnonzero(node_mask)) == node).all()

    check_subtree(0, is_sampled, 0)


def test_boosting_uses_32_partitions_regardless_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_VALUES_PER_TASK", 1000)
    df = spark.range(16_000).selectExpr("id", "sin(id) AS a", "cos(1.7 * id) AS b")
    df = df.selectExpr("*", "int(a * a + b * b > 0.5) + int(a > b + 0.8) AS y")

    def fit_and_predict(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        data = TrainingSet.of(df, ["id"], ["a", "b"], ["y"])
        assert data.rows.rdd.getNumPartitions() == 32
        return to_sorted_pandas(
            fit_classifier(data, "y", BoostingSettings(n_trees=32)).transform(df), "id"
        )

    scored_2_cores = fit_and_predict(2)
    scored_64_cores = fit_and_predict(64)
    np.testing.assert_allclose(
        np.stack(scored_2_cores.probs), np.stack(scored_64_cores.probs), atol=1e-9
    )
    assert (
        np.stack(scored_2_cores.probs).argmax(axis=1) == scored_2_cores.y
    ).mean() > 0.95


def test_best_score_index_respects_metric_direction():
    scores = [None, 0.9, 0.2, 0.9, 0.2]
    assert (
        best_score_index(scores, True),
        best_score_index(scores, False),
        best_score_index([None, None], True),
    ) == (1, 2, 0)


def test_auc_handles_narrow_score_range(spark):
    labels_df = spark.range(4000).selectExpr("id", "id % 3 = 0 AS hit")
    df = labels_df.selectExpr("*", "0.5 + 1e-9 * round(sin(id) + int(hit), 3) AS p")
    pdf = to_sorted_pandas(df, "id")
    expected = pairwise_auc(pdf.hit, pdf.p)
    assert roc_auc(df, F.col("hit"), F.col("p")).first() == (
        1334,
        2666,
        pytest.approx(expected, abs=1e-12),
    )
    assert roc_auc_approx(df, F.col("hit"), F.col("p")).first() == (
        1334,
        2666,
        pytest.approx(expected, abs=0.003),
    )


def test_partition_sums_with_tree_aggregation(spark):
    def count_and_sum(batches):
        return sum(
            (
                np.array([batch.num_rows, batch["id"].to_numpy().sum()])
                for batch in batches
            ),
            np.zeros(2),
        )

    assert sum_over_partitions(
        spark.range(7, numPartitions=9), count_and_sum, fan_in=3
    ).tolist() == [7, 21]
