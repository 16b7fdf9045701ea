"""Tests that tree growth policies and regularisation match a brute-force split search, regardless of partitioning."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from featuremill.models import tree_growth, trees
from featuremill.models.blocks import TASK_BYTES_SETTING
from featuremill.models.histograms import combine_histograms
from featuremill.models.sampling import row_random_values, row_weights
from featuremill.models.settings import (
    BAYESIAN,
    BEST_FIRST,
    BY_GRADIENT,
    GROWTH_POLICIES,
    SYMMETRIC,
    BoostingSettings,
    LargeForestSettings,
)
from featuremill.models.tree_growth import (
    Histogram,
    GradientBatch,
    TreeConstraints,
    TreeBuilder,
    read_trees,
)
from featuremill.models.tree_table import ROUTER_BUNDLE
from featuremill.models.trees import (
    TrainingSet,
    TreeModel,
    boost_regressors,
    fit_classifier,
    fit_classifiers,
)
from tests.support import setting

N_FEATURES, N_BINS, N_ROWS = 4, 8, 600
CANDIDATE_SPLITS = list(product(range(N_FEATURES), range(N_BINS)))
TREE_PARAMS = TreeConstraints(
    N_BINS, max_depth=30, min_leaf=4, n_drawn=N_FEATURES, penalty=1.0
)

BOOSTING_VARIANTS = [
    BoostingSettings(
        n_trees=2,
        max_depth=4,
        max_leaves=5,
        growth=BEST_FIRST,
        sampling=BAYESIAN,
        split_noise=9.0,
    ),
    BoostingSettings(
        n_trees=2,
        max_depth=3,
        growth=SYMMETRIC,
        sampling=BY_GRADIENT,
        row_share=0.2,
        split_noise=9.0,
    ),
    BoostingSettings(
        n_trees=3, max_depth=2, row_share=0.5, trees_per_draw=2, step_penalty=20.0
    ),
]


def make_training_data(seed, n_outputs=1):
    rng = np.random.default_rng(seed)
    bins = rng.integers(N_BINS, size=(N_FEATURES, N_ROWS), dtype=np.uint8)
    signal = (bins[0] > 5) * (bins[1] * 1.0 - bins[2])
    terms = np.vstack(
        [rng.uniform(0.5, 1.5, N_ROWS), signal + rng.normal(size=(n_outputs, N_ROWS))]
    )
    return GradientBatch(bins, np.arange(N_ROWS), np.rint(terms * 2**20) / 2**20)


def build_tree(rules, batch):
    builder = TreeBuilder(rules, np.arange(N_FEATURES), len(batch.terms) - 1, seed=0)
    builder.grow(batch)
    return builder.finished()


def compute_leaf_value_and_score(rules, batch, rows):
    hessian, *gradients = batch.terms[:, rows].sum(axis=1)
    shrunk_gradients = np.sign(gradients) * np.maximum(
        np.abs(gradients) - rules.step_penalty, 0
    )
    return shrunk_gradients / (
        hessian + rules.penalty
    ), shrunk_gradients @ shrunk_gradients / (hessian + rules.penalty)


def evaluate_split(rules, batch, rows, split):
    """Return the split's gain and each child's row indices, or ``(0, [rows])`` if it violates a constraint."""
    goes_left = batch.bins[split[0], rows] <= split[1]
    children = [rows[goes_left], rows[~goes_left]]
    gain = (
        sum(compute_leaf_value_and_score(rules, batch, child)[1] for child in children)
        - compute_leaf_value_and_score(rules, batch, rows)[1]
    )
    is_valid = (
        min(map(len, children)) >= rules.min_leaf
        and len(rows) >= rules.min_split
        and gain > rules.min_gain
    )
    return (gain, children) if is_valid else (0, [rows])


def assert_has_leaves(tree, expected_leaves, rules, batch):
    leaf_ids = tree.leaves(batch.bins)
    assert {tuple(np.flatnonzero(leaf_ids == node)) for node in set(leaf_ids)} == set(
        map(tuple, expected_leaves)
    )
    assert len(tree.child) == 2 * len(expected_leaves) - 1
    for rows in expected_leaves:
        np.testing.assert_allclose(
            tree.value[:, leaf_ids[rows[0]]],
            compute_leaf_value_and_score(rules, batch, rows)[0],
        )
        assert tree.n_rows[leaf_ids[rows[0]]] == len(rows)
    scores = [
        compute_leaf_value_and_score(rules, batch, rows)[1]
        for rows in [batch.rows, *expected_leaves]
    ]
    assert tree.gain.sum() == pytest.approx(sum(scores[1:]) - scores[0])


@pytest.mark.parametrize("max_leaves", [1, 2, 7, 24, 1000])
@pytest.mark.parametrize(
    "limits", [{}, {"step_penalty": 6.0, "min_gain": 0.1}, {"min_split": 60}]
)
def test_best_first_trees_match_brute_force_leaf_wise_search(max_leaves, limits):
    rules = TREE_PARAMS._replace(growth=BEST_FIRST, max_leaves=max_leaves, **limits)
    batch = make_training_data(max_leaves, 2)

    def find_best_split(rows):
        return (
            *max(
                (
                    evaluate_split(rules, batch, rows, split)
                    for split in CANDIDATE_SPLITS
                ),
                key=lambda result: result[0],
            ),
            rows,
        )

    leaves = [find_best_split(batch.rows)]
    while len(leaves) < max_leaves and leaves[-1][0]:
        leaves = sorted(
            [*leaves[:-1], *map(find_best_split, leaves[-1][1])],
            key=lambda leaf: leaf[0],
        )
    assert_has_leaves(
        build_tree(rules, batch), [rows for *_, rows in leaves], rules, batch
    )


def test_best_first_has_higher_gain_than_level_wise_with_one_pass_per_level(
    monkeypatch,
):
    rules = TREE_PARAMS._replace(max_leaves=24)
    batch = make_training_data(0)
    open_node_counts = []
    original_split = TreeBuilder.split
    level_wise_tree = build_tree(rules, batch)
    monkeypatch.setattr(
        TreeBuilder,
        "split",
        lambda builder, splits: open_node_counts.append(len(builder.open))
        or original_split(builder, splits),
    )
    assert (
        build_tree(rules._replace(growth=BEST_FIRST), batch).gain.sum()
        > level_wise_tree.gain.sum()
    )
    assert len(open_node_counts) < 24 / 2 and max(open_node_counts) <= 24


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("limits", [{}, {"step_penalty": 3.0, "min_leaf": 25}])
def test_symmetric_trees_match_brute_force_search_per_level(seed, limits):
    rules = TREE_PARAMS._replace(growth=SYMMETRIC, max_depth=5, **limits)
    batch = make_training_data(seed, 1 + seed)
    leaves = [batch.rows]
    for _ in range(rules.max_depth):
        candidate_levels = (
            [evaluate_split(rules, batch, rows, split) for rows in leaves]
            for split in CANDIDATE_SPLITS
        )
        leaves = [
            rows
            for _, children in max(
                candidate_levels, key=lambda level: sum(gain for gain, _ in level)
            )
            for rows in children
        ]
    tree = build_tree(rules, batch)
    assert_has_leaves(tree, leaves, rules, batch)
    assert (
        len(set(zip(tree.feature[tree.gain > 0], tree.threshold[tree.gain > 0])))
        <= rules.max_depth
    )


@pytest.mark.parametrize("growth", GROWTH_POLICIES)
def test_noise_changes_splits_within_constraints_regardless_of_feature_chunking(
    growth, monkeypatch
):
    rules = TREE_PARAMS._replace(
        growth=growth, max_depth=4, max_leaves=9, min_gain=0.5, noise=300.0
    )
    batch = make_training_data(1)
    noisy_tree = build_tree(rules, batch)
    leaf_ids = noisy_tree.leaves(batch.bins)
    assert_has_leaves(
        noisy_tree,
        [np.flatnonzero(leaf_ids == node) for node in set(leaf_ids)],
        rules,
        batch,
    )
    assert noisy_tree.gain.sum() < build_tree(rules._replace(noise=0), batch).gain.sum()
    assert (
        noisy_tree.n_rows.min() >= rules.min_leaf
        and noisy_tree.gain[np.isfinite(noisy_tree.threshold)].min() > rules.min_gain
    )
    monkeypatch.setattr(tree_growth, "VALUES_PER_STEP", 1)
    np.testing.assert_equal(tuple(build_tree(rules, batch)), tuple(noisy_tree))


@pytest.mark.parametrize("outputs", [1, 3])
@pytest.mark.parametrize(
    "limits", [{}, {"max_leaves": 7}, {"min_leaf": 60}, {"noise": 9.0}]
)
@pytest.mark.parametrize("growth", GROWTH_POLICIES)
def test_histogram_subtraction_scans_fewer_rows_and_builds_same_tree(
    growth, limits, outputs, monkeypatch
):
    rules = TREE_PARAMS._replace(growth=growth, max_depth=6, **limits)
    batch = make_training_data(3, outputs)
    build_histogram = Histogram.of
    entry_counts = []
    results = []
    monkeypatch.setattr(
        Histogram,
        "of",
        lambda cells, *args: entry_counts[-1].append(len(cells))
        or build_histogram(cells, *args),
    )
    for max_cells, rows_per_cell in [
        (0, 0),
        (10**6, 0),
        (10**6, 20),
        (2 * N_FEATURES * N_BINS, 0),
    ]:
        monkeypatch.setattr(tree_growth, "MAX_KEPT_CELLS", max_cells)
        monkeypatch.setattr(tree_growth, "ROWS_PER_KEPT_CELL", rows_per_cell)
        entry_counts.append([])
        results.append(build_tree(rules, batch))
    for tree, counts in zip(results[1:], entry_counts[1:]):
        np.testing.assert_equal(tuple(tree), tuple(results[0]))
        assert sum(counts) < sum(entry_counts[0])


@pytest.mark.parametrize(("most_bytes", "passed_on"), [(1 << 20, 2), (0, 10)])
def test_task_combines_histograms_within_memory_limit(most_bytes, passed_on):
    bins, rows, terms = make_training_data(0)
    partial_histograms = [
        ((i % 2, 0), Histogram.of(bins[0, i::10], terms[:, i::10], N_BINS))
        for i in range(10)
    ]
    combined = list(combine_histograms(partial_histograms, most_bytes))
    assert len(combined) == passed_on
    for tree_id in range(2):
        total = sum(
            histogram.to_dense(1, N_BINS)
            for key, histogram in combined
            if key == (tree_id, 0)
        )
        expected = Histogram.of(
            bins[0, rows % 2 == tree_id], terms[:, rows % 2 == tree_id], N_BINS
        )
        np.testing.assert_array_equal(total, expected.to_dense(1, N_BINS))


def test_row_weights_are_unbiased_and_retain_high_error_rows():
    settings = BoostingSettings(sampling=BY_GRADIENT, row_share=0.1)
    errors = np.tile([0, 0.4, 3], 100_000)
    random_values = row_random_values(
        settings, np.arange(len(errors), dtype=np.uint64), tree_no=0
    )
    weights = row_weights(settings, random_values, errors).reshape(-1, 3)
    assert weights.mean(axis=0) == pytest.approx([1, 1, 1], abs=0.03)
    assert (weights > 0).mean(axis=0) == pytest.approx([0.1, 0.4, 1], abs=0.01)
    bayesian_weights = row_weights(
        replace(settings, sampling=BAYESIAN), random_values, errors
    )
    assert (bayesian_weights.mean(), bayesian_weights.var()) == pytest.approx(
        (1, 1), abs=0.02
    )


@pytest.mark.parametrize(
    "wrong",
    [{"growth": "wide"}, {"sampling": ""}, {"step_penalty": -1}, {"trees_per_draw": 0}],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        BoostingSettings(**wrong)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(3000, numPartitions=2).selectExpr(
        "id", "sin(id) AS a", "cos(1.7 * id) AS b"
    )
    return features_df.selectExpr(
        "*",
        "int(a * a + b * b > 0.5) + int(a > b + 0.8) AS y",
        "1e9 * a * exp(b) AS amount",
    )


@pytest.fixture(scope="module")
def data(rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(trees, "MAX_VALUES_PER_TASK", 1500)
        return TrainingSet.of(rows, ["id"], ["a", "b"], ["y", "amount"])


@pytest.mark.parametrize(
    ("fit", "label"), [(fit_classifiers, "y"), (boost_regressors, "amount")]
)
def test_distributed_fit_matches_single_task_for_all_growth_and_sampling_policies(
    spark, rows, data, fit, label, tmp_path
):
    single_task_models = fit(data, label, BOOSTING_VARIANTS)
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_models = fit(data, label, BOOSTING_VARIANTS)
    for expected, actual in zip(single_task_models, distributed_models):
        np.testing.assert_equal(
            list(map(tuple, expected.member.trees)),
            list(map(tuple, actual.member.trees)),
        )
        assert actual.curve[-1]["train_loss"] < actual.curve[0]["train_loss"]
    first_size, second_size, third_size = (
        tree.n_rows[0] for tree in distributed_models[2].member.trees
    )
    assert (
        data.binned().rdd.getNumPartitions() == 4
        and first_size == second_size != third_size
    )

    distributed_models[0].save(spark, str(tmp_path))
    reloaded = TreeModel.load(spark, str(tmp_path))
    assert BoostingSettings(**reloaded.settings) == BOOSTING_VARIANTS[0]
    assert (
        reloaded.transform(rows)
        .exceptAll(single_task_models[0].transform(rows))
        .isEmpty()
    )


def test_forest_respects_min_split_size(data):
    forest = fit_classifier(
        data, "y", LargeForestSettings(n_trees=3, max_depth=40, min_split=50)
    ).member
    fitted_trees = read_trees(
        forest.pieces.where(f"bundle != {ROUTER_BUNDLE}").toArrow()
    )
    assert (
        50
        <= min(tree.n_rows[np.isfinite(tree.threshold)].min() for tree in fitted_trees)
        < 70
    )
