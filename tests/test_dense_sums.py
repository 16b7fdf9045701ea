"""Test that dense histogram aggregation uses few passes and matches the reference sums and trees."""

import numpy as np
import pytest

from featuremill.models import dense_sums, tree_growth
from featuremill.models.settings import GROWTH_POLICIES
from featuremill.models.tree_growth import GradientBatch, TreeConstraints, TreeBuilder


def make_large_training_data(outputs, n_bins, is_weighted=True, size=20_000):
    rng = np.random.default_rng(outputs)
    bins = rng.integers(n_bins, size=(5, size), dtype=np.uint8)
    hessians = rng.integers(1, 64, size) / 64 if is_weighted else np.ones(size)
    gradients = rng.integers(-64, 64, (outputs, size)) / 64 + (bins[0] > bins[1])
    return GradientBatch(bins, np.arange(size), np.vstack([hessians, gradients]))


@pytest.mark.parametrize(
    ("outputs", "is_weighted"), [(1, False), (1, True), (2, False), (4, True)]
)
@pytest.mark.parametrize(
    ("n_slots", "n_bins"), [(1, 2), (1, 16), (3, 33), (1, 256), (300, 256)]
)
def test_dense_sums_match_bincount_per_feature_and_term(
    outputs, is_weighted, n_slots, n_bins
):
    bins, rows, terms = make_large_training_data(
        outputs, n_bins, is_weighted, size=270_000
    )
    actual = dense_sums.dense_sums(bins, rows % n_slots, terms, n_slots, n_bins)
    for column, sums in zip(bins, actual, strict=True):
        expected = [
            np.bincount(rows % n_slots * n_bins + column, term, n_slots * n_bins)
            for term in (None, *terms)
        ]
        np.testing.assert_array_equal(sums.reshape(len(sums), -1), expected)


def test_each_pass_aggregates_two_features_and_two_terms(monkeypatch):
    calls, original_sweep = [], dense_sums._sweep
    monkeypatch.setattr(
        dense_sums, "_sweep", lambda *args: calls.append(args) or original_sweep(*args)
    )
    TreeBuilder(TreeConstraints(33, 1, 1, n_drawn=4), np.arange(4), 4, seed=0).grow(
        make_large_training_data(4, 33)
    )
    assert len(calls) == 2 * 3


@pytest.mark.parametrize(
    "changes",
    [
        *({"growth": policy} for policy in GROWTH_POLICIES),
        {"n_drawn": 3, "per_node": True},
    ],
)
@pytest.mark.parametrize("step", [1, -1, 2])
def test_dense_and_sparse_histograms_produce_identical_trees(
    changes, step, monkeypatch
):
    (bins, rows, terms), constraints, results = (
        make_large_training_data(3, 17),
        TreeConstraints(17, 6, 5, 5, max_leaves=20)._replace(**changes),
        [],
    )
    for dense_rows in (1, 1 << 30):
        monkeypatch.setattr(tree_growth, "DENSE_ROWS", dense_rows)
        builder = TreeBuilder(constraints, np.arange(5), 3, seed=1)
        builder.grow(GradientBatch(bins, rows[::step], terms[:, ::step]))
        results.append(tuple(builder.finished()))
    np.testing.assert_equal(*results)
