"""Test that fitted trees score a block's shared bins directly and only features used by the current level are rebinned."""

import numpy as np
import pytest

from featuremill.models import boosting
from featuremill.models.blocks import LEARN, Block, FitSpec
from featuremill.models.settings import BoostingSettings


def make_block_and_boosting_run(max_bins, size=2000, n_features=60):
    """Build a block and a three-tree boosting run with different bin edges for each feature."""
    rng = np.random.default_rng(max_bins)
    row_ids = np.arange(size)
    bins = rng.integers(256, size=(n_features, size), dtype=np.uint8)
    labels = (bins[:1] // 90 + bins[1:2] // 200) % 2.0
    roles = np.full((1, size), LEARN)
    bin_edges = [np.sort(rng.permutation(255)[:max_bins]) for _ in range(n_features)]
    lookup = np.array(
        [edges.searchsorted(np.arange(256)) for edges in bin_edges], np.uint8
    )
    spec = FitSpec(
        BoostingSettings(max_depth=6, max_bins=max_bins, level_share=0.1),
        [1.0] * 2,
        size,
        float(size),
        lookup,
    )
    block = Block(
        row_ids, row_ids.astype(np.uint64), bins, labels, roles, np.zeros((1, 1, size))
    )
    margins = boosting.BlockMargins(block.for_fit(0), 0, spec)
    run = boosting.Run(spec, 0, [])
    for tree_index in range(3):
        builder = boosting._create_tree_builder(spec, tree_index)
        builder.grow(margins.lesson(tree_index))
        run.trees.append(builder.finished(0.1))
        margins.add(run.trees[-1])
    return block, run


@pytest.mark.parametrize("size", [300, 9000])
@pytest.mark.parametrize("max_bins", [1, 32, 255])
def test_margins_match_predictions_on_rebinned_features(max_bins, size):
    block, run = make_block_and_boosting_run(max_bins, size)
    rebinned = np.take_along_axis(run.goal.lookup, block.columns, axis=1)
    np.testing.assert_array_equal(run.goal.own_bins(block.columns), rebinned)
    (updated_block,) = boosting._update_margins({0: run}, [block])
    np.testing.assert_array_equal(
        updated_block.margins[0], sum(tree.predict(rebinned) for tree in run.trees)
    )


def test_only_features_used_by_current_tree_are_rebinned(monkeypatch):
    (block, run), rebinned_features, original_own_bins = (
        make_block_and_boosting_run(32),
        [],
        FitSpec.own_bins,
    )
    builder = boosting._create_tree_builder(run.goal, 3)
    monkeypatch.setattr(
        FitSpec,
        "own_bins",
        lambda *args: rebinned_features.extend(args[-1]) or original_own_bins(*args),
    )
    list(boosting._iter_gradient_batches({0: run}, {0: builder}, block))
    list(boosting._iter_staged_margins({0: run}, [block.for_fit(0)]))
    list(boosting._update_margins({0: run}, [block]))
    assert sorted(rebinned_features) == sorted(builder.features_read())
