"""Test that random forests skip the split search for pure (single-class) nodes."""

import numpy as np

from featuremill.models import bagging
from featuremill.models.blocks import Block, FitSpec
from featuremill.models.settings import UNLIMITED_DEPTH, LargeForestSettings
from featuremill.models.tree_growth import TreeBuilder


def test_pure_nodes_are_skipped_without_changing_the_tree(monkeypatch):
    row_ids = np.arange(2000)
    bins = np.random.default_rng(0).integers(33, size=(4, 2000), dtype=np.uint8)
    block = Block(
        row_ids,
        row_ids.astype(np.uint64),
        bins,
        (bins[:1] // 8 + bins[1:2] // 5) % 3.0,
        None,
        None,
    )
    spec = FitSpec(
        LargeForestSettings(max_depth=UNLIMITED_DEPTH),
        [0.7, 1.0, 1.9],
        2000,
        2400.0,
        np.zeros((4, 256), np.uint8),
    )
    searched_nodes = []
    results = []
    original_split = TreeBuilder.split
    monkeypatch.setattr(
        TreeBuilder,
        "split",
        lambda self, splits: searched_nodes[-1].extend(self.open)
        or original_split(self, splits),
    )
    for overrides in ({}, {"by_class": False}):
        searched_nodes.append([])
        builder = bagging._create_tree_builder(spec, 0)
        builder.rules = builder.rules._replace(**overrides)
        builder.grow(bagging._bootstrap_sample(block, spec, 0))
        results.append(tuple(builder.finished()))
    np.testing.assert_equal(*results)
    assert len(searched_nodes[0]) < 0.75 * len(searched_nodes[1])
