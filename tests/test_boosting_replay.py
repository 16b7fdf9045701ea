"""Each tree level in boosting processes only the rows needed for its histograms."""

import numpy as np
import pytest

from featuremill.models import boosting
from featuremill.models.blocks import LEARN, VALIDATE, Block, FitSpec
from featuremill.models.settings import SAMPLING_METHODS, BoostingSettings
from featuremill.models.tree_growth import Tree


@pytest.mark.parametrize("sampling", SAMPLING_METHODS)
def test_previous_trees_score_only_rows_in_smaller_sibling_nodes(sampling, monkeypatch):
    rows = np.arange(3000)
    bins = np.random.default_rng(0).integers(256, size=(3, 3000), dtype=np.uint8)
    roles = np.where(rows % 5, LEARN, VALIDATE)[None]
    labels = (bins[:1] // 90 + bins[1:2] // 200) % 3.0
    block = Block(
        rows, rows.astype(np.uint64), bins, labels, roles, np.zeros((1, 3, 3000))
    )
    bin_lookup = np.tile(np.arange(256, dtype=np.uint8) // 8, (3, 1))
    spec = FitSpec(
        BoostingSettings(row_share=0.8, sampling=sampling),
        [1.0] * 3,
        2400,
        2400.0,
        bin_lookup,
    )
    full_margins, first_builder, second_builder = boosting.BlockMargins(
        block.take(rows), 0, spec
    ), *(boosting._create_tree_builder(spec, i) for i in (0, 1))
    first_builder.grow(full_margins.lesson(0))
    full_margins.add(first_builder.finished())

    def build_histogram(batch):
        return dict(
            second_builder.histograms(
                batch, second_builder.tree.leaves(batch.bins, batch.rows), 3
            )
        )[0]

    second_builder.split(
        [second_builder.examine(0, 3, build_histogram(full_margins.lesson(1)), None)]
    )
    scored_row_counts = []
    original_predict = Tree.predict
    monkeypatch.setattr(
        Tree,
        "predict",
        lambda tree, batch_bins: scored_row_counts.append(batch_bins.shape[1])
        or original_predict(tree, batch_bins),
    )
    ((_, batch),) = boosting._iter_gradient_batches(
        {0: boosting.Run(spec, 0, [first_builder.finished()])},
        {0: second_builder},
        block,
    )
    np.testing.assert_equal(
        tuple(build_histogram(batch)), tuple(build_histogram(full_margins.lesson(1)))
    )
    assert len(scored_row_counts) == 1 and scored_row_counts[0] < 1500
