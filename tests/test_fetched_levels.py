"""Test per-level histograms that are aggregated across partitions and collected in a single stage."""

import numpy as np

from featuremill.models.blocks import Block
from featuremill.models.histograms import split_level
from featuremill.models.tree_growth import GradientBatch, TreeConstraints, TreeBuilder
from tests.test_dense_sums import make_large_training_data


def test_large_partitions_skip_sparse_histograms_and_match_local_tree(spark):
    bins, rows, terms = full_batch = make_large_training_data(
        1, 12, is_weighted=False, size=240_000
    )
    local_builder, distributed_builder = (
        TreeBuilder(TreeConstraints(256, 2, 1, n_drawn=5), np.arange(5), 1, seed=0)
        for _ in range(2)
    )
    local_builder.grow(full_batch)
    block = Block(rows, rows, bins, terms, rows[None], terms[None])
    blocks_rdd = spark.sparkContext.parallelize(list(block.pieces(block.n_bytes)), 2)
    distributed_builder.histograms = None
    while len(distributed_builder.open):
        split_level(
            blocks_rdd,
            {0: distributed_builder},
            lambda chunk: [
                (
                    0,
                    GradientBatch(
                        chunk.columns, np.arange(len(chunk.ids)), chunk.labels
                    ),
                )
            ],
        )
    np.testing.assert_equal(
        tuple(distributed_builder.finished()), tuple(local_builder.finished())
    )
