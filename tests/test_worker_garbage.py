"""Tests that workers exclude loaded modules from the garbage collection that follows each per-level task."""

import gc

import numpy as np

from featuremill.models.blocks import Block
from featuremill.models.histograms import split_level
from featuremill.models.tree_growth import TreeConstraints, TreeBuilder


def test_split_level_freezes_gc_on_workers_but_not_on_driver(spark):
    worker_freeze_count = spark.sparkContext.accumulator(0)
    driver_freeze_count = gc.get_freeze_count()
    blocks = spark.sparkContext.parallelize([Block(*np.zeros((6, 1)))], 1)
    builder = TreeBuilder(TreeConstraints(2, 1, 1, n_drawn=1), np.arange(1), 1, seed=0)
    split_level(
        blocks,
        {0: builder},
        lambda _: worker_freeze_count.add(gc.get_freeze_count()) or (),
    )
    assert (
        worker_freeze_count.value > 10_000
        and gc.get_freeze_count() == driver_freeze_count
    )
