"""Test that boosting passes do not reserialize static data or repeat worker initialization."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from featuremill.models import boosting, histograms
from featuremill.models.blocks import TASK_BYTES_SETTING, Block
from featuremill.models.settings import BoostingSettings
from featuremill.models.tree_growth import TreeConstraints, TreeBuilder
from featuremill.models.trees import TrainingSet, fit_classifiers, plan_classifier
from tests.support import setting
from tests.test_tree_learning import assert_same_trees


def test_task_closure_excludes_bin_lookup_tables(spark, monkeypatch):
    features_expr = "transform(sequence(1, 20), place -> sin(id * place)) AS wide"
    data = TrainingSet.of(
        spark.range(300).selectExpr("id", features_expr, "int(sin(id) > 0) AS y"),
        ["id"],
        ["wide"],
        ["y"],
    )
    candidates = [
        BoostingSettings(n_trees=2, max_depth=2, max_bins=max_bins)
        for max_bins in (7, 32)
    ]
    payloads = []

    def record_closure_and_split(blocks_rdd, builders, batch_fn):
        payloads.append(cloudpickle.dumps(batch_fn))
        histograms.split_level(blocks_rdd, builders, batch_fn)

    single_task_models = fit_classifiers(data, "y", candidates)
    monkeypatch.setattr(boosting, "split_level", record_closure_and_split)
    with setting(spark, TASK_BYTES_SETTING, 0):
        distributed_models = fit_classifiers(data, "y", candidates)
    lookup_tables = [
        plan_classifier(data, "y", {0: 1, 1: 1}, candidate).goal.lookup.tobytes()
        for candidate in candidates
    ]
    assert {table in payload for table in lookup_tables for payload in payloads} == {
        False
    }
    for pair in zip(distributed_models, single_task_models, strict=True):
        assert_same_trees(*pair)


def test_shuffle_aggregation_initializes_workers(spark, monkeypatch):
    init_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(histograms, "FETCHED_BYTES", 0)
    monkeypatch.setattr(histograms, "_settle_worker", lambda: init_count.add(1))
    blocks_rdd = spark.sparkContext.parallelize([Block(*np.zeros((6, 1)))], 1)
    histograms.split_level(
        blocks_rdd,
        {0: TreeBuilder(TreeConstraints(2, 1, 1, n_drawn=1), np.arange(1), 1, seed=0)},
        lambda _: (),
    )
    assert init_count.value == 1


def test_worker_initializes_once_without_package_installed(tmp_path):
    script = """
import gc, pickle, sys
sys.modules["featuremill"], gc.freeze, sent = None, lambda: print("frozen"), sys.stdin.buffer.read()
for task in range(2):
    pickle.loads(sent)()
"""
    payload = cloudpickle.dumps(histograms._settle_worker)
    assert subprocess.check_output(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path
    ).split() == [b"frozen"]
