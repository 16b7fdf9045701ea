"""Test that tree models meet quality thresholds on the largest shared tables, which have no injected patterns."""

import numpy as np
from featuremill.plans.market.batchwise import market_batchwise_training
from featuremill.sources.tables import read_table
from tests.support import data_folder, to_sorted_pandas


def test_surge_f1_exceeds_threshold_for_every_batch(spark):
    assert (
        to_sorted_pandas(
            market_batchwise_training(spark, data_folder("sf0.1")), "batch_no"
        ).f1.min()
        > 0.3
    )
