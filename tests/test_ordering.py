"""Test ordering operators against pandas on skewed groups, including one with a null key."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from featuremill.operators.ordering import (
    BLOCK,
    get_keys_at_positions,
    plan_blocks,
    with_position,
    with_running_aggregates,
)
from tests.support import to_sorted_pandas


@pytest.fixture(scope="module")
def series() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    size = 6000
    return pd.DataFrame(
        {
            "name": rng.choice(
                ["long", None, "short", "tiny"], size, p=[0.6, 0.38, 0.019, 0.001]
            ),
            "time": np.cumsum(rng.choice([1, 2, 10**12], size)) - 10**14,
            "value": rng.normal(1e4, 1, size),
        }
    )


@pytest.fixture(scope="module")
def table(spark, series):
    return (
        spark.createDataFrame(series.sample(frac=1, random_state=0))
        .repartition(5)
        .cache()
    )


def test_large_groups_are_split_into_small_consecutive_blocks(table):
    block_plan = plan_blocks(table, ["name"], ["time"], min_rows=40)
    blocks = to_sorted_pandas(
        block_plan.assign(table).withColumnRenamed(BLOCK, "block"), "time"
    )
    sizes = blocks[blocks.name == "long"].groupby("block").size()
    assert blocks[blocks.name == "long"].block.is_monotonic_increasing
    assert list(sizes.index) == list(range(sizes.index[0], sizes.index[-1] + 1))
    assert sizes.iloc[:-1].min() >= 40 and sizes.max() < len(blocks) / 8
    assert set(blocks[blocks.name == "short"].block) == {0}


def test_positions_within_groups(table, series):
    result = to_sorted_pandas(with_position(table, ["name"], ["time"]), "time")
    groups = series.groupby("name", dropna=False)
    assert list(result.position) == list(groups.cumcount())
    assert list(result.group_size) == list(groups.time.transform("size"))


@pytest.mark.parametrize("copies", [2, 5000])
def test_with_position_deduplicates_regardless_of_duplicate_count(
    table, series, copies
):
    duplicates_df = table.where(F.col("time") == series.time[7]).selectExpr(
        "*", f"explode(sequence(1, {copies})) copy"
    )
    input_df = table.union(duplicates_df.drop("copy"))
    assert plan_blocks(input_df, [], ["time"]).has_heavy_copies == (copies > 2)
    assert list(
        to_sorted_pandas(
            with_position(input_df, [], ["time"], drop_copies=True), "time"
        ).position
    ) == list(series.index)


def test_running_aggregates_cross_block_boundaries(table, series):
    aggregates = {
        "total": ("sum", "value"),
        "low": ("min", "value"),
        "peak": ("max", "if(value > 10003, value, NULL)"),
    }
    result = to_sorted_pandas(
        with_running_aggregates(table, ["name"], ["time"], **aggregates), "time"
    )
    values = series.groupby("name", dropna=False).value
    np.testing.assert_allclose(
        result.total, values.transform(lambda group: group.cumsum().shift())
    )
    np.testing.assert_array_equal(
        result.low, values.transform(lambda group: group.cummin().shift())
    )
    expected_max = values.transform(
        lambda group: group.where(group > 10003).cummax().ffill().shift()
    )
    np.testing.assert_array_equal(result.peak, expected_max)


def test_keys_at_positions(table, series):
    keys = get_keys_at_positions(table, ["time"], [0, 4321, 10**6])
    assert {position: row.time for position, row in keys.items()} == {
        0: series.time[0],
        4321: series.time[4321],
    }
    assert get_keys_at_positions(table.limit(0), ["time"], [0]) == {}
