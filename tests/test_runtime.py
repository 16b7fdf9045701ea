"""Test the CLI, the shared directory and the query plans that read the most data."""

from types import SimpleNamespace

import pytest

from featuremill import cli
from featuremill.plans.market.panel import (
    market_family_stats,
    market_lag_signals,
    market_unpivot_metrics,
)
from featuremill.plans.spans.dataset import span_locate
from featuremill.runtime import checkpoint_as_table, new_scratch_path, get_shared_dir
from featuremill.sources.tables import read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_cli_parses_numeric_options():
    options = cli.build_parser().parse_args(
        ["market_ward_clusters", "--data-dir", "x", "--fine-clusters", "1000"]
    )
    assert (options.fine_clusters, options.iterations) == (1000, 10)


def test_cli_runs_a_query(spark, shared_dir, tmp_path):
    cli.main(
        ["span_locate", "--data-dir", shared_dir, "--result-dir", f"{tmp_path}/result"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == span_locate(spark, shared_dir).count()
    )


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "query",
    [market_lag_signals, market_family_stats, market_unpivot_metrics],
)
def test_row_features_avoid_shuffles_and_python_udfs(spark, shared_dir, capsys, query):
    plan = get_query_plan(query(spark, shared_dir), capsys)
    assert "Exchange" not in plan and "Python" not in plan


def test_size_estimates_stay_bounded_across_repeated_checkpoints(spark):
    df = spark.range(5, numPartitions=1)
    for _ in range(5):
        df = checkpoint_as_table(df.join(df.toDF("id"), "id"))
    assert (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= 1 << 20
    )
    assert sorted(row.id for row in df.collect()) == list(range(5))
