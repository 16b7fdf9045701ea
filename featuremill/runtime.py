"""Spark session setup, reliable checkpointing and partition sizing."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, so very wide projections run faster as several short ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

CONCURRENT_JOBS = 8

# Iterative training runs hundreds of stages, so tasks must amortise scheduling overhead and still fit in memory.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000
SMALL_FIT_TASKS = 32


def build_session(
    app_name: str = "featuremill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's recommended configuration, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="featuremill-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for jobs with no output directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_table(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet so that Spark has accurate size statistics for iterative joins.

    Spark estimates a join's size as the product of its input sizes, and a plain :func:`checkpoint` keeps that
    estimate. In a loop, the estimate quickly grows to millions of digits and stalls the planner.
    """
    path = new_scratch_path(df.sparkSession, "checkpoint")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def spread(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core for expensive per-row work, shuffling only if it has fewer."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def repartition_for_training(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
    max_rows_per_task: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort ``df`` by a hash of ``keys``, then checkpoint it. ``n_rows`` is the row count of ``df``.

    Training seeds its sampling per partition, so reproducible results need a layout that is independent of the cluster.
    """
    n_partitions = max(
        1,
        min(SMALL_FIT_TASKS, n_rows // min_rows_per_task),
        math.ceil(n_rows / max_rows_per_task),
    )
    shuffled = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _draw").repartition(
        n_partitions, "_draw"
    )
    return checkpoint(shuffled.sortWithinPartitions("_draw", *keys).drop("_draw"))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item in a thread pool, keeping executors busy during scheduling gaps."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run zero-argument callables with :func:`map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
