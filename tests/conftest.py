"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import pytest

from featuremill.runtime import build_session
from tests.odd_tables import write_edge_case_tables
from tests.planted_tables import write_synthetic_tables
from tests.support import data_folder

# Favour throughput over short GC pauses. The huge pages option is ignored on platforms that do not support it.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("featuremill-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shared_dir() -> str:
    """Return the folder of shared input tables, each with a few thousand rows."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write small edge-case tables and return their folder."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory) -> str:
    """Write small synthetic tables with learnable labels and return their folder."""
    folder = tmp_path_factory.mktemp("planted")
    write_synthetic_tables(folder)
    return str(folder)
