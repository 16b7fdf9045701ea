"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from featuremill.runtime import map_concurrently
from featuremill.sources.schemas import SCHEMAS


def data_folder(scale_factor: str) -> str:
    """Return the directory of the shared test tables for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def on_odd_and_shared_tables(check: Callable[[SparkSession, str], None]) -> Callable:
    """Create a test that runs ``check`` concurrently on the edge-case tables and the shared tables."""

    def test(spark: SparkSession, odd_dir: str, shared_dir: str) -> None:
        map_concurrently(
            spark, lambda data_dir: check(spark, data_dir), [odd_dir, shared_dir]
        )

    return test


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Set a Spark session config within a ``with`` block, then unset it. Any previous value is not restored."""
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.unset(name)


def write_rows(data_dir: Path, name: str, rows: Sequence[dict]) -> None:
    """Write ``rows`` to Parquet as the input table ``name``, filling missing columns with null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name])),
        data_dir / f"{name}.parquet",
    )


def stored(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Read an input table into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_finite_matrix(pdf: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Convert the columns to a matrix, replacing missing and infinite values with 0."""
    return np.nan_to_num(
        pdf[list(columns)].to_numpy(float), nan=0.0, posinf=0.0, neginf=0.0
    )


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _is_exact_type(data_type: pa.DataType) -> bool:
    return not (pa.types.is_floating(data_type) or pa.types.is_nested(data_type))


def _assert_same_values(
    actual: pa.Array, expected: pa.Array, name: str, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(actual.flatten(), expected.flatten(), name, tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if _is_exact_type(actual.type):
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)
    else:
        rtol = 1e-6 if actual.type == pa.float32() else 1e-10
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=rtol, atol=tolerance, err_msg=name
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Null and NaN are distinct."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if _is_exact_type(field.type)
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    ):
        _assert_same_values(
            actual_col.combine_chunks(), expected_col.combine_chunks(), name, tolerance
        )


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Collect a small DataFrame to pandas, sorted by ``sort_columns``."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def pairwise_auc(is_positive: np.ndarray, scores: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    is_positive = np.asarray(is_positive, bool)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[is_positive, None] - scores[None, ~is_positive]).mean() + 1) / 2
    )


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of two small matrices."""
    return np.sqrt(
        sum(
            np.square(left_col[:, None] - right_col[None])
            for left_col, right_col in zip(left.T, right.T)
        )
    )
