"""Parquet table I/O and creation of small DataFrames from driver-side data."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from featuremill.sources.schemas import SCHEMAS
from featuremill.sources.storage import require_safe_overwrite

ROW_GROUP_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that processes each existing or newly arrived file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The large maxFileAge keeps old files from being skipped. The glob matches either a single file or a folder.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{name}.{{parquet}}"
    )


def write_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the written rows."""
    require_safe_overwrite(df.sparkSession, folder)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_large_rows(df: DataFrame, folder: str) -> None:
    """Write a new Parquet table with small row groups, so multi-megabyte rows do not exhaust reader memory."""
    size_check_options = {
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
    }
    df.write.options(
        **size_check_options, **{"parquet.block.size": ROW_GROUP_BYTES}
    ).parquet(folder)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows, ignoring keys that are not in the schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
