"""Storage profile of the widest and longest numeric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featuremill.operators.joins import union_tables
from featuremill.operators.profiling import profile_ranges
from featuremill.sources.schemas import DOUBLE, SCHEMAS, STRING
from featuremill.sources.tables import read_table

PROFILED_TABLES = ["swing_samples", "swing_segments", "broker_flows"]

_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {field.dataType == DOUBLE} AS floating,"
    f" min({field.name})::DOUBLE AS lo, max({field.name})::DOUBLE AS hi"
    f" FROM {table} WHERE isfinite({field.name}::DOUBLE)"
    for table in PROFILED_TABLES
    for field in SCHEMAS[table]
    if field.dataType != STRING
)

# DuckDB reference SQL for the same profile; tests compare the Spark query against it.
NARROW_TYPES_PROFILE_SQL = f"""
SELECT table_name, column_name, lo AS min_value, hi AS max_value,
  CASE WHEN lo IS NULL THEN NULL
    WHEN floating THEN CASE WHEN greatest(-lo, hi) < 65504 THEN 'float16'
      WHEN greatest(-lo, hi) < 3.4028234663852886e38 THEN 'float32' ELSE 'float64' END
    WHEN lo > -128 AND hi < 127 THEN 'int8' WHEN lo > 0 AND hi < 255 THEN 'uint8'
    WHEN lo > -32768 AND hi < 32767 THEN 'int16' WHEN lo > 0 AND hi < 65535 THEN 'uint16'
    WHEN lo > -2147483648 AND hi < 2147483647 THEN 'int32' WHEN lo > 0 AND hi < 4294967295 THEN 'uint32'
    ELSE 'int64' END AS narrow_type
FROM ({_RANGES_SQL})
"""


def narrow_types_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of each numeric column and the smallest storage type that holds it."""
    return union_tables(
        profile_ranges(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in PROFILED_TABLES
    )
