"""Range profiling and downcasting of numeric columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from featuremill.functions.expressions import literal, number, quoted, with_sql_columns

INTEGER_TYPES = ["int8", "uint8", "int16", "uint16", "int32", "uint32", "int64"]
FLOAT_TYPES = ["float16", "float32", "float64"]

# Spark has neither unsigned integers nor half precision, so those map to the next wider type.
SPARK_TYPES = {
    "int8": "tinyint",
    "uint8": "smallint",
    "int16": "smallint",
    "uint16": "int",
    "int32": "int",
    "float16": "float",
    "float32": "float",
}
SPARK_TYPE_BYTES = {
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
}


def _narrowest_type_sql(dtypes: list[str], type_info: type) -> str:
    cases = [
        f"WHEN min_value > {number(type_info(name).min)} AND max_value < {number(type_info(name).max)} THEN '{name}'"
        for name in dtypes[:-1]
    ]
    return f"CASE {' '.join(cases)} WHEN min_value IS NOT NULL THEN '{dtypes[-1]}' END"


def profile_ranges(df: DataFrame) -> DataFrame:
    """In one pass, find each numeric column's finite range and the smallest ``narrow_type`` strictly containing it."""
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (IntegralType, FloatType, DoubleType))
    ]
    names = [quoted(field.name) for field in fields]
    finite = df.selectExpr(
        *(
            f"if(abs(double({name})) < double('inf'), double({name}), NULL) {name}"
            for name in names
        )
    )
    range_sql = ", ".join(
        f"struct(min({name}) AS min_value, max({name}) AS max_value)" for name in names
    )
    ranges = finite.selectExpr(f"array({range_sql}) AS ranges").select(
        F.posexplode("ranges").alias("place", "range")
    )
    metadata = literal(
        [
            {
                "column_name": field.name,
                "integral": isinstance(field.dataType, IntegralType),
            }
            for field in fields
        ],
        "array<struct<column_name: string, integral: boolean>>",
    )
    type_sql = f"if(integral, {_narrowest_type_sql(INTEGER_TYPES, np.iinfo)}, {_narrowest_type_sql(FLOAT_TYPES, np.finfo)})"
    profile = ranges.withColumn("field", F.get(metadata, F.col("place"))).select(
        "field.*", "range.*"
    )
    return profile.selectExpr(
        "column_name", "min_value", "max_value", f"{type_sql} AS narrow_type"
    )


def narrow_types(df: DataFrame, downcast_floats: bool = False) -> DataFrame:
    """Downcast integers to the smallest Spark type that fits; ``downcast_floats`` also downcasts doubles (lossy)."""
    dtypes, casts = dict(df.dtypes), {}
    for name, narrow_type in (
        profile_ranges(df).select("column_name", "narrow_type").collect()
    ):
        target = SPARK_TYPES.get(narrow_type, dtypes[name])
        if SPARK_TYPE_BYTES[target] < SPARK_TYPE_BYTES[dtypes[name]] and (
            downcast_floats or target != "float"
        ):
            casts[name] = f"CAST({quoted(name)} AS {target})"
    return with_sql_columns(df, casts)
