"""Model persistence. Parts get unique names and metadata is written last, so a failed save keeps the previous model."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import asdict, is_dataclass
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from featuremill.runtime import map_concurrently
from featuremill.sources.storage import exists, read_json, write_json
from featuremill.sources.tables import write_large_rows

METADATA_FILE = "model.json"
TABLE_PART_TYPE = "table"
MODEL_TYPES = {
    model_class.__name__: model_class
    for model_class in (
        LogisticRegressionModel,
        RandomForestClassificationModel,
        RandomForestRegressionModel,
    )
}


def to_json_dict(params: Any) -> dict[str, Any]:
    """Convert a dataclass of small fitted parameters, such as centres and bounds, to a JSON-serializable dict."""

    def serialize_fields(fields: list[tuple[str, Any]]) -> dict[str, Any]:
        return {
            name: value.tolist() if isinstance(value, np.ndarray) else value
            for name, value in fields
        }

    return asdict(params, dict_factory=serialize_fields)


def from_json_value(cls: Any, value: Any) -> Any:
    """Deserialize ``value`` as type ``cls``; the inverse of :func:`to_json_dict`."""
    if value is None:
        return None
    if get_origin(cls) is UnionType:
        return from_json_value(get_args(cls)[0], value)
    if get_origin(cls) is list:
        return [from_json_value(get_args(cls)[0], item) for item in value]
    if is_dataclass(cls):
        return cls(
            **{
                name: from_json_value(hint, value[name])
                for name, hint in get_type_hints(cls).items()
            }
        )
    return np.array(value) if cls is np.ndarray else value


def save_model(
    spark: SparkSession,
    folder: str,
    parts: Sequence[Model | DataFrame],
    **metadata: Any,
) -> None:
    """Save MLlib models and DataFrames along with JSON-serializable ``metadata``."""

    def save_part(part: Model | DataFrame) -> str:
        is_table = isinstance(part, DataFrame)
        name = (
            f"{TABLE_PART_TYPE if is_table else type(part).__name__}-{uuid.uuid4().hex}"
        )
        write = partial(write_large_rows, part) if is_table else part.save
        write(f"{folder}/{name}")
        return name

    write_json(
        spark,
        f"{folder}/{METADATA_FILE}",
        {"parts": map_concurrently(spark, save_part, parts), **metadata},
    )


def load_model(
    spark: SparkSession, folder: str
) -> tuple[list[Model | DataFrame], dict[str, Any]]:
    """Load the parts and metadata most recently written to ``folder`` by :func:`save_model`."""

    def load_part(name: str) -> Model | DataFrame:
        part_type = name.partition("-")[0]
        read = (
            spark.read.parquet
            if part_type == TABLE_PART_TYPE
            else MODEL_TYPES[part_type].load
        )
        return read(f"{folder}/{name}")

    metadata = read_json(spark, f"{folder}/{METADATA_FILE}")
    return map_concurrently(spark, load_part, metadata.pop("parts")), metadata


def model_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether a model has been saved in ``folder``."""
    return exists(spark, f"{folder}/{METADATA_FILE}")
