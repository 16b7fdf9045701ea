"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
from typing import Any

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

log = logging.getLogger("featuremill")

# Matches what Spark writes to an output folder: data files, partition folders, markers and checksums.
SPARK_OUTPUT_NAME = re.compile(r"part-.*|[^=]+=.*|_SUCCESS|_temporary|\..*\.crc")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves identically on every executor."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def require_path_exists(spark: SparkSession, glob: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern matches nothing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, glob)
    if not file_system.globStatus(hadoop_path):
        raise FileNotFoundError(glob)


def resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI from :func:`qualify_path` to a PyArrow file system and path, for use on executors."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``, which the caller must have named and created during this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def require_safe_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` contains anything other than Spark output, to prevent data loss from a wrong path."""
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not SPARK_OUTPUT_NAME.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} holds files that are not an earlier result, such as {unexpected[0]}"
        )


def write_bytes(
    spark: SparkSession, path: str, content: bytes, overwrite: bool = True
) -> None:
    """Write a small file, failing if it already exists and ``overwrite`` is false."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, overwrite)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: Any, overwrite: bool = True
) -> None:
    """Write a small JSON document, such as model metadata."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode(), overwrite)


def read_bytes(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a file into memory, raising ``ValueError`` if it exceeds ``max_bytes``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    if file_system.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path, max_bytes=64 << 20))


def write_report(spark: SparkSession, folder: str, name: str, metrics: Any) -> None:
    """Log a job's metrics and write them alongside its output as ``<name>.json``."""
    log.info("%s: %s", name, json.dumps(metrics))
    write_json(spark, f"{folder}/{name}.json", metrics)
