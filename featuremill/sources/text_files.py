"""Text file I/O that preserves file names and line order."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featuremill.operators.joins import lookup_join
from featuremill.runtime import checkpoint, get_shuffle_partitions
from featuremill.sources.storage import (
    resolve_arrow_path,
    make_folder,
    qualify_path,
    require_path_exists,
)
from featuremill.sources.tables import create_local_dataframe

LINE_BREAK = "\r\n|\r|\n"
BYTE_ORDER_MARK = "\ufeff"

# Files up to this size are read whole, so their lines can be numbered without a shuffle.
MAX_WHOLE_FILE_BYTES = 4 << 20

# Sort keys for scanned lines. The serial numbers are only stable after a checkpoint.
LINE_ORDER = ["file_path", "split", "serial"]


def _normalize_uri(path_column: str) -> Column:
    # Hadoop formats URIs that have no host with either one slash or three.
    return F.replace(F.col(path_column), F.lit(":///"), F.lit(":/")).alias("file_path")


def scan_lines(
    spark: SparkSession, path: str, size_threshold: int = 0, **options: str
) -> DataFrame:
    """Recursively read each ``line`` at ``path`` with its ``LINE_ORDER`` keys. Large files are split across tasks."""
    require_path_exists(spark, path)
    scan = spark.read.options(recursiveFileLookup=True, **options).text(path)
    order = [
        _normalize_uri("_metadata.file_path"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ]
    return (
        scan.where(F.col("_metadata.file_size") > size_threshold)
        .select(*order, "value")
        .toDF(*LINE_ORDER, "line")
    )


def with_running_total(lines: DataFrame, amount: Column) -> DataFrame:
    """Add ``amount``, its exclusive running total per file (``before``), and ``file_total`` to scanned lines.

    Running totals are computed within each split, then offset using a small lookup table of per-split totals.
    """
    split_keys = LINE_ORDER[:2]
    running_window = (
        Window.partitionBy(*split_keys)
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    shuffled = lines.repartition(
        get_shuffle_partitions(lines.sparkSession), *split_keys
    ).withColumn("amount", amount)
    running_totals = checkpoint(
        shuffled.withColumn(
            "before", F.sum("amount").over(running_window) - F.col("amount")
        )
    )
    file_window = Window.partitionBy("file_path")
    offset = (F.sum("own").over(file_window.orderBy("split")) - F.col("own")).alias(
        "carried"
    )
    split_totals = running_totals.groupBy(*split_keys).agg(F.sum("amount").alias("own"))
    split_offsets = split_totals.select(
        *split_keys, offset, F.sum("own").over(file_window).alias("file_total")
    )
    joined = lookup_join(running_totals, split_offsets, split_keys)
    return joined.withColumn("before", F.col("before") + F.col("carried")).drop(
        "carried"
    )


class TextFileSource:
    """Reader for text files under ``folder`` whose names match ``pattern``, on any file system Spark supports.

    Supports LF, CRLF and CR line endings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern: str,
        max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        require_path_exists(spark, folder)
        self._spark = spark
        self._folder = folder
        self._pattern = pattern
        self._limit = max_whole_bytes
        self._scan = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )

    def files(self) -> DataFrame:
        """Return one ``file_path`` per file, using the file listing because scans skip empty files."""
        uris = create_local_dataframe(
            self._spark, [{"uri": uri} for uri in self._scan.inputFiles()], "uri string"
        )
        return uris.select(_normalize_uri("uri"))

    def lines(self, files: DataFrame) -> DataFrame:
        """Return each ``line`` of the given ``files`` with its 1-based ``line_no`` and its file's columns."""
        small_df = self._scan.where(F.col("length") <= self._limit).select(
            _normalize_uri("_metadata.file_path"), "content"
        )
        text = F.col("content").cast("string")
        lines = F.split(
            F.when(
                text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
            ).otherwise(text),
            LINE_BREAK,
        )
        line_arrays = lookup_join(small_df, files, ["file_path"]).select(
            *files.columns, lines.alias("pieces")
        )
        trimmed_lines_sql = (
            "slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = ''))"
        )
        numbered = line_arrays.selectExpr(
            *files.columns, f"posexplode({trimmed_lines_sql}) AS (before, line)"
        )
        if (self._scan.agg(F.max("length")).first()[0] or 0) > self._limit:
            large_df = scan_lines(
                self._spark, self._folder, self._limit, pathGlobFilter=self._pattern
            )
            selected_lines = lookup_join(
                large_df, files, ["file_path"], spread_by=["split"]
            )
            numbered = numbered.union(
                with_running_total(selected_lines, F.lit(1)).select(numbered.columns)
            )
        return numbered.selectExpr(*files.columns, "before + 1L AS line_no", "line")


def write_named_files(
    df: DataFrame, folder: str, name: Column, text: Column, order_by: Sequence[str] = ()
) -> int:
    """Concatenate ``text`` into one file per ``name`` under ``folder``, and return the number of files written.

    Rows are streamed to a hidden temporary file that is renamed on completion, so task retries and reruns
    replace the entire file.
    """
    spark = df.sparkSession
    make_folder(spark, folder)
    root_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_path(root_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["_name"].to_pylist(), batch["_text"].to_pylist())
        )
        files_written = 0
        for file_name, file_rows in groupby(rows, key=itemgetter(0)):
            target_path = f"{root}/{file_name}"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, buffer_size=1 << 16
            ) as stream:
                for _, chunk in file_rows:
                    stream.write(chunk.encode())
            if "/" in file_name:
                file_system.create_dir(target_path.rpartition("/")[0])
            file_system.move(temp_path, target_path)
            files_written += 1
        yield pa.record_batch({"files": pa.array([files_written], pa.int64())})

    safe_name = F.when(
        name.rlike(r"(^|/)\.\.(/|\z)"), F.raise_error("a file name leaves the folder")
    ).otherwise(name)
    rows = df.select(safe_name.alias("_name"), text.alias("_text"), *order_by)
    sorted_rows = rows.repartition(
        get_shuffle_partitions(spark), "_name"
    ).sortWithinPartitions("_name", *order_by)
    return (
        sorted_rows.mapInArrow(write_partition, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )
