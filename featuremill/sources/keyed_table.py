"""A Parquet table that supports upserts by key without a full rewrite."""

from __future__ import annotations

import math
import re
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featuremill.operators.joins import union_tables, key_range_predicate, lookup_join
from featuremill.sources.storage import (
    exists,
    get_folder_size,
    list_names,
    delete_owned_folder,
    write_bytes,
)
from featuremill.sources.tables import create_local_dataframe

# A change part holds a single version; a snapshot part covers versions `first` (default 0) through `last`.
PART_NAME = re.compile(
    r"(?P<last>\d+)-(?:change|snapshot(?P<first>\d*))-(?P<buckets>\d+)-"
)
BUCKET = "key_bucket"
DELETIONS = "_deleted"
COMPLETE = "_COMPLETE"

# Every bucket count divides this value, so parts with different bucket counts can be read together.
MAX_BUCKETS = 1 << 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert adds a versioned part folder, and reads use each key's highest-ranked part.

    Parts are hash-partitioned into ``buckets`` on the first key column, so key lookups scan only matching buckets.
    The bucket count is a power of two and can be raised as the table grows. Tombstones are stored separately.

    A part is visible only once its commit marker is written, so an interrupted job never leaves a key partially
    updated. Only one writer may run at a time. At ``max_parts`` parts, the latest ones are compacted; an older part
    is included only if their combined size is at least half its own. This keeps write amplification logarithmic,
    and small changes never rewrite a large base part.

    A writer deletes its own parts ``retention_seconds`` after compacting them, which bounds storage for long-running
    streams and gives readers that long to finish. Parts from earlier runs are never deleted;
    :meth:`superseded` lists those that a retention policy may remove.

    ``keys`` must be non-null. A key may have multiple rows, which are replaced together. The highest ``precedence``
    wins, with ties going to the later upsert. Within an upsert, all rows for a key must have the same precedence.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_parts: int = 16
    retention_seconds: float = 24 * 3600
    buckets: int = 16
    _expiries: dict[str, float] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if self.buckets < 1 or MAX_BUCKETS % self.buckets:
            raise ValueError(
                f"the number of buckets must be a power of two up to {MAX_BUCKETS}"
            )

    def upsert(
        self,
        rows: DataFrame,
        number: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``deleted`` that are not also in ``rows``.

        ``deleted`` must include the key and precedence columns; other columns are optional. The call is a no-op
        if the table has already reached version ``number``, so replays are idempotent.
        """
        parts = self._parts()
        latest_version = max(parts, default=-1)
        if number is not None and number <= latest_version:
            return
        if len(parts) >= self.max_parts:
            self._merge_latest(parts)
        self._write(
            rows, deleted, latest_version + 1 if number is None else number, "change"
        )
        self._expire()

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``only``, a DataFrame of the leading key columns."""
        return self._read(self._parts(), only)[0]

    def deleted(self) -> DataFrame:
        """Return the current tombstones, with nulls in columns that the delete did not supply."""
        return self._read(self._parts())[1] or create_local_dataframe(
            self.spark, [], self.schema
        )

    def superseded(self) -> list[str]:
        """List obsolete part paths: compacted parts and uncommitted writes up to the latest version."""
        parts = self._parts()
        candidates = (
            name for last, _, name in self._folders() if last <= max(parts, default=-1)
        )
        return [
            f"{self.folder}/{name}" for name in candidates if name not in parts.values()
        ]

    def _merge_latest(self, parts: dict[int, str]) -> None:
        to_compact, total_size = {}, 0
        for version, name in sorted(parts.items(), reverse=True):
            size = get_folder_size(self.spark, f"{self.folder}/{name}")
            if len(to_compact) >= 2 and size > 2 * total_size:
                break
            to_compact[version], total_size = name, total_size + size
        first_version = min(
            first for _, first, name in self._folders() if name in to_compact.values()
        )
        self._write(
            *self._read(to_compact), max(to_compact), f"snapshot{first_version:012d}"
        )
        for name in self._expiries.keys() & to_compact.values():
            self._expiries[name] = time.monotonic() + self.retention_seconds

    def _expire(self) -> None:
        for name in [
            name
            for name, expiry in self._expiries.items()
            if expiry <= time.monotonic()
        ]:
            delete_owned_folder(self.spark, f"{self.folder}/{name}")
            del self._expiries[name]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)),
            num_buckets,
        )

    def _bucket_paths(
        self, name: str, tombstones: bool, bucket_ids: Sequence[int] | None
    ) -> list[str]:
        """List a part's bucket paths covering ``bucket_ids`` (hashes modulo ``MAX_BUCKETS``), or all if None."""
        folder = (
            f"{self.folder}/{name}/{DELETIONS}"
            if tombstones
            else f"{self.folder}/{name}"
        )
        num_buckets = int(PART_NAME.match(name)["buckets"])
        selected = {
            f"{BUCKET}={i % num_buckets}"
            for i in (range(num_buckets) if bucket_ids is None else bucket_ids)
        }
        return [
            f"{folder}/{bucket}"
            for bucket in list_names(self.spark, folder)
            if bucket in selected
        ]

    def _read(
        self, parts: dict[int, str], only: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Merge ``parts`` and return the current rows and tombstones (None if no tombstone files were read)."""
        bucket_ids = only and [
            row[0]
            for row in only.select(self._bucket(MAX_BUCKETS)).distinct().collect()
        ]
        in_range = only and key_range_predicate(only, self.keys[0])
        part_dfs, has_tombstones = [], False
        for (version, name), is_deleted in product(
            sorted(parts.items()), (False, True)
        ):
            if paths := self._bucket_paths(name, is_deleted, bucket_ids):
                rows = self.spark.read.schema(self.schema).parquet(*paths)
                rows = (
                    rows.where(in_range).join(only, only.columns, "left_semi")
                    if only
                    else rows
                )
                rank = F.struct(*self.precedence, F.lit(version).alias("_number"))
                part_dfs.append(
                    rows.withColumns({"_rank": rank, "_is_deleted": F.lit(is_deleted)})
                )
                has_tombstones |= is_deleted
        if not part_dfs:
            return create_local_dataframe(self.spark, [], self.schema), None
        needs_merge = len(parts) > 1 and len(part_dfs) > 1
        current = (
            self._apply(part_dfs[0], union_tables(part_dfs[1:]))
            if needs_merge
            else union_tables(part_dfs)
        )
        rows, deleted = (
            current.where(cond).select(self.schema.names)
            for cond in ("NOT _is_deleted", "_is_deleted")
        )
        return rows, deleted if has_tombstones else None

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        """Keep each key's top-ranked rows. Only changed keys are ranked, so a small change never shuffles the base."""
        keys = list(self.keys)
        candidates = changes.select(*keys, "_rank")
        if self.precedence:
            candidates = candidates.union(
                base.select(*keys, "_rank").join(changes, keys, "left_semi")
            )
        max_ranks = candidates.groupBy(*keys).agg(F.max("_rank").alias("_winner"))
        ranked = lookup_join(
            base.unionByName(changes),
            max_ranks,
            keys,
            "left",
            spread_by=self.schema.names,
        )
        return ranked.where("_winner IS NULL OR _rank = _winner")

    def _folders(self) -> list[tuple[int, int, str]]:
        """List ``(last version, first version, name)`` for every part, newest first, then widest range first."""
        matches = filter(
            None, map(PART_NAME.match, list_names(self.spark, self.folder))
        )
        version_ranges = (
            (*match.groups(default=match["last"])[:2], match.string)
            for match in matches
        )
        folders = [
            (int(last), int(first or 0), name) for last, first, name in version_ranges
        ]
        return sorted(folders, key=lambda folder: (-folder[0], folder[1]))

    def _parts(self) -> dict[int, str]:
        """Return the names of committed parts that have not been superseded, keyed by their last version."""
        parts, min_covered_version = {}, math.inf
        for last, first, name in self._folders():
            if last < min_covered_version and exists(
                self.spark, f"{self.folder}/{name}/{COMPLETE}"
            ):
                parts[last], min_covered_version = name, first
        return parts

    def _write(
        self, rows: DataFrame, deleted: DataFrame | None, number: int, part_type: str
    ) -> None:
        def write_bucketed(df: DataFrame, folder: str) -> None:
            # Rebalancing keeps the file count per bucket low while splitting buckets skewed by a hot key.
            bucketed = df.withColumn(BUCKET, self._bucket(self.buckets)).hint(
                "rebalance", BUCKET
            )
            bucketed.sortWithinPartitions(BUCKET, *self.keys).write.partitionBy(
                BUCKET
            ).parquet(folder)

        name = f"{number:012d}-{part_type}-{self.buckets}-{uuid.uuid4().hex}"
        write_bucketed(rows.select(self.schema.names), f"{self.folder}/{name}")
        if deleted is not None:
            required_columns = {*self.keys, *self.precedence, *deleted.columns}
            tombstone_columns = [
                column for column in self.schema.names if column in required_columns
            ]
            write_bucketed(
                deleted.select(tombstone_columns), f"{self.folder}/{name}/{DELETIONS}"
            )
        write_bytes(self.spark, f"{self.folder}/{name}/{COMPLETE}", b"")
        self._expiries[name] = math.inf
