"""Exactly-once upserts of streaming micro-batches into keyed tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featuremill.sources.keyed_table import KeyedTable

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable

    def caught_up(self) -> DataFrame:
        """Process all available data, stop the query and return the table's current rows."""
        drain_and_stop(self.query)
        return self.table.read()


def start_upserts(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, checkpointing under ``folder``.

    On restart, Spark replays the unfinished batch with the same ID, which a keyed table commits only once.
    State never expires, so it is stored in RocksDB rather than on the heap, unless the session configures a provider.
    """
    conf = stream.sparkSession.conf
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/progress"
    )
    if conf.get(STATE_STORE_PROVIDER_KEY, None) is not None:
        return writer.foreachBatch(write_batch).start()
    conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        return writer.foreachBatch(write_batch).start()
    finally:
        conf.unset(STATE_STORE_PROVIDER_KEY)
