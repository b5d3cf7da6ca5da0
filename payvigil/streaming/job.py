"""Base class for streaming jobs: checkpointing, stored tables, and exactly-once updates to those tables.

Attempts can arrive arbitrarily late and must still be counted, so no job sets a watermark. Instead, state is kept in
RocksDB or in stored tables at a grain fine enough to avoid hot keys, and each batch rewrites only the affected rows.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payvigil.operators.frames import union_all
from payvigil.sources import files
from payvigil.sources.scratch import materialize, scratch_scope
from payvigil.sources.stored import StoredTable

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A query copies the session config when it starts, so jobs that share a session must start one at a time.
_start_lock = Lock()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables stored under `location`. Restarts resume from the checkpoint.

    Each micro-batch uses the same commit id for every table. If the job stops between two of those commits, Spark
    replays the batch, and tables that have already committed it skip the write.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, commit_id: str) -> None:
        """Update the stored tables with one micro-batch of `transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def table(self, name: str, **table_options) -> StoredTable:
        return StoredTable(self.spark, files.join(self.location, name), **table_options)

    def start(self, *streams: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query, passing `trigger_options` to `DataStreamWriter.trigger`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.location, "checkpoint"))
            .foreachBatch(self._on_batch)
        )
        with _start_lock, _temporary_defaults(self.spark, STATE_STORE_DEFAULTS):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that its stateful operators run exactly once, however often `apply` reads it.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), f"batch_{batch_id}")


def with_first_seen_markers(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one key-only marker row with `first_seen` = 1 per distinct non-null key; input rows get `first_seen` = 0.

    Structured Streaming does not support exact distinct counts. Summing `first_seen` provides one, using one state
    row per value rather than a growing set per group.
    """
    markers_df = (
        stream_df.select(*keys)
        .dropna()
        .dropDuplicates()
        .withColumn("first_seen", F.lit(1))
    )
    return union_all(stream_df.withColumn("first_seen", F.lit(0)), markers_df)
