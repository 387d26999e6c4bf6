"""Shared input, checkpoint and startup handling for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwork import schemas
from tillwork.sources import files
from tillwork.sources.day_table import validate_stream_sink_path
from tillwork.sources.feed import PARSER_SETTINGS
from tillwork.sources.settings import default_settings
from tillwork.sources.tables import create_empty_dataframe, read_table
from tillwork.sources.versioned import KeyedTable, VersionedTable

BatchHandler = Callable[[DataFrame, int], None]

# Nested events are about 20x larger in memory than on disk. With Spark's default 128 MB splits,
# tasks would spill while sorting for a shuffle.
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "24m"}

_STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    **PARSER_SETTINGS,
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for resumable streaming jobs that store tables and checkpoints under ``root``."""

    spark: SparkSession
    root: str
    files_per_batch: int = 5_000

    input_schema: ClassVar[str] = schemas.SHOP_EVENTS_SCHEMA
    used_columns: ClassVar[tuple[str, ...]] = ("*",)

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has written so far."""

    def start(
        self, input_dir: str, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger ``interval`` like ``"5 minutes"``, else ``availableNow``."""
        # By default, Spark ignores files more than a week older than the newest one.
        reader = self.spark.readStream.schema(self.input_schema).options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="9999d"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, _STREAMING_CONF):
            return [
                sink.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/checkpoints/{name}"
                )
                for name, sink in self.sinks(reader.parquet(input_dir)).items()
            ]

    def run(self, input_dir: str, interval: str | None = None) -> None:
        """Start the job and await termination. If any query fails, all are stopped."""
        # The file source reads the session config on every batch, not just at startup.
        with default_settings(self.spark, SMALL_SPLIT_CONF):
            running = queries = self.start(input_dir, interval)
            try:
                while running:
                    running = [
                        query
                        for query in running
                        if not query.awaitTermination(timeout=5)
                    ]
            finally:
                for query in queries:
                    query.stop()

    def keyed_table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        """Return a table under ``root`` that supports upserts on ``keys``."""
        return KeyedTable(
            VersionedTable(self.spark, f"{self.root}/{name}", schema), keys
        )

    def appender(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Create an append-only writer. The file sink's metadata log gives exactly-once output."""
        validate_stream_sink_path(self.spark, f"{self.root}/{name}")
        return df.writeStream.format("parquet").option("path", f"{self.root}/{name}")

    def day_appender(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Create a date-partitioned appender, rebalancing to avoid one file per task per date."""
        return self.appender(df.hint("rebalance", "event_date"), name).partitionBy(
            "event_date"
        )

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read an append-only table. The result is empty before the first batch."""
        path = f"{self.root}/{name}"
        if files.exists(self.spark, path):
            return read_table(self.spark, path, schema)
        return create_empty_dataframe(self.spark, schema)


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to cache each micro-batch, so repeated reads do not recompute it."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            handler(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return process_batch


def create_update_writer(
    aggregated_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Create an update-mode writer that passes each batch's changed rows and ID to ``handler``."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(handler)


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark checkpoints and reuses on retry."""
    return df.withColumn("batch_time", F.current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate over ``with_batch_time`` rows that is true for keys new in this batch.

    ``dropDuplicates`` would give the same result, but shuffles every duplicate to a single task.
    """
    return F.min("batch_time") == F.max("batch_time")
