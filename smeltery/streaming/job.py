"""Shared streaming infrastructure: table and checkpoint locations, triggers, state, and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from smeltery.session import scoped_settings
from smeltery.storage import files
from smeltery.storage.scratch import short_lived_scratch
from smeltery.storage.table import CommitMetadata, StoredTable

# Late data is always accepted, so state is never evicted. RocksDB keeps it on disk and checkpoints only the changelog.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder, optionally limiting each micro-batch to about `batch_bytes`."""
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.schema(schema).options(**options).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoints under `path`.

    With a trigger `interval` such as '1 minute', the job runs until stopped. Otherwise it processes the available
    data and exits.
    """

    # Names of the streaming inputs passed to `start` and the static inputs passed to the constructor.
    streamed: tuple[str, ...] = ("raw_orders",)
    fixed: tuple[str, ...] = ()
    state_grows_with_rows = False
    # Each state partition writes files in every micro-batch. Defaults to the number of shuffle partitions.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, path: str, *, interval: str | None = None):
        self.spark = spark
        self.path = path
        self.interval = interval
        self._tables: dict[str, StoredTable] = {}

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by query name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output the job has written so far."""

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, resuming from their checkpoints."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_ROCKSDB_STATE_CONFIG) if self.state_grows_with_rows else {}
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        with scoped_settings(self.spark, settings):
            return [
                writer.trigger(**trigger)
                .option("checkpointLocation", self.folder("progress", name))
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def run(self, *streams: DataFrame) -> None:
        """Start the job and block until it terminates. If one query fails, the others are stopped."""
        queries = self.start(*streams)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def folder(self, *parts: str) -> str:
        return files.join(self.path, *parts)

    def table(self, name: str, cluster_by: str | None = None) -> StoredTable:
        return self._tables.setdefault(
            name, StoredTable(self.spark, self.folder(name), cluster_by)
        )


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return an update-mode writer that calls `process_batch` on each micro-batch, then deletes its scratch data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            process_batch(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_with_cleanup)


def write_batch_once(
    table: StoredTable, batch_id: int, write_fn: Callable[[CommitMetadata], None]
) -> bool:
    """Call `write_fn` unless this batch is already committed. `write_fn` must commit the metadata it receives."""
    is_new = batch_id > table.notes.get("batch", -1)
    if is_new:
        write_fn({"batch": batch_id})
    return is_new


def drain(batch_df: DataFrame) -> None:
    """Write a micro-batch to the no-op sink. A stateful query only commits state when its batch is consumed."""
    batch_df.write.format("noop").mode("append").save()


def track_keys(
    stream_df: DataFrame, key: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by `key` for update mode; `is_new` is true in the micro-batch where a key first appears.

    Unlike `dropDuplicates`, this pre-aggregates before the shuffle, so a heavily duplicated record causes no skew.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*key).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("is_new"), *aggregates
    )
