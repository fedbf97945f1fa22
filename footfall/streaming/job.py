"""Base classes and helpers for streaming jobs: checkpointing, triggers and exactly-once updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.session import (
    default_settings,
    is_local,
    shuffle_partitions,
    splits_of_at_most,
)
from footfall.sinks.tables import DatedTable

BYTES_PER_TASK_SETTING = "spark.footfall.streamBytesPerTask"

# Map-side aggregation holds its entire input split in memory, at roughly 10x the Parquet size.
_DEFAULT_BYTES_PER_TASK = 8 * 1024 * 1024

# Per-visitor state grows too large for the heap, so jobs that need it use RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under `root`."""

    name: str
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._progress = f"{root}/streams/{self.name}"

    def start(self, source: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval`; if unset, stop after the available data."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer(source).option(
            "checkpointLocation", f"{self._progress}/checkpoint"
        )
        with default_settings(self.spark, self._stream_settings()):
            return writer.trigger(**trigger).start()

    def run(self, source: DataFrame, interval: str | None = None) -> None:
        """Start the query and await termination, capping the session's split size while it runs."""
        # File sources re-read the split size from the caller's session for every batch.
        with splits_of_at_most(self.spark, self._bytes_per_task()):
            self.start(source, interval).awaitTermination()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until done."""
        self.run(source)

    def bytes_per_batch(self) -> int | None:
        """Return the maximum bytes the source should read per batch, or None for no limit."""
        return None

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    @abstractmethod
    def _writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the streaming query plan and configure its sink."""

    def _stream_settings(self) -> dict[str, str]:
        settings = dict(self.settings)
        if is_local(self.spark):
            # Each partition has a state store, and Spark cannot coalesce small stream partitions.
            num_cores = self.spark.sparkContext.defaultParallelism
            settings["spark.sql.shuffle.partitions"] = str(num_cores)
        return settings

    def _bytes_per_task(self) -> int:
        return int(
            self.spark.conf.get(BYTES_PER_TASK_SETTING, str(_DEFAULT_BYTES_PER_TASK))
        )

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """Stage `df` as Parquet and read it back; valid until the next batch overwrites `name`."""
        path = f"{self._progress}/{name}"
        # Keep row groups small: tasks read whole row groups regardless of split size.
        writer = df.write.option("parquet.block.size", self._bytes_per_task() // 4)
        writer.mode("overwrite").parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


class UpdatingJob(StreamJob):
    """Base class for jobs that compute changes from each batch and apply them to their tables.

    There is no watermark, so late-arriving rows are never dropped. Changes are staged first, so
    each batch is read once and losing an executor never makes Spark recompute them from tables
    that have since been updated. Spark replays the last batch after a restart, so applying changes
    must be idempotent.
    """

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return (
            self._stream(source)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._apply(self._staged("changes", self._changes(batch)), batch_id)

    @abstractmethod
    def _stream(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful or stateless."""

    def _changes(self, batch: DataFrame) -> DataFrame:
        """Compute the changes for one micro-batch of the transformed stream."""
        return batch

    @abstractmethod
    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply the changes to the output tables."""


class VisitorStateJob(UpdatingJob):
    """Base class for updating jobs whose state is keyed by visitor.

    The checkpoint fixes the number of state partitions, and each task holds its share of a batch in
    memory. A backlog is therefore processed in multiple batches of one split per task.
    """

    settings = ROCKSDB_STATE_SETTINGS

    def bytes_per_batch(self) -> int:
        with default_settings(self.spark, self._stream_settings()):
            return self._bytes_per_task() * shuffle_partitions(self.spark)


def batch_marker() -> Column:
    """Return the batch timestamp, which identifies a micro-batch and is stable across replays."""
    return current_timestamp()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicate rows before the shuffle.
    """
    return (
        stream.withColumn("batch", batch_marker())
        .groupBy(stream.columns)
        .agg(F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch"))
        .filter(F.col("first_batch") == F.col("last_batch"))
        .select(stream.columns)
    )


def add_counts(
    table: DatedTable, increments: DataFrame, count_cols: Sequence[str], batch_id: int
) -> Collection[int]:
    """Add a batch's increments to the table's `count_cols` and return the affected months.

    Each row stores the `batch_id` that last updated it, so replaying a batch is idempotent.
    """

    def merge_counts(existing: Column, increment: Column) -> dict[str, Column]:
        is_replay = existing["batch_id"] >= batch_id
        sums = {
            col: coalesce(existing[col], lit(0)) + increment[col] for col in count_cols
        }
        merged = {
            col: when(is_replay, existing[col]).otherwise(sums[col])
            for col in count_cols
        }
        return {**merged, "batch_id": greatest(existing["batch_id"], lit(batch_id))}

    return table.upsert(increments, merge_counts)
