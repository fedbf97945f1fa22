"""Streaming ingestion of raw log lines, and running totals of requests and bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.jobs.ingest import QUARANTINE_SCHEMA, REQUEST_SCHEMA
from footfall.jobs.traffic import bytes_table
from footfall.operators.joins import lookup_join
from footfall.operators.rollups import traffic_per_hour
from footfall.sinks.tables import Table
from footfall.sources import deliveries
from footfall.sources.access_log import parse_requests
from footfall.streaming.job import StreamJob, UpdatingJob


class LineIngest(StreamJob):
    """Appends each line of the delivered daily files to either the requests or quarantine table.

    Tables are partitioned by batch and delivery, so a replayed batch overwrites its own partitions.
    Requests are written by the tasks that parse them, without a shuffle. Lines that arrive before
    their delivery is listed are buffered in `parked`, then ingested by the first batch or
    `catch_up` call after it appears in the listing.
    """

    name = "line_ingest"

    def __init__(
        self, spark: SparkSession, root: str, read_listing: Callable[[], DataFrame]
    ) -> None:
        super().__init__(spark, root)
        self._read_listing = read_listing

        def make_table(name: str, schema: str, rebalance: bool) -> Table:
            schema = f"{schema}, batch_id bigint"
            return Table(
                spark, f"{root}/{name}", schema, ["batch_id", "file_id"], (), rebalance
            )

        self.requests = make_table("streamed_requests", REQUEST_SCHEMA, rebalance=False)
        self.quarantine = make_table(
            "streamed_quarantine", QUARANTINE_SCHEMA, rebalance=True
        )
        self.parked = make_table(
            "parked_lines", deliveries.LINE_SCHEMA, rebalance=False
        )

    def catch_up(self, source: DataFrame) -> None:
        super().catch_up(source)
        self._take_in_parked(self._read_listing())

    def result(self) -> DataFrame:
        """Return line and byte totals per delivery and date; quarantined lines have a null date."""
        return (
            self.requests.read()
            .unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_id", "request_date")
            .agg(
                count("*").alias("line_count"),
                coalesce(F.sum("doc_size"), lit(0.0)).alias("total_size"),
            )
        )

    def _writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._append)

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        # Both uses of the batch must see the same listing snapshot, even if a task is retried.
        listing = self._staged("listing", self._read_listing())
        lines = batch.withColumn("batch_id", lit(batch_id))
        unmatched_lines = lookup_join(
            lines, listing.select("file_id"), ["file_id"], "left_anti"
        )
        if not unmatched_lines.isEmpty():
            self.parked.overwrite_partitions(unmatched_lines)
        self._store(lines, listing)
        self._take_in_parked(listing)

    def _take_in_parked(self, listing: DataFrame) -> None:
        matched_lines = self.parked.read().join(listing, "file_id", "left_semi")
        if partitions := self.parked.partitions_of(matched_lines):
            self._store(self.parked.read_partitions(partitions), listing)
            self.parked.clear_partitions(partitions)

    def _store(self, lines: DataFrame, listing: DataFrame) -> None:
        log_lines = deliveries.get_delivery_lines(
            lines, deliveries.daily_deliveries(listing)
        )
        rejected_text = when(col("reason").isNotNull(), col("line_text"))
        parsed = (
            deliveries.parse_lines(log_lines)
            .withColumn("line_text", rejected_text)
            .persist()
        )
        try:
            self.requests.overwrite_partitions(deliveries.filter_accepted(parsed))
            self.quarantine.overwrite_partitions(deliveries.filter_rejected(parsed))
        finally:
            parsed.unpersist()


class HourlyBytes(UpdatingJob):
    """Maintains the table of hourly request and byte totals.

    The streaming aggregation holds one total per hour and emits the totals that each batch
    changed. These are upserted over the stored values, so replaying a batch is idempotent.
    """

    name = "hourly_bytes"

    def result(self) -> DataFrame:
        return bytes_table(self.spark, self.root).read()

    def _stream(self, source: DataFrame) -> DataFrame:
        return traffic_per_hour(parse_requests(source))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        bytes_table(self.spark, self.root).upsert(changes)
