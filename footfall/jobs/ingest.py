"""Parse delivered log files once into a typed requests table, quarantining rejected lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, to_date

from footfall.functions.columns import empty_to_null
from footfall.sinks.scratch import scratch_folder
from footfall.sinks.tables import Table
from footfall.sources import deliveries
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)

# The lineage columns, `file_id` and `line_no`, are null if the source does not provide them.
REQUEST_SCHEMA = (
    "file_id bigint, line_no bigint, request_time timestamp_ntz, ip string, accession string, "
    "cik string, doc_size double, request_date date"
)
QUARANTINE_SCHEMA = "file_id bigint, line_no bigint, reason string, line_text string"


@dataclass(frozen=True)
class IngestReport:
    """Counts of ingested requests and rejected lines."""

    requests: int
    rejected_lines: int


def requests_table(spark: SparkSession, root: str) -> Table:
    """Return the typed requests table, partitioned by request date rather than file date."""
    return Table(
        spark, f"{root}/requests", REQUEST_SCHEMA, ["request_date"], rebalance=False
    )


def quarantine_table(spark: SparkSession, root: str) -> Table:
    """Return the table of raw rejected lines, with their lineage and rejection reason."""
    return Table(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, ["file_id"])


def ingest_landing_folder(
    spark: SparkSession, landing_dir: str, root: str
) -> IngestReport:
    """Overwrite the requests table under `root` with the daily files in a landing directory."""
    parsed = deliveries.parse_lines(deliveries.read_landing_lines(spark, landing_dir))
    # Count rejects after the shuffle, because Spark double-counts metrics from rerun map tasks.
    reject_metrics = Observation()
    rebalanced = (
        parsed.drop("line_text")
        .withColumn("line_no", lit(None))
        .hint("rebalance", "request_date")
        .observe(reject_metrics, count("reason").alias("lines"))
    )
    row_count = requests_table(spark, root).overwrite(
        deliveries.filter_accepted(rebalanced)
    )
    report = IngestReport(row_count, rejected_lines=reject_metrics.get["lines"])
    log.info("ingested %s: %s", landing_dir, report)
    return report


def quarantine_lines(listing: DataFrame, lines: DataFrame, root: str) -> dict[str, int]:
    """Overwrite the quarantine under `root` with daily files' rejects; return counts by reason."""
    daily_lines = deliveries.get_delivery_lines(
        lines, deliveries.daily_deliveries(listing)
    )
    table = quarantine_table(lines.sparkSession, root)
    table.overwrite(deliveries.filter_rejected(deliveries.parse_lines(daily_lines)))
    counts = dict(table.read().groupBy("reason").count().collect())
    log.info("quarantined lines: %s", counts)
    return counts


def split_lines(listing: DataFrame, lines: DataFrame, root: str) -> IngestReport:
    """Overwrite the requests and quarantine tables from the daily files' numbered `lines`."""
    requests = deliveries.delivered_requests(
        lines, deliveries.daily_deliveries(listing)
    )
    row_count = requests_table(lines.sparkSession, root).overwrite(
        _partition_by_date(requests)
    )
    return IngestReport(row_count, sum(quarantine_lines(listing, lines, root).values()))


def append_requests(table: Table, requests: DataFrame) -> int:
    """Append typed requests to the requests table and return the number of rows written."""
    return table.append(_partition_by_date(requests))


def log_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every delivered line that fails to parse, with its lineage and rejection reason."""
    dataset = Dataset(spark, sf_dir)
    root = scratch_folder(spark)
    quarantine_lines(dataset.table("log_files"), dataset.table("log_lines"), root)
    return quarantine_table(spark, root).read()


def _partition_by_date(requests: DataFrame) -> DataFrame:
    lineage = {
        name: lit(None)
        for name in ("file_id", "line_no")
        if name not in requests.columns
    }
    cleaned = {
        "accession": empty_to_null("accession"),
        "request_date": to_date("request_time"),
    }
    return requests.withColumns(lineage | cleaned).hint("rebalance", "request_date")
