"""Update derived tables when log files are redelivered or corrected.

A new version of a file replaces the old one, but sketches do not support deletion, and an aggregate
also depends on other files: the next day's file and any with late-arriving rows. These jobs
therefore store each file version's contributions as hourly partial aggregates. Deliveries are
applied in three idempotent steps, so a run interrupted at any point can be retried:

1. append the new versions' contributions;
2. rebuild the months affected by the old or new versions from the current contributions;
3. record the deliveries as applied.

The archive itself is never rescanned.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date

from footfall.functions.labels import Grain
from footfall.jobs.rollup import store_cells
from footfall.jobs.traffic import bytes_table
from footfall.operators.joins import lookup_join, semi_join_companies
from footfall.operators.rollups import (
    merge_cells,
    merge_traffic,
    sketch_cells,
    traffic_per_hour,
)
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import materialize, scratch_folder
from footfall.sinks.tables import DatedTable, Table
from footfall.sources import deliveries
from footfall.sources.access_log import filter_visits
from footfall.sources.dataset import Dataset


class CorrectableTables(ABC):
    """Base class for tables derived from the latest version of each log file.

    A version is identified by `log_file` and its delivery's `file_id` (null for archived files).
    """

    def __init__(
        self, spark: SparkSession, path: str, value_schema: str, dated_by: Column
    ) -> None:
        self.applied = Table(
            spark,
            f"{path}/applied_deliveries",
            deliveries.LISTING_SCHEMA,
            rebalance=False,
        )
        self._contributions = DatedTable(
            spark,
            f"{path}/contributions",
            f"log_file string, file_id bigint, date_time timestamp_ntz, {value_schema}",
            key=["log_file", "file_id", "date_time"],
            dated_by=dated_by,
        )

    def load_archive(self, requests: DataFrame) -> None:
        """Run a full refresh from the archived requests, discarding all applied deliveries."""
        self.applied.clear()
        archived = requests.withColumn("file_id", lit(None).cast("bigint"))
        self._contributions.overwrite(self._summarize(archived))
        self._build(self._contributions.read())

    def apply(self, listing: DataFrame, lines: DataFrame) -> int:
        """Apply the latest delivery of each daily file and return the number newly applied."""
        return self.applied.append(self.update(listing, lines))

    def update(self, listing: DataFrame, lines: DataFrame) -> DataFrame:
        """Append contributions, rebuild affected months and return the unrecorded deliveries."""
        if not self._contributions.exists():
            raise FileNotFoundError(
                f"load the archive first: {self._contributions.path} is missing"
            )
        applied = self.applied.read()
        all_deliveries = deliveries.daily_deliveries(listing).unionByName(applied)
        applied_flags = applied.select("file_id", lit(True).alias("recorded"))
        latest = deliveries.latest_deliveries(all_deliveries)
        latest_with_status = materialize(latest.join(applied_flags, "file_id", "left"))
        pending = latest_with_status.filter(col("recorded").isNull())
        self._contributions.append(
            self._summarize(deliveries.delivered_requests(lines, pending))
        )

        changed_files = pending.select(col("file_name").alias("log_file"))
        affected = lookup_join(
            self._contributions.read(), changed_files, ["log_file"], "left_semi"
        )
        months = self._contributions.months_of(affected)
        latest_versions = latest_with_status.select(
            col("file_name").alias("log_file"), col("file_id").alias("latest")
        )
        contributions = lookup_join(
            self._contributions.read_months(months),
            latest_versions,
            ["log_file"],
            "left",
        )
        self._rebuild(
            contributions.filter(col("file_id").eqNullSafe(col("latest"))), months
        )
        return pending

    @abstractmethod
    def _summarize(self, requests: DataFrame) -> DataFrame:
        """Aggregate requests into contributions per file version and hour."""

    @abstractmethod
    def _build(self, contributions: DataFrame) -> None:
        """Overwrite the derived tables."""

    @abstractmethod
    def _rebuild(self, contributions: DataFrame, months: Collection[int]) -> None:
        """Overwrite `months` in the derived tables. Retries may leave duplicate contributions."""


class CorrectableBytes(CorrectableTables):
    """Hourly request and byte totals under `root`, counting each file exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        value_schema = "requests bigint, total_size double"
        super().__init__(spark, f"{root}/bytes_by_file", value_schema, col("date_time"))
        self.totals = bytes_table(spark, root)

    def _summarize(self, requests: DataFrame) -> DataFrame:
        return traffic_per_hour(requests, by=["log_file", "file_id"])

    def _build(self, contributions: DataFrame) -> None:
        self.totals.overwrite(merge_traffic(contributions))

    def _rebuild(self, contributions: DataFrame, months: Collection[int]) -> None:
        deduplicated = contributions.dropDuplicates(["log_file", "date_time"])
        self.totals.replace_months(merge_traffic(deduplicated), months)


class CorrectableRollups(CorrectableTables):
    """A store's three rollups, with support for retracting visitors when a file is corrected."""

    def __init__(self, store: RollupStore, tracked: DataFrame) -> None:
        path = f"{store.root}/sketches_by_file"
        super().__init__(
            store.spark,
            path,
            "cik string, hll binary",
            store.labelling.day("date_time"),
        )
        self._store = store
        self._tracked = tracked

    def update(self, listing: DataFrame, lines: DataFrame) -> DataFrame:
        # Rebuilding a month from the contributions would drop any data written by other jobs.
        if not self._store.is_correctable():
            raise ValueError(
                f"load the archive first: {self._store.root} takes no corrections"
            )
        return super().update(listing, lines)

    def _summarize(self, requests: DataFrame) -> DataFrame:
        visits = semi_join_companies(filter_visits(requests), self._tracked)
        store = self._store
        return sketch_cells(
            visits,
            Grain.HOURLY,
            store.lg_k,
            store.labelling,
            by=["cik", "log_file", "file_id"],
        )

    def _build(self, contributions: DataFrame) -> None:
        store_cells(
            merge_cells(contributions, Grain.HOURLY, self._store.labelling), self._store
        )
        self._store.mark_correctable()

    def _rebuild(self, contributions: DataFrame, months: Collection[int]) -> None:
        source_df = contributions
        for grain in Grain:
            self._store.replace_months(
                grain, merge_cells(source_df, grain, self._store.labelling), months
            )
            source_df = self._store.table(grain).read_months(months)


def bytes_upsert_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hourly requests and bytes after upserting all deliveries into the archive's totals.

    Also exercises failure recovery: the second of two runs stops before recording its deliveries
    and is then retried.
    """
    dataset = Dataset(spark, sf_dir)
    listing = dataset.table("log_files")
    lines = dataset.table("log_lines")
    job = CorrectableBytes(spark, scratch_folder(spark))
    job.load_archive(dataset.requests())
    job.apply(deliveries.earliest_half_of_deliveries(listing), lines)
    job.update(listing, lines)
    job.apply(listing, lines)
    return job.totals.read()


def rollup_replace_corrected_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily visitors per company after replacing each file with its latest version."""
    dataset = Dataset(spark, sf_dir)
    store = RollupStore(spark, scratch_folder(spark))
    job = CorrectableRollups(store, dataset.tracked_keys())
    job.load_archive(dataset.requests())
    job.apply(dataset.table("log_files"), dataset.table("log_lines"))
    return store.read(Grain.DAILY).select(
        to_date("date_time").alias("day_label"), "cik", "unique_requests"
    )
