"""Read a dataset: a directory of Parquet tables for logs, company lists and dashboard forms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks import files
from footfall.sources import access_log, companies, deliveries

SCHEMAS = {
    "access_log": access_log.ROW_SCHEMA,
    "log_files": deliveries.LISTING_SCHEMA,
    "log_lines": deliveries.LINE_SCHEMA,
    "tracked_companies": f"line_no bigint, {companies.LIST_SCHEMA}",
    "tracked_revision": f"line_no bigint, {companies.LIST_SCHEMA}",
    "name_lookup": "line_no bigint, line_text string",
    "range_requests": (
        "request_id bigint, submitted_at timestamp_ntz, date_time_range string, "
        "checked_ciks array<string>"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Provides the tables at `<folder>/<name>.parquet` and the cleaned views used by reports."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table, which may be a file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without applying any transformations."""
        if not files.exists(self.spark, self.path(name)):
            raise FileNotFoundError(f"the dataset at {self.folder} has no table {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def requests(self) -> DataFrame:
        """Return the archived log's typed rows that have a valid timestamp, keeping duplicates."""
        return access_log.parse_requests(self.table("access_log"))

    def visits(self) -> DataFrame:
        """Return the requests with a non-null visitor IP."""
        return access_log.filter_visits(self.requests())

    def tracked_visits(self) -> DataFrame:
        """Return the visits to documents of tracked companies."""
        return access_log.parse_tracked_visits(
            self.table("access_log"), self.tracked_keys()
        )

    def reader_visits(self) -> DataFrame:
        """Return the tracked visits, excluding self-declared crawlers."""
        return self.tracked_visits().filter(~access_log.is_declared_crawler())

    def tracked_keys(self, table_name: str = "tracked_companies") -> DataFrame:
        """Return the keys in the given version of the tracked list."""
        return companies.tracked_keys(self.table(table_name))

    def tracked_companies(self, table_name: str = "tracked_companies") -> DataFrame:
        """Return one row per company in the given version of the tracked list."""
        return companies.tracked_companies(self.table(table_name))

    def names(self) -> DataFrame:
        """Return one (cik, company_name) row per registrant."""
        return companies.company_names(self.table("name_lookup"))
