"""Point-in-time history of daily visitor counts.

Late-arriving rows keep increasing the counts for past days. Backtesting against current counts
would introduce look-ahead bias, so every version of a count is stored with its validity interval.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, to_date

from footfall.functions.labels import NEAREST
from footfall.sinks.scratch import scratch_folder
from footfall.sinks.tables import DatedTable
from footfall.sources.access_log import file_date
from footfall.sources.dataset import Dataset

_CELL = ["day_label", "cik"]


def versions_table(spark: SparkSession, root: str) -> DatedTable:
    """Return the table of count versions, valid from `known_from` to `known_until` (exclusive)."""
    return DatedTable(
        spark,
        f"{root}/daily_visitor_versions",
        "day_label date, cik string, known_from date, known_until date, visitors bigint",
        key=[*_CELL, "known_from"],
        dated_by="known_from",
    )


def store_versions(visits: DataFrame, root: str) -> int:
    """Overwrite the versions table under `root` and return its row count.

    A request becomes known on the later of its request date and its `log_file` date.
    """
    known_date = greatest(to_date("request_time"), file_date("log_file"))
    version_window = Window.partitionBy(_CELL).orderBy("known_from")
    versions = (
        visits.groupBy(NEAREST.day("request_time").alias("day_label"), "cik", "ip")
        .agg(F.min(known_date).alias("known_from"))
        .groupBy(*_CELL, "known_from")
        .count()
        .withColumn("known_until", lead("known_from").over(version_window))
        .withColumn("visitors", F.sum("count").over(version_window))
    )
    return versions_table(visits.sparkSession, root).overwrite(versions)


def visitors_as_known_on(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """Read daily visitors per company from the versions valid at the end of the `as_of` date."""
    table = versions_table(spark, root)
    if not table.exists():
        raise FileNotFoundError(f"no versions are stored at {root}")
    versions = table.read_months(
        m for m in table.months() if m <= as_of.year * 100 + as_of.month
    )
    not_expired = col("known_until").isNull() | (col("known_until") > as_of)
    return versions.filter((col("known_from") <= as_of) & not_expired).select(
        *_CELL, "visitors"
    )


def popularity_point_in_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every version of each company's daily visitor count with its validity interval."""
    root = scratch_folder(spark)
    store_versions(Dataset(spark, sf_dir).tracked_visits(), root)
    return versions_table(spark, root).read()
