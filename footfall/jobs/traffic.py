"""Site-wide hourly tables covering all requests, including those for untracked companies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, when

from footfall.functions.labels import NEAREST, Grain
from footfall.functions.sketches import DEFAULT_LG_K, visitor_sketch
from footfall.operators.rollups import traffic_per_hour
from footfall.sinks.scratch import materialize_with_metrics, scratch_folder
from footfall.sinks.tables import DatedTable, Table
from footfall.sources.access_log import parse_log_rows
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


def bytes_table(spark: SparkSession, root: str) -> DatedTable:
    """Return the table of hourly request counts and byte totals."""
    return DatedTable(
        spark,
        f"{root}/bytes_hourly",
        "date_time timestamp_ntz, requests bigint, total_size double",
        key=["date_time"],
        dated_by="date_time",
    )


def site_traffic_table(spark: SparkSession, root: str) -> Table:
    """Return the table of hourly byte totals and site-wide visitor sketches."""
    return Table(
        spark,
        f"{root}/site_traffic_hourly",
        "date_time timestamp_ntz, total_size double, hll binary, unique_requests bigint",
        sort_by=["date_time"],
    )


def hourly_totals(log_df: DataFrame) -> tuple[DataFrame, int]:
    """Return hourly request and byte totals, and the number of rows without a valid timestamp."""
    is_invalid = col("date_time").isNull()
    totals, metrics = materialize_with_metrics(
        traffic_per_hour(parse_log_rows(log_df)),
        untimed=F.sum(when(is_invalid, col("requests"))),
    )
    return totals.filter(~is_invalid), metrics["untimed"] or 0


def store_site_traffic(requests: DataFrame, root: str, lg_k: int = DEFAULT_LG_K) -> int:
    """Overwrite the site traffic table under `root` and return its row count."""
    hourly_traffic = (
        requests.groupBy(NEAREST.number(Grain.HOURLY, "request_time").alias("hour"))
        .agg(
            F.sum("doc_size").alias("total_size"),
            visitor_sketch("ip", lg_k).alias("hll"),
        )
        .withColumn("date_time", Grain.HOURLY.label("hour"))
        .withColumn("unique_requests", hll_sketch_estimate("hll"))
    )
    return site_traffic_table(requests.sparkSession, root).overwrite(hourly_traffic)


def bytes_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the total bytes served per hour."""
    totals, invalid_count = hourly_totals(Dataset(spark, sf_dir).table("access_log"))
    log.info("%d log rows have no valid time", invalid_count)
    return totals.select("date_time", "total_size")


def site_traffic_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return site-wide bytes served and estimated unique visitors per hour."""
    root = scratch_folder(spark)
    store_site_traffic(Dataset(spark, sf_dir).requests(), root)
    return site_traffic_table(spark, root).read().drop("hll")
