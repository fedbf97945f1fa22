"""Visitor analytics: robot detection, heavy hitters and retention cohorts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    months_between,
    pmod,
    to_date,
    when,
    xxhash64,
)

from footfall.functions.clock import MINUTE, epoch_seconds
from footfall.functions.labels import NEAREST
from footfall.operators.joins import flag_companies
from footfall.sources.access_log import is_declared_crawler
from footfall.sources.dataset import Dataset

# An IP that exceeds this many requests on a calendar date is classified as a robot for that date.
MAX_HUMAN_REQUESTS = 50

_ADDRESS_SHARDS = 16


def detect_robot_days(visits: DataFrame) -> DataFrame:
    """Find the dates on which an IP exceeded the request limit or self-identified as a crawler."""
    requests = visits.select(
        "ip",
        to_date("request_time").alias("request_date"),
        floor(epoch_seconds("request_time") / MINUTE).alias("minute"),
        "cik",
        is_declared_crawler().alias("declared"),
    )
    day_keys = ["ip", "request_date"]
    minute_requests = when(col("minute").isNotNull(), col("requests"))
    return (
        requests.groupingSets(
            [[*day_keys, "minute"], [*day_keys, "cik"]], *day_keys, "minute", "cik"
        )
        .agg(count("*").alias("requests"), F.max("declared").alias("declared"))
        .groupBy(day_keys)
        .agg(
            F.sum(minute_requests).alias("requests"),
            count("cik").alias("companies"),
            F.max("declared").alias("declared"),
            F.max(minute_requests).alias("peak_per_minute"),
        )
        .filter(_is_robot(col("requests"), col("declared")))
    )


def daily_human_visitors(visits: DataFrame, tracked_keys: DataFrame) -> DataFrame:
    """Count daily visitors per tracked company, with and without IPs flagged as robots that date.

    Robot detection uses all of an IP's requests. Untracked companies are first collapsed into one
    null key, so the window input has at most two rows per IP, date and tracked company.
    """
    activity = (
        flag_companies(visits, tracked_keys, "tracked")
        .groupBy(
            "ip",
            to_date("request_time").alias("request_date"),
            NEAREST.day("request_time").alias("day_label"),
            when(col("tracked"), col("cik")).alias("cik"),
        )
        .agg(
            count("*").alias("requests"), F.max(is_declared_crawler()).alias("declared")
        )
    )
    ip_date_window = Window.partitionBy("ip", "request_date")
    is_robot = _is_robot(
        F.sum("requests").over(ip_date_window), F.max("declared").over(ip_date_window)
    )
    return (
        activity.withColumn("human", ~is_robot)
        .filter(col("cik").isNotNull())
        .groupBy("day_label", "cik", "ip")
        .agg(F.max("human").alias("human"))
        .groupBy("day_label", "cik")
        .agg(count("*").alias("visitors"), count_if("human").alias("human_visitors"))
    )


def retention_cohorts(visits: DataFrame) -> DataFrame:
    """Compute monthly visitor retention per company, with cohorts defined by first visit month."""
    active_months = visits.select(
        "cik", "ip", NEAREST.month("request_time").alias("month")
    ).distinct()
    cohort_window = Window.partitionBy("cik", "cohort_month")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cik", "ip"))
        )
        .groupBy("cik", "cohort_month", "month")
        .agg(count("*").alias("visitors"))
        .select(
            "cik",
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_later"),
            "visitors",
            F.max("visitors").over(cohort_window).alias("cohort_size"),
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )


def find_heavy_hitter_ips(visits: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the IPs that account for at least `min_share` of a month's requests.

    Uses fixed-size frequent-item sketches instead of exact per-IP counts. They never undercount,
    so no heavy hitter is missed, and overcount by less than `min_share` / 5 of the month's
    requests. IPs are sharded so that no single task merges all of a month's sketches.
    """
    # Sketch error is at most 3.5 / capacity, and capacity is at least 4/3 of `max_tracked`.
    max_tracked = math.ceil(15 / min_share)
    top_k = math.ceil(1.25 / min_share)
    month = NEAREST.month("request_time").alias("month_start")
    shard = pmod(xxhash64("ip"), lit(_ADDRESS_SHARDS))
    frequent_ips = call_function(
        "approx_top_k", col("ip"), lit(top_k), lit(max_tracked)
    )
    return (
        visits.groupBy(month, shard)
        .agg(count("*").alias("shard_requests"), frequent_ips.alias("frequent"))
        .withColumn(
            "month_requests",
            F.sum("shard_requests").over(Window.partitionBy("month_start")),
        )
        .select(
            "month_start", inline("frequent").alias("ip", "requests"), "month_requests"
        )
        .filter(col("requests") / col("month_requests") >= min_share)
    )


def robot_visitor_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the IPs classified as robots on each day, which inflate popularity metrics."""
    return detect_robot_days(Dataset(spark, sf_dir).visits())


def popularity_without_robots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily visitors per company with and without robots to better gauge human interest."""
    dataset = Dataset(spark, sf_dir)
    return daily_human_visitors(dataset.visits(), dataset.tracked_keys())


def visitor_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of a company's new visitors return in later months."""
    return retention_cohorts(Dataset(spark, sf_dir).tracked_visits())


def heavy_visitors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the IPs that account for at least 0.5% of a month's requests."""
    return find_heavy_hitter_ips(Dataset(spark, sf_dir).visits())


def _is_robot(request_count: Column, is_crawler: Column) -> Column:
    return (request_count > MAX_HUMAN_REQUESTS) | is_crawler
