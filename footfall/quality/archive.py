"""Data quality checks for the archived log: missing hours, late rows and misattributed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lead,
    to_date,
    when,
)

from footfall.functions.columns import evaluate_once
from footfall.functions.keys import accession_key, subject_key
from footfall.functions.labels import NEAREST, Grain
from footfall.operators.joins import flag_companies
from footfall.operators.ranking import cumulative_share
from footfall.sources.access_log import file_date
from footfall.sources.dataset import Dataset


def coverage_gaps(requests: DataFrame) -> DataFrame:
    """Find ranges of hour labels with no requests, between the first and last observed hour."""
    hours = requests.select(
        NEAREST.number(Grain.HOURLY, "request_time").alias("hour")
    ).distinct()
    hour = col("hour")
    next_hour = col("following")
    # This window runs in one task, but a year has only 8,760 hours regardless of log size.
    return (
        hours.withColumn("following", lead("hour").over(Window.orderBy("hour")))
        .filter(next_hour > hour + 1)
        .select(
            Grain.HOURLY.label(hour + 1).alias("gap_start"),
            Grain.HOURLY.label(next_hour - 1).alias("gap_end"),
            (next_hour - hour - 1).alias("missing_hours"),
        )
    )


def lateness_histogram(requests: DataFrame) -> DataFrame:
    """Build a histogram of the delay in days between a request and the date of its log file."""
    file_day_counts = requests.groupBy(
        "log_file", to_date("request_time").alias("day")
    ).count()
    return (
        file_day_counts.withColumn("days_late", datediff(file_date("log_file"), "day"))
        .groupBy("days_late")
        .agg(F.sum("count").alias("requests"), count("days_late").alias("files"))
        .filter(col("files") > 0)
        .withColumn("cumulative_share", cumulative_share("requests", "days_late"))
    )


def key_mismatches(requests: DataFrame) -> DataFrame:
    """Count requests and documents for each mismatched pair of filer and subject company CIKs."""
    return (
        requests.groupBy("accession", "logged_cik")
        .count()
        .withColumn("accession_cik", accession_key("accession"))
        .withColumn("subject_cik", evaluate_once(subject_key("logged_cik")))
        .filter(col("accession_cik") != col("subject_cik"))
        .groupBy("accession_cik", "subject_cik")
        .agg(
            F.sum("count").alias("requests"),
            count_distinct("accession").alias("documents"),
        )
    )


def find_filing_agents(
    requests: DataFrame, tracked: DataFrame, min_clients: int = 3
) -> DataFrame:
    """Find filers whose requested documents are mostly about `min_clients` or more other companies.

    Requests with an unknown subject company are ignored.
    """
    is_for_client = col("cik") != col("subject_cik")
    agents = (
        requests.groupBy("cik", "logged_cik")
        .count()
        .withColumn("subject_cik", evaluate_once(subject_key("logged_cik")))
        .filter(col("subject_cik").isNotNull())
        .groupBy("cik")
        .agg(
            count_distinct(when(is_for_client, col("subject_cik"))).alias("clients"),
            F.sum("count").alias("requests"),
            (F.sum(when(is_for_client, col("count"))) / F.sum("count")).alias(
                "client_share"
            ),
        )
        .filter((col("clients") >= min_clients) & (col("client_share") > 0.5))
    )
    return flag_companies(agents, tracked, "tracked")


def log_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report periods with no requests, so missing files are not mistaken for a drop in traffic."""
    return coverage_gaps(Dataset(spark, sf_dir).requests())


def late_row_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report arrival delays in the daily files, which show how long cells must accept late data."""
    return lateness_histogram(Dataset(spark, sf_dir).requests())


def company_key_mismatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report requests attributed to a document's filer, often an agent, instead of its subject."""
    return key_mismatches(Dataset(spark, sf_dir).requests())


def filing_agents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report CIKs that file for other companies, which inflates a tracked agent's traffic."""
    dataset = Dataset(spark, sf_dir)
    return find_filing_agents(dataset.requests(), dataset.tracked_keys())
