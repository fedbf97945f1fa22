"""Document-level popularity metrics. A document is an accession and all of its files."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    hll_sketch_estimate,
)

from footfall.functions.clock import DAY, epoch_seconds
from footfall.functions.keys import accession_key
from footfall.functions.labels import NEAREST
from footfall.functions.responses import response_status
from footfall.functions.sketches import DEFAULT_LG_K, visitor_sketch
from footfall.operators.joins import spread_join
from footfall.operators.ranking import cumulative_share, top_per_group
from footfall.sinks.scratch import materialize
from footfall.sources.dataset import Dataset


def document_visitors(visits: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Return the request count and estimated unique visitors per document."""
    approx_visitors = hll_sketch_estimate(visitor_sketch("ip", lg_k))
    return (
        visits.groupBy("accession")
        .agg(count("*").alias("requests"), approx_visitors.alias("unique_requests"))
        .select(
            "accession",
            accession_key("accession").alias("cik"),
            "requests",
            "unique_requests",
        )
    )


def top_documents(visits: DataFrame, n: int = 3) -> DataFrame:
    """Return each company's top `n` documents by visitors, with their share of its audience."""
    distinct_pairs = materialize(visits.select("accession", "ip").distinct())
    keyed_pairs = distinct_pairs.withColumn("cik", accession_key("accession"))
    document_counts = keyed_pairs.groupBy("cik", "accession").agg(
        count("*").alias("visitors")
    )
    audience_sizes = keyed_pairs.groupBy("cik").agg(
        count_distinct("ip").alias("audience")
    )
    return (
        top_per_group(document_counts, ["cik"], [desc("visitors"), "accession"], n)
        .join(audience_sizes, "cik")
        .select(
            "cik",
            "rank",
            "accession",
            "visitors",
            (col("visitors") / col("audience")).alias("reach"),
        )
    )


def attention_decay(visits: DataFrame) -> DataFrame:
    """Return a histogram of whole days from a document's first request to each visitor's first."""
    first_visits = materialize(
        visits.groupBy("accession", "ip").agg(F.min("request_time").alias("first_read"))
    )
    first_seen = first_visits.groupBy("accession").agg(
        F.min("first_read").alias("appeared")
    )
    age_days = floor(
        (epoch_seconds("first_read") - epoch_seconds("appeared")) / DAY
    ).cast("int")
    return (
        spread_join(first_visits, first_seen, ["accession"])
        .groupBy(age_days.alias("age_days"))
        .agg(
            count("*").alias("new_readers"),
            count_distinct("accession").alias("documents"),
        )
        .withColumn("cumulative_share", cumulative_share("new_readers", "age_days"))
    )


def reading_depth_by_company(visits: DataFrame) -> DataFrame:
    """Count monthly `visitors` per company and the `readers` who went beyond the index pages.

    A reader is a visitor who received a 2xx or 304 Not Modified response for a file in a filing.
    """
    status = response_status("status_code")
    is_served = status.between(200, 299) | (status == HTTPStatus.NOT_MODIFIED.value)
    is_file_read = is_served & ~col("idx").eqNullSafe("1.0")
    return (
        visits.groupBy(NEAREST.month("request_time").alias("month_start"), "cik", "ip")
        .agg(F.max(is_file_read).alias("read"))
        .groupBy("month_start", "cik")
        .agg(count("*").alias("visitors"), count_if("read").alias("readers"))
        .withColumn("reader_share", col("readers") / col("visitors"))
    )


def document_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report estimated unique visitors per document for tracked companies."""
    return document_visitors(Dataset(spark, sf_dir).tracked_visits())


def top_documents_per_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the three most visited documents for each tracked company."""
    return top_documents(Dataset(spark, sf_dir).tracked_visits())


def document_attention_decay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how quickly interest in a document decays after its first request."""
    return attention_decay(Dataset(spark, sf_dir).tracked_visits())


def reading_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many of a company's visitors open its filings rather than just index pages."""
    return reading_depth_by_company(Dataset(spark, sf_dir).tracked_visits())
