"""Company popularity rankings and trends.

All window functions here run over pre-aggregated counts: at most one row per tracked company in a
day or month partition, or one row per day or month in a company partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_estimate,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from footfall.functions.columns import evaluate_once, single_bit
from footfall.functions.keys import is_registrant_key, subject_key
from footfall.functions.labels import NEAREST, Grain
from footfall.operators.joins import semi_join_companies, anti_join_companies
from footfall.operators.ranking import top, top_per_group
from footfall.operators.rollups import daily_visitors, merge_cells, sketch_cells
from footfall.sources.dataset import Dataset


def compare_visitor_metrics(visits: DataFrame) -> DataFrame:
    """Compare summed hourly and daily uniques with true monthly uniques, per month and company."""
    # Encode each visitor's active hours within a day as a bitmask.
    hour_of_day = pmod(NEAREST.number(Grain.HOURLY, "request_time"), lit(24)).cast(
        "int"
    )
    return (
        visits.groupBy(NEAREST.day("request_time").alias("day_label"), "cik", "ip")
        .agg(bit_or(single_bit(hour_of_day)).alias("hours"))
        .groupBy(trunc("day_label", "month").alias("month_start"), "cik")
        .agg(
            F.sum(bit_count("hours")).alias("hourly_sum"),
            count("*").alias("daily_sum"),
            count_distinct("ip").alias("window_uniques"),
        )
        .withColumn("inflation", col("hourly_sum") / col("window_uniques"))
    )


def daily_leaderboards(visits: DataFrame, names: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top `n` named companies by visitors, with shares among all companies."""
    share = col("visitors") / F.sum("visitors").over(Window.partitionBy("day_label"))
    named_counts = daily_visitors(visits).withColumn("share", share).join(names, "cik")
    top_companies = top_per_group(
        named_counts, ["day_label"], [desc("visitors"), "cik"], n
    )
    return top_companies.select(
        "day_label", "rank", "cik", "company_name", "visitors", "share"
    )


def monthly_rank_changes(visits: DataFrame) -> DataFrame:
    """Compare each company's monthly visitors and rank with the previous calendar month, if any."""
    rank_window = Window.partitionBy("month_start").orderBy(desc("visitors"), "cik")
    company_window = Window.partitionBy("cik").orderBy("month_start")
    is_consecutive = lag("month_start").over(company_window) == add_months(
        "month_start", -1
    )
    return (
        visits.groupBy(NEAREST.month("request_time").alias("month_start"), "cik")
        .agg(count_distinct("ip").alias("visitors"))
        .withColumn("rank", row_number().over(rank_window))
        .withColumns(
            {
                "previous_visitors": when(
                    is_consecutive, lag("visitors").over(company_window)
                ),
                "previous_rank": when(is_consecutive, lag("rank").over(company_window)),
            }
        )
        .withColumn("rank_gain", col("previous_rank") - col("rank"))
        .withColumn("growth", col("visitors") / col("previous_visitors"))
    )


def detect_visitor_spikes(
    visits: DataFrame, baseline_days: int = 28, factor: int = 4, min_visitors: int = 5
) -> DataFrame:
    """Find days with at least `factor` times a company's baseline visitors, and their top document.

    Days without visitors count as zero towards the baseline.
    """
    day = NEAREST.day("request_time").alias("day_label")
    # Count each visit towards both its document and the company total (null accession).
    rollup_key = explode(array("accession", lit(None))).alias("accession")
    reader_counts = (
        visits.select(day, "cik", "ip", rollup_key)
        .groupBy("day_label", "cik", "accession")
        .agg(count_distinct("ip").alias("readers"))
    )
    is_document = col("accession").isNotNull()
    sort_key = struct((-col("readers")).alias("order"), "accession", "readers")
    daily_counts = reader_counts.groupBy("day_label", "cik").agg(
        F.max("readers").alias("visitors"),
        F.min(when(is_document, sort_key)).alias("top"),
    )
    baseline_window = (
        Window.partitionBy("cik")
        .orderBy(unix_date("day_label"))
        .rangeBetween(-baseline_days, -1)
    )
    visitors = col("visitors")
    baseline_total = col("earlier")
    return (
        daily_counts.withColumn(
            "earlier", coalesce(F.sum("visitors").over(baseline_window), lit(0))
        )
        .filter(
            (visitors >= min_visitors)
            & (visitors * baseline_days >= baseline_total * factor)
        )
        .select(
            "day_label",
            "cik",
            "visitors",
            (baseline_total / baseline_days).alias("baseline"),
            col("top.accession").alias("top_accession"),
            col("top.readers").alias("top_visitors"),
        )
    )


def most_visited_untracked(
    visits: DataFrame, tracked_keys: DataFrame, names: DataFrame, n: int = 100
) -> DataFrame:
    """Return the top `n` untracked registrants by unique visitors, with names where available."""
    totals = (
        anti_join_companies(visits.filter(is_registrant_key("cik")), tracked_keys)
        .groupBy("cik")
        .agg(
            count_distinct("ip").alias("visitors"),
            count_distinct("accession").alias("documents"),
        )
    )
    top_companies = top(totals, [desc("visitors"), "cik"], n).join(names, "cik", "left")
    return top_companies.select("rank", "cik", "company_name", "visitors", "documents")


def visitors_by_subject_company(
    visits: DataFrame, tracked_keys: DataFrame
) -> DataFrame:
    """Estimate daily unique visitors per tracked subject company, regardless of the filer."""
    # Sketch by the raw `logged_cik` value so it is parsed once per cell rather than per request.
    raw_sketches = sketch_cells(visits, Grain.DAILY, by=["logged_cik"])
    keyed_sketches = raw_sketches.withColumn(
        "cik", evaluate_once(subject_key("logged_cik"))
    )
    return merge_cells(
        semi_join_companies(keyed_sketches, tracked_keys), Grain.DAILY
    ).select(
        to_date("date_time").alias("day_label"),
        "cik",
        hll_sketch_estimate("hll").alias("unique_requests"),
    )


def summed_vs_window_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much summing hourly or daily uniques overcounts a company's monthly uniques."""
    return compare_visitor_metrics(Dataset(spark, sf_dir).tracked_visits())


def daily_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the ten most visited named companies per day, with their share of daily visitors."""
    dataset = Dataset(spark, sf_dir)
    return daily_leaderboards(dataset.tracked_visits(), dataset.names())


def monthly_rank_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report month-over-month changes in each tracked company's visitors and rank."""
    return monthly_rank_changes(Dataset(spark, sf_dir).tracked_visits())


def attention_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily visitor spikes per company, with the most visited document for each spike."""
    return detect_visitor_spikes(Dataset(spark, sf_dir).tracked_visits())


def untracked_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the 100 most visited companies that are not on the tracked list."""
    dataset = Dataset(spark, sf_dir)
    return most_visited_untracked(
        dataset.visits(), dataset.tracked_keys(), dataset.names()
    )


def uniques_by_subject_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily visitors per tracked company, attributing agent filings to their subject."""
    dataset = Dataset(spark, sf_dir)
    return visitors_by_subject_company(dataset.visits(), dataset.tracked_keys())
