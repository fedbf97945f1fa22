"""Reach: distinct visitors across time or companies, estimated by merging stored HLL sketches."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    when,
)

from footfall.functions.labels import Grain
from footfall.functions.sketches import merged_estimate
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.joins import lookup_join
from footfall.plans.cover import calendar_runs
from footfall.plans.ranges import TimeRange
from footfall.session import shuffle_partitions
from footfall.sinks.rollups import RollupStore
from footfall.sources.dataset import Dataset

# The dashboard's reporting year, and a long window within it that starts and ends mid-day.
FIRST_SERVED_DAY = date(2016, 7, 1)
LAST_SERVED_DAY = date(2017, 6, 30)
LONG_WINDOW = "2017-01-20 05:00 - 2017-06-10 17:00"


def window_reach(store: RollupStore, range_text: str) -> DataFrame:
    """Estimate distinct visitors per company over a range's hour labels, using the fewest cells."""
    span = TimeRange.parse(range_text)
    predicates = dict.fromkeys(Grain, lit(False))
    for grain, run in calendar_runs(*span.bounds, store.labelling):
        first_label = grain.label(run.first)
        last_label = grain.label(run.stop - 1)
        predicates[grain] |= col("date_time").between(first_label, last_label)
    # Daily and hourly cells are only needed for the first and last month of the range.
    edge_months = store.edge_months(span)
    rollup_dfs = [
        store.read(grain, None if grain is Grain.MONTHLY else edge_months)
        .filter(predicate)
        .select("cik", "hll")
        for grain, predicate in predicates.items()
    ]
    return (
        reduce(DataFrame.unionByName, rollup_dfs)
        .groupBy("cik")
        .agg(
            count("*").alias("cells_merged"), merged_estimate().alias("window_uniques")
        )
    )


def reach_to_date(store: RollupStore, first_month: date, last_month: date) -> DataFrame:
    """Estimate cumulative distinct visitors since `first_month`, per company and month.

    A company's rows start at its first month with a visitor.
    """
    cells = store.between(Grain.MONTHLY, _day_range(first_month, last_month))
    remaining_months = sequence("date_time", lit(last_month), expr("INTERVAL 1 MONTH"))
    return (
        cells.withColumn("month_start", explode(remaining_months))
        .groupBy("cik", "month_start")
        .agg(
            count("*").alias("active_months"),
            merged_estimate().alias("uniques_to_date"),
        )
    )


def rolling_reach(store: RollupStore, first_day: date, last_day: date) -> DataFrame:
    """Estimate rolling 7-day and 30-day distinct visitors per company and day.

    Days with no visitors in either window are omitted. The daily sketches are shuffled once, by
    company, before being exploded into the windows they belong to.
    """
    cells = store.between(
        Grain.DAILY, _day_range(first_day - timedelta(days=29), last_day)
    )
    return (
        cells.repartition(shuffle_partitions(store.spark), "cik")
        .withColumn("age", explode(sequence(lit(0), lit(29))))
        .withColumn("day_label", date_add(to_date("date_time"), "age"))
        .filter(col("day_label").between(first_day, last_day))
        .groupBy("cik", "day_label")
        .agg(
            merged_estimate(when(col("age") < 7, col("hll"))).alias("uniques_7d"),
            merged_estimate().alias("uniques_30d"),
        )
    )


def segment_reach(store: RollupStore, companies: DataFrame) -> DataFrame:
    """Count visited companies and distinct visitors per month by industry, exchange and overall."""
    segments = create_map(
        *(lit("industry"), coalesce("sic", lit("unknown"))),
        *(lit("exchange"), coalesce("exchange_name", lit("unknown"))),
        *(lit("all"), lit("all")),
    )
    return (
        lookup_join(store.read(Grain.MONTHLY), companies, ["cik"])
        .select("date_time", "hll", explode(segments).alias("level", "segment"))
        .groupBy(col("date_time").alias("month_start"), "level", "segment")
        .agg(count("*").alias("companies"), merged_estimate().alias("unique_requests"))
    )


def window_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct visitors per company over a window of almost five months."""
    return window_reach(build_temp_rollups(Dataset(spark, sf_dir), *Grain), LONG_WINDOW)


def year_uniques_from_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate cumulative distinct visitors per company for each month of the reporting year."""
    store = build_temp_rollups(Dataset(spark, sf_dir), Grain.MONTHLY)
    return reach_to_date(store, FIRST_SERVED_DAY, LAST_SERVED_DAY.replace(day=1))


def rolling_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate rolling 7-day and 30-day reach per company for each day of the reporting year."""
    store = build_temp_rollups(Dataset(spark, sf_dir), Grain.DAILY)
    return rolling_reach(store, FIRST_SERVED_DAY, LAST_SERVED_DAY)


def industry_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly distinct visitors by industry, by exchange and for all tracked companies."""
    dataset = Dataset(spark, sf_dir)
    return segment_reach(
        build_temp_rollups(dataset, Grain.MONTHLY), dataset.tracked_companies()
    )


def _day_range(first_day: date, last_day: date) -> TimeRange:
    return TimeRange(
        datetime.combine(first_day, time.min), datetime.combine(last_day, time.min)
    )
