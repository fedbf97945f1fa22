"""Per-company visitor time series for dashboard charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
    struct,
    transform,
)

from footfall.functions.clock import epoch_millis
from footfall.functions.labels import Grain
from footfall.jobs.rollup import build_temp_rollups
from footfall.plans.ranges import DEFAULT_RANGE, TimeRange
from footfall.sinks.rollups import RollupStore
from footfall.sources.dataset import Dataset

# Companies shown in the standard charts, and the last week of the default range.
FEATURED_COMPANIES = ("0007300417", "0008152093", "0006408871", "0009027560")
LAST_WEEK = "2017-06-09 08:00 - 2017-06-16 08:00"


def trend(store: RollupStore, cik: str, range_text: str) -> DataFrame:
    """Return one company's visitor count per time label, in chronological order.

    `x` is the label in epoch milliseconds. Labels with no visitors are omitted.
    """
    span = TimeRange.parse(range_text)
    cells = store.between(span.grain, span).filter(col("cik") == cik)
    return cells.select(
        lit(span.grain.value).alias("grain"),
        "date_time",
        epoch_millis("date_time").alias("x"),
        "unique_requests",
    ).orderBy("date_time")


def chart_series(
    store: RollupStore, names: DataFrame, ciks: Sequence[str], range_text: str
) -> DataFrame:
    """Return one series of (x, y) points per company, normalized by the chart's maximum.

    Companies with no visitors get an empty series; those missing from `names` get a null name.
    """
    span = TimeRange.parse(range_text)
    ciks = sorted(set(ciks))
    is_selected = col("cik").isin(ciks)
    point = struct(
        epoch_millis("date_time").alias("x"), col("unique_requests").alias("y")
    )
    series = (
        store.between(span.grain, span)
        .filter(is_selected)
        .groupBy("cik")
        .agg(
            sort_array(collect_list(point)).alias("points"),
            F.max("unique_requests").alias("peak"),
        )
        .withColumn("peak", F.max("peak").over(Window.partitionBy()))
    )
    normalized = transform("points", lambda p: p.withField("y", p["y"] / col("peak")))
    return (
        store.spark.range(1)
        .select(explode(lit(ciks).cast("array<string>")).alias("cik"))
        .join(names.filter(is_selected), "cik", "left")
        .join(series, "cik", "left")
        .select("cik", "company_name", coalesce(normalized, array()).alias("data"))
    )


def company_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top company's trend: hourly for the last week and daily for the default range."""
    store = build_temp_rollups(Dataset(spark, sf_dir), Grain.HOURLY, Grain.DAILY)
    cik = FEATURED_COMPANIES[0]
    return trend(store, cik, LAST_WEEK).unionByName(trend(store, cik, DEFAULT_RANGE))


def normalised_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the featured companies' trends over the default range on a common 0-1 scale."""
    dataset = Dataset(spark, sf_dir)
    store = build_temp_rollups(dataset, TimeRange.parse(DEFAULT_RANGE).grain)
    return chart_series(store, dataset.names(), FEATURED_COMPANIES, DEFAULT_RANGE)
