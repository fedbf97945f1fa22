"""Site traffic metrics: requests and bytes over time, and response size distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
)

from footfall.functions.clock import (
    MINUTE,
    floor_timestamp,
    nearest_grid_point,
    time_text,
)
from footfall.functions.labels import NEAREST
from footfall.functions.responses import response_status
from footfall.sources.dataset import Dataset

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def traffic_by_time_bucket(
    requests: DataFrame, bucket_widths: Sequence[int]
) -> DataFrame:
    """Aggregate requests and bytes by nearest time grid point, for each bucket width in minutes."""
    if any(width < 1 for width in bucket_widths):
        raise ValueError(f"a grid is at least one minute wide: {bucket_widths}")
    # Bucket boundaries always fall on multiples of 30 seconds, so pre-aggregate once for all grids.
    half_minute_totals = requests.groupBy(
        floor_timestamp("request_time", MINUTE // 2).alias("moment")
    ).agg(count("*").alias("requests"), F.sum("doc_size").alias("total_size"))
    return (
        half_minute_totals.withColumn(
            "grid_minutes", explode(lit(sorted(set(bucket_widths))))
        )
        .groupBy(
            "grid_minutes",
            nearest_grid_point("moment", col("grid_minutes")).alias("label"),
        )
        .agg(
            F.sum("requests").alias("requests"), F.sum("total_size").alias("total_size")
        )
        .withColumn("label", time_text("label"))
    )


def size_quantiles(requests: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return daily response size maxima and quantiles (relative rank error <= 1 / `accuracy`)."""
    quantiles = percentile_approx("doc_size", list(_QUANTILES.values()), accuracy)
    return (
        requests.groupBy(NEAREST.day("request_time").alias("day_label"))
        .agg(
            count("*").alias("requests"),
            F.max("doc_size").alias("max_size"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def status_class_distribution(requests: DataFrame) -> DataFrame:
    """Aggregate daily requests and bytes by HTTP status class, such as `4xx` or `unknown`."""
    day = NEAREST.day("request_time").alias("day_label")
    class_digit = floor(response_status("status_code") / 100).cast("string")
    status_class = coalesce(concat(class_digit, lit("xx")), lit("unknown"))
    day_total = F.sum("requests").over(Window.partitionBy("day_label"))
    return (
        requests.groupBy(day, "status_code")
        .agg(count("*").alias("requests"), F.sum("doc_size").alias("total_size"))
        .groupBy("day_label", status_class.alias("status_class"))
        .agg(
            F.sum("requests").alias("requests"), F.sum("total_size").alias("total_size")
        )
        .withColumn("share", col("requests") / day_total)
    )


def requests_per_time_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report requests and bytes in one-minute and seven-minute buckets."""
    return traffic_by_time_bucket(Dataset(spark, sf_dir).requests(), [1, 7])


def response_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report daily response size quantiles and maxima to help explain the byte totals."""
    return size_quantiles(Dataset(spark, sf_dir).requests())


def response_status_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the daily breakdown of requests by HTTP status class."""
    return status_class_distribution(Dataset(spark, sf_dir).requests())
