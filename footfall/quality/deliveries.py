"""Data quality checks that run on delivered log files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    dayofmonth,
    lit,
    month,
    size,
    split,
    substring,
    transform,
    when,
    year,
)

from footfall.sources import deliveries
from footfall.sources.access_log import REQUIRED_FIELDS, is_daily_file
from footfall.sources.dataset import Dataset


def check_headers(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return each header's required field positions, or its missing and duplicate fields."""
    first_lines_df = lines_df.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    headers_df = lines_df.join(first_lines_df, ["file_id", "line_no"], "left_semi")
    header_fields = coalesce(split("line_text", ","), array())
    required = lit(list(REQUIRED_FIELDS))

    def count_occurrences(name: Column) -> Column:
        return size("names") - size(array_remove("names", name))

    header_ok = size("missing") + size("repeated") == 0
    positions = transform(
        required, lambda name: (array_position("names", name) - 1).cast("int")
    )
    return (
        files_df.join(headers_df, "file_id", "left")
        .withColumn("names", header_fields)
        .withColumn(
            "missing", F.filter(required, lambda name: count_occurrences(name) == 0)
        )
        .withColumn(
            "repeated", F.filter(required, lambda name: count_occurrences(name) > 1)
        )
        .select(
            "file_id",
            "file_name",
            header_ok.alias("header_ok"),
            when(header_ok, positions).alias("positions"),
            "missing",
            "repeated",
        )
    )


def audit_deliveries(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count total, accepted, duplicate and late lines per delivery, and flag superseded files.

    A line is late if its request date precedes the date in the file name, so `late_lines` is null
    for files with an invalid name.
    """
    day = col("request_date")
    request_date_key = year(day) * 10000 + month(day) * 100 + dayofmonth(day)
    file_date_key = substring("log_file", 4, 8).try_cast("int")
    is_accepted = col("request_time").isNotNull()
    line_count = col("count")
    distinct_lines_df = lines_df.groupBy("file_id", "line_text").count()
    counts_df = (
        deliveries.parse_lines(
            deliveries.get_delivery_lines(distinct_lines_df, files_df)
        )
        .groupBy("file_id")
        .agg(
            F.sum(line_count).alias("total_lines"),
            F.sum(when(is_accepted, line_count)).alias("accepted_lines"),
            F.sum(when(is_accepted, line_count - 1)).alias("repeated_lines"),
            F.sum(when(request_date_key < file_date_key, line_count)).alias(
                "late_lines"
            ),
        )
    )
    latest_df = deliveries.latest_deliveries(files_df).select(
        "file_id", lit(True).alias("latest")
    )
    name_ok = is_daily_file("file_name")
    return (
        files_df.join(latest_df, "file_id", "left")
        .join(counts_df, "file_id", "left")
        .fillna(0)
        .select(
            "file_id",
            "file_name",
            name_ok.alias("name_ok"),
            col("latest").isNull().alias("superseded"),
            "total_lines",
            "accepted_lines",
            "repeated_lines",
            when(name_ok, col("late_lines")).alias("late_lines"),
        )
    )


def log_header_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the required field positions or validation errors for each delivery's header."""
    dataset = Dataset(spark, sf_dir)
    return check_headers(dataset.table("log_files"), dataset.table("log_lines"))


def log_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report file name validity, line counts and superseded status for each delivery."""
    dataset = Dataset(spark, sf_dir)
    return audit_deliveries(dataset.table("log_files"), dataset.table("log_lines"))
