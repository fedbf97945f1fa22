"""Read and parse deliveries: new, resent or corrected logs that arrive after the archive was built.

The landing directory listing has one row per delivery (file_id, file_name, arrived_at). The lines
of all deliveries (file_id, line_text) are stored as raw text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    lit,
    percentile_approx,
    size,
    split,
    struct,
    to_date,
    trim,
    when,
)
from pyspark.sql.types import StructType

from footfall.functions.clock import epoch_seconds, parse_log_timestamp
from footfall.functions.columns import empty_to_null, evaluate_once
from footfall.functions.keys import accession_key
from footfall.functions.responses import response_size
from footfall.operators.joins import lookup_join
from footfall.sinks.files import list_files
from footfall.sources.access_log import (
    DAILY_FILE_GLOB,
    FIELDS,
    REQUIRED_FIELDS,
    is_daily_file,
)
from footfall.sources.line_numbers import file_order, assign_line_numbers

LISTING_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz"
LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"

_MIN_FIELDS = max(FIELDS.index(name) for name in REQUIRED_FIELDS) + 1


def read_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read daily log lines from a landing directory laid out as `file_id=<n>/<file name>`."""
    lines = spark.read.text(landing_dir, pathGlobFilter=DAILY_FILE_GLOB)
    # Partition discovery only finds `file_id` once at least one daily file exists.
    file_id = col("file_id") if "file_id" in lines.columns else lit(None)
    return lines.select(
        file_id.cast("bigint").alias("file_id"), col("value").alias("line_text")
    )


def read_numbered_landing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all files in a landing directory, with a 1-based `line_no` per delivery."""
    lines = spark.read.text(landing_dir)
    file_id = col("file_id") if "file_id" in lines.columns else lit(None)
    lines_with_sort_key = lines.select(
        file_id.cast("bigint").alias("file_id"),
        file_order().alias("line_no"),
        col("value").alias("line_text"),
    )
    return assign_line_numbers(lines_with_sort_key, within=["file_id"])


def read_landing_listing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the deliveries in a landing directory, using modification time (UTC) as `arrived_at`."""
    # Spark's readers skip empty files, but an empty delivery still supersedes earlier ones.
    rows = [
        (int(parent.removeprefix("file_id=")), name, modified_at)
        for parent, name, modified_at in list_files(spark, f"{landing_dir}/file_id=*/*")
    ]
    schema = StructType.fromDDL(LISTING_SCHEMA)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return spark.createDataFrame(table, schema)


def daily_deliveries(listing: DataFrame) -> DataFrame:
    """Return the deliveries whose file name matches the daily log pattern."""
    return listing.filter(is_daily_file("file_name"))


def latest_deliveries(listing: DataFrame) -> DataFrame:
    """Return the latest delivery per file name by arrival time, breaking ties by highest ID."""
    latest = F.max(struct("arrived_at", "file_id")).alias("latest")
    latest_per_file = listing.groupBy("file_name").agg(latest)
    return latest_per_file.select("latest.file_id", "file_name", "latest.arrived_at")


def earliest_half_of_deliveries(listing: DataFrame) -> DataFrame:
    """Return the deliveries that arrived at or before the approximate median arrival time."""
    arrival_seconds = epoch_seconds("arrived_at")
    median = listing.agg(percentile_approx(arrival_seconds, 0.5)).first()[0]
    return listing.filter(arrival_seconds <= lit(median))


def get_delivery_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the lines of the given deliveries, adding the file name as `log_file`."""
    file_names = deliveries.select("file_id", col("file_name").alias("log_file"))
    return lookup_join(lines, file_names, ["file_id"])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into request columns, setting a rejection `reason` for invalid lines.

    Lines are split on every comma, and field positions are fixed regardless of any header.
    `reason` is the first that applies of `blank`, `header`, `short` and `bad_time`.
    An invalid size, IP address or accession number does not cause a rejection.
    """
    tokens = split("line_text", ",", _MIN_FIELDS + 1)
    fields = {name: get("fields", FIELDS.index(name)) for name in REQUIRED_FIELDS}
    is_complete = size("fields") >= _MIN_FIELDS
    is_header = (
        (fields["ip"] == "ip") & (fields["date"] == "date") & (fields["time"] == "time")
    )
    reason = (
        when(col("request_time").isNotNull(), None)
        .when(trim("line_text") == "", "blank")
        .when(is_header, "header")
        .when(~is_complete, "short")
        .otherwise("bad_time")
    )
    tokenized = lines.withColumn("fields", evaluate_once(tokens))
    return (
        _with_request(tokenized, fields, is_complete)
        .withColumn("reason", reason)
        .drop("fields")
    )


def parse_at_positions(lines: DataFrame) -> DataFrame:
    """Parse each line into request columns using its `positions`, keeping invalid lines.

    `positions` holds the 0-based index of each required field and may be null.
    """
    fields = {
        name: get("fields", get("positions", index))
        for index, name in enumerate(REQUIRED_FIELDS)
    }
    is_complete = size("fields") > array_max("positions")
    tokenized = lines.withColumn("fields", evaluate_once(split("line_text", ",")))
    return _with_request(tokenized, fields, is_complete).drop("fields", "positions")


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a valid request timestamp."""
    return parsed.filter(col("request_time").isNotNull())


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that have no valid request timestamp."""
    return parsed.filter(col("request_time").isNull())


def delivered_requests(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the valid requests in the given deliveries.

    The `file_id` range is computed first so that the scan can skip all older lines.
    """
    min_id, max_id = deliveries.agg(F.min("file_id"), F.max("file_id")).first()
    lines_in_range = lines.filter(col("file_id").between(lit(min_id), lit(max_id)))
    return filter_accepted(parse_lines(get_delivery_lines(lines_in_range, deliveries)))


def _with_request(
    lines: DataFrame, fields: dict[str, Column], is_complete: Column
) -> DataFrame:
    request_time = when(
        is_complete, parse_log_timestamp(fields["date"], fields["time"])
    )
    accession = empty_to_null(fields["accession"])
    return lines.withColumn("request_time", evaluate_once(request_time)).withColumns(
        {
            "request_date": to_date("request_time"),
            "ip": empty_to_null(fields["ip"]),
            "accession": accession,
            "cik": accession_key(accession),
            "doc_size": response_size(fields["size"]),
        }
    )
