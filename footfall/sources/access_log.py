"""Read daily access log CSV files as raw string rows and parse them into typed requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat_ws, get, size, split, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from footfall.functions.clock import parse_log_timestamp
from footfall.functions.columns import as_column, empty_to_null, evaluate_once
from footfall.functions.keys import accession_key
from footfall.functions.responses import response_size
from footfall.operators.joins import semi_join_companies

# Header of the archived log files, and the fields required in every log.
HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser"
FIELDS = tuple(HEADER.split(","))
REQUIRED_FIELDS = ("ip", "date", "time", "zone", "cik", "accession", "size")

# Daily log file name pattern, as a glob and as a regular expression.
DAILY_FILE_GLOB = "log201[0-9][0-9][0-9][0-9][0-9].csv"
_DAILY_FILE_NAME = r"^log201[0-9]{5}\.csv\z"

# Column names for fields whose original names would clash with SQL keywords.
COLUMN_NAMES = {
    "date": "req_date",
    "time": "req_time",
    "zone": "req_zone",
    "code": "status_code",
    "size": "doc_size",
}

ROW_SCHEMA = ", ".join(
    f"{COLUMN_NAMES.get(name, name)} string" for name in ("log_file", *FIELDS)
)

# The CSV reader fails on lines with more fields. Set high to tolerate missing line breaks.
_MAX_FIELDS = 1_000_000


def validate_fields(fields: Sequence[str]) -> None:
    """Raise `ValueError` unless each required field appears exactly once."""
    missing = [name for name in REQUIRED_FIELDS if name not in fields]
    duplicates = [name for name in REQUIRED_FIELDS if fields.count(name) > 1]
    if missing or duplicates:
        raise ValueError(
            f"unusable log layout: missing {missing}, repeated {duplicates}"
        )


def read_daily_logs(
    spark: SparkSession,
    log_dir: str,
    fields: Sequence[str] = FIELDS,
    name_glob: str = DAILY_FILE_GLOB,
    quoted: bool = False,
) -> DataFrame:
    """Recursively read the daily CSV files in `log_dir` as `log_file` plus string columns.

    Archive files are split on every comma, so an unbalanced quote in a file name cannot consume
    the rest of the line. Lines in these files that are truncated before the last required field
    get a null time and do not count as requests. Set `quoted` for files produced by a CSV writer.
    Missing fields are null, and header lines are returned as ordinary rows with no valid time.
    """
    return _read_log_rows(spark.read, log_dir, fields, name_glob, quoted)


def stream_daily_logs(
    spark: SparkSession,
    log_dir: str,
    files_per_batch: int | None = None,
    name_glob: str = DAILY_FILE_GLOB,
    quoted: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the same rows as `read_daily_logs`, processing each file once when it arrives.

    Each micro-batch is limited by `files_per_batch` if set, otherwise by `bytes_per_batch`, and
    always includes at least one file.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return _read_log_rows(reader, log_dir, FIELDS, name_glob, quoted)


def list_daily_logs(
    spark: SparkSession, log_dir: str, name_glob: str = DAILY_FILE_GLOB
) -> DataFrame:
    """List the files (`log_file`) that `read_daily_logs` would read, without opening them."""
    reader = spark.read.format("binaryFile")
    log_files = reader.load(log_dir, pathGlobFilter=name_glob, recursiveFileLookup=True)
    return log_files.select(col("_metadata.file_name").alias("log_file"))


def is_daily_file(file_name: Column | str) -> Column:
    """Check whether a file name matches the daily log pattern."""
    return as_column(file_name).rlike(_DAILY_FILE_NAME)


def file_date(name: Column | str) -> Column:
    """Parse the date from a `logYYYYMMDD.csv` file name; null if the name or date is invalid."""
    name = as_column(name)
    date_str = concat_ws("-", name.substr(4, 4), name.substr(8, 2), name.substr(10, 2))
    return when(name.rlike(r"^log(?!0000)[0-9]{8}\.csv\z"), date_str.try_cast("date"))


def parse_log_rows(log_rows: DataFrame) -> DataFrame:
    """Parse the fields of every log row; `request_time` is null if the timestamp is invalid.

    `cik` becomes the key of the document's filer, the company a request is attributed to, and the
    original value is preserved as `logged_cik`. An empty `ip` becomes null.
    """
    return _with_request_time(_with_parsed_fields(log_rows))


def parse_requests(log_rows: DataFrame) -> DataFrame:
    """Parse log rows into typed requests, dropping rows without a valid timestamp."""
    return parse_log_rows(log_rows).filter(col("request_time").isNotNull())


def filter_visits(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null visitor IP."""
    return requests.filter(col("ip").isNotNull())


def parse_tracked_visits(log_rows: DataFrame, tracked: DataFrame) -> DataFrame:
    """Parse log rows into visits to tracked companies.

    Timestamp parsing is the most expensive step, so untracked companies are filtered out first.
    """
    tracked_rows = semi_join_companies(
        filter_visits(_with_parsed_fields(log_rows)), tracked
    )
    return _with_request_time(tracked_rows).filter(col("request_time").isNotNull())


def is_header_row() -> Column:
    """Check whether a log row is a header line."""
    matches = (
        (col("ip") == "ip") & (col("req_date") == "date") & (col("req_time") == "time")
    )
    return matches.eqNullSafe(True)


def is_declared_crawler() -> Column:
    """Check whether a request has its crawler flag set; never null."""
    return col("crawler").eqNullSafe("1.0")


def _with_parsed_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "ip": empty_to_null("ip"),
            "logged_cik": col("cik"),
            "cik": accession_key("accession"),
            "doc_size": response_size("doc_size"),
        }
    )


def _with_request_time(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "request_time", evaluate_once(parse_log_timestamp("req_date", "req_time"))
    )


def _read_log_rows(
    reader: DataFrameReader | DataStreamReader,
    log_dir: str,
    fields: Sequence[str],
    name_glob: str,
    quoted: bool,
) -> DataFrame:
    validate_fields(fields)
    reader = reader.options(pathGlobFilter=name_glob, recursiveFileLookup=True)
    log_file = col("_metadata.file_name").alias("log_file")
    if quoted:
        schema = StructType([StructField(name, StringType()) for name in fields])
        df = reader.csv(log_dir, schema, escape='"', maxColumns=_MAX_FIELDS).select(
            log_file, "*"
        )
    else:
        df = _split_at_commas(reader.text(log_dir).select(log_file, "value"), fields)
    return df.withColumnsRenamed(COLUMN_NAMES)


def _split_at_commas(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split unquoted lines into columns, which is cheaper than using the CSV reader."""
    # Fields after the last required one are only split if a job selects any of them.
    num_leading = max(map(fields.index, REQUIRED_FIELDS)) + 1
    head = evaluate_once(split("value", ",", num_leading + 1))
    values = [get("head", index) for index in range(num_leading)]
    values += [get("tail", index) for index in range(len(fields) - num_leading)]
    time_index = fields.index("time")
    values[time_index] = when(size("head") >= num_leading, values[time_index])
    return (
        lines.withColumn("head", head)
        .withColumn("tail", split(get("head", num_leading), ","))
        .select("log_file", *map(empty_to_null, values))
        .toDF("log_file", *fields)
    )
