"""Readers for the tracked company list and the public registrant name file.

Duplicate keys in both files are resolved by line order, so the readers add a `line_no` column that
sorts in file order. A path can be a single file or a directory of part files ordered by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    decode,
    left,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    trim,
)

from footfall.functions.columns import empty_to_null, evaluate_once, trim_to_null
from footfall.functions.keys import list_key
from footfall.sources.line_numbers import file_order

# Maps the tracked list's header fields to column names.
LIST_COLUMNS = {
    "CIK": "cik",
    "Ticker": "ticker",
    "Name": "company_name",
    "Exchange": "exchange_name",
    "SIC": "sic",
    "Business": "business",
    "Incorporated": "incorporated",
    "IRS": "irs",
}
LIST_SCHEMA = ", ".join(f"{column} string" for column in LIST_COLUMNS.values())

NAME_FILE_ENCODING = "ISO-8859-1"

# Suffix of `NAME:0007300417:`. The key is the last numeric field, so names may contain colons.
_KEY_FIELD = r": *+[0-9]++ *+:?\z"


def read_tracked_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a tracked list from a CSV file with a header and quoted fields."""
    return _read_list_rows(spark, path).select(file_order().alias("line_no"), "*")


def read_tracked_keys(spark: SparkSession, path: str) -> DataFrame:
    """Read only a tracked list's keys. Unlike rows with `line_no`, these support stream joins."""
    return tracked_keys(_read_list_rows(spark, path))


def tracked_keys(tracked_list: DataFrame) -> DataFrame:
    """Return the keys in a tracked list for membership checks, without deduplicating them."""
    return tracked_list.select(list_key("cik").alias("cik")).filter(
        col("cik").isNotNull()
    )


def tracked_companies(tracked_list: DataFrame) -> DataFrame:
    """Deduplicate a tracked list by `cik`, taking all attributes from each key's last line."""
    attribute_cols = [
        trim_to_null(name).alias(name)
        for name in ("company_name", "ticker", "exchange_name", "sic")
    ]
    return (
        tracked_list.withColumn("cik", list_key("cik"))
        .filter(col("cik").isNotNull())
        .groupBy("cik")
        .agg(max_by(struct(attribute_cols), "line_no").alias("last"))
        .select("cik", "last.*")
    )


def read_name_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the name file as (line_no, line_text) rows."""
    # The text source has no encoding option, but it preserves each line's raw bytes.
    text = decode(col("value").cast("binary"), NAME_FILE_ENCODING)
    return spark.read.text(path).select(
        file_order().alias("line_no"), text.alias("line_text")
    )


def parse_name_lines(lines: DataFrame) -> DataFrame:
    """Parse name file lines into (line_no, cik, company_name); malformed lines get a null `cik`."""
    key_field = evaluate_once(regexp_extract("line_text", _KEY_FIELD, 0))
    company_name = left("line_text", length("line_text") - length("key_field"))
    return lines.withColumn("key_field", key_field).select(
        "line_no",
        empty_to_null(btrim("key_field", lit(": "))).alias("cik"),
        trim(company_name).alias("company_name"),
    )


def parse_name_entries(lines: DataFrame) -> DataFrame:
    """Parse name file lines and drop malformed ones. Keys are not padded."""
    return parse_name_lines(lines).filter(col("cik").isNotNull())


def first_company_name() -> Column:
    """Return an aggregate expression for the `company_name` with the lowest `line_no`."""
    return min_by("company_name", "line_no").alias("company_name")


def company_names(lines: DataFrame) -> DataFrame:
    """Return one (cik, company_name) row per key, taken from its first well-formed line."""
    return parse_name_entries(lines).groupBy("cik").agg(first_company_name())


def _read_list_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LIST_SCHEMA).csv(
        path, header=True, escape='"', multiLine=True
    )
