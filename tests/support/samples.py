"""Builders for small DataFrames and log files. All test addresses, keys and names are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.access_log import FIELDS, HEADER, ROW_SCHEMA

ACME = "0000000001"
BOLT = "0000000002"
CORE = "0000000003"
UNLISTED = "0000000009"

at = datetime.fromisoformat


class DatasetFolders(dict):
    """Mapping of dataset names to directories. The external `sample` dataset is resolved lazily."""

    def __missing__(self, name):
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder of the sample datasets", pytrace=False
            )
        return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema, using Arrow so the planner knows its size."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_keys_df(spark: SparkSession, *ciks: str) -> DataFrame:
    """Build a single-column DataFrame of company CIKs."""
    return make_df(spark, "cik string", [(cik,) for cik in ciks])


def visits(spark: SparkSession, rows: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a typed visits DataFrame from (time, cik, ip) tuples."""
    typed_rows = [(at(time), cik, ip) for time, cik, ip in rows]
    return make_df(
        spark, "request_time timestamp_ntz, cik string, ip string", typed_rows
    )


def request(
    timestamp: str, filer_cik: str, ip: str | None, **others: str | None
) -> list[str | None]:
    """Return the field values of one log row; `others` overrides the defaults by field name."""
    date, time = timestamp.split(" ")
    fields = dict.fromkeys(FIELDS, "0.0") | {
        "ip": ip,
        "date": date,
        "time": time,
        "cik": f"{filer_cik.lstrip('0')}.0",
        "accession": f"{filer_cik}-17-000001",
        "extention": "report.htm",
        "code": "200.0",
        "size": "100.0",
        "browser": None,
    }
    return list((fields | others).values())


def make_log_line(
    timestamp: str, filer_cik: str, ip: str | None, **others: str | None
) -> str:
    """Build one CSV log line; `others` overrides the defaults by field name."""
    return joined(request(timestamp, filer_cik, ip, **others))


def joined(fields: Iterable[str | None]) -> str:
    """Join fields into a CSV line without quoting."""
    return ",".join(field or "" for field in fields)


def make_log_df(spark: SparkSession, files: dict[str, list[list]]) -> DataFrame:
    """Build an access log DataFrame from a mapping of file names to request rows."""
    return make_df(
        spark,
        ROW_SCHEMA,
        [(name, *row) for name, rows in files.items() for row in rows],
    )


def write_log(path: Path, lines: Iterable[str]) -> None:
    """Write a log file with a header row."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)))


def write_tracked_list(path: Path, *ciks: str) -> str:
    """Write a CSV of tracked companies with unpadded CIKs and return its path."""
    lines = [
        f"{int(cik)},T{int(cik)},Company {int(cik)},NYSE,2834,NY,DE,1\n" for cik in ciks
    ]
    path.write_text(
        "".join(["CIK,Ticker,Name,Exchange,SIC,Business,Incorporated,IRS\n", *lines])
    )
    return str(path)


def data_files(directory: Path | str) -> set[Path]:
    """Return all Parquet files under a directory. Every write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))
