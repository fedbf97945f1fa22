"""Compact the small files that repeated loads and late-arriving rows add to the requests table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    regexp_extract,
    substring_index,
    xxhash64,
)

from footfall.functions.checksums import checksum
from footfall.operators.joins import lookup_join
from footfall.sinks.scratch import materialize
from footfall.sinks.tables import Table

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 1024 * 1024

_DATE = "request_date"


class CompactionError(RuntimeError):
    """Raised when the staged rows fail checksum validation. The original files are kept."""


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact only the date partitions with multiple files smaller than half of `target_bytes`.

    Rows are staged and verified before any file is deleted. Rerun to recover from an interruption.
    A partition is not compacted again unless it has new files. Returns `files_before` and
    `files_after` for each date.
    """
    if not table.exists():
        raise FileNotFoundError(f"no requests are stored at {table.path}")
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    table.recover()
    state_table = Table(
        table.spark,
        f"{table.path}/_compacted/dates",
        f"{_DATE} date, names bigint, target_bytes bigint",
        rebalance=False,
    )
    stats = _partition_file_stats(table, target_bytes)
    state = state_table.read()
    pending = materialize(
        stats.filter("small_files > 1").join(state, state.columns, "left_anti")
    )
    dates = table.partitions_of(pending)

    stats_after = stats
    if dates:
        df = table.read_partitions(dates)
        staged_df = table.stage(df)
        if (
            staged_df.agg(checksum(df.columns)).first()
            != df.agg(checksum(df.columns)).first()
        ):
            raise CompactionError(
                f"the copy of {len(dates)} dates of {table.path} differs"
            )
        table.commit(
            _repartition_to_target_size(staged_df, pending, target_bytes), dates
        )
        table.stage(table.read_partitions([]))
        stats_after = _partition_file_stats(table, target_bytes)
        state_table.overwrite(stats_after)
    log.info("compacted %d dates of %s", len(dates), table.path)
    file_counts = stats.select(_DATE, col("files").alias("files_before"))
    return file_counts.join(
        stats_after.select(_DATE, col("files").alias("files_after")), _DATE
    )


def daily_request_stats(requests: DataFrame) -> DataFrame:
    """Count requests, visitors, documents and bytes per date. Compaction must preserve these."""
    return requests.groupBy(_DATE).agg(
        count("*").alias("requests"),
        count_distinct("ip").alias("visitors"),
        count_distinct("accession").alias("documents"),
        F.sum("doc_size").alias("total_size"),
    )


def _partition_file_stats(table: Table, target_bytes: int) -> DataFrame:
    """Return file counts, total bytes and a file name hash per date, without opening any file."""
    files_df = table.spark.read.format("binaryFile").load(table.path)
    partition_date = regexp_extract("path", rf"/{_DATE}=([^/]+)/[^/]+\z", 1).try_cast(
        "date"
    )
    return materialize(
        files_df.withColumn(_DATE, partition_date)
        .filter(col(_DATE).isNotNull())
        .groupBy(_DATE)
        .agg(
            count("*").alias("files"),
            count_if(col("length") < target_bytes / 2).alias("small_files"),
            F.sum("length").alias("bytes"),
            bit_xor(xxhash64(substring_index("path", "/", -1))).alias("names"),
        )
        .withColumn("target_bytes", lit(target_bytes))
    )


def _repartition_to_target_size(
    df: DataFrame, stats: DataFrame, target_bytes: int
) -> DataFrame:
    """Repartition by date and a salt, with one salt value per target output file."""
    file_counts = stats.select(_DATE, ceil(col("bytes") / target_bytes).alias("pieces"))
    # Salting by file path and row index spreads duplicate rows and is deterministic across retries.
    salt = xxhash64("_metadata.file_path", "_metadata.row_index")
    salted_df = lookup_join(df.withColumn("draw", salt), file_counts, [_DATE])
    return salted_df.repartition(_DATE, pmod("draw", "pieces"))
