"""Main job: aggregate daily logs into hourly, daily and monthly visitor sketches per company."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    isnull,
    struct,
    to_date,
    when,
)

from footfall.functions.clock import time_text
from footfall.functions.labels import CALENDAR, NEAREST, Grain, Labelling
from footfall.functions.sketches import DEFAULT_LG_K, visitor_sketch
from footfall.jobs.traffic import bytes_table
from footfall.operators.joins import flag_companies
from footfall.operators.rollups import (
    exact_cells,
    merge_cells_for_write,
    merge_traffic,
    sketch_cells,
)
from footfall.session import default_settings, run_concurrently, sketch_settings
from footfall.sinks.rollups import RollupStore, exact_rollup_table
from footfall.sinks.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_folder,
)
from footfall.sinks.tables import Table
from footfall.sources.access_log import (
    DAILY_FILE_GLOB,
    is_header_row,
    read_daily_logs,
    parse_log_rows,
)
from footfall.sources.companies import read_tracked_keys
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)

_HOURS_IN_REPORT = 25
_MERGED_BYTES_PER_TASK = 128 * 1024 * 1024


@dataclass(frozen=True)
class RollupReport:
    """Run metrics. `first_hours` holds byte totals for the earliest of the `byte_hours` hours."""

    header_lines: int
    short_lines: int
    bad_times: int
    byte_hours: int
    first_hours: dict[str, float]
    cells: dict[str, int]


def run_rollup_job(
    spark: SparkSession,
    log_dir: str,
    tracked_list_path: str,
    output_path: str,
    lg_k: int = DEFAULT_LG_K,
    labelling: Labelling = NEAREST,
    name_glob: str = DAILY_FILE_GLOB,
    quoted: bool = False,
    by_day: bool = False,
) -> RollupReport:
    """Overwrite the three rollups, hourly byte totals and rejected rows under `output_path`.

    The CSV files are scanned once. A single aggregation reduces them to hourly cells, from which
    all output tables are derived.
    """
    store = RollupStore(spark, output_path, lg_k, labelling, by_day)
    log_df = read_daily_logs(spark, log_dir, name_glob=name_glob, quoted=quoted)
    tracked = read_tracked_keys(spark, tracked_list_path)
    metrics = {
        reason: F.sum(when(col("reject.reason") == reason, col("requests")))
        for reason in ("header", "short", "bad_time")
    }
    with default_settings(spark, sketch_settings(lg_k)):
        summary, reject_counts = materialize_with_metrics(
            _summarize(log_df, tracked, store), **metrics
        )

    has_valid_time = col("date_time").isNotNull()
    rejected = summary.filter(~has_valid_time).select(
        "reject.*", col("requests").alias("copies")
    )
    totals_table = bytes_table(spark, output_path)
    cell_counts, byte_hours, _ = run_concurrently(
        spark,
        [
            partial(store_cells, summary.filter(col("cik").isNotNull()), store),
            partial(
                totals_table.overwrite, merge_traffic(summary.filter(has_valid_time))
            ),
            partial(rejects_table(spark, output_path).overwrite, rejected),
        ],
    )

    release(summary)
    first_hours = totals_table.read().orderBy("date_time").limit(_HOURS_IN_REPORT)
    report = RollupReport(
        header_lines=reject_counts["header"] or 0,
        short_lines=reject_counts["short"] or 0,
        bad_times=reject_counts["bad_time"] or 0,
        byte_hours=byte_hours,
        first_hours=dict(
            first_hours.select(time_text("date_time"), "total_size").collect()
        ),
        cells=cell_counts,
    )
    log.info("rolled up %s: %s", log_dir, report)
    return report


def rejects_table(spark: SparkSession, root: str) -> Table:
    """Return the table of rejected log rows. Duplicates are stored once, counted in `copies`."""
    return Table(
        spark,
        f"{root}/rejected_rows",
        "log_file string, reason string, ip string, req_date string, req_time string, "
        "accession string, copies bigint",
    )


def store_cells(
    cells: DataFrame, store: RollupStore, grains: Sequence[Grain] = tuple(Grain)
) -> dict[str, int]:
    """Write `cells` at the first grain, roll up each later grain in turn, and return row counts."""
    row_counts = {grains[0].value: store.overwrite(grains[0], cells)}
    for finer, coarser in pairwise(grains):
        row_counts[coarser.value] = derive_rollup(store, finer, coarser)
    return row_counts


def derive_rollup(store: RollupStore, finer: Grain, coarser: Grain) -> int:
    """Overwrite the `coarser` table with merged `finer` sketches and return its row count."""
    return store.overwrite(
        coarser, _merge_to_grain(store, finer, coarser), rebalance=store.by_day
    )


def build_rollups(
    visits: DataFrame, store: RollupStore, grains: Sequence[Grain] = tuple(Grain)
) -> dict[str, int]:
    """Overwrite the tables for `grains`, ordered finest first, with sketches of parsed visits."""
    return store_cells(
        sketch_cells(visits, grains[0], store.lg_k, store.labelling), store, grains
    )


def build_temp_rollups(
    dataset: Dataset, *grains: Grain, labelling: Labelling = NEAREST
) -> RollupStore:
    """Roll up a dataset's full log into a temporary store that lasts until the application ends."""
    store = RollupStore(
        dataset.spark, scratch_folder(dataset.spark), labelling=labelling
    )
    build_rollups(dataset.tracked_visits(), store, grains)
    return store


def build_temp_exact_rollups(dataset: Dataset, *grains: Grain) -> DataFrame:
    """Like `build_temp_rollups`, but compute exact counts and return the stored cells."""
    table = exact_rollup_table(dataset.spark, scratch_folder(dataset.spark))
    table.overwrite(exact_cells(dataset.tracked_visits(), grains))
    return table.read()


def uniques_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly rollup: a visitor sketch and its estimate per hour and tracked company."""
    return build_temp_rollups(Dataset(spark, sf_dir), Grain.HOURLY).read(Grain.HOURLY)


def uniques_daily_from_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the daily rollup from the stored hourly one, counting the hours merged per day."""
    return _derived_cells(
        Dataset(spark, sf_dir), Grain.HOURLY, Grain.DAILY, "hour_cells"
    )


def uniques_monthly_from_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive the monthly rollup from the stored daily one, counting the days merged per month."""
    return _derived_cells(
        Dataset(spark, sf_dir), Grain.DAILY, Grain.MONTHLY, "day_cells"
    )


def uniques_calendar_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate visitors per calendar hour, day and month, for comparison with external figures."""
    store = build_temp_rollups(Dataset(spark, sf_dir), *Grain, labelling=CALENDAR)
    return store.read_all().drop("hll")


def uniques_exact_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact, rather than estimated, visitor and request counts per hour, day and month."""
    return build_temp_exact_rollups(Dataset(spark, sf_dir), *Grain)


def _summarize(log_df: DataFrame, tracked: DataFrame, store: RollupStore) -> DataFrame:
    """Aggregate log rows by hour and visited tracked company.

    All other requests in an hour are grouped under a null `cik`. Rows without a valid timestamp
    have a null `date_time` and are grouped by their content in the `reject` struct.
    """
    has_valid_time = col("request_time").isNotNull()
    is_tracked_visit = has_valid_time & col("tracked") & col("ip").isNotNull()
    reason = when(is_header_row(), "header").when(isnull("req_time"), "short")
    reject_cols = ["log_file", "ip", "req_date", "req_time", "accession"]
    reject_struct = struct(reason.otherwise("bad_time").alias("reason"), *reject_cols)
    return (
        flag_companies(parse_log_rows(log_df), tracked, "tracked")
        .groupBy(
            store.labelling.number(Grain.HOURLY, "request_time").alias("hour"),
            when(is_tracked_visit, col("cik")).alias("cik"),
            when(~has_valid_time, reject_struct).alias("reject"),
        )
        .agg(
            count("*").alias("requests"),
            F.sum("doc_size").alias("total_size"),
            visitor_sketch(when(is_tracked_visit, col("ip")), store.lg_k).alias("hll"),
        )
        .withColumn("date_time", Grain.HOURLY.label("hour"))
    )


def _merge_to_grain(store: RollupStore, finer: Grain, coarser: Grain) -> DataFrame:
    num_tasks = math.ceil(
        store.table(finer).largest_month_bytes() / _MERGED_BYTES_PER_TASK
    )
    return merge_cells_for_write(
        store.read(finer), coarser, store.labelling, max(num_tasks, 1)
    )


def _derived_cells(
    dataset: Dataset, finer: Grain, coarser: Grain, count_col: str
) -> DataFrame:
    store = build_temp_rollups(dataset, finer)
    cells = materialize(_merge_to_grain(store, finer, coarser))
    store.overwrite(coarser, cells, rebalance=False)
    return cells.select(
        (
            to_date("date_time").alias("date_time")
            if coarser is Grain.MONTHLY
            else "date_time"
        ),
        "cik",
        col("merged_cells").alias(count_col),
        hll_sketch_estimate("hll").alias("unique_requests"),
    )
