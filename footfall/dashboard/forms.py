"""Batch queries for submitted dashboard forms.

Matching time ranges to time labels is a range join, which Spark would run as a nested loop join.
Bucketing both ranges and cells into blocks of labels turns it into an equi-join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from footfall.dashboard.top_lists import CANDIDATE_COUNT, TOP_LIST_SIZE
from footfall.functions.clock import (
    DAY,
    HOUR,
    epoch_millis,
    epoch_seconds,
    from_epoch_seconds,
)
from footfall.functions.labels import NEAREST, Grain, Labelling, cell_label
from footfall.jobs.rollup import build_temp_exact_rollups, build_temp_rollups
from footfall.operators.joins import lookup_join, semi_join_companies, spread_join
from footfall.operators.range_sums import RANGE, top_range_sums
from footfall.operators.ranking import top_per_group
from footfall.operators.rollups import exact_cells
from footfall.plans.cover import CellRange, calendar_runs
from footfall.plans.ranges import DEFAULT_RANGE, TimeRange, preset_ranges, route_forms
from footfall.session import shuffle_partitions
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import materialize, materialize_with_metrics
from footfall.sources.dataset import Dataset

_CHART_BLOCK_WIDTH = 32

_CELL = ["grain", "date_time", "cik"]
_RANGES_PER_SHARD = 25_000
_SKETCH_BYTES_PER_TASK = 256 * 1024 * 1024


def top_lists(
    forms: DataFrame, cells: DataFrame, names: DataFrame, n: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top `n` named companies by summed visitor count for each form with a valid range.

    `cells` contains `unique_requests` per grain, label and company. Forms that cover the same
    labels share one computed result.
    """
    form_ranges = _resolve_form_ranges(forms, cells).select("request_id", *RANGE)
    companies = materialize(
        names.join(cells.select("cik").distinct(), "cik", "left_semi")
    )
    ranges = form_ranges.select(RANGE).distinct()
    values = semi_join_companies(_with_label_numbers(cells), companies)
    top_n = top_range_sums(ranges, values, n).withColumnRenamed(
        "total", "sum_unique_requests"
    )
    results = materialize(lookup_join(top_n, companies, ["cik"]))
    return spread_join(form_ranges, results, RANGE).select(
        "request_id", "rank", "grain", "cik", "company_name", "sum_unique_requests"
    )


def trend_charts(forms: DataFrame, cells: DataFrame) -> DataFrame:
    """Return chart points for each form's selected companies, normalized by the chart's maximum."""
    first_block = floor(col("first") / _CHART_BLOCK_WIDTH)
    blocks = CellRange(first_block, ceil(col("stop") / _CHART_BLOCK_WIDTH))
    requested_blocks = (
        _resolve_form_ranges(forms, cells)
        .select(
            "request_id", *RANGE, explode(array_distinct("checked_ciks")).alias("cik")
        )
        .withColumn("block", explode(blocks.numbers()))
    )
    points = _with_label_numbers(cells).withColumn(
        "block", floor(col("number") / _CHART_BLOCK_WIDTH)
    )
    max_value = F.max("value").over(Window.partitionBy("request_id"))
    return (
        spread_join(requested_blocks, points, ["grain", "cik", "block"])
        .filter(col("number").between(col("first"), col("stop") - 1))
        .select(
            "request_id",
            "cik",
            epoch_millis("date_time").alias("x"),
            (col("value") / max_value).alias("y"),
        )
    )


def decompose_ranges(
    forms: DataFrame,
    labelling: Labelling = NEAREST,
    months: CellRange | None = None,
    key_cols: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Split each form's range into the fewest monthly, daily and hourly cells, keyed by `key_cols`.

    If `months` is given, monthly cells outside that range of month indexes are excluded.
    """
    run_structs = []
    for grain, run in calendar_runs(col("range_start"), col("range_end"), labelling):
        run = run.within(months) if months and grain is Grain.MONTHLY else run
        bounds = run.first.alias("first"), run.stop.alias("stop")
        run_structs.append(struct(lit(grain.value).alias("grain"), *bounds))
    return (
        route_forms(forms)
        .filter(col("status") == "ok")
        .select(*key_cols, array(run_structs).alias("runs"))
        .select(*key_cols, inline("runs"))
        .withColumn("number", explode(CellRange(col("first"), col("stop")).numbers()))
        .select(*key_cols, "grain", cell_label("grain", "number").alias("date_time"))
    )


def top_lists_by_reach(
    forms: DataFrame, store: RollupStore, names: DataFrame, n: int = TOP_LIST_SIZE
) -> DataFrame:
    """Re-rank each form's top companies by distinct visitors and return the top `n`.

    Each distinct range is computed once, by merging the candidates' sketches that cover it.
    """
    ranges = materialize(
        forms.groupBy("date_time_range").agg(F.min("request_id").alias("request_id"))
    )
    candidates = top_lists(ranges, store.read_all(), names, CANDIDATE_COUNT).drop(
        "rank", "grain"
    )
    candidates = materialize(candidates.join(ranges, "request_id"))
    reach = candidates.join(reach_in_ranges(candidates, store), ["request_id", "cik"])
    top_n = top_per_group(reach, ["request_id"], [desc("window_uniques"), "cik"], n)
    results = materialize(top_n.drop("request_id"))
    form_ranges = forms.select("request_id", "date_time_range")
    return spread_join(form_ranges, results, ["date_time_range"]).select(
        "request_id",
        "rank",
        "cik",
        "company_name",
        "sum_unique_requests",
        "window_uniques",
    )


def reach_in_ranges(
    queries: DataFrame, store: RollupStore, ranges_per_shard: int = _RANGES_PER_SHARD
) -> DataFrame:
    """Estimate `window_uniques` for each distinct (request_id, cik) over its `date_time_range`.

    Thousands of ranges can need the same sketch, so ranges are co-partitioned with the sketches.
    Each company's ranges are salted into shards of bounded size. A shard's task receives each
    required sketch once and merges sketches one range at a time, so per-range copies of a sketch
    are never shuffled or sorted.
    """
    months = _stored_month_range(store)
    min_partitions = shuffle_partitions(store.spark)
    counts, range_metrics = materialize_with_metrics(
        queries.groupBy("cik").count(), ranges=F.sum("count")
    )
    salt = pmod(F.hash("request_id"), ceil(col("count") / ranges_per_shard))
    sharded = lookup_join(queries, counts, ["cik"]).withColumn(
        "share", F.hash("cik", salt)
    )
    key_cols = ["request_id", "cik", "share"]

    def expand_to_cells(num_partitions: int) -> DataFrame:
        return decompose_ranges(
            sharded.repartitionById(num_partitions, "share"),
            store.labelling,
            months,
            key_cols,
        )

    required_cells, cell_metrics = materialize_with_metrics(
        expand_to_cells(min_partitions).select("share", *_CELL).distinct(),
        cells=count("*"),
    )
    num_tasks = max(
        min_partitions,
        math.ceil((range_metrics["ranges"] or 0) / ranges_per_shard),
        math.ceil(cell_metrics["cells"] * 2**store.lg_k / _SKETCH_BYTES_PER_TASK),
    )
    sketches = required_cells.join(
        read_matching_sketches(required_cells, store), _CELL
    ).repartitionById(num_tasks, "share")

    # Large HLL estimates vary slightly with merge order, so use a deterministic order.
    grain_rank = array_position(lit([grain.value for grain in Grain]), col("grain"))
    merge_order = grain_rank.asc(), desc("date_time")
    # row_number sorts the cells before the sketches are joined, and the hash join preserves that
    # order for the second window. A groupBy aggregation would re-sort the rows, sketches included.
    range_window = Window.partitionBy(key_cols)
    return (
        expand_to_cells(num_tasks)
        .withColumn("place", row_number().over(range_window.orderBy(*merge_order)))
        .join(sketches.hint("shuffle_hash"), ["share", *_CELL], "left")
        .withColumn("hll", hll_union_agg("hll").over(range_window))
        .filter(col("place") == 1)
        .select("request_id", "cik", hll_sketch_estimate("hll").alias("window_uniques"))
    )


def read_matching_sketches(required_cells: DataFrame, store: RollupStore) -> DataFrame:
    """Read the stored cells whose company and label each appear in `required_cells`.

    Both key sets are bounded (by the tracked list and the calendar), so they can filter the scan
    before any shuffle.
    """
    labels = materialize(required_cells.select("grain", "date_time").distinct())
    companies = materialize(required_cells.select("cik").distinct())
    cells = store.read_all(store.table(Grain.HOURLY).months_of(labels))
    return lookup_join(
        semi_join_companies(cells, companies), labels, labels.columns, "left_semi"
    )


def cells_in_ranges(cells: DataFrame, ranges: Mapping[str, TimeRange]) -> DataFrame:
    """Match cells to a small set of named ranges, returning one row per cell and `preset`."""
    presets = [
        when(
            (col("grain") == span.grain.value) & col("date_time").between(*span.bounds),
            name,
        )
        for name, span in ranges.items()
    ]
    return cells.withColumn("preset", explode(array(presets))).filter(
        "preset IS NOT NULL"
    )


def range_totals(cells: DataFrame, ranges: Mapping[str, TimeRange]) -> DataFrame:
    """Sum visitor counts per company for each named range in a single scan."""
    per_company = cells_in_ranges(cells, ranges).groupBy("preset", "cik", "grain")
    return per_company.agg(F.sum("unique_requests").alias("sum_unique_requests"))


def preset_totals(visits: DataFrame, now: datetime) -> DataFrame:
    """Sum exact visitor counts per company for each dashboard preset as of `now`."""
    presets = preset_ranges(now)
    # A request's timestamp is always less than one day from its label.
    margin = timedelta(days=1)
    scan_range = TimeRange(
        min(span.start for span in presets.values()) - margin,
        max(span.end for span in presets.values()) + margin,
    )
    visits_in_range = visits.filter(col("request_time").between(*scan_range.bounds))
    return range_totals(
        exact_cells(visits_in_range, [Grain.HOURLY, Grain.DAILY]), presets
    )


def dashboard_top_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten companies for each submitted form."""
    dataset = Dataset(spark, sf_dir)
    cells = build_temp_exact_rollups(dataset, Grain.HOURLY, Grain.DAILY)
    return top_lists(dataset.table("range_requests"), cells, dataset.names())


def dashboard_reach_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-rank each form's top twenty companies by distinct visitors and return the top ten."""
    dataset = Dataset(spark, sf_dir)
    store = build_temp_rollups(dataset, *Grain)
    return top_lists_by_reach(dataset.table("range_requests"), store, dataset.names())


def dashboard_trend_charts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return normalized chart points for the companies selected in each submitted form."""
    dataset = Dataset(spark, sf_dir)
    cells = build_temp_exact_rollups(dataset, Grain.HOURLY, Grain.DAILY)
    return trend_charts(dataset.table("range_requests"), cells)


def range_request_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation status, bounds and rollup grain for each submitted range."""
    return route_forms(Dataset(spark, sf_dir).table("range_requests")).select(
        "request_id",
        "status",
        "range_start",
        "range_end",
        epoch_millis("range_start").alias("start_ms"),
        epoch_millis("range_end").alias("end_ms"),
        "grain",
    )


def calendar_cover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each submitted range into the fewest monthly, daily and hourly cells."""
    return decompose_ranges(Dataset(spark, sf_dir).table("range_requests"))


def preset_window_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum visitor counts per company for the six presets as of the end of the default range."""
    return preset_totals(
        Dataset(spark, sf_dir).tracked_visits(), TimeRange.parse(DEFAULT_RANGE).end
    )


def _label_interval_seconds() -> Column:
    return when(col("grain") == Grain.DAILY.value, DAY).otherwise(HOUR)


def _resolve_form_ranges(forms: DataFrame, cells: DataFrame) -> DataFrame:
    """Return forms with a valid range, adding the half-open label index range [`first`, `stop`).

    Ranges are clamped to the labels in `cells`, so the available data bounds the cost of even a
    very long range.
    """
    seconds = epoch_seconds("date_time")
    bounds = cells.agg(F.min(seconds), F.max(seconds)).first()
    min_ts, max_ts = (from_epoch_seconds(lit(bound or 0)) for bound in bounds)
    requested = CellRange.of_labels(
        col("range_start"), col("range_end"), _label_interval_seconds()
    )
    labels = requested.within(
        CellRange.of_labels(min_ts, max_ts, _label_interval_seconds())
    )
    valid_forms = route_forms(forms).filter(col("status") == "ok")
    return valid_forms.withColumns({"first": labels.first, "stop": labels.stop}).filter(
        "first < stop"
    )


def _stored_month_range(store: RollupStore) -> CellRange:
    months = store.table(Grain.MONTHLY).months()
    indexes = [(month // 100 - 1970) * 12 + month % 100 - 1 for month in months]
    return CellRange(lit(min(indexes, default=0)), lit(max(indexes, default=-1) + 1))


def _with_label_numbers(cells: DataFrame) -> DataFrame:
    hourly_and_daily = cells.filter(col("grain") != Grain.MONTHLY.value)
    label_index = floor(epoch_seconds("date_time") / _label_interval_seconds())
    return hourly_and_daily.withColumns(
        {"number": label_index, "value": col("unique_requests")}
    )
