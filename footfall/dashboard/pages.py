"""Dashboard pages for the preset time ranges: the top companies and their chart series."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    transform,
)

from footfall.dashboard.forms import cells_in_ranges
from footfall.dashboard.top_lists import TOP_LIST_SIZE
from footfall.functions.clock import epoch_millis
from footfall.functions.labels import Grain
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.ranking import top_per_group
from footfall.plans.ranges import DEFAULT_RANGE, TimeRange, preset_ranges
from footfall.sinks.rollups import RollupStore
from footfall.sources.dataset import Dataset


def preset_pages(
    store: RollupStore, names: DataFrame, now: datetime, n: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top `n` named companies and their chart points for each preset as of `now`.

    A point's `y` is its visitor count divided by the page's maximum. Each rollup is scanned once.
    """
    presets, rollup_dfs = preset_ranges(now), []
    for grain in (Grain.HOURLY, Grain.DAILY):
        spans = [span for span in presets.values() if span.grain is grain]
        scan_range = TimeRange(
            min(span.start for span in spans), max(span.end for span in spans)
        )
        rollup_dfs.append(
            store.between(grain, scan_range).withColumn("grain", lit(grain.value))
        )

    visitors = col("unique_requests")
    point = struct(epoch_millis("date_time").alias("x"), visitors.alias("visitors"))
    series = (
        cells_in_ranges(reduce(DataFrame.union, rollup_dfs), presets)
        .groupBy("preset", "grain", "cik")
        .agg(
            F.sum(visitors).alias("sum_unique_requests"),
            sort_array(collect_list(point)).alias("points"),
        )
    )
    order_by = [desc("sum_unique_requests"), "cik"]
    max_visitors = F.max(array_max("points.visitors")).over(
        Window.partitionBy("preset")
    )
    top_n = top_per_group(series.join(names, "cik"), ["preset"], order_by, n)
    normalized = transform(
        "points", lambda p: p.withField("y", p["visitors"] / col("peak"))
    )
    columns = ["preset", "rank", "grain", "cik", "company_name", "sum_unique_requests"]
    return top_n.withColumn("peak", max_visitors).select(
        *columns, normalized.alias("data")
    )


def dashboard_preset_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the pages for the six presets as of the end of the default range."""
    dataset = Dataset(spark, sf_dir)
    store = build_temp_rollups(dataset, Grain.HOURLY, Grain.DAILY)
    return preset_pages(store, dataset.names(), TimeRange.parse(DEFAULT_RANGE).end)
