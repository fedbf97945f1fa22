"""Rollup quality checks: cross-table consistency, and accuracy and storage per sketch size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from footfall.functions.labels import NEAREST, Grain
from footfall.functions.sketches import COMPACT_LG_K, merged_estimate, visitor_sketch
from footfall.jobs.rollup import build_temp_rollups
from footfall.sinks.rollups import RollupStore
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


def compare_tables(store: RollupStore) -> DataFrame:
    """Return monthly visitor estimates per company from each grain's table, with cell counts."""
    month = store.labelling.month("date_time").alias("month_start")
    estimates = [
        merged_estimate(when(_is_grain(grain), col("hll"))).alias(f"from_{grain}")
        for grain in Grain
    ]
    return (
        store.read_all()
        .groupBy(month, "cik")
        .agg(
            count_if(_is_grain(Grain.HOURLY)).alias("hour_cells"),
            count_if(_is_grain(Grain.DAILY)).alias("day_cells"),
            *estimates,
        )
    )


def find_inconsistent_cells(store: RollupStore) -> DataFrame:
    """Return one row per rollup cell and failed consistency check.

    `fault` is `repeated` for duplicates, `missing` for an absent parent of finer-grained cells,
    or `without_finer_cells` for a daily or monthly cell with no children.
    """
    current_cell = struct("grain", "date_time", lit(True).alias("stored"))
    parent_cell = when(_is_grain(Grain.HOURLY), _parent_cell(store, Grain.DAILY)).when(
        _is_grain(Grain.DAILY), _parent_cell(store, Grain.MONTHLY)
    )
    row_count = col("copies")
    child_count = col("finer_cells")
    faults = array(
        when(row_count > 1, "repeated"),
        when(row_count == 0, "missing"),
        when((child_count == 0) & ~_is_grain(Grain.HOURLY), "without_finer_cells"),
    )
    return (
        store.read_all()
        .select("cik", inline(array(current_cell, parent_cell)))
        .filter(col("grain").isNotNull())
        .groupBy("grain", "date_time", "cik")
        .agg(
            count_if("stored").alias("copies"),
            count_if(~col("stored")).alias("finer_cells"),
        )
        .select("grain", "date_time", "cik", explode(faults).alias("fault"))
        .filter(col("fault").isNotNull())
    )


def sketch_precision(visits_df: DataFrame, lg_ks: Sequence[int]) -> DataFrame:
    """Measure the relative error and storage size of monthly company sketches for each `lg_k`.

    The exact counts and all sketches are computed in a single scan.
    """
    month = NEAREST.month("request_time").alias("month_start")
    cells_df = (
        visits_df.select(month, "cik", "ip")
        .distinct()
        .groupBy("month_start", "cik")
        .agg(
            count("*").alias("exact"),
            *(visitor_sketch("ip", lg_k).alias(f"hll_{lg_k}") for lg_k in lg_ks),
        )
    )
    summaries = array(
        [_precision_metrics(col(f"hll_{lg_k}"), 2**lg_k) for lg_k in lg_ks]
    )
    return cells_df.agg(summaries.alias("summaries")).select(inline("summaries"))


def rollup_consistency_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build temporary rollups, log inconsistent cell counts and compare estimates across grains."""
    store = build_temp_rollups(Dataset(spark, sf_dir), *Grain)
    faults = dict(find_inconsistent_cells(store).groupBy("fault").count().collect())
    log.log(
        logging.WARNING if faults else logging.INFO,
        "faulty rollup cells: %s",
        faults or "none",
    )
    return compare_tables(store)


def sketch_precision_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracy and storage size of sketches with 32 and 4,096 registers."""
    return sketch_precision(Dataset(spark, sf_dir).tracked_visits(), [COMPACT_LG_K, 12])


def _is_grain(grain: Grain) -> Column:
    return col("grain") == grain.value


def _parent_cell(store: RollupStore, grain: Grain) -> Column:
    return struct(
        lit(grain.value).alias("grain"),
        store.labelling.label(grain, "date_time").alias("date_time"),
        lit(False).alias("stored"),
    )


def _precision_metrics(sketch: Column, num_registers: int) -> Column:
    def sum_or_zero(column: Column) -> Column:
        return coalesce(F.sum(column), lit(0))

    exact = col("exact")
    estimate = hll_sketch_estimate(sketch)
    relative_error = F.abs(estimate - exact) / exact
    return struct(
        lit(num_registers).alias("registers"),
        count("*").alias("cells"),
        sum_or_zero(exact).alias("exact_total"),
        sum_or_zero(estimate).alias("estimated_total"),
        avg(relative_error).alias("mean_error"),
        F.max(relative_error).alias("max_error"),
        sum_or_zero(octet_length(sketch)).alias("sketch_bytes"),
    )
