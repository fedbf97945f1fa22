"""Aggregations from requests to cells, and rollups from fine to coarse grains.

All of them use map-side partial aggregation, so a hot company, IP address or duplicated row that
dominates the log reaches the shuffle as one row per task and cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    hll_union_agg,
    lit,
    pmod,
    posexplode,
)

from footfall.functions.labels import NEAREST, Grain, Labelling, cell_label
from footfall.functions.sketches import DEFAULT_LG_K, visitor_sketch


def sketch_cells(
    visits: DataFrame,
    grain: Grain,
    lg_k: int = DEFAULT_LG_K,
    labelling: Labelling = NEAREST,
    by: Sequence[str] = ("cik",),
) -> DataFrame:
    """Build one HyperLogLog visitor sketch (`hll`) per label (`date_time`) and company."""
    cell = labelling.number(grain, "request_time").alias("cell")
    cells = visits.groupBy(cell, *by).agg(visitor_sketch("ip", lg_k).alias("hll"))
    return cells.select(grain.label("cell").alias("date_time"), *by, "hll")


def merge_cells(
    cells: DataFrame, grain: Grain, labelling: Labelling = NEAREST
) -> DataFrame:
    """Merge sketch cells of the same or a finer grain into one per label of `grain` and company."""
    label = labelling.label(grain, "date_time").alias("date_time")
    return cells.groupBy(label, "cik").agg(hll_union_agg("hll").alias("hll"))


def merge_cells_for_write(
    cells: DataFrame, grain: Grain, labelling: Labelling, tasks_per_month: int
) -> DataFrame:
    """Merge like `merge_cells`, adding a `merged_cells` count and partitioning for the writer.

    Rows are partitioned by month and company hash bucket, so writing needs no further shuffle.
    """
    month = labelling.number(Grain.MONTHLY, "date_time")
    bucket = pmod(F.hash("cik"), lit(tasks_per_month))
    return (
        cells.withColumns({"in_month": month, "share": bucket})
        .repartition("in_month", "share")
        .groupBy(
            "in_month",
            "share",
            labelling.label(grain, "date_time").alias("date_time"),
            "cik",
        )
        .agg(hll_union_agg("hll").alias("hll"), count("*").alias("merged_cells"))
        .drop("in_month", "share")
    )


def traffic_per_hour(requests: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `requests` and sum bytes (`total_size`) per hour label (`date_time`)."""
    return (
        requests.groupBy(
            NEAREST.number(Grain.HOURLY, "request_time").alias("hour"), *by
        )
        .agg(count("*").alias("requests"), F.sum("doc_size").alias("total_size"))
        .select(
            Grain.HOURLY.label("hour").alias("date_time"), *by, "requests", "total_size"
        )
    )


def merge_traffic(partial_totals: DataFrame) -> DataFrame:
    """Sum partial `requests` and `total_size` aggregates into one row per hour."""
    return partial_totals.groupBy("date_time").agg(
        F.sum("requests").alias("requests"), F.sum("total_size").alias("total_size")
    )


def daily_visitors(visits: DataFrame) -> DataFrame:
    """Count exact distinct `visitors` per `day_label` and company."""
    day = NEAREST.day("request_time").alias("day_label")
    return visits.groupBy(day, "cik").agg(count_distinct("ip").alias("visitors"))


def exact_cells(visits: DataFrame, grains: Sequence[Grain] = tuple(Grain)) -> DataFrame:
    """Count exact `unique_requests` and `requests` per `grain`, label and company in one scan."""
    cell_numbers = array([NEAREST.number(grain, "request_time") for grain in grains])
    return (
        visits.select("cik", "ip", posexplode(cell_numbers).alias("level", "number"))
        .groupBy("level", "number", "cik")
        .agg(
            count_distinct("ip").alias("unique_requests"), count("*").alias("requests")
        )
        .withColumn("grain", lit([grain.value for grain in grains])[col("level")])
        .withColumn("date_time", cell_label("grain", "number"))
        .select("grain", "date_time", "cik", "unique_requests", "requests")
    )
