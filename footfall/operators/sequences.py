"""Time-ordered request sequences per visitor, without sorting an IP's full history in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    inline,
    lag,
    lit,
    sequence,
    struct,
)

from footfall.functions.clock import HOUR, MINUTE, epoch_seconds

# Inactivity timeout: a longer gap between two requests ends the session.
SESSION_GAP = 30 * MINUTE

_SLICE = 4 * HOUR


def moves(visits: DataFrame, reach: int = 1) -> DataFrame:
    """Return one (ip, from_cik, to_cik, steps) row per transition between different companies.

    Each IP's requests are deduplicated and ordered by time, then company. The two requests of a
    transition are at most `reach` steps and `SESSION_GAP` apart. Each IP's history is partitioned
    into time slices of a few hours. Every slice also gets a copy of the preceding half hour, so
    no transition is lost at a boundary.
    """
    second = col("second")
    primary_slice = floor(second / _SLICE)
    slices = sequence(primary_slice, floor((second + SESSION_GAP) / _SLICE))
    slice_window = Window.partitionBy("ip", "slice").orderBy("second", "cik")
    lagged_requests = [
        struct(
            lag("cik", steps).over(slice_window).alias("from_cik"),
            (second - lag("second", steps).over(slice_window)).alias("pause"),
            lit(steps).alias("steps"),
        )
        for steps in range(1, reach + 1)
    ]
    return (
        visits.select("ip", "cik", epoch_seconds("request_time").alias("second"))
        .withColumn("slice", explode(slices))
        .distinct()
        .withColumn("earlier", array(lagged_requests))
        .filter(col("slice") == primary_slice)
        .select("ip", col("cik").alias("to_cik"), inline("earlier"))
        .filter((col("from_cik") != col("to_cik")) & (col("pause") <= SESSION_GAP))
        .select("ip", "from_cik", "to_cik", "steps")
    )
