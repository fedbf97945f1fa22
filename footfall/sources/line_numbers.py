"""Line ordering and numbering for files read in parallel by multiple tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from footfall.operators.joins import lookup_join
from footfall.sinks.scratch import materialize

_SPLIT = ["file_path", "file_block_start"]


def file_order() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    # Spark assigns splits by size, so the row ID only follows file order within a split.
    split_cols = (f"_metadata.{name}" for name in _SPLIT)
    return struct(*split_cols, monotonically_increasing_id().alias("row_id"))


def assign_line_numbers(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Replace the `file_order` key in `line_no` with a 1-based number, without sorting lines."""
    flattened = materialize(lines.select("*", "line_no.*").drop("line_no"))
    split_stats = flattened.groupBy(*within, *_SPLIT).agg(
        count("*").alias("lines"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy(*within).orderBy(*_SPLIT))
    offsets = split_stats.select(
        *_SPLIT, (last_line_no - col("last_id")).alias("offset")
    )
    joined = lookup_join(flattened, materialize(offsets), _SPLIT)
    return joined.withColumn("line_no", col("row_id") + col("offset")).select(
        lines.columns
    )
