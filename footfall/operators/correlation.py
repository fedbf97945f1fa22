"""Find correlated pairs of series using tiled matrix multiplication."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from footfall.operators.kernels import correlate_tile
from footfall.session import shuffle_partitions
from footfall.sinks.scratch import materialize_with_metrics


def correlated_pairs(
    series: DataFrame, threshold: float, block_size: int = 1024
) -> DataFrame:
    """Return all (a, b, correlation) with a < b and a Pearson correlation of at least `threshold`.

    `series` has a string `key` and a `series` array; the arrays must be non-constant and of equal
    length. Keys are hashed into blocks, and each task multiplies two blocks. Only pairs that meet
    the threshold are emitted as rows.
    """
    series, metrics = materialize_with_metrics(series, rows=count("*"))
    num_blocks = max(1, math.ceil(metrics["rows"] / block_size))

    def hash_to_block(key_col: str) -> Column:
        return pmod(F.hash(key_col), lit(num_blocks))

    block = hash_to_block("key")
    row_blocks = series.select(
        "*",
        block.alias("row"),
        explode(sequence(block, lit(num_blocks - 1))).alias("column"),
    )
    # Re-alias to avoid ambiguous column references, as both sides of the cogroup share a source.
    column_blocks = series.select(
        col("key").alias("key"),
        col("series").alias("series"),
        explode(sequence(lit(0), block)).alias("row"),
        block.alias("column"),
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Tiles are small but compute-heavy, so AQE must not coalesce these partitions by size.
        partitioned = df.repartition(
            shuffle_partitions(series.sparkSession), "row", "column"
        )
        return partitioned.groupBy("row", "column")

    def correlate(left: pa.Table, right: pa.Table) -> pa.Table:
        return correlate_tile(threshold, left, right)

    pairs = (
        group_by_tile(row_blocks)
        .cogroup(group_by_tile(column_blocks))
        .applyInArrow(correlate, "a string, b string, correlation double")
    )
    # Deduplicate diagonal tiles, which emit each pair in both orders as well as self-pairs.
    is_unique_pair = (hash_to_block("a") != hash_to_block("b")) | (col("a") < col("b"))
    return pairs.filter(is_unique_pair).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "correlation"
    )
