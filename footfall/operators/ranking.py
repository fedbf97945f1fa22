"""Top-n rankings and cumulative shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank`. Each task emits only its local top `n`."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based `rank`.

    Spark applies the limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def cumulative_share(count_col: str, order_by: str) -> Column:
    """Return the running total of `count_col` as a fraction of the histogram's total.

    The window runs in one task, which is fine for histograms with one row per number of days.
    """
    running_window = Window.orderBy(order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(count_col).over(running_window) / F.sum(count_col).over(full_window)
