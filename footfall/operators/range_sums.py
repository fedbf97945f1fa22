"""Top-n companies for many ranges, without summing every company for every range.

Cells are pre-aggregated into aligned blocks, about a dozen of which cover a range. Three equi-joins
then find the exact top n, following Cao and Wang, "Efficient top-k query calculation in distributed
networks" (2004):

1. The top n of each block give a lower bound on the range's n-th highest total. Dividing it by the
   total weight of the range's blocks gives the pruning threshold (`bar`).
2. A company can reach that bound only if its value / weight meets the threshold in some block.
3. Exact totals are computed for the few remaining candidates.

Any positive weights give the same result. Using the square root of a block's total makes the
threshold relatively stricter for small blocks, where noise would let many companies qualify.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    sqrt,
    when,
)

from footfall.operators.joins import spread_join
from footfall.operators.ranking import top_per_group
from footfall.plans.cover import CellRange, aligned_blocks
from footfall.session import run_concurrently
from footfall.sinks.scratch import materialize

# A range is the half-open interval [`first`, `stop`) of cell numbers at one grain.
RANGE = ["grain", "first", "stop"]

_BLOCK = ["grain", "width", "block"]
_WIDTHS = [1, 4, 16, 64]


def top_range_sums(ranges: DataFrame, cells: DataFrame, n: int) -> DataFrame:
    """Return the top `n` companies by `total` for each range, with their `rank`.

    `ranges` must be distinct. `cells` has a positive `value` per grain, `number` and `cik`. Ties
    are broken by ascending key.
    """
    block_array = aligned_blocks(CellRange(col("first"), col("stop")), _WIDTHS)
    range_blocks, blocks = run_concurrently(
        ranges.sparkSession,
        [
            partial(materialize, ranges.select(*RANGE, inline(block_array))),
            partial(materialize, _add_rank_and_weight(_block_sums(cells))),
        ],
    )
    candidate_blocks = materialize(
        _candidates(range_blocks, blocks, n).join(range_blocks, RANGE)
    )
    candidate_values = spread_join(candidate_blocks, blocks, [*_BLOCK, "cik"])
    totals = candidate_values.groupBy(*RANGE, "cik").agg(F.sum("value").alias("total"))
    return top_per_group(totals, RANGE, [desc("total"), "cik"], n)


def _block_sums(cells: DataFrame) -> DataFrame:
    return (
        cells.withColumn("width", explode(lit(_WIDTHS)))
        .withColumn("block", floor(col("number") / col("width")))
        .groupBy(*_BLOCK, "cik")
        .agg(F.sum("value").alias("value"))
    )


def _add_rank_and_weight(blocks: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(_BLOCK).orderBy(desc("value"), "cik")
    block_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = ceil(sqrt(F.sum("value").over(block_window)))
    return blocks.withColumns(
        {"place": row_number().over(rank_window), "weight": weight}
    )


def _candidates(range_blocks: DataFrame, blocks: DataFrame, n: int) -> DataFrame:
    thresholds = materialize(
        range_blocks.join(_pruning_thresholds(range_blocks, blocks, n), RANGE)
    )
    min_thresholds = thresholds.groupBy(_BLOCK).agg(F.min("bar").alias("bar"))
    meets_threshold = col("value") / col("weight") >= col("bar")
    qualifying_sums = (
        blocks.join(min_thresholds, _BLOCK).filter(meets_threshold).drop("bar")
    )
    return (
        spread_join(thresholds, materialize(qualifying_sums), _BLOCK)
        .filter(meets_threshold)
        .select(*RANGE, "cik")
        .distinct()
    )


def _pruning_thresholds(
    range_blocks: DataFrame, blocks: DataFrame, n: int
) -> DataFrame:
    first_row_weight = when(col("place") == 1, col("weight"))
    # The collected list is bounded: at most `n` entries per block of the range.
    nth_highest = get(sort_array(collect_list("known"), asc=False), n - 1)
    return (
        spread_join(range_blocks, blocks.filter(col("place") <= n), _BLOCK)
        .groupBy(*RANGE, "cik")
        .agg(F.sum("value").alias("known"), F.sum(first_row_weight).alias("weight"))
        .groupBy(RANGE)
        .agg((coalesce(nth_highest, lit(0)) / F.sum("weight")).alias("bar"))
    )
