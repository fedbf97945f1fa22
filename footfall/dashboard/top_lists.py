"""Top-N company rankings for a single time range.

There are two popularity metrics. `sum_unique_requests` sums hourly or daily visitor counts, so a
returning visitor is counted once per period. `window_uniques` counts distinct visitors over the
whole range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from footfall.functions.labels import Grain
from footfall.functions.sketches import merged_estimate
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.ranking import top
from footfall.plans.ranges import DEFAULT_RANGE, TimeRange
from footfall.sinks.rollups import RollupStore
from footfall.sources.dataset import Dataset

# Number of companies in a top list, and number of candidates to re-rank by distinct visitors.
TOP_LIST_SIZE = 10
CANDIDATE_COUNT = 20


def top_by_summed_visitors(
    store: RollupStore, names: DataFrame, range_text: str, n: int = TOP_LIST_SIZE
) -> DataFrame:
    """Return the top `n` named companies by summed visitor count at the range's rollup grain."""
    span = TimeRange.parse(range_text)
    top_n = _top_companies(store.between(span.grain, span), names, n)
    return top_n.select("cik", "company_name", "sum_unique_requests", "rank")


def top_by_reach(
    store: RollupStore,
    names: DataFrame,
    range_text: str,
    candidate_count: int = CANDIDATE_COUNT,
    n: int = TOP_LIST_SIZE,
) -> DataFrame:
    """Select candidates by summed hourly visitors and return the top `n` by distinct visitors.

    Candidate selection reads no sketches, and only the candidates' sketches are merged.
    """
    cells = store.between(Grain.HOURLY, TimeRange.parse(range_text))
    candidates = _top_companies(cells, names, candidate_count).select(
        "cik", "sum_unique_requests"
    )
    reach = (
        cells.join(broadcast(candidates), "cik")
        .groupBy("cik", "sum_unique_requests")
        .agg(merged_estimate().alias("window_uniques"))
    )
    return top(reach, [desc("window_uniques"), "cik"], n)


def top_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten named companies by summed visitor count over the default range."""
    dataset = Dataset(spark, sf_dir)
    store = build_temp_rollups(dataset, TimeRange.parse(DEFAULT_RANGE).grain)
    return top_by_summed_visitors(store, dataset.names(), DEFAULT_RANGE)


def top_by_window_uniques(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-rank the default range's top twenty companies by distinct visitors; return the top ten."""
    dataset = Dataset(spark, sf_dir)
    return top_by_reach(
        build_temp_rollups(dataset, Grain.HOURLY), dataset.names(), DEFAULT_RANGE
    )


def _top_companies(cells: DataFrame, names: DataFrame, n: int) -> DataFrame:
    totals = cells.groupBy("cik").agg(
        F.sum("unique_requests").alias("sum_unique_requests")
    )
    return top(totals.join(names, "cik"), [desc("sum_unique_requests"), "cik"], n)
