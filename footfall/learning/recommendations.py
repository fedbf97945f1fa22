"""Recommend companies to visitors using item-based collaborative filtering."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    lit,
    row_number,
    size,
    sort_array,
    transform,
)

from footfall.functions.clock import time_literal
from footfall.operators.joins import lookup_join
from footfall.operators.kernels import best_unread
from footfall.operators.overlap import Audiences
from footfall.operators.ranking import top_per_group
from footfall.sinks.scratch import materialize, release
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


def recommend(
    audiences: Audiences, n: int = 5, cells_per_block: int = 1 << 24
) -> DataFrame:
    """Return the top `n` unvisited companies for each visitor as (ip, rank, cik).

    Scores every company for every visitor by multiplying the visit matrix by the co-visit matrix.
    The latter is broadcast once, in sequential column blocks of at most `cells_per_block` entries
    (64 MiB by default). A single default block fits a list of 4,096 companies.
    """
    num_companies = audiences.company_count
    block_width = max(1, cells_per_block // max(num_companies, 1))
    overlaps = materialize(audiences.overlap_rows())
    # Basket size is bounded by the number of tracked companies.
    basket = sort_array(collect_list("company")).alias("basket")
    baskets = (
        audiences.readings.repartition(audiences.shards, "ip").groupBy("ip").agg(basket)
    )

    scored = []
    for start in range(0, max(num_companies, 1), block_width):
        block = range(start, min(start + block_width, num_companies))
        matrix = overlaps.sparkSession.sparkContext.broadcast(
            _co_visit_rates(overlaps, block)
        )
        scorer = partial(best_unread, matrix, start, n)
        scored.append(
            materialize(
                baskets.mapInArrow(scorer, "ip string, company int, score float")
            )
        )
        matrix.destroy()
    release(overlaps)
    top_n = top_per_group(
        reduce(DataFrame.union, scored), ["ip"], [desc("score"), "company"], n
    )
    return lookup_join(top_n, audiences.companies, ["company"]).select(
        "ip", "rank", "cik"
    )


def count_hits(
    audiences: Audiences, recommendations: DataFrame, test_df: DataFrame, n: int = 5
) -> dict[str, int]:
    """Count how many of the distinct first visits (ip, cik) in `test_df` were recommended.

    Also counts hits for a baseline that picks each visitor's `n` most popular unvisited companies.
    """
    popularity_rank = row_number().over(Window.orderBy(desc("audience"), "cik"))
    ranks = audiences.companies.select("cik", "company", popularity_rank.alias("place"))
    seen = lookup_join(audiences.readings, ranks, ["company"]).select(
        "ip", "place", lit(True).alias("known")
    )
    unseen = lookup_join(test_df, ranks, ["cik"]).select(
        "ip", "place", lit(False).alias("known")
    )
    visitor_window = Window.partitionBy("ip")
    baseline_hits = (
        seen.unionByName(unseen)
        .withColumn("served", F.max("known").over(visitor_window))
        .withColumn("skipped", count_if("known").over(visitor_window.orderBy("place")))
        .filter(col("served") & ~col("known") & (col("place") - col("skipped") <= n))
    )
    return {
        "model": recommendations.join(test_df, ["ip", "cik"], "left_semi").count(),
        "most_visited_guess": baseline_hits.count(),
    }


def recommend_as_of(
    visits: DataFrame, cutoff: datetime, n: int = 5
) -> tuple[DataFrame, dict[str, int]]:
    """Return recommendations trained on visits before `cutoff`, and hit counts on the rest."""
    first_visits = materialize(
        visits.groupBy("ip", "cik").agg(F.min("request_time").alias("first_read"))
    )
    is_training = col("first_read") < time_literal(cutoff)
    audiences = Audiences.of(first_visits.filter(is_training))
    recommendations = materialize(recommend(audiences, n))
    return recommendations, count_hits(
        audiences, recommendations, first_visits.filter(~is_training), n
    )


def company_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend five unvisited companies to each visitor of a tracked company before June 2017."""
    recommendations, hits = recommend_as_of(
        Dataset(spark, sf_dir).reader_visits(), datetime(2017, 6, 1)
    )
    log.info("suggestions that were read later: %s", hits)
    return recommendations


def _co_visit_rates(overlaps: DataFrame, block: range) -> tuple[np.ndarray, np.ndarray]:
    """Return the co-visit rates and overall audience shares for a block of companies.

    A rate is the fraction of a company's visitors who also visited a company in the block. A
    company's rate with itself is -inf, so it is never recommended to its existing visitors.
    """
    start, stop = (
        size(F.filter("peer", lambda peer: peer < bound))
        for bound in (block.start, block.stop)
    )
    peer, shared = (
        F.slice(name, start + 1, stop - start) for name in ("peer", "shared")
    )
    rate = transform(
        shared, lambda visitors: (visitors / col("audience")).cast("float")
    )
    table = overlaps.select(
        "company", "audience", peer.alias("peer"), rate.alias("rate")
    ).toArrow()

    rates = np.zeros((len(table), len(block)), np.float32)
    audience_sizes = np.zeros(len(table))
    for batch in table.to_batches():
        row_ids = np.repeat(batch["company"].to_numpy(), batch["peer"].value_lengths())
        rates[row_ids, batch["peer"].flatten().to_numpy() - block.start] = batch[
            "rate"
        ].flatten()
        audience_sizes[batch["company"].to_numpy()] = batch["audience"]
    rates[block, range(len(block))] = -np.inf
    return rates, (audience_sizes[block] / max(audience_sizes.sum(), 1)).astype(
        np.float32
    )
