"""Exact shared-visitor counts between tracked companies, as a distributed matrix product.

A self-join would emit a row for every pair of companies per visitor: nine million for a single bot
that crawls the whole list. Instead, visitors are partitioned into shards of bounded size, each task
multiplies its sparse shard by itself, and only one aggregated row per company and shard is
shuffled, in small chunks. No visitor is dropped, however many companies they visit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    posexplode,
    row_number,
    struct,
)

from footfall.operators import kernels
from footfall.operators.joins import lookup_join
from footfall.sinks.scratch import materialize, materialize_with_metrics

_READINGS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class Audiences:
    """The distinct visitors of each tracked company.

    `companies` maps each `cik` to a zero-based index in key order (`company`) and a visitor count
    (`audience`). `readings` has one (ip, company, audience) row per visitor and company.
    """

    companies: DataFrame
    readings: DataFrame
    company_count: int
    shards: int

    @classmethod
    def of(cls, visits: DataFrame) -> Audiences:
        """Build the audiences from a single scan of the visits to tracked companies."""
        pairs = materialize(visits.select("ip", "cik").distinct())
        # This window runs in one task, but is bounded by the tracked list regardless of log size.
        index = row_number().over(Window.orderBy("cik")) - 1
        companies, metrics = materialize_with_metrics(
            pairs.groupBy("cik")
            .agg(count("*").alias("audience"))
            .withColumn("company", index),
            companies=count("*"),
            readings=F.sum("audience"),
        )
        parallelism = visits.sparkSession.sparkContext.defaultParallelism
        shard_count = max(
            parallelism, math.ceil((metrics["readings"] or 0) / _READINGS_PER_SHARD)
        )
        readings = lookup_join(pairs, companies, ["cik"]).drop("cik")
        return cls(companies, readings, metrics["companies"], shard_count)

    def overlap_rows(
        self, closest: int | None = None, damped: bool = False
    ) -> DataFrame:
        """Return one row per company with arrays of peers, peer audiences and shared visitors.

        If `closest` is set, keep only that many peers, ordered by descending similarity, then key.
        If `damped`, `shared` is a weighted sum that down-weights visitors of many companies.
        """
        multiply_shard = partial(kernels.multiply_shard, self.company_count, damped)
        add_shards = partial(kernels.add_shards, self.company_count, closest)
        return (
            self.readings.repartition(self.shards, "ip")
            .groupBy("ip")
            .agg(collect_list(struct("company", "audience")).alias("basket"))
            .select("basket.company", "basket.audience")
            .mapInArrow(multiply_shard, kernels.OVERLAP_SCHEMA)
            .repartition(self.shards, "company")
            .sortWithinPartitions("company")
            .mapInArrow(add_shards, kernels.OVERLAP_SCHEMA)
        )

    def closest_peers(self, n: int) -> DataFrame:
        """Return each company's top `n` peers by Jaccard similarity of their audiences.

        The output columns are cik, rank, peer_cik, shared_visitors and similarity.
        """
        cells = posexplode(arrays_zip("peer", "peer_audience", "shared")).alias(
            "place", "cell"
        )
        pairs = (
            self.overlap_rows(n)
            .select("company", "audience", cells)
            .select("*", "cell.*")
        )
        cik_lookup = self.companies.select("company", "cik")
        pairs_with_cik = lookup_join(pairs, cik_lookup, ["company"])
        union_size = col("audience") + col("peer_audience") - col("shared")
        return lookup_join(
            pairs_with_cik, cik_lookup.toDF("peer", "peer_cik"), ["peer"]
        ).select(
            "cik",
            (col("place") + 1).alias("rank"),
            "peer_cik",
            col("shared").alias("shared_visitors"),
            (col("shared") / union_size).alias("similarity"),
        )
