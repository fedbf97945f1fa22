"""Peer detection: find tracked companies with similar audiences."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, desc, first, greatest, least

from footfall.operators.communities import detect_communities
from footfall.operators.components import connected_components
from footfall.operators.overlap import Audiences
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


def mutual_peer_groups(visits: DataFrame, k: int = 3) -> DataFrame:
    """Group companies into connected components of the mutual `k`-nearest-neighbor graph."""
    audiences = Audiences.of(visits)
    endpoints = least("cik", "peer_cik").alias("a"), greatest("cik", "peer_cik").alias(
        "b"
    )
    mutual_edges = (
        audiences.closest_peers(k).groupBy(*endpoints).count().filter(col("count") == 2)
    )
    groups = connected_components(
        audiences.companies.select(col("cik").alias("node")), mutual_edges.drop("count")
    )
    return groups.toDF("cik", "group_cik", "group_size")


def detect_company_communities(visits: DataFrame) -> tuple[DataFrame, float]:
    """Detect communities in the co-visitation graph and return the assignments and modularity.

    Edges connect companies that share visitors. A visitor to k companies adds 1 / (k - 1) to each
    pair's edge weight (Newman, 2001), so a robot that crawls everything contributes no more weight
    to a company than any other visitor. Each community is labeled with its most visited company,
    and an isolated company forms a singleton community.
    """
    audiences = Audiences.of(visits)
    edges = audiences.overlap_rows(damped=True).select("company", "peer", "shared")
    assignments, modularity = detect_communities(edges.toDF("node", "peer", "weight"))
    companies = audiences.companies.withColumnRenamed("company", "node")
    community_window = Window.partitionBy("community")
    communities = assignments.join(companies, "node").select(
        "cik",
        first("cik")
        .over(community_window.orderBy(desc("audience"), "cik"))
        .alias("community_cik"),
        count("*").over(community_window).alias("community_size"),
        col("audience").alias("visitors"),
    )
    return communities, modularity


def co_viewed_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each company's five closest peers based on shared visitors."""
    return Audiences.of(Dataset(spark, sf_dir).reader_visits()).closest_peers(5)


def peer_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report peer groups of companies connected through mutual nearest neighbors by audience."""
    return mutual_peer_groups(Dataset(spark, sf_dir).reader_visits())


def peer_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each company's community, a proxy for its sector inferred from shared visitors."""
    communities, modularity = detect_company_communities(
        Dataset(spark, sf_dir).reader_visits()
    )
    log.info("the communities reach a modularity of %.3f", modularity)
    return communities
