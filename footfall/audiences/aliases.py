"""Group company keys that share a current or former name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from footfall.operators.components import connected_components
from footfall.operators.joins import spread_join
from footfall.sinks.scratch import materialize
from footfall.sources.companies import parse_name_entries
from footfall.sources.dataset import Dataset


def alias_groups(name_entries: DataFrame) -> DataFrame:
    """Return each CIK in the name file with the lowest CIK and size of its connected component."""
    name_entries = materialize(name_entries.select("cik", "company_name").distinct())
    nonempty_names = name_entries.filter(col("company_name") != "")
    # Linking each CIK to the lowest CIK with the same name connects them with one edge per row.
    hubs = nonempty_names.groupBy("company_name").agg(F.min("cik").alias("hub"))
    edges = (
        spread_join(nonempty_names, hubs, ["company_name"])
        .select("cik", "hub")
        .toDF("a", "b")
    )
    nodes = name_entries.select(col("cik").alias("node")).distinct()
    return connected_components(nodes, edges).toDF("cik", "group_cik", "group_size")


def with_group_visitors(groups: DataFrame, visits: DataFrame) -> DataFrame:
    """Add `group_visitors`, the exact unique visitor count across all CIKs in each group."""
    groups = materialize(groups)
    distinct_pairs = materialize(visits.select("cik", "ip").distinct())
    visitor_counts = (
        spread_join(distinct_pairs, groups.select("cik", "group_cik"), ["cik"])
        .groupBy("group_cik")
        .agg(count_distinct("ip").alias("group_visitors"))
    )
    joined = spread_join(groups, materialize(visitor_counts), ["group_cik"], "left")
    return joined.select(
        *groups.columns, coalesce("group_visitors", lit(0)).alias("group_visitors")
    )


def registrant_alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report visitors per group of CIKs linked by name, so successor registrants count as one."""
    dataset = Dataset(spark, sf_dir)
    groups = alias_groups(parse_name_entries(dataset.table("name_lookup")))
    return with_group_visitors(groups, dataset.visits())
