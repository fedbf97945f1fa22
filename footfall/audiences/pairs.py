"""Company pairs with overlapping audiences or correlated popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
)

from footfall.functions.keys import is_registrant_key
from footfall.operators.correlation import correlated_pairs
from footfall.operators.rollups import daily_visitors
from footfall.operators.set_similarity import similar_sets
from footfall.sinks.scratch import scratch_folder
from footfall.sinks.tables import Table
from footfall.sources.access_log import is_declared_crawler
from footfall.sources.dataset import Dataset

# Theta sketches, unlike HyperLogLog, can be intersected. These are exact up to 2 ** 13 visitors.
_THETA_LG_K = 13


def store_audience_sketches(visits: DataFrame, root: str) -> Table:
    """Overwrite the table of per-company request counts and audience sketches under `root`."""
    table = Table(
        visits.sparkSession,
        f"{root}/audiences",
        "cik string, requests bigint, theta binary",
    )
    sketch = theta_sketch_agg("ip", _THETA_LG_K).alias("theta")
    table.overwrite(visits.groupBy("cik").agg(count("*").alias("requests"), sketch))
    return table


def top_company_overlaps(sketches: DataFrame, n: int = 20) -> DataFrame:
    """Estimate pairwise audience union and intersection sizes for the `n` most requested CIKs."""
    top_companies = sketches.orderBy(desc("requests"), "cik").limit(n)
    sorted_sketches = sort_array(collect_list(struct("cik", "theta"))).alias("leaders")
    union_size = theta_sketch_estimate(theta_union("a.theta", "b.theta", _THETA_LG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("a.theta", "b.theta"))
    return (
        top_companies.agg(sorted_sketches)
        .select("leaders", posexplode("leaders").alias("place", "a"))
        .select("a", explode(F.slice("leaders", col("place") + 2, n)).alias("b"))
        .select(
            col("a.cik").alias("cik_a"),
            col("b.cik").alias("cik_b"),
            union_size.alias("either_visitors"),
            least(intersection_size, union_size).alias("shared_visitors"),
        )
    )


def find_similar_audiences(
    visits: DataFrame, threshold: float = 0.5, min_visitors: int = 5
) -> DataFrame:
    """Find registrant pairs whose audiences have a Jaccard similarity of at least `threshold`."""
    memberships = (
        visits.filter(is_registrant_key("cik"))
        .select("cik", "ip")
        .toDF("set", "member")
    )
    return similar_sets(memberships, threshold, min_visitors).toDF(
        "cik_a", "cik_b", "similarity"
    )


def correlated_trends(
    visits: DataFrame,
    start_date: date,
    end_date: date,
    threshold: float = 0.7,
    min_days: int = 10,
) -> DataFrame:
    """Find company pairs with correlated daily visitor counts, filling missing days with 0.

    Only companies with visitors on at least `min_days` days and a non-constant series are included.
    """
    days = sequence(lit(start_date), lit(end_date))
    counts = map_from_entries(collect_list(struct("day_label", "visitors"))).alias(
        "counts"
    )
    zero_filled = transform(days, lambda day: coalesce(col("counts")[day], lit(0)))
    series = (
        daily_visitors(visits)
        .filter(col("day_label").between(start_date, end_date))
        .groupBy(col("cik").alias("key"))
        .agg(counts)
        .filter(size("counts") >= min_days)
        .select("key", zero_filled.alias("series"))
        .filter(array_min("series") < array_max("series"))
    )
    return correlated_pairs(series, threshold).toDF("cik_a", "cik_b", "correlation")


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report audience overlap among the 20 most requested companies, using stored sketches."""
    table = store_audience_sketches(
        Dataset(spark, sf_dir).tracked_visits(), scratch_folder(spark)
    )
    return top_company_overlaps(table.read())


def similar_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report registrants with similar audiences, such as parent companies and subsidiaries."""
    return find_similar_audiences(
        Dataset(spark, sf_dir).visits().filter(~is_declared_crawler())
    )


def trend_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report companies whose daily visitor counts were correlated in May and June 2017."""
    return correlated_trends(
        Dataset(spark, sf_dir).tracked_visits(), date(2017, 5, 1), date(2017, 6, 30)
    )
