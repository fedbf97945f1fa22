"""An exact set similarity join using prefix filtering.

See Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), and Wang et al.,
"Can we beat the prefix filtering?" (2012). Each set's members are ordered by ascending frequency.
If two sets share `k` members, the rarest `j` of those come before the last `k - j` members of each
set. Only these prefixes are joined, so a high-frequency member, such as a bot, generates candidates
only among sets made up mostly of such members. Setting `j` to a fifth of `k` also prunes pairs of
large sets that share a rare member by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, greatest, least

from footfall.operators.joins import spread_join
from footfall.sinks.scratch import materialize


def similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all (a, b, similarity) with a < b and a Jaccard similarity of at least `threshold`.

    `memberships` has the columns `set` and `member`. Sets smaller than `min_size` are excluded.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    memberships = materialize(memberships.select("set", "member").distinct())
    frequencies = memberships.groupBy("member").agg(count("*").alias("frequency"))
    with_frequency = materialize(spread_join(memberships, frequencies, ["member"]))
    candidates = materialize(
        _candidates(_prefixes(with_frequency, threshold, min_size), threshold)
    )

    overlap = col("count")
    return (
        spread_join(memberships.toDF("a", "member"), candidates, ["a"])
        .join(memberships.toDF("b", "member"), ["b", "member"], "left_semi")
        .groupBy(candidates.columns)
        .count()
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            (overlap / (col("size_a") + col("size_b") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= threshold)
    )


def _prefixes(members: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return each set's prefix members with the set `size` and inclusive suffix length (`rest`).

    Members tied on frequency all get the suffix length of the first. This only adds candidates,
    and lets the window run over a set's frequency histogram instead of its members.
    """
    set_window = Window.partitionBy("set")
    histogram = (
        members.groupBy("set", "frequency")
        .count()
        .withColumn("size", F.sum("count").over(set_window))
        .withColumn("rest", F.sum("count").over(set_window.orderBy(desc("frequency"))))
        .filter((col("size") >= min_size) & (col("frequency") > 1))
        .filter(
            col("rest")
            >= _min_suffix_length(_ceil_with_tolerance(col("size") * threshold))
        )
    )
    prefixes = spread_join(
        members.filter(col("frequency") > 1), histogram, ["set", "frequency"]
    )
    return materialize(prefixes.select("member", "set", "size", "rest"))


def _candidates(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs (a, size_a, b, size_b) with enough prefix overlap, smaller set first."""

    def min_overlap(size_a: str, size_b: str) -> Column:
        return _ceil_with_tolerance(
            (col(size_a) + col(size_b)) * threshold / (1 + threshold)
        )

    smaller_side = prefixes.filter(
        col("rest") >= _min_suffix_length(min_overlap("size", "size"))
    )
    overlap = min_overlap("size_a", "size_b")
    return (
        spread_join(
            prefixes.toDF("member", "b", "size_b", "rest_b"),
            smaller_side.toDF("member", "a", "size_a", "rest_a"),
            ["member"],
        )
        .filter(
            (col("size_a") < col("size_b"))
            | ((col("size_a") == col("size_b")) & (col("a") < col("b")))
        )
        .filter(
            (col("size_a") >= overlap)
            & (least("rest_a", "rest_b") >= _min_suffix_length(overlap))
        )
        .groupBy("a", "size_a", "b", "size_b")
        .count()
        .filter(col("count") >= _min_prefix_matches(overlap))
        .drop("count")
    )


def _ceil_with_tolerance(value: Column) -> Column:
    # The tolerance stops floating-point error from rounding up a product that is an exact integer.
    return ceil(value * (1 - 1e-12))


def _min_prefix_matches(overlap: Column) -> Column:
    return ceil(overlap / 5)


def _min_suffix_length(overlap: Column) -> Column:
    return overlap - _min_prefix_matches(overlap) + 1
