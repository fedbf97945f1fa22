"""Mergeable, bounded-size HyperLogLog sketches for counting distinct visitors.

A sketch has 2 ** lg_k registers and a standard error of about 1.04 / sqrt(2 ** lg_k). Until its
cardinality reaches a tenth of the register count, it uses less space and is nearly exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

# 8 KiB at most and a standard error of 1.1%: an error of 5% is over four standard errors away.
DEFAULT_LG_K = 13

# 72 bytes at most and a standard error of 18%, for stores that prioritize size over accuracy.
COMPACT_LG_K = 5

_SUPPORTED_LG_K = range(4, 22)


def validate_lg_k(lg_k: int) -> int:
    """Fail fast on an unsupported `lg_k`, which Spark would only reject during task execution."""
    if lg_k not in _SUPPORTED_LG_K:
        raise ValueError(
            f"lg_k must lie between {_SUPPORTED_LG_K[0]} and {_SUPPORTED_LG_K[-1]}, not {lg_k}"
        )
    return lg_k


def visitor_sketch(ip: Column | str = "ip", lg_k: int = DEFAULT_LG_K) -> Column:
    """Aggregate a group's IP addresses into an HLL sketch, ignoring nulls."""
    return hll_sketch_agg(ip, validate_lg_k(lg_k))


def merged_estimate(sketch: Column | str = "hll") -> Column:
    """Aggregate a group's sketches into a distinct visitor estimate, or 0 if there are none."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def union_sketches(left: Column, right: Column) -> Column:
    """Union two sketches. If one is null, return the other byte for byte."""
    return coalesce(hll_union(left, right), left, right)
