"""Equi-joins that keep partitions balanced when join keys are skewed.

Both joins support `inner`, `left`, `left_semi` and `left_anti`, and match a plain join's result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from footfall.session import shuffle_partitions

BROADCAST_THRESHOLD_SETTING = "spark.footfall.lookupBroadcastBytes"

_DEFAULT_BROADCAST_THRESHOLD = 8 * 1024 * 1024
_LOOKUP_COPIES = 32
_ROWS_PER_SLICE = 1000
_SLICE = "_slice"


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a lookup table is small enough to broadcast, based on its file sizes."""
    limit = rows.sparkSession.conf.get(
        BROADCAST_THRESHOLD_SETTING, str(_DEFAULT_BROADCAST_THRESHOLD)
    )
    return _estimated_bytes(rows) <= int(limit)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large batch or streaming input to a much smaller lookup table in a single pass.

    The lookup table is broadcast if it fits. Otherwise it is replicated a fixed number of times and
    the input is salted by partition id, which spreads a hot key across several replicas.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    salted = rows.withColumn(_SLICE, spark_partition_id() % _LOOKUP_COPIES)
    replicas = lookup.withColumn(
        _SLICE, explode(sequence(lit(0), lit(_LOOKUP_COPIES - 1)))
    )
    return salted.join(replicas, [*on, _SLICE], how).drop(_SLICE)


def semi_join_companies(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Return rows whose `cik` is in `companies`. Duplicate company keys do not duplicate rows."""
    return lookup_join(rows, companies.select("cik"), ["cik"], "left_semi")


def anti_join_companies(rows: DataFrame, companies: DataFrame) -> DataFrame:
    """Return rows whose `cik` is not in `companies`."""
    return lookup_join(rows, companies.select("cik"), ["cik"], "left_anti")


def flag_companies(rows: DataFrame, companies: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` indicating whether each row's `cik` is in `companies`."""
    flags = companies.select("cik").distinct().withColumn(flag_col, lit(True))
    return lookup_join(rows, flags, ["cik"], "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def spread_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two potentially large inputs, salting only the keys that are hot in `left`.

    The hottest keys are split into salt buckets, and the matching rows of `right` are replicated to
    each bucket. The hot key list is broadcast and capped at a few keys per shuffle partition, so
    any key beyond the cap has fewer rows than an average partition. `left` is scanned more than
    once and should have distinct rows. Salting is skipped if Spark will broadcast `right` anyway.
    """
    spark = left.sparkSession
    on = list(on)
    if _estimated_bytes(right) <= spark._jconf.autoBroadcastJoinThreshold():
        return left.join(right, on, how)

    salting_limit = 4 * shuffle_partitions(spark)
    salts_needed = least(ceil(col("count") / _ROWS_PER_SLICE), lit(salting_limit))
    skewed_keys = left.groupBy(on).count().filter(col("count") > _ROWS_PER_SLICE)
    top_keys = skewed_keys.orderBy(desc("count"), *on).limit(salting_limit)
    hot_keys = broadcast(top_keys.select(*on, salts_needed.alias(_SLICE)))

    num_salts = coalesce(_SLICE, lit(1))
    row_salt = pmod(xxhash64(*left.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = left.join(hot_keys, on, "left").withColumn(_SLICE, row_salt)
    replicas = right.join(hot_keys, on, "left").withColumn(_SLICE, all_salts)
    return salted.join(replicas, [*on, _SLICE], how).drop(_SLICE)


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
