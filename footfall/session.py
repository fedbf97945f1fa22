"""Spark session setup for the CLI, plus configuration and concurrency helpers for any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from footfall.functions.sketches import DEFAULT_LG_K

T = TypeVar("T")

_SKETCH_BYTES_PER_TASK = 64 * 1024 * 1024
_BYTES_PER_GROUP = 512
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def sketch_settings(lg_k: int) -> dict[str, str]:
    """Return settings that defer sort-based aggregation until a task has 64 MiB of full sketches.

    Spark falls back after 128 groups by default, but an input split covers several hours of data
    for thousands of companies.
    """
    max_groups = _SKETCH_BYTES_PER_TASK // (2**lg_k + _BYTES_PER_GROUP)
    return {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(max_groups)
    }


# Defaults applied by `build_session`. They affect performance, not results.
TUNING = {
    **sketch_settings(DEFAULT_LG_K),
    # Sketches compress well, so each megabyte takes much more processing than Spark assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by spark-submit."""
    builder = (
        SparkSession.builder.appName("footfall")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in TUNING.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding user-configured values."""
    current = {key: spark.conf.get(key, None) for key in settings}
    originals = {
        key: value for key, value in current.items() if value in (None, TUNING.get(key))
    }
    for key in originals:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


@contextmanager
def splits_of_at_most(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily cap input splits at `size` bytes, keeping the session's limit if it is lower."""
    original_size = spark.conf.get(_SPLIT_SIZE, None)
    if original_size == str(size) or spark._jconf.filesMaxPartitionBytes() <= size:
        yield
        return
    spark.conf.set(_SPLIT_SIZE, str(size))
    try:
        yield
    finally:
        if original_size is None:
            spark.conf.unset(_SPLIT_SIZE)
        else:
            spark.conf.set(_SPLIT_SIZE, original_size)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
