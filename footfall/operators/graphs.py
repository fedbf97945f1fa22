"""Edge partitioning and caching for iterative graph algorithms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from footfall.sinks.scratch import materialize_with_metrics, release

_EDGES_PER_PARTITION = 100_000


@contextmanager
def pinned_edges(edges: DataFrame, end: str) -> Iterator[DataFrame]:
    """Yield `edges` partitioned by the endpoint column `end`, cached until the context exits.

    Aggregating by that column then needs no shuffle. The cache is backed by a materialized table,
    from which partitions are reloaded if an executor is lost.
    """
    materialized, metrics = materialize_with_metrics(edges, rows=count("*"))
    num_partitions = max(2, math.ceil(metrics["rows"] / _EDGES_PER_PARTITION))
    cached = materialized.repartition(num_partitions, end).persist()
    try:
        # Populate the cache eagerly; until then, the planner does not know its partitioning.
        cached.count()
        yield cached
    finally:
        cached.unpersist()
        release(materialized)
