"""Connected components by iterative local contraction.

Edges are hashed into partitions of bounded size, and each task contracts every local component to a
single root. A node that appears in several partitions connects its roots, and those edges form the
next, smaller graph. Each iteration picks roots with a new hash seed, so even a long chain shrinks
by a constant fraction each time, and the edges of a high-degree node are spread across all
partitions. See Łącki et al., "Connected components at scale via local contractions" (2018).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from footfall.operators.joins import spread_join
from footfall.operators.kernels import local_components
from footfall.sinks.scratch import materialize, materialize_with_metrics, release


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Return each `node` with its component's minimum node id (`group`) and `size`.

    `nodes` holds distinct string or numeric ids, and `edges` the undirected edges (a, b) between
    them.
    """
    node_type = nodes.schema["node"].dataType.simpleString()
    labels = nodes.select("node", col("node").alias("label"))
    intermediates: list[DataFrame] = []
    for seed in itertools.count():
        edges, metrics = materialize_with_metrics(
            edges.filter(col("a") != col("b")), rows=count("*")
        )
        release(*intermediates)
        num_tasks = math.ceil(metrics["rows"] / edges_per_task)
        partitioned = (
            edges.repartition(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        hashed = partitioned.withColumns(
            {f"order_{c}": xxhash64(lit(seed), c) for c in "ab"}
        )
        local_roots = materialize(
            hashed.mapInArrow(local_components, f"node {node_type}, root {node_type}")
        )
        release(edges)
        if num_tasks <= 1:
            labels = _relabel(labels, local_roots)
            release(local_roots)
            break
        min_hash_root = min_by("root", xxhash64(lit(seed), "root")).alias("chosen")
        chosen_roots = materialize(local_roots.groupBy("node").agg(min_hash_root))
        labels = _relabel(labels, chosen_roots)
        endpoints = least("root", "chosen").alias("a"), greatest(
            "root", "chosen"
        ).alias("b")
        edges = local_roots.join(chosen_roots, "node").select(*endpoints).distinct()
        intermediates = [local_roots, chosen_roots]

    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return spread_join(labels, groups, ["label"]).select("node", "group", "size")


def _relabel(labels: DataFrame, replacements: DataFrame) -> DataFrame:
    joined = spread_join(
        labels, replacements.toDF("label", "replacement"), ["label"], "left"
    )
    updated = materialize(
        joined.select("node", coalesce("replacement", "label").alias("label"))
    )
    release(labels)
    return updated
