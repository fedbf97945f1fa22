"""Louvain community detection for dense weighted graphs (Blondel et al., 2008).

Each sweep computes, for all nodes in parallel, the neighbouring community with the largest
modularity gain. Only a random subset of nodes then moves, to keep neighbours from oscillating. When
the sweeps converge, each community is contracted to one node and the process repeats.

The edges stay distributed as adjacency lists, one row per node. Like the centroids in k-means, the
community labels, one integer per node, are sent to the tasks on each sweep, which is a single job
without a shuffle. This suits graphs with few nodes and many edges, such as the graph of tracked
companies.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    struct,
)

from footfall.operators.joins import lookup_join
from footfall.operators.kernels import best_moves
from footfall.sinks.scratch import materialize, materialize_with_metrics, release

_MAX_NODES = 1_000_000
_MIN_MODULARITY_GAIN = 0.001
_MOVE_FRACTION = 2 / 3
_MOVES_SCHEMA = "node int, best int, gain double, modularity double"


def detect_communities(adjacency: DataFrame, seed: int = 0) -> tuple[DataFrame, float]:
    """Return the `community` id of each `node`, and the modularity of that assignment.

    `adjacency` has one row per node, numbered from 0, with the arrays `peer` and `weight`. Each
    edge is listed at both endpoints. Weights are integers so that sums, and therefore the result,
    do not depend on partitioning.
    """
    spark = adjacency.sparkSession
    graph, metrics = materialize_with_metrics(adjacency, nodes=count("*"))
    if metrics["nodes"] > _MAX_NODES:
        raise ValueError(
            f"a split of {metrics['nodes']} nodes is too large to send to every task"
        )
    assignments = np.arange(metrics["nodes"])
    rng = np.random.default_rng(seed)
    while True:
        labels, modularity_before, modularity_after = _move_nodes(graph, rng)
        assignments = labels[assignments]
        if modularity_after - modularity_before < _MIN_MODULARITY_GAIN:
            release(graph)
            return _assignments_to_df(spark, assignments), modularity_after
        previous = graph
        graph = materialize(_contract_graph(graph, _assignments_to_df(spark, labels)))
        release(previous)


def _move_nodes(
    graph: DataFrame, rng: np.random.Generator
) -> tuple[np.ndarray, float, float]:
    """Run the local moving phase, starting from singleton communities.

    Return the best community labels found, the initial modularity and the best modularity.
    """
    total = aggregate("weight", lit(0.0), lambda acc, weight: acc + weight).alias(
        "total"
    )
    strength = graph.select("node", total).toArrow().sort_by("node")["total"].to_numpy()
    labels, history = np.arange(len(strength)), []
    if not strength.any():
        return labels, 0.0, 0.0
    while True:
        sweep = partial(best_moves, labels, np.bincount(labels, strength))
        moves = graph.mapInArrow(sweep, _MOVES_SCHEMA).toArrow().sort_by("node")
        history.append((float(moves["modularity"].to_numpy().sum()), labels))
        stalled = (
            len(history) > 3
            and history[-1][0] - history[-4][0] < 3 * _MIN_MODULARITY_GAIN
        )
        if stalled or moves["gain"].to_numpy().sum() < _MIN_MODULARITY_GAIN:
            modularity, best_labels = max(history, key=lambda entry: entry[0])
            return best_labels, history[0][0], modularity
        labels = _apply_moves(labels, moves, rng)


def _apply_moves(
    labels: np.ndarray, moves: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    """Apply a random subset of moves and renumber the communities consecutively.

    The node with the largest gain is always sampled.
    """
    target = moves["best"].to_numpy()
    sampled = rng.random(len(labels)) < _MOVE_FRACTION
    sampled[moves["gain"].to_numpy().argmax()] = True
    # If two communities would just swap all their members, merge them into the lower id instead.
    emptied = np.bincount(labels, ~sampled | (target == labels)) == 0
    move_mask = sampled & ~(emptied[target] & (target > labels))
    return np.unique(np.where(move_mask, target, labels), return_inverse=True)[1]


def _contract_graph(graph: DataFrame, assignments: DataFrame) -> DataFrame:
    """Contract each community to one node, turning its internal weight into a self-loop."""
    # A zero-weight self-loop keeps isolated nodes in the graph.
    self_loop = struct(col("node").alias("peer"), lit(0).cast("bigint").alias("weight"))
    peers = inline(array_append(arrays_zip("peer", "weight"), self_loop))
    edges = lookup_join(graph, assignments, ["node"]).select(
        col("community").alias("own"), peers
    )
    return (
        lookup_join(edges, assignments.toDF("peer", "community"), ["peer"])
        .groupBy(col("own").alias("node"), col("community").alias("peer"))
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(collect_list(struct("peer", "weight")).alias("links"))
        .select("node", "links.peer", "links.weight")
    )


def _assignments_to_df(spark: SparkSession, assignments: np.ndarray) -> DataFrame:
    table = pa.table({"node": np.arange(len(assignments)), "community": assignments})
    return spark.createDataFrame(table, "node int, community int")
