"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, lit, when

from footfall.operators.graphs import pinned_edges
from footfall.operators.joins import fits_broadcast
from footfall.sinks.scratch import materialize_with_metrics, release

_ITERATIONS_PER_CHECK = 6


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in `edges` (src, dst, weight; no self-loops).

    Dangling nodes distribute their score evenly over all nodes. That only rescales the solution of
    x = 1 + damping * (sum of incoming contributions), so this system is iterated and the result
    normalized to sum to 1. If no x changes by more than e in an iteration, every x has a relative
    error of at most e, so the final scores are within a relative `tolerance`.
    """
    share = col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    nodes, counts = materialize_with_metrics(
        edges.select(explode(array("src", "dst")).alias("node")).distinct(),
        nodes=count("*"),
    )
    # Zero-weight self-loops keep every node in the result and carry its previous value forward.
    self_loops = nodes.select(
        col("node").alias("src"), col("node").alias("dst"), lit(0.0).alias("share")
    )
    scores = nodes.withColumn("x", lit(1.0))
    if not counts["nodes"]:
        return scores.withColumnRenamed("x", "score")

    is_small = fits_broadcast(nodes)
    with pinned_edges(
        edges.select("src", "dst", share.alias("share")).unionByName(self_loops), "dst"
    ) as links:
        to_release: list[DataFrame] = []
        while True:
            for _ in range(_ITERATIONS_PER_CHECK):
                scores = _update_scores(
                    links, broadcast(scores) if is_small else scores, damping
                )
            scores, metrics = materialize_with_metrics(
                scores,
                total=F.sum("x"),
                growth=F.sum(col("x") - col("previous")),
                change=F.max(F.abs(col("x") - col("previous"))),
            )
            release(*to_release)
            to_release = [scores]
            if metrics["change"] <= tolerance / 2:
                return scores.select(
                    "node", (col("x") / metrics["total"]).alias("score")
                )
            # Speed up convergence by rescaling to the point where the total stops growing.
            scale = counts["nodes"] / (counts["nodes"] - metrics["growth"])
            scores = scores.select("node", (1 + (col("x") - 1) * scale).alias("x"))


def _update_scores(links: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    return (
        links.join(scores.select(col("node").alias("src"), "x"), "src")
        .groupBy(col("dst").alias("node"))
        .agg(
            (1 + damping * F.sum(col("x") * col("share"))).alias("x"),
            F.max(when(col("src") == col("dst"), col("x"))).alias("previous"),
        )
    )
