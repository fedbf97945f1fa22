"""Flag low-quality documents using two fixed rules and isolation forest anomaly scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from footfall.llm.corpus import binary_labels, read_table
from footfall.llm.isolation_forest import IsolationForest
from footfall.llm.text_statistics import (
    FEATURE_COUNT,
    features_from_counts,
    text_counts,
)
from footfall.sinks.scratch import materialize, release

_REPORTED_COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_SCORE_STEPS = 10_000


def fit_forest(
    inliers: DataFrame, num_trees: int, rows_per_tree: int, seed: int = 0
) -> IsolationForest:
    """Fit a forest on up to `num_trees * rows_per_tree` hash-sampled rows (doc_id, features)."""
    sample_key = xxhash64(lit(seed), "doc_id", "features")
    sample = (
        inliers.orderBy(sample_key)
        .limit(num_trees * rows_per_tree)
        .select("features")
        .toArrow()
    )
    feature_matrix = _as_matrix(sample["features"].combine_chunks())
    return IsolationForest.grow(feature_matrix, num_trees, rows_per_tree, seed)


def anomaly_score(
    forest: IsolationForest, features: Column | str = "features"
) -> Column:
    """Return each row's anomaly score, rounded to four decimal places."""

    @arrow_udf("double")
    def score_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(forest.scores(_as_matrix(batch)) * _SCORE_STEPS) / _SCORE_STEPS
        )

    return score_batch(features)


def calibrate_threshold(labelled: DataFrame) -> float:
    """Return the inclusive `anomaly_score` cutoff with the fewest misclassified rows.

    `label` 1 means good. All rows contribute through a score histogram, and ties are broken by
    taking the middle threshold. Return 1 if no threshold outperforms both keeping every row and
    rejecting every row.
    """
    gain_by_bin = np.zeros(_SCORE_STEPS + 1, np.int64)
    score_bin = F.round(col("anomaly_score") * _SCORE_STEPS).cast("int")
    for bin_index, gain in (
        labelled.groupBy(score_bin).agg(F.sum(2 * col("label") - 1)).collect()
    ):
        gain_by_bin[bin_index] = gain
    gains = np.cumsum(gain_by_bin)
    best_bins = np.flatnonzero(gains == gains.max())
    return (
        int(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
        if gains.max() > max(gains[-1], 0)
        else 1.0
    )


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    num_trees: int = 64,
    rows_per_tree: int = 256,
) -> DataFrame:
    """Return doc_id, five `text_counts` fields, base_failed, kept and anomaly_score for each row.

    A document fails the base rules if it has fewer than `min_words` words (as null and empty texts
    do) or more than `max_repeat_percent` of its words are in repeated trigrams. The rest are kept
    unless an isolation forest flags them as anomalous. The forest is fitted on at most
    `num_trees * rows_per_tree` documents marked good in `labels` (doc_id, quality), and its
    threshold is calibrated on all labelled documents that pass the base rules. Unless both good
    and bad labels are present, only the base rules apply. Each row is evaluated on its own text,
    even if its id is null or duplicated.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    statistics = materialize(
        docs.select("doc_id", text_counts("text").alias("counts"))
        .select(
            "doc_id", "counts.*", features_from_counts(col("counts")).alias("features")
        )
        .withColumn("base_failed", base_failed)
    )
    valid_labels = binary_labels(labels, "quality")

    def label_passing_rows(df: DataFrame) -> DataFrame:
        return df.filter(~col("base_failed")).join(valid_labels, "doc_id")

    forest = fit_forest(
        label_passing_rows(statistics).filter(col("label") == 1),
        num_trees,
        rows_per_tree,
    )
    columns = ["doc_id", *_REPORTED_COUNTS, "base_failed"]
    scored = materialize(
        statistics.select(*columns, anomaly_score(forest).alias("anomaly_score"))
    )
    release(statistics)
    is_inlier = col("anomaly_score") <= calibrate_threshold(label_passing_rows(scored))
    return scored.select(
        *columns, (~col("base_failed") & is_inlier).alias("kept"), "anomaly_score"
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels)


def _as_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
