"""Tests for the isolation forest and discriminant classifier on random points and synthetic text."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.isolation_forest import IsolationForest, IsolationTree
from footfall.llm.quality_classifier import (
    drop_low_quality,
    fit_discriminant,
    fit_quality,
    quality_score,
)
from footfall.llm.quality_rules import apply_quality_rules, calibrate_threshold
from tests.llm.support import documents, get_physical_plan, generate_text
from tests.support.samples import make_df, collect_sorted

LABELS_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
]


@pytest.fixture
def corpus(spark):
    """Return (docs, labels) with every fifth document corrupted and only the first half labelled."""
    texts = [
        TEXT_CORRUPTIONS[n % 3](generate_text(n)) if n % 5 == 0 else generate_text(n)
        for n in range(300)
    ]
    labels = [(n, int(n % 5 > 0)) for n in range(150)] + [(151, None), (None, 0)]
    return documents(spark, enumerate(texts)), make_df(spark, LABELS_SCHEMA, labels)


def test_path_lengths_match_recursive_traversal():
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(50, 3)).round(1)
    tree = IsolationTree.grow(rows, rng)

    def get_path_length(row, node=0):
        if tree.feature[node] < 0:
            return tree.remaining[node]
        return 1 + get_path_length(
            row, 2 * node + 1 + (row[tree.feature[node]] > tree.cut[node])
        )

    assert tree.path_lengths(rows) == pytest.approx(
        [get_path_length(row) for row in rows]
    )


def test_detects_outlier_in_zero_variance_feature():
    rows = np.random.default_rng(5).normal(size=(500, 3)) * [1, 1, 0]
    forest = IsolationForest.grow(rows, trees=30, rows_per_tree=64, seed=0)
    assert (
        forest.scores(np.array([[0, 0, 9.0], [12, 0, 0]])).min()
        > forest.scores(rows).max()
    )


@pytest.mark.parametrize(
    "rows, threshold",
    [
        ([(0.4, 1), (0.5, 1), (0.45, 0), (0.5, 1), (0.7, 0)], 0.6),
        ([(0.4, 1), (0.9, 1)], 1.0),
        ([(0.5, 1), (0.5, 0)], 1.0),
        ([(0.5, 0)], 1.0),
        ([], 1.0),
    ],
)
def test_threshold_minimizes_misclassifications(spark, rows, threshold):
    assert (
        calibrate_threshold(make_df(spark, "anomaly_score double, label int", rows))
        == threshold
    )


def test_rules_reject_unlabelled_low_quality_docs(corpus):
    results = apply_quality_rules(*corpus)
    assert collect_sorted(results, "doc_id", "kept") == [
        (n, n % 5 > 0) for n in range(300)
    ]
    assert results.filter("NOT base_failed AND NOT kept").count() >= 40


def test_scores_match_gaussian_posterior(spark):
    rng = np.random.default_rng(6)
    class_samples = [
        rng.normal(size=(size, 3)) @ rng.random((3, 3)) for size in (30, 70)
    ]
    rows = [
        (row.tolist(), label)
        for label, samples in enumerate(class_samples)
        for row in samples
    ]
    examples = make_df(spark, "features array<double>, label int", rows)
    model = fit_discriminant(examples, 3, pooling=0.2, shrinkage=0.1)

    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    points = np.array([row for row, _ in rows])
    densities = []
    for samples, covariance in zip(class_samples, covariances):
        blended_cov = 0.8 * covariance + 0.2 * (
            0.3 * covariances[0] + 0.7 * covariances[1]
        )
        shrunk_cov = 0.9 * blended_cov + (
            0.1 * np.trace(blended_cov) / 3 + 1e-4
        ) * np.eye(3)
        centered = points - samples.mean(axis=0)
        sq_distances = (centered @ np.linalg.inv(shrunk_cov) * centered).sum(axis=1)
        densities.append(
            len(samples)
            * np.exp(-sq_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    scores = [
        score for (score,) in examples.select(model.score(col("features"))).collect()
    ]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-7)


def test_classifier_drops_unlabelled_low_quality_docs_and_preserves_columns(corpus):
    docs, labels = corpus
    filtered_df = drop_low_quality(
        docs.union(docs).withColumn("score", lit("own")), labels
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert collect_sorted(filtered_df, "doc_id", "score") == sorted(
        [(n, "own") for n in range(300) if n % 5] * 2
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "a"), (None, None)])
    model = fit_quality(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_sorted(docs.select("doc_id", quality_score(model))) == [
        (None, score),
        (1, score),
    ]
