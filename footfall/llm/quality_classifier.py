"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and bad documents are each modelled as a Gaussian over features of their `text_counts`. A
single aggregation over all labelled rows computes the moments, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, count, exp, lit

from footfall.functions.columns import bind_once
from footfall.functions.vectors import dot
from footfall.llm.corpus import HoldoutSplit, binary_labels, read_table
from footfall.llm.text_statistics import (
    FEATURE_COUNT,
    features_from_counts,
    text_counts,
)
from footfall.operators.joins import fits_broadcast
from footfall.sinks.scratch import materialize, release

HELD_OUT = HoldoutSplit(folds=3, fold=1)
THRESHOLD = 0.5

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class's Gaussian, weighted by its prior. `whitening` is its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    @classmethod
    def of(cls, prior: float, mean: np.ndarray, covariance: np.ndarray) -> ClassDensity:
        """Build the density, factoring the covariance once for reuse across all scored rows."""
        factor = np.linalg.cholesky(covariance)
        log_peak = math.log(prior) - float(np.log(np.diag(factor)).sum())
        return cls(mean, np.linalg.inv(factor), log_peak)

    def log_density(self, features: Column) -> Column:
        """Return `log_peak` minus half the squared Mahalanobis distance.

        This is the log density up to a constant shared by all classes.
        """
        whitened_mean = (self.whitening @ self.mean).tolist()
        whitened_features = [dot(lit(row), features) for row in self.whitening.tolist()]
        squared_distance = sum(
            F.pow(x - mu, 2) for x, mu in zip(whitened_features, whitened_mean)
        )
        return self.log_peak - squared_distance / 2


@dataclass(frozen=True)
class Discriminant:
    """A binary classifier with one density for each label (0 or 1) seen in training."""

    densities: dict[int, ClassDensity]

    def score(self, features: Column) -> Column:
        """Return the probability of label 1.

        If training saw only one label, return that label. If it saw none, return 0.5.
        """
        if len(self.densities) < 2:
            return lit(float(next(iter(self.densities), 0.5)))
        log_bad, log_good = (
            self.densities[label].log_density(features) for label in (0, 1)
        )
        return F.round(1 / (1 + exp(log_bad - log_good)), 9)


def fit_discriminant(
    examples: DataFrame,
    num_features: int,
    pooling: float = 0.1,
    shrinkage: float = 0.02,
) -> Discriminant:
    """Fit a discriminant on all `examples` (features, label).

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk by
    `shrinkage` towards a scaled identity matrix with the same total variance. Small samples and
    constant features are supported.
    """
    feature_columns = [col("features")[index] for index in range(num_features)]
    pairs = combinations_with_replacement(feature_columns, 2)
    moments = examples.groupBy("label").agg(
        count("*").alias("size"),
        array(*map(avg, feature_columns)).alias("mean"),
        array(*(avg(a * b) for a, b in pairs)).alias("products"),
    )
    class_stats = sorted(moments.collect())
    priors = {
        row.label: row.size / sum(other.size for other in class_stats)
        for row in class_stats
    }
    covariances = {
        row.label: _covariance(row.mean, row.products) for row in class_stats
    }
    pooled = sum(
        priors[label] * covariance for label, covariance in covariances.items()
    )

    densities = {}
    for row in class_stats:
        blended = (1 - pooling) * covariances[row.label] + pooling * pooled
        ridge = shrinkage * np.trace(blended) / num_features + _MIN_VARIANCE
        covariance = (1 - shrinkage) * blended + ridge * np.eye(num_features)
        densities[row.label] = ClassDensity.of(
            priors[row.label], np.array(row.mean), covariance
        )
    return Discriminant(densities)


def fit_quality(docs: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all documents labelled 0 or 1 in `labels` (doc_id, quality), without shuffling text.

    Null labels and ids are ignored, and duplicate rows count once.
    """
    valid_labels = materialize(binary_labels(labels, "quality"))
    texts = docs.select("doc_id", "text")
    if fits_broadcast(valid_labels):
        # Filter first to avoid computing features for unlabelled texts.
        texts = texts.join(broadcast(valid_labels), "doc_id", "left_semi")
    features = texts.select(
        "doc_id", features_from_counts(text_counts("text")).alias("features")
    )
    model = fit_discriminant(
        features.distinct().join(valid_labels, "doc_id"), FEATURE_COUNT
    )
    release(valid_labels)
    return model


def quality_score(model: Discriminant, text: Column | str = "text") -> Column:
    """Return the probability that a full text is good. Null and empty texts have zero counts."""
    return bind_once(features_from_counts(text_counts(text)), model.score)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least `threshold`, regardless of id or other columns."""
    return docs.filter(quality_score(fit_quality(docs, labels)) >= threshold)


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the corpus labels, excluding those held out to evaluate this classifier."""
    return read_table(spark, corpus_dir, "labels").filter(~HELD_OUT.flag())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality(docs, training_labels(spark, sf_dir))
    scores = docs.select("doc_id", HELD_OUT.flag(), quality_score(model).alias("score"))
    return scores.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def _covariance(mean: list[float], upper_products: list[float]) -> np.ndarray:
    rows, columns = np.triu_indices(len(mean))
    products = np.empty((len(mean), len(mean)))
    products[rows, columns] = products[columns, rows] = upper_products
    return products - np.outer(mean, mean)
