"""Score IP addresses by how closely their behaviour resembles that of self-declared crawlers."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    hour,
    lit,
    log1p,
    to_date,
    weekday,
)

from footfall.functions.clock import MINUTE, epoch_seconds
from footfall.functions.vectors import dot
from footfall.sinks.scratch import materialize_with_metrics
from footfall.sources.access_log import is_declared_crawler
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


def build_behaviour_features(visits: DataFrame) -> DataFrame:
    """Compute request `features` per IP address, and whether it ever `declared` itself a crawler.

    The features use neither the crawler field nor the IP address itself.
    """

    def fraction_where(condition: Column) -> Column:
        return count_if(condition) / count("*")

    def log_distinct_count(column: Column | str) -> Column:
        # Sketches avoid the row expansion that multiple exact distinct counts require.
        return log1p(approx_count_distinct(column, rsd=0.1))

    features = [
        F.log(count("*")),
        log_distinct_count("cik"),
        log_distinct_count("accession"),
        log_distinct_count(to_date("request_time")),
        log_distinct_count(floor(epoch_seconds("request_time") / MINUTE)),
        fraction_where(col("idx") == "1.0"),
        fraction_where(col("norefer") == "1.0"),
        fraction_where(col("noagent") == "1.0"),
        fraction_where(col("find") == "0.0"),
        fraction_where(col("status_code") == "200.0"),
        fraction_where(col("extention").endswith(".txt")),
        fraction_where(hour("request_time") < 6),
        fraction_where(weekday("request_time") >= 5),
        avg(log1p(F.abs("doc_size"))),
    ]
    return visits.groupBy("ip").agg(
        F.max(is_declared_crawler()).alias("declared"),
        array(features).alias("features"),
    )


def score_crawlers(
    visits: DataFrame, held_out: Column
) -> tuple[DataFrame, float | None]:
    """Return each IP address's crawler probability and the ROC AUC on the holdout set.

    Trains a logistic regression on the addresses that are not `held_out`. If they all belong to one
    class, every score is that class's label. The AUC is None unless both classes are held out.
    """
    is_declared = col("declared")
    is_holdout = col("held_out")
    ip_features, class_counts = materialize_with_metrics(
        build_behaviour_features(visits).withColumn("held_out", held_out),
        crawlers=count_if(is_declared & ~is_holdout),
        others=count_if(~is_declared & ~is_holdout),
        held_crawlers=count_if(is_declared & is_holdout),
        held_others=count_if(~is_declared & is_holdout),
    )
    examples = ip_features.withColumn("label", is_declared.cast("double"))
    if class_counts["crawlers"] and class_counts["others"]:
        train_df = examples.filter(~is_holdout).withColumn(
            "features", array_to_vector("features")
        )
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        log_odds = dot("features", lit(model.coefficients.toArray())) + model.intercept
        scored = examples.withColumn("score", 1 / (1 + exp(-log_odds)))
    else:
        scored = examples.withColumn("score", lit(float(class_counts["crawlers"] > 0)))

    can_evaluate = class_counts["held_crawlers"] and class_counts["held_others"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(scored.filter(is_holdout)) if can_evaluate else None
    return scored.select("ip", "declared", "held_out", "score"), auc


def crawler_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a crawler score per IP address, holding out addresses that end in a letter a-g."""
    scores, auc = score_crawlers(
        Dataset(spark, sf_dir).visits(), col("ip").rlike(r"[a-g]\z")
    )
    log.info("area under the ROC curve on held-out addresses: %s", auc)
    return scores
