"""Cluster companies by their hour-of-day traffic profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    zip_with,
)

from footfall.functions.labels import NEAREST
from footfall.functions.vectors import length
from footfall.sinks.scratch import materialize_with_metrics
from footfall.sources.dataset import Dataset

_HOURS = range(24)


def hourly_profiles(visits: DataFrame) -> DataFrame:
    """Count distinct (hour label, visitor) pairs per company, with their shares by hour of day."""
    shares = [count_if(col("hour") == hour) / count("*") for hour in _HOURS]
    return (
        visits.select("cik", "ip", NEAREST.hour("request_time").alias("date_time"))
        .distinct()
        .withColumn("hour", F.hour("date_time"))
        .groupBy("cik")
        .agg(count("*").alias("visitor_hours"), array(shares).alias("profile"))
    )


def rhythm_clusters(
    visits: DataFrame, k: int = 4, min_visitor_hours: int = 20
) -> DataFrame:
    """Assign each company's profile a k-means `cluster` and its `distance` from the centroid."""
    profiles, metrics = materialize_with_metrics(
        hourly_profiles(visits).filter(col("visitor_hours") >= min_visitor_hours),
        companies=count("*"),
    )
    if metrics["companies"]:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        kmeans = KMeans(predictionCol="cluster", k=k, maxIter=100, seed=1)
        clustered = kmeans.fit(features_df).transform(features_df)
    else:
        clustered = profiles.withColumn("cluster", lit(0))

    centroid = array([avg(col("profile")[hour]) for hour in _HOURS]).alias("mean")
    distance = length(
        zip_with("profile", "mean", lambda share, mean_share: share - mean_share)
    )
    joined = clustered.join(
        broadcast(clustered.groupBy("cluster").agg(centroid)), "cluster"
    )
    return joined.select("cik", "visitor_hours", "cluster", distance.alias("distance"))


def daily_rhythm_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group companies into four clusters by hourly profile, a rough proxy for visitor location."""
    return rhythm_clusters(Dataset(spark, sf_dir).tracked_visits())
