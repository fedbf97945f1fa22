"""Clickstream analysis of visitor transitions between companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from footfall.operators.pagerank import pagerank
from footfall.operators.sequences import moves
from footfall.sinks.scratch import materialize
from footfall.sources.dataset import Dataset


def transitions(visits: DataFrame) -> DataFrame:
    """Count transitions and visitors per company pair, with its share of outgoing transitions."""
    return (
        moves(visits)
        .groupBy("from_cik", "to_cik")
        .agg(count("*").alias("moves"), count_distinct("ip").alias("visitors"))
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_cik"))
        )
    )


def attention_rank(visits: DataFrame) -> DataFrame:
    """Compute each company's PageRank `score` in the visitor transition graph. Scores sum to 1."""
    edges = (
        moves(visits).groupBy("from_cik", "to_cik").count().toDF("src", "dst", "weight")
    )
    return pagerank(materialize(edges)).withColumnRenamed("node", "cik")


def company_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often visitors navigate directly from one tracked company to another."""
    return transitions(Dataset(spark, sf_dir).reader_visits())


def company_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank companies by PageRank over visitor transitions rather than by visitor count."""
    return attention_rank(Dataset(spark, sf_dir).reader_visits())
