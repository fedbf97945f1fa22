"""Company embeddings learned from visitors' browsing sequences.

Skip-gram embeddings factorise a pointwise mutual information matrix (Levy and Goldberg, 2014).
This module builds that matrix in one pass over the log and factorises it with ALS, so training
cost depends on the number of tracked companies rather than the size of the log.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    log1p,
    row_number,
    struct,
    transform,
)

from footfall.functions.vectors import length
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import moves
from footfall.sinks.scratch import materialize, materialize_with_metrics
from footfall.sources.dataset import Dataset


def embed_companies(
    visits: DataFrame, dimensions: int = 32, window_size: int = 3
) -> DataFrame:
    """Learn a unit `embedding` for each company visited within `window_size` requests of another.

    Companies visited in similar contexts have embeddings with a high dot product. `contexts` is a
    company's co-occurrence count; companies with no co-occurrences get a null embedding.
    """
    embeddings = _learn_vectors(visits, dimensions, window_size)
    return (
        visits.select("cik")
        .distinct()
        .join(embeddings, "cik", "left")
        .fillna({"contexts": 0})
    )


def company_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an embedding per tracked company, for similarity search and downstream models."""
    return embed_companies(Dataset(spark, sf_dir).reader_visits())


def _learn_vectors(visits: DataFrame, dimensions: int, window_size: int) -> DataFrame:
    symmetric_pairs = array(
        struct(col("from_cik").alias("cik"), col("to_cik").alias("neighbour")),
        struct(col("to_cik").alias("cik"), col("from_cik").alias("neighbour")),
    )
    pair_counts, metrics = materialize_with_metrics(
        moves(visits, reach=window_size)
        .select(inline(symmetric_pairs))
        .groupBy("cik", "neighbour")
        .count(),
        pairs=F.sum("count"),
    )
    # A single-partition window is safe: the tracked list bounds its size, regardless of log size.
    company_id = row_number().over(Window.orderBy("cik"))
    companies = materialize(
        pair_counts.groupBy("cik")
        .agg(F.sum("count").alias("contexts"))
        .withColumn("id", company_id)
    )
    if not metrics["pairs"]:
        return companies.select(
            "cik", "contexts", lit(None).cast("array<float>").alias("embedding")
        )

    neighbours = companies.toDF("neighbour", "neighbour_contexts", "neighbour_id")
    expected_count = col("contexts") / metrics["pairs"] * col("neighbour_contexts")
    entries = lookup_join(
        lookup_join(pair_counts, companies, ["cik"]), neighbours, ["neighbour"]
    )
    num_blocks = visits.sparkSession.sparkContext.defaultParallelism
    model = ALS(
        userCol="id",
        itemCol="neighbour_id",
        ratingCol="information",
        implicitPrefs=True,
        rank=dimensions,
        maxIter=8,
        numUserBlocks=min(num_blocks, 32),
        numItemBlocks=min(num_blocks, 32),
        seed=1,
    ).fit(entries.withColumn("information", log1p(col("count") / expected_count)))

    unit_vector = transform("features", lambda x: x / greatest("length", lit(1e-30)))
    embeddings = model.userFactors.withColumn("length", length("features")).select(
        "id", unit_vector.cast("array<float>").alias("embedding")
    )
    return materialize(
        lookup_join(embeddings, companies, ["id"]).select(
            "cik", "contexts", "embedding"
        )
    )
