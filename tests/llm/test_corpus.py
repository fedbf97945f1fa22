"""Tests that joining per-text results to documents gives the same rows with or without broadcast."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence

from footfall.llm.corpus import join_text_results, text_hash
from footfall.operators.joins import BROADCAST_THRESHOLD_SETTING, fits_broadcast
from footfall.sinks.scratch import materialize
from tests.llm.support import get_physical_plan
from tests.support.samples import make_df, collect_sorted


@pytest.mark.parametrize("fits", [True, False])
def test_shuffles_texts_only_when_results_exceed_broadcast_threshold(
    spark, setting, fits
):
    if not fits:
        setting(BROADCAST_THRESHOLD_SETTING, "0")
    matched = [(None, None, 7, 7), (None, "a", 7, 7), (1, "a", 7, 7), (1, "a", 7, 7)]
    unmatched = [(None, "", 0, 7), (0, "a", 0, 7), (1, None, 0, 7), (1, "b", 0, 7)]
    docs = make_df(
        spark,
        "doc_id bigint, text string, text_hash int, FACT_HASH int",
        matched + unmatched,
    )
    join_keys = docs.filter(col("text_hash") == 7).select("doc_id", text_hash())
    unmatched_df = join_text_results(docs, materialize(join_keys), "left_anti")
    assert ("Exchange hashpartitioning" in get_physical_plan(unmatched_df)) != fits
    assert "Sort" not in get_physical_plan(unmatched_df)
    assert collect_sorted(unmatched_df) == unmatched


def test_does_not_broadcast_results_that_fit_only_when_compressed(spark):
    docs = spark.range(3000).select(col("id").alias("doc_id"), lit("a").alias("text"))
    flips = sequence(lit(1), lit(1000)).alias("flips")
    results = materialize(docs.select("doc_id", text_hash(), flips))
    assert fits_broadcast(results)
    sizes = join_text_results(docs, results, "left").select(F.size("flips"))
    assert [size for (size,) in sizes.collect()] == [1000] * 3000
    assert "Broadcast" not in get_physical_plan(sizes)
