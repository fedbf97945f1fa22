"""Tests for Python memory usage when counting shared visitors on synthetic data."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from footfall.operators import kernels
from footfall.operators.overlap import Audiences
from tests.support.samples import collect_sorted


def test_visitor_of_all_companies_is_aggregated_in_bounded_chunks(spark, monkeypatch):
    original_add_shards = kernels.add_shards

    def add_shards_with_size_check(company_count, closest, batches):
        batches = list(batches)
        assert all(len(peers) <= 128 for batch in batches for peers in batch["peer"])
        return original_add_shards(company_count, closest, batches)

    monkeypatch.setattr(kernels, "add_shards", add_shards_with_size_check)
    crawler_df = spark.range(300).select(
        lit("robot").alias("ip"), F.hex("id").alias("cik")
    )
    assert collect_sorted(
        Audiences.of(crawler_df).overlap_rows(), "company", "peer", "shared"
    ) == [
        (company, [peer for peer in range(300) if peer != company], [1] * 299)
        for company in range(300)
    ]


def test_multiply_shard_has_bounded_peak_memory_on_full_shard():
    num_companies = 20
    batch_size = 1000
    num_batches = 100
    batch = pa.record_batch(
        {
            "company": pa.array(
                [range(num_companies)] * batch_size, pa.list_(pa.int32())
            ),
            "audience": [[batch_size * num_batches] * num_companies] * batch_size,
        }
    )
    tracemalloc.start()
    try:
        [result] = kernels.multiply_shard(
            num_companies, False, iter([batch] * num_batches)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        result["shared"].to_pylist()
        == [[batch_size * num_batches] * (num_companies - 1)] * num_companies
    )
    assert peak_bytes < 24 * num_companies * batch_size * num_batches
