"""Batch training sequences with minimal padding for a given number of length buckets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    xxhash64,
)

from footfall.llm.corpus import read_table
from footfall.llm.token_counts import count_tokens, read_vocabulary
from footfall.session import shuffle_partitions
from footfall.sinks.scratch import materialize

_SEQUENCES_PER_SHARD = 200_000
_SHARDS_PER_PARTITION = 8


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` padded lengths that minimize total padding, in ascending order.

    `histogram` maps each length to the number of sequences of that length.
    """
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths[1:].tolist())])
    padded_tokens = lengths * cum_counts
    backpointers = []
    for _ in range(min(buckets, len(histogram)) - 1):
        padded_tokens, best_split = _add_bucket(padded_tokens, lengths, cum_counts)
        backpointers.append(best_split)
    ends = [len(histogram)]
    for best_split in reversed(backpointers):
        ends.append(best_split[ends[-1]])
    return sorted({int(lengths[end]) for end in ends if end})


def pack_lengths(
    token_counts: DataFrame,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Split documents (doc_id, n_tokens) into sequences and assign each to a batch and slot.

    Returns doc_id, piece, token_start, n_tokens, bucket, padded_length, batch_id and slot. Nothing
    is truncated: a document over `max_length` is split into several pieces. A batch holds as many
    sequences from one bucket as fit in `batch_tokens`, including padding; only a bucket's last
    batch may be partial. The order is pseudorandom, fixed by `seed` regardless of partitioning.

    A document with a zero or null token count yields one row with a null bucket, padded_length,
    batch_id and slot. Duplicate rows and rows with a null id are packed like any other.
    """
    if not (buckets >= 1 and 1 <= max_length <= batch_tokens):
        raise ValueError(
            "packing needs a bucket, and a batch must hold the longest sequence"
        )
    total_tokens = greatest(col("n_tokens").cast("bigint"), lit(0)).alias("total")
    sequences = _split_into_sequences(
        materialize(token_counts.select("doc_id", total_tokens)), max_length
    )
    non_empty = sequences.filter(col("n_tokens") > 0)
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())

    boundaries = optimal_boundaries(histogram, buckets)
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    for length, count in histogram.items():
        bucket_sizes[np.searchsorted(boundaries, length)] += count
    batch_sizes = batch_tokens // np.array(boundaries, np.int64)
    batch_counts = -(-bucket_sizes // batch_sizes)
    upper_bounds, batch_size, batch_offset = (
        lit([int(value) for value in values]).cast("array<bigint>")
        for values in (boundaries, batch_sizes, np.cumsum(batch_counts) - batch_counts)
    )

    bucketed = non_empty.withColumn(
        "bucket", size(F.filter(upper_bounds, lambda bound: bound < col("n_tokens")))
    )
    bucket, rank = col("bucket"), col("rank")
    packed = _rank_within_bucket(
        bucketed, int(bucket_sizes.max(initial=0)), seed
    ).select(
        *bucketed.columns,
        upper_bounds[bucket].alias("padded_length"),
        (batch_offset[bucket] + call_function("div", rank, batch_size[bucket])).alias(
            "batch_id"
        ),
        (rank % batch_size[bucket]).cast("int").alias("slot"),
    )
    return packed.unionByName(
        sequences.filter(col("n_tokens") == 0), allowMissingColumns=True
    )


def pack_documents(
    docs: DataFrame, vocabulary: Iterable[bytes], **settings: int
) -> DataFrame:
    """Count tokens using `vocabulary`, then apply `pack_lengths`. A null text has no tokens."""
    return pack_lengths(count_tokens(docs, vocabulary), **settings)


def packed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch and slot assignment for every sequence of every document."""
    return pack_documents(read_table(spark, sf_dir, "documents"), read_vocabulary())


def _add_bucket(
    padded_tokens: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum padded size and the new bucket's start for each prefix of `lengths`.

    Uses divide-and-conquer dynamic programming: the optimal start is non-decreasing in the end
    index, so solving the middle end splits the search range for the others.
    """
    min_cost = np.zeros_like(lengths)
    best_split = np.zeros_like(lengths)
    stack = [(1, len(lengths) - 1, 0, len(lengths) - 1)]
    while stack:
        min_end, max_end, min_split, max_split = stack.pop()
        if min_end > max_end:
            continue
        end = (min_end + max_end) // 2
        splits = slice(min_split, min(max_split + 1, end))
        costs = padded_tokens[splits] + lengths[end] * (
            cum_counts[end] - cum_counts[splits]
        )
        min_cost[end], best_split[end] = costs.min(), min_split + costs.argmin()
        stack.append((min_end, end - 1, min_split, best_split[end]))
        stack.append((end + 1, max_end, best_split[end], max_split))
    return min_cost, best_split


def _split_into_sequences(token_counts: DataFrame, max_length: int) -> DataFrame:
    last_token = greatest(col("total") - 1, lit(0))
    starts = posexplode(sequence(lit(0), last_token, lit(max_length)))
    length = least(col("total") - col("token_start"), lit(max_length))
    pieces = token_counts.select("*", starts.alias("piece", "token_start"))
    return pieces.select("doc_id", "piece", "token_start", length.alias("n_tokens"))


def _rank_within_bucket(
    sequences: DataFrame, max_bucket_size: int, seed: int
) -> DataFrame:
    """Rank each bucket's rows from 0 in hash order, without sorting a whole bucket in one task.

    Each shard covers a hash range. Its ranks are offset by the total size of the preceding shards.
    """
    num_shards = max(
        max_bucket_size / _SEQUENCES_PER_SHARD,
        _SHARDS_PER_PARTITION * shuffle_partitions(sequences.sparkSession),
    )
    sort_hash = xxhash64(lit(seed), "doc_id", "piece", "n_tokens")
    shard = shiftright(sort_hash, 64 - math.ceil(math.log2(num_shards)))
    sharded = sequences.withColumns({"draw": sort_hash, "shard": shard})

    offset = F.sum("count").over(Window.partitionBy("bucket").orderBy("shard")) - col(
        "count"
    )
    shard_offsets = (
        sharded.groupBy("bucket", "shard").count().withColumn("offset", offset)
    )
    by_shard = Window.partitionBy("bucket", "shard").orderBy(
        "draw", "doc_id", "piece", "n_tokens"
    )
    rank = col("offset") + row_number().over(by_shard) - 1
    return sharded.join(shard_offsets, ["bucket", "shard"]).withColumn("rank", rank)
