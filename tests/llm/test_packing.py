"""Tests for sequence packing: bucket boundaries against brute force, and batch invariants."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.packing import optimal_boundaries, pack_lengths
from tests.llm.support import get_physical_plan
from tests.support.samples import make_df, collect_sorted

LENGTHS_SCHEMA = "doc_id bigint, n_tokens bigint, bucket string"


def padded_tokens(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    *shorter, longest = sorted(histogram)
    candidates = combinations(shorter, min(num_buckets - 1, len(shorter)))
    min_tokens = min(
        padded_tokens(histogram, [*inner, longest]) for inner in candidates
    )
    boundaries = optimal_boundaries(histogram, num_buckets)
    assert (
        len(boundaries) <= num_buckets
        and padded_tokens(histogram, boundaries) == min_tokens
    )


def test_batches_are_full_and_cover_each_token_once(spark, setting):
    rng = Random(2)
    lengths = {doc_id: rng.choice([17, rng.randint(1, 150)]) for doc_id in range(900)}
    lengths[900] = 64 * 50
    df = make_df(
        spark, LENGTHS_SCHEMA, [(*entry, "clashing name") for entry in lengths.items()]
    )
    packed = pack_lengths(df, max_length=64, buckets=4, batch_tokens=500)
    assert "SinglePartition" not in get_physical_plan(packed)

    sequences = collect_sorted(packed)
    token_counts = Counter()
    batches = defaultdict(list)
    boundaries = optimal_boundaries(Counter(sequence[3] for sequence in sequences), 4)
    for doc_id, _, start, n_tokens, bucket, padded_length, batch_id, slot in sequences:
        assert start == token_counts[doc_id]
        assert (
            padded_length
            == boundaries[bucket]
            == min(b for b in boundaries if b >= n_tokens)
        )
        token_counts[doc_id] += n_tokens
        batches[batch_id, padded_length].append(slot)
    assert token_counts == lengths
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, padded_length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * padded_length <= 500
        )
        assert (
            len(slots) == 500 // padded_length
            or (batch_id + 1, padded_length) not in batches
        )

    setting("spark.sql.shuffle.partitions", "37")
    assert collect_sorted(pack_lengths(df.repartition(5), 64, 4, 500)) == sequences


def test_handles_empty_documents_duplicates_and_null_ids(spark):
    df = make_df(spark, LENGTHS_SCHEMA, [(1, 0), (2, None), (3, 5), (3, 5), (None, 5)])
    packed = collect_sorted(pack_lengths(df), "doc_id", "n_tokens", "batch_id")
    assert packed == [(None, 5, 0), (1, 0, None), (2, 0, None), (3, 5, 0), (3, 5, 0)]
    with pytest.raises(ValueError, match="longest sequence"):
        pack_lengths(df, max_length=64, batch_tokens=63)
