"""Test SimHash fingerprints and connected components against brute force on synthetic data."""

import re
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import grid_join
from footfall.llm.grid_join import GridJoin, unary_embedding
from footfall.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    fingerprint_components,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.samples import make_df, collect_sorted

BITS = st.integers(0, 2**64 - 1)


def reference_fingerprint(text, shingle_size=4):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]), 42)
        for i in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(hashes, max_distance):
    component_ids = {}
    for root_id in sorted(hashes):
        stack = [] if root_id in component_ids else [root_id]
        while stack:
            component_ids[doc_id := stack.pop()] = root_id
            neighbors = [
                d
                for d in hashes
                if (hashes[d] ^ hashes[doc_id]).bit_count() <= max_distance
            ]
            stack += [
                neighbor for neighbor in neighbors if neighbor not in component_ids
            ]
            component_ids |= dict.fromkeys(neighbors, root_id)
    return component_ids


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("width", [1, 4])
def test_fingerprints_match_reference_on_edge_cases(spark, width):
    actual_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", fingerprint("text", width)
    )
    assert [value for _, value in collect_sorted(actual_df)] == [
        to_signed_int64(reference_fingerprint(text, width)) for text in EDGE_CASE_TEXTS
    ]


@settings(database=None, deadline=None)
@given(BITS, BITS, st.sampled_from([2, 4, 8, 16]))
def test_unary_embedding_gives_manhattan_lower_bound(a, b, width):
    def popcounts(bits):
        return np.array(
            [(bits >> i & 2**width - 1).bit_count() for i in range(0, 64, width)]
        )

    left, right = unary_embedding(np.array([a, b], np.uint64), width).tolist()
    assert (
        (left ^ right).bit_count()
        == abs(popcounts(a) - popcounts(b)).sum()
        <= (a ^ b).bit_count()
    )


@pytest.mark.parametrize(
    "join",
    [GridJoin(4, cell_capacity=100), GridJoin(3, segment_bits=2), GridJoin(0)],
    ids=str,
)
def test_connected_components_match_brute_force(spark, monkeypatch, setting, join):
    monkeypatch.setattr(grid_join, "_ROWS_AT_ONCE", 1500)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rng = Random(1)
    values = [0, 0, 15, 2**64 - 1, 2**64 - 16]

    def flip_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    # Generate pairs at and just above the distance threshold, a long chain, and a dense cluster.
    for _ in range(500):
        base = rng.getrandbits(64)
        values += [base, flip_bits(base, join.max_distance + (rng.random() < 0.2))]
    for _ in range(100):
        values.append(flip_bits(values[-1], join.max_distance))
    centroid = rng.getrandbits(64)
    values += [flip_bits(centroid, rng.randint(1, 7)) for _ in range(700)]

    hashes = dict(enumerate(rng.sample(values, len(values))))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in hashes.items()]
    actual_df = fingerprint_components(
        make_df(spark, "doc_id bigint, fingerprint bigint", rows), join
    )
    expected = reference_components(hashes, join.max_distance)
    assert dict(collect_sorted(actual_df, "doc_id", "component_id")) == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(1, 2000)
    rows = [
        *[(2, text, "kept", "x")] * 2,
        (3, f"{text.upper()} more", "near copy", "x"),
        (None, text, "copy without an id", "x"),
        (4, generate_text(2), "kept", None),
        (5, None, "kept", "x"),
        (6, "", "no words either", "x"),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string, copy string, FACT_ID string", rows
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert "Exchange" not in get_physical_plan(deduplicated_df).partition("HashJoin")[0]
    assert collect_sorted(deduplicated_df) == [rows[0], rows[4], rows[5]]


@pytest.mark.parametrize("arguments", [(-1,), (4, 3), (4, 4, 15)])
def test_grid_join_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        GridJoin(*arguments)


def test_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    distinct = [
        (None, generate_text(1)),
        (None, generate_text(2)),
        (1, generate_text(3)),
        (1, generate_text(4)),
        (2, generate_text(5)),
    ]
    duplicates = [
        (None, generate_text(1)),
        (2, generate_text(3)),
        (2, generate_text(4)),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, distinct + duplicates))
    assert sorted(collect_sorted(deduplicated_df), key=repr) == sorted(
        distinct, key=repr
    )
