"""Detect near-duplicates by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lower,
    lpad,
    struct,
)

from footfall.llm.corpus import TEXT_KEY, join_text_results, read_table, text_hash
from footfall.llm.grid_join import GridJoin
from footfall.llm.texts import iter_texts, text_bytes
from footfall.operators.components import connected_components
from footfall.operators.joins import spread_join
from footfall.session import shuffle_partitions
from footfall.sinks.scratch import materialize, materialize_with_metrics, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of a text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased, and every occurrence of a shingle
    counts. A text with fewer than `shingle_words` words forms a single shingle. Null texts and
    texts without words have fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text, shingle_words) for text in iter_texts(texts)
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return compute_fingerprints(text_bytes(text))


def fingerprint_components(fingerprints: DataFrame, grid_join: GridJoin) -> DataFrame:
    """Add the connected component's lowest id and row count to each row (doc_id, fingerprint).

    Fingerprints are deduplicated before the join, so documents that share one form a single point.
    """
    # The join expands each point into over a dozen rows. Repartition explicitly, or Spark would
    # size the partitions by the small input and run all that work in only a few tasks.
    num_partitions = shuffle_partitions(fingerprints.sparkSession)
    points = materialize(
        fingerprints.select("fingerprint").distinct().repartition(num_partitions)
    )
    edges = grid_join.spanning_links(points)
    nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
    groups = materialize(
        connected_components(nodes, edges).select(
            col("node").alias("fingerprint"), "group"
        )
    )
    with_groups = spread_join(fingerprints, groups, ["fingerprint"], "left")
    members = materialize(
        with_groups.withColumn("group", coalesce("group", "fingerprint"))
    )
    release(points, edges, groups)

    components = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return spread_join(members, components, ["group"]).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id and component_size for each row.

    Documents share an edge if their fingerprints differ in at most `max_distance` bits. Each
    connected component is identified by its lowest `doc_id`. All texts without words share a
    component. Duplicate rows and rows with null ids count as ordinary members; a component that
    contains only null ids has a null id.
    """
    simhash = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select("doc_id", simhash))
    components = fingerprint_components(fingerprints, GridJoin(max_distance))
    release(fingerprints)
    return components


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the lowest id in each component, preserving all columns.

    Null ids sort last, and `text_hash` breaks ties. Unrelated texts are all kept, even if their ids
    are equal or null. Among rows with the same id and text, an arbitrary one is kept.
    """
    sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", text_hash()).alias(
        "doc_id"
    )
    members = near_duplicate_components(
        docs.select(sort_key, "text"), shingle_words, max_distance
    )
    is_first = (col("doc_id") == col("component_id")).alias("is_first")
    key_counts = (
        members.filter(col("component_size") > 1).groupBy("doc_id", is_first).count()
    )
    duplicates, metrics = materialize_with_metrics(
        key_counts.filter(~col("is_first") | (col("count") > 1)).select(
            "doc_id.*", "is_first"
        ),
        repeated_firsts=count_if("is_first"),
    )
    unique_docs = join_text_results(docs, duplicates.select(TEXT_KEY), "left_anti")
    if not metrics["repeated_firsts"]:
        return unique_docs
    tied_docs = join_text_results(
        docs, duplicates.filter("is_first").select(TEXT_KEY), "left_semi"
    )
    return unique_docs.union(tied_docs.dropDuplicates(["doc_id", "text"]))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint, as 16 hex digits, and its near-duplicate component."""
    components = near_duplicate_components(read_table(spark, sf_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()
