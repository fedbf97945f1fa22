"""Deduplicate lines shared by many documents, such as menus, footers and copied passages.

Only line hashes are sorted. They are range-partitioned by hash and document, so even the most
frequent line is spread across many tasks, and each task scans its partition once. The result is a
compressed bitmap per document, which is the only data joined back to the texts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
)

from footfall.functions.columns import bind_once
from footfall.llm.corpus import (
    TEXT_KEY,
    join_text_results,
    read_table,
    text_hash,
    unique_column_name,
)
from footfall.llm.texts import iter_texts, text_bytes, text_or_empty
from footfall.operators.kernels import Batches
from footfall.sinks.scratch import materialize, release

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_HASH_COLUMNS = ["hash_high", "hash_low"]
_POSITION_COLUMNS = [*TEXT_KEY, "position"]
_COLUMNS = [*_HASH_COLUMNS, *_POSITION_COLUMNS]
_SCHEMA = ", ".join(f"{name} bigint" for name in _COLUMNS)


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Build a run-length encoded bitmap of lines to keep for each document with lines to drop.

    Returns doc_id, text_hash and `flips`: the bitmap starts with "keep", and flips at each listed
    line number.

    A line's deduplication key is the line with surrounding ASCII whitespace stripped and A-Z
    lower-cased; keys are compared by 128-bit hash. A key of at least `min_chars` code points that
    appears in at least `min_documents` documents is kept only in the one with the highest id, which
    retains every occurrence. Rows that share an id count as one document, but each text has its own
    bitmap. Rows with a null id are ignored.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_hash(), text_bytes().alias("text")
    )
    # Range partitioning samples its input first, so materialize to avoid hashing every text twice.
    hashes = materialize(texts.mapInArrow(partial(_hash_lines, min_chars), _SCHEMA))
    sort_keys = [*_HASH_COLUMNS, desc("doc_id")]
    candidates = materialize(
        hashes.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys, "position")
        .mapInArrow(
            partial(_find_duplicate_occurrences, min_documents),
            f"{_SCHEMA}, settled boolean",
        )
    )
    release(hashes)

    boundary_duplicates = _resolve_boundary_duplicates(
        candidates.filter(~col("settled")), min_documents
    )
    duplicates = (
        candidates.filter("settled")
        .select(_POSITION_COLUMNS)
        .union(boundary_duplicates)
    )
    positions = sort_array(collect_set(col("position").cast("int")))
    flips = bind_once(positions, _run_boundaries).alias("flips")
    bitmaps = materialize(duplicates.groupBy(TEXT_KEY).agg(flips))
    release(candidates)
    return bitmaps


def split_text_lines(text: Column | str) -> Column:
    """Split a text into lines. A null or empty text yields one empty line."""
    return split(text_or_empty(text), "\n")


def apply_keep_bitmap(lines: Column, flips: Column) -> Column:
    """Filter `lines` by a run-length encoded keep bitmap. A null bitmap keeps every line."""

    def concat_kept_runs(lines: Column) -> Column:
        def slice_run(index: Column) -> Column:
            start = coalesce(get(flips, index - 1), lit(0))
            stop = coalesce(get(flips, index), size(lines))
            return F.slice(lines, start + 1, greatest(stop - start, lit(0)))

        return flatten(transform(sequence(lit(0), size(flips), lit(2)), slice_run))

    return when(flips.isNull(), lines).otherwise(bind_once(lines, concat_kept_runs))


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Remove the duplicate lines found by `build_keep_bitmaps` from `text`.

    All rows and columns of `docs` are preserved. A text becomes empty if all its lines are dropped.
    A text with no lines to drop is unchanged, and a null text stays null.
    """
    flips_col = unique_column_name(docs, "flips")
    bitmaps = build_keep_bitmaps(docs, min_chars, min_documents).withColumnRenamed(
        "flips", flips_col
    )
    deduplicated = array_join(
        apply_keep_bitmap(split_text_lines("text"), col(flips_col)), "\n"
    )
    text = when(col(flips_col).isNull(), col("text")).otherwise(deduplicated)
    return (
        join_text_results(docs, bitmaps, "left")
        .withColumn("text", text)
        .drop(flips_col)
    )


def line_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's SHA-256."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    joined = join_text_results(docs, build_keep_bitmaps(docs), "left").withColumn(
        "lines", split_text_lines("text")
    )
    return joined.withColumn(
        "kept", apply_keep_bitmap(col("lines"), col("flips"))
    ).select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        (size("lines") - size("kept")).cast("bigint").alias("n_dropped"),
        sha2(array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def _hash_lines(min_chars: int, batches: Batches) -> Batches:
    for batch in batches:
        digests, row_indices, positions = bytearray(), [], []
        for row_index, text in enumerate(iter_texts(batch["text"])):
            for position, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
                # A code point takes at most four bytes, so long keys need no decoding.
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    digests += xxhash.xxh3_128_digest(key)
                    row_indices.append(row_index)
                    positions.append(position)
        if digests:
            hash_halves = np.frombuffer(digests, "<i8").reshape(-1, 2)
            text_keys = (batch[name].to_numpy()[row_indices] for name in TEXT_KEY)
            yield _to_record_batch(
                np.column_stack([hash_halves, *text_keys, positions])
            )


def _find_duplicate_occurrences(min_documents: int, batches: Batches) -> Batches:
    """Scan one sorted partition and yield confirmed (`settled`) and possible duplicate lines.

    The partition's first and last hashes may continue in other partitions. Their first
    `min_documents` documents are left unresolved; the line is dropped from any further documents
    regardless of what the other partitions contain.
    """
    first_hash = None
    carryover = np.empty((0, len(_COLUMNS)), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [carryover, np.column_stack([batch[name] for name in _COLUMNS])]
        )
        if first_hash is None:
            first_hash = rows[0, :2]
        key_changes = np.vstack([[True] * 3, rows[1:, :3] != rows[:-1, :3]])
        is_new_hash = key_changes[:, :2].any(axis=1)
        is_new_doc = key_changes.any(axis=1)
        run_id = np.cumsum(is_new_hash) - 1
        doc_index = np.cumsum(is_new_doc)
        rank = doc_index - doc_index[is_new_hash][run_id]
        is_frequent = np.bincount(run_id[is_new_doc])[run_id] >= min_documents

        in_last_run = run_id == run_id[-1]
        at_boundary = (in_last_run | (rows[:, :2] == first_hash).all(axis=1)) & (
            rank < min_documents
        )
        yield _to_record_batch(
            rows[is_frequent & (rank > 0) & ~at_boundary], settled=True
        )
        yield _to_record_batch(rows[at_boundary & ~in_last_run], settled=False)
        carryover = rows[at_boundary & in_last_run]
    yield _to_record_batch(carryover, settled=False)


def _resolve_boundary_duplicates(
    unresolved: DataFrame, min_documents: int
) -> DataFrame:
    """Find duplicate lines among the few documents left unresolved at partition boundaries."""
    by_hash = Window.partitionBy(*_HASH_COLUMNS)
    ranked = unresolved.withColumn(
        "rank", dense_rank().over(by_hash.orderBy(desc("doc_id")))
    )
    with_counts = ranked.withColumn("documents", F.max("rank").over(by_hash))
    duplicates = with_counts.filter(
        (col("rank") > 1) & (col("documents") >= min_documents)
    )
    return duplicates.select(_POSITION_COLUMNS)


def _run_boundaries(dropped: Column) -> Column:
    shifted = transform(dropped, lambda position: position + 1)
    return sort_array(
        concat(array_except(dropped, shifted), array_except(shifted, dropped))
    )


def _to_record_batch(rows: np.ndarray, **flags: bool) -> pa.RecordBatch:
    flag_columns = {name: np.full(len(rows), value) for name, value in flags.items()}
    return pa.record_batch({**dict(zip(_COLUMNS, rows.T)), **flag_columns})
