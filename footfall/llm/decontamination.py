"""Detect benchmark items in documents, even when their numbers, names and units were changed.

Template windows from both sides are matched with a hash join. Windows that match at the same offset
form an alignment, which maps the item's slot values to the document's. The mapping is one-to-one
for a copy or a re-parameterised question, but need not be for a passage that only shares some
phrasing. Uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    flatten,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    zip_with,
)

from footfall.functions.columns import single_bit
from footfall.llm.corpus import (
    TEXT_KEY,
    lookup_text_attributes,
    join_text_results,
    read_table,
    text_hash,
)
from footfall.llm.templates import Slot, template_windows, tokenize
from footfall.operators.joins import lookup_join
from footfall.sinks.scratch import materialize, materialize_with_metrics

# An upper- or lower-cased copy has no detectable names, and in a title-cased copy every word looks
# like one. Items are therefore indexed with all slots, without name slots, and with no slots.
_INDEXED_SLOTS = (set(Slot), set(Slot) - {Slot.NAME}, set())
_MAX_BLOOM_FILTER_BLOCKS = 1 << 22


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding that a document contains a benchmark item.

    An alignment counts if its `consistency` is at least `min_consistency`. Consistency is the
    smaller of the two sides' distinct slot value counts, divided by the number of distinct pairs.
    The aligned windows must cover `min_coverage` of the item's tokens, or `min_passage` tokens of a
    long item. Items shorter than `window` must match in full; items under `min_item` tokens are too
    short to indicate contamination and never match.
    """

    window: int = 8
    min_item: int = 5
    min_consistency: float = 0.8
    min_coverage: float = 0.5
    min_passage: int = 13


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and matching item from `benchmark` (item_id, text).

    The columns are doc_id, text_hash, item_id, matched_tokens, coverage and `reparameterised`,
    which is true if any slot value differs. Null and empty texts never match. Each text is checked
    independently, even if its id is null or duplicated. Items that share an id count as one.
    """
    items = benchmark.select("item_id", tokenize("text").alias("tokens"))
    items = items.withColumn("item_tokens", size("tokens"))
    items = items.filter(col("item_tokens") >= max(rule.min_item, 1))
    item_width = least("item_tokens", lit(rule.window))
    widths = sorted(width for (width,) in items.select(item_width).distinct().collect())

    variants = (template_windows(items, widths, slots) for slots in _INDEXED_SLOTS)
    index = (
        reduce(DataFrame.union, variants).filter(col("width") == item_width).distinct()
    )
    index, metrics = materialize_with_metrics(
        index.withColumnsRenamed({"start": "item_start", "fillers": "item_fillers"}),
        windows=count("*"),
    )
    tokenized_docs = docs.select(
        "doc_id", text_hash(), tokenize("text").alias("tokens")
    )
    windows = template_windows(tokenized_docs, widths)
    candidates = _apply_bloom_filter(windows.drop("width"), index, metrics["windows"])
    matches = lookup_join(candidates, index, ["key"])

    leaks = (
        _aggregate_alignments(matches)
        .filter(col("consistency") >= rule.min_consistency)
        .groupBy(*TEXT_KEY, "item_id")
        .agg(
            size(_array_union_agg("covered")).alias("matched_tokens"),
            (size(_array_union_agg("covered")) / F.max("item_tokens")).alias(
                "coverage"
            ),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    is_long_passage = col("matched_tokens") >= rule.min_passage
    return leaks.filter(is_long_passage | (col("coverage") >= rule.min_coverage))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all other rows and all columns."""
    contaminated = materialize(
        find_leaks(docs, benchmark, rule).select(TEXT_KEY).distinct()
    )
    return join_text_results(docs, contaminated, "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item ids and maximum item coverage."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    leaks_by_text = find_leaks(docs, benchmark).groupBy(TEXT_KEY)
    summaries = leaks_by_text.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return lookup_text_attributes(docs, summaries).select(
        "doc_id",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def _apply_bloom_filter(
    windows: DataFrame, index: DataFrame, index_size: int
) -> DataFrame:
    """Prefilter `windows` with a Bloom filter of the index keys. There are no false negatives.

    The filter is a broadcast table of at most `_MAX_BLOOM_FILTER_BLOCKS` 64-bit blocks, so rejected
    windows are never shuffled, even when the index itself is too large to broadcast.
    """
    num_blocks = min(2 ** index_size.bit_length(), _MAX_BLOOM_FILTER_BLOCKS)
    block = shiftright("key", 24).bitwiseAND(num_blocks - 1).alias("block")
    probes = (
        single_bit(shiftright("key", n).bitwiseAND(63).cast("int")) for n in (0, 6, 12)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), probes)
    bloom_filter = index.groupBy(block).agg(bit_or(mask).alias("bits"))
    probed = windows.select("*", block).join(broadcast(bloom_filter), "block")
    return probed.filter(col("bits").bitwiseAND(mask) == mask).select(windows.columns)


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Compute the covered item tokens and slot consistency per document, item and offset."""
    item_start = col("item_start")
    slot_values = (
        array_remove(split(name, " "), "") for name in ("item_fillers", "fillers")
    )
    pairs = zip_with(
        *slot_values, lambda old, new: struct(old.alias("old"), new.alias("new"))
    )
    aligned = matches.groupBy(
        *TEXT_KEY, "item_id", "item_tokens", col("start") - item_start
    ).agg(
        _array_union_agg(sequence(item_start, item_start + col("width") - 1)).alias(
            "covered"
        ),
        _array_union_agg(pairs).alias("pairs"),
    )
    min_distinct = least(
        *(size(array_distinct(f"pairs.{side}")) for side in ("old", "new"))
    )
    return aligned.withColumns(
        {
            "consistency": coalesce(try_divide(min_distinct, size("pairs")), lit(1.0)),
            "reparameterised": exists("pairs", lambda pair: pair["old"] != pair["new"]),
        }
    )


def _array_union_agg(arrays: Column | str) -> Column:
    """Aggregate arrays into their sorted, distinct union. Here the item length bounds its size."""
    return sort_array(array_distinct(flatten(collect_set(arrays))))
