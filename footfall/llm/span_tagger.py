"""Train a conditional random field (CRF) on annotated spans and use it to tag full texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, length, lit, pmod, xxhash64

from footfall.llm.crf import (
    BIAS,
    WEIGHT_COUNT,
    ForwardBackward,
    Tokenizer,
    Tokens,
    fit_weights,
)
from footfall.llm.texts import portions, text_bytes
from footfall.sinks.scratch import materialize_with_metrics, release

_TAGGING_SCHEMA = (
    "struct<n_tokens: bigint, expected: double, "
    "spans: array<struct<start: bigint, end: bigint, probability: double>>>"
)
_BYTES_PER_SHARD = 4_000_000
_UNTRAINED_BIAS = -30.0
# Marginals below this are noise; a text accumulates at most `_LOW_PROBABILITY_TOKENS` tokens of it.
_LOW_PROBABILITY = 0.05
_LOW_PROBABILITY_TOKENS = 100


@dataclass(frozen=True)
class SpanTagger:
    """A trained CRF, stored as a fixed-size vector of hashed feature weights."""

    weights: np.ndarray

    def tag(self, text: Column | str) -> Column:
        """Tag a full text and return a struct summarising its forward-backward marginals.

        `n_tokens` is the token count. `expected` is the sum of the marginals, with low ones scaled
        down so that text length alone does not inflate it. `spans` lists the runs of tokens with a
        marginal of at least 0.5, each with its start and exclusive end in code points and its
        maximum probability. A null or empty text yields zeros and no spans.
        """
        weights = self.weights

        @arrow_udf(_TAGGING_SCHEMA)
        def tag_texts(texts: pa.Array) -> pa.Array:
            tokenize, results = Tokenizer(), []
            for chunk in portions(texts):
                tokens = tokenize([text.decode(errors="replace") for text in chunk])
                marginals = ForwardBackward.of(
                    weights, tokens.features, tokens.continues()
                ).marginals()
                results.append(_summarize_predictions(tokens, marginals, len(chunk)))
            return pa.concat_arrays(results)

        return tag_texts(text_bytes(text))


def fit_span_tagger(
    examples: DataFrame, penalty: float = 0.1, iterations: int = 30
) -> SpanTagger:
    """Train on all `examples` (text, spans). A token is tagged if it starts in a (start, end) span.

    Examples are hash-partitioned into shards of a few megabytes, and a CRF is trained on each shard
    independently. Each feature's weight is averaged over the shards that contain it (Mann et al.,
    2009). Examples are deduplicated, and null spans are ignored. If the training data has no
    tokens, the model tags nothing.
    """
    deduplicated = examples.select(text_bytes().alias("text"), "spans").distinct()
    texts, metrics = materialize_with_metrics(deduplicated, size=F.sum(length("text")))
    num_shards = max(1, math.ceil((metrics["size"] or 0) / _BYTES_PER_SHARD))

    def fit_shard(shard: pa.Table) -> pa.Table:
        tokens = Tokenizer()(
            [text.decode(errors="replace") for text in shard["text"].to_pylist()]
        )
        tags = _spans_to_tags(tokens, shard["spans"].to_pylist())
        ids, values = (
            fit_weights(tokens, tags, penalty, iterations) if len(tags) else ([], [])
        )
        return pa.table(
            {"id": pa.array(ids, pa.int32()), "weight": pa.array(values, pa.float32())}
        )

    mean_weights = (
        texts.withColumn("shard", pmod(xxhash64("text"), lit(num_shards)))
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "id int, weight float")
        .groupBy("id")
        .agg(avg("weight").cast("float").alias("weight"))
        .toArrow()
    )
    release(texts)
    weights = np.zeros(WEIGHT_COUNT, np.float32)
    weights[BIAS] = _UNTRAINED_BIAS
    weights[mean_weights["id"].to_numpy()] = mean_weights["weight"].to_numpy()
    return SpanTagger(weights)


def _spans_to_tags(
    tokens: Tokens, spans_by_text: list[list[dict] | None]
) -> np.ndarray:
    tags = np.zeros(len(tokens.text), bool)
    bounds = np.searchsorted(tokens.text, range(len(spans_by_text) + 1))
    for first, stop, spans in zip(bounds, bounds[1:], spans_by_text):
        for span in filter(None, spans or ()):
            offsets = [span["start"] or 0, span["end"] or 0]
            low, high = first + np.searchsorted(tokens.start[first:stop], offsets)
            tags[low:high] = True
    return tags


def _summarize_predictions(
    tokens: Tokens, marginals: np.ndarray, num_texts: int
) -> pa.StructArray:
    lengths = np.bincount(tokens.text, minlength=num_texts)
    scale = np.where(
        marginals < _LOW_PROBABILITY,
        np.minimum(_LOW_PROBABILITY_TOKENS / lengths[tokens.text], 1),
        1,
    )
    expected = (
        np.bincount(tokens.text, marginals * scale, num_texts).astype(float).round(6)
    )

    tagged = np.flatnonzero(marginals >= 0.5)
    is_span_start = (np.diff(tagged, prepend=-2) > 1) | ~tokens.continues()[tagged]
    first = tagged[is_span_start]
    last = tagged[np.roll(is_span_start, -1)]
    probability = np.maximum.reduceat(marginals[tagged], np.flatnonzero(is_span_start))
    spans = pa.StructArray.from_arrays(
        [tokens.start[first], tokens.end[last], probability.round(6)],
        ["start", "end", "probability"],
    )
    offsets = np.searchsorted(tokens.text[first], range(num_texts + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [lengths, expected, pa.ListArray.from_arrays(offsets, spans)],
        ["n_tokens", "expected", "spans"],
    )
