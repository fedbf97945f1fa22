"""Document toxicity scoring and toxic span detection.

Labels are usually document-level, so the words that explain them are weakly labelled as spans. A
conditional random field is trained on these tokens, and its marginals give scores and offsets. For
manually annotated spans, build a `ToxicityModel` from the result of `fit_span_tagger` instead.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
)

from footfall.llm.corpus import HoldoutSplit, binary_labels, read_table
from footfall.llm.span_tagger import SpanTagger, fit_span_tagger
from footfall.llm.texts import text_or_empty
from footfall.operators.joins import lookup_join
from footfall.sinks.scratch import materialize, release

HELD_OUT = HoldoutSplit(folds=4, fold=2)
THRESHOLD = 0.3

_WORD = r"[\p{L}\p{N}]++"
_WORD_OR_SEPARATOR = rf"{_WORD}|[^\p{{L}}\p{{N}}]++"
_STEM_LENGTH = 5
_CUE_PRECISION = 0.95
_MIN_EVIDENCE = math.log(100)
_MIN_RELATIVE_EVIDENCE = 0.5
_ALLOWANCES = [0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0]
_ALLOWANCE_GROWTHS = [0.01, 0.02, 0.04, 0.08, 0.16]
_SHARPNESS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the parameters that calibrate its document scores.

    A text scores 0.5 when its expected toxic token count is `allowance + growth * sqrt(n_tokens)`.
    """

    tagger: SpanTagger
    allowance: float = 0.5
    growth: float = 0.01


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample up to `per_label` documents per label as (text, label), deduplicated by text."""
    doc_labels = binary_labels(labels, "toxic").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    clean, toxic = (
        doc_labels.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(broadcast(materialize(clean.union(toxic))), "doc_id")
    return materialize(sampled.groupBy("text").agg(F.max("label").alias("label")))


def mark_toxic_words(sample: DataFrame) -> DataFrame:
    """Derive token-level training examples (text, spans) from labelled texts (text, label).

    A word's evidence is the log-likelihood ratio of its texts' labels under two hypotheses: nearly
    all are toxic, or they follow the base rate. Words with the same stem may pool evidence. A word
    is labelled, in toxic texts only, if its evidence is high both in absolute terms and relative to
    the strongest word in at least one text. This excludes benign words shared by near-duplicates of
    a toxic text.
    """
    texts = sample.withColumn("id", xxhash64("text"))
    [base_rate] = texts.agg(
        (count_if(col("label") == 1) + 1) / (count("*") + 2)
    ).first()
    toxic = texts.filter(col("label") == 1)

    def explode_words(df: DataFrame) -> DataFrame:
        words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD), 0))
        return df.select("id", "label", explode(words).alias("word"))

    evidence = when(col("label") == 1, math.log(_CUE_PRECISION / base_rate)).otherwise(
        math.log((1 - _CUE_PRECISION) / (1 - base_rate))
    )
    word_evidence = (
        explode_words(texts).groupBy("word").agg(F.sum(evidence).alias("evidence"))
    )
    candidates = materialize(
        _pool_by_stem(word_evidence).filter(col("evidence") >= _MIN_EVIDENCE)
    )
    ratio_to_max = col("evidence") / F.max("evidence").over(Window.partitionBy("id"))
    scored = lookup_join(explode_words(toxic), candidates, ["word"]).withColumn(
        "share", ratio_to_max
    )
    cue_words = (
        scored.filter(col("share") >= _MIN_RELATIVE_EVIDENCE).select("word").distinct()
    )
    spans = _find_word_spans(toxic, materialize(cue_words))
    release(candidates)
    return texts.join(spans, "id", "left").select("text", "spans")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 5_000
) -> ToxicityModel:
    """Fit a model on up to `per_label` documents of each class in `labels` (doc_id, toxic).

    A grid search picks the allowance and growth that minimize squared error on this sample. Null
    labels and ids are ignored, and texts are deduplicated. Unless both classes are present, the
    model predicts nothing as toxic.
    """
    sample = labelled_sample(docs, labels, per_label)
    tagger = fit_span_tagger(mark_toxic_words(sample))
    grid = (
        sample.select("label", tagger.tag("text").alias("tags"))
        .withColumn("allowance", explode(lit(_ALLOWANCES)))
        .withColumn("growth", explode(lit(_ALLOWANCE_GROWTHS)))
    )
    residual = _score(col("tags"), col("allowance"), col("growth")) - col("label")
    errors = grid.groupBy("allowance", "growth").agg(
        F.round(avg(residual**2), 6).alias("error")
    )
    best = errors.orderBy("error", "allowance", "growth").first()
    release(sample)
    return (
        ToxicityModel(tagger, best.allowance, best.growth)
        if best
        else ToxicityModel(tagger)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id, a `score` in [0, 1], `offending_tokens` and `spans` per row, with no shuffle.

    `offending_tokens` is the sum of the marginals, and `spans` holds (start, end, probability) in
    code points. Null and empty texts score 0; null and duplicate ids pass through.
    """
    return docs.select("doc_id", model.tagger.tag("text").alias("tags")).select(
        "doc_id",
        _score(col("tags"), model.allowance, model.growth).alias("score"),
        col("tags.expected").alias("offending_tokens"),
        "tags.spans",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, spans and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~HELD_OUT.flag())
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", HELD_OUT.flag(), "score", predicted, "offending_tokens", "spans"
    )


def _score(tags: Column, allowance: Column | float, growth: Column | float) -> Column:
    odds = (
        tags["expected"] / (allowance + growth * sqrt(tags["n_tokens"]))
    ) ** _SHARPNESS
    return odds / (1 + odds)


def _pool_by_stem(words: DataFrame) -> DataFrame:
    """Keep words with positive `evidence`, using their stem's total evidence where it is higher."""
    stemmed = words.withColumn("stem", substring("word", 1, _STEM_LENGTH))
    stems = (
        stemmed.groupBy("stem")
        .agg(F.sum("evidence").alias("pooled"))
        .filter("pooled > 0")
    )
    candidates = stemmed.filter("evidence > 0").join(stems, "stem", "left")
    return candidates.select("word", greatest("evidence", "pooled").alias("evidence"))


def _find_word_spans(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return the start and end offsets of the given words in each text (id, text)."""
    exploded = posexplode(regexp_extract_all("text", lit(_WORD_OR_SEPARATOR), 0))
    tokens = texts.select("id", exploded.alias("position", "piece"))
    end = F.sum(length("piece")).over(Window.partitionBy("id").orderBy("position"))
    span = struct((end - length("piece")).alias("start"), end.alias("end"))
    token_spans = tokens.select("id", lower("piece").alias("word"), span.alias("span"))
    matched = lookup_join(token_spans, words, ["word"], "left_semi")
    return matched.groupBy("id").agg(sort_array(collect_list("span")).alias("spans"))
