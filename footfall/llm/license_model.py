"""Train the classifier that predicts a paragraph's licence family from its word n-grams."""

from __future__ import annotations

import tomllib
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_union,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
    xxhash64,
)

from footfall.functions.columns import bind_once
from footfall.llm.texts import text_or_empty
from footfall.sinks.scratch import materialize, materialize_with_metrics, release
from footfall.sources.literals import literal_table

UNKNOWN = "unknown"

_WORD = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+"
# English words too common to help identify a licence.
_STOP_WORDS = (
    """a an and are as at be by for from in is it of on or that the this to was
    with""".split()
)

_VARIANTS = 8
_HELD_OUT_VARIANTS = 2
_DROPPED_PERCENT = 15
_SCALES = [0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0]
_UNKNOWN_OFFSETS = [step / 2 for step in range(-6, 7)]


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial logistic regression, with templates to confirm its predictions.

    `families` starts with `UNKNOWN`; `intercepts` and each n-gram's `weights` use the same order.
    `templates` holds the n-grams of each template, grouped by `family`.
    """

    families: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def word_ngrams(text: Column | str) -> Column:
    """Return a text's distinct lower-cased unigrams and bigrams, after removing stop words."""
    normalized = replace(lower(text_or_empty(text)), lit("licence"), lit("license"))
    words = F.filter(
        regexp_extract_all(normalized, lit(_WORD), 0), lambda w: ~w.isin(_STOP_WORDS)
    )

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat_ws(" ", word, get(words, i + 1))
        )
        return array_union(words, bigrams)

    return bind_once(words, add_bigrams)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def normalize(exp_logits: Column) -> Column:
        total = aggregate(exp_logits, lit(0.0), lambda acc, value: acc + value)
        return bind_once(
            total, lambda total: transform(exp_logits, lambda value: value / total)
        )

    def exponentiate(max_logit: Column) -> Column:
        return transform(logits, lambda logit: exp(logit - max_logit))

    return bind_once(bind_once(array_max(logits), exponentiate), normalize)


def standard_examples(spark: SparkSession) -> DataFrame:
    """Return labelled paragraphs (family, text) of common public licences, plus hard negatives."""
    return literal_table(spark, _iter_standard_examples(), "family string, text string")


def fit_license_model(
    examples: DataFrame, max_vocab_size: int = 50_000
) -> LicenseModel:
    """Train on labelled paragraphs (family, text); those of a known family become its templates.

    Each example is used in full and augmented with n-gram dropout. Small random groups of the
    examples' words serve as negatives, labelled `UNKNOWN`. A quarter of these rows is held out to
    choose the logit scale and `UNKNOWN` offset that minimize log loss. The vocabulary is limited to
    the `max_vocab_size` most frequent n-grams. Examples with a null family or no words are ignored.
    """
    tokenized = examples.select("family", word_ngrams("text").alias("grams"))
    valid_examples = materialize(
        tokenized.filter(col("family").isNotNull() & (size("grams") > 0))
    )
    known = valid_examples.filter(col("family") != UNKNOWN)
    templates = materialize(
        known.groupBy("family").agg(collect_set("grams").alias("templates"))
    )
    families = [
        UNKNOWN,
        *sorted(family for (family,) in templates.select("family").collect()),
    ]
    if len(families) == 1:
        raise ValueError("the examples hold no licence family")

    label = (array_position(lit(families), col("family")) - 1).cast("int")
    augmented = materialize(
        _augment_examples(valid_examples)
        .union(_sample_word_fragments(valid_examples))
        .withColumn("label", label)
    )
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=max_vocab_size, binary=True
    ).fit(valid_examples)
    vectorized = vectorizer.transform(augmented)
    classifier = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    ).fit(vectorized.filter(~col("held_out")))
    scale, offset = _fit_calibration(
        classifier.transform(vectorized.filter("held_out"))
    )
    release(valid_examples, augmented)

    intercepts = (scale * classifier.interceptVector.toArray()).tolist()
    intercepts[0] += offset
    coefficients = (scale * classifier.coefficientMatrix.toArray().T).tolist()
    weights = literal_table(
        examples.sparkSession,
        zip(vectorizer.vocabulary, coefficients),
        "gram string, weights array<double>",
    )
    return LicenseModel(families, intercepts, materialize(weights), templates)


def _iter_standard_examples() -> Iterator[tuple[str, str]]:
    config = tomllib.loads(
        files(__package__).joinpath("license_families.toml").read_text("utf-8")
    )

    def render_phrasings(names: list[str]) -> list[str]:
        return [
            phrasing.format(name) for name in names for phrasing in config["phrasings"]
        ]

    yield from (
        (UNKNOWN, text)
        for text in render_phrasings(config["unknown_names"]) + config["unrelated"]
    )
    for family, spec in config["families"].items():
        tags = [
            f"SPDX-License-Identifier: {identifier}"
            for identifier in spec["identifiers"]
        ]
        yield from (
            (family, text)
            for text in render_phrasings(spec["names"]) + tags + spec["notices"]
        )


def _augment_examples(examples: DataFrame) -> DataFrame:
    variant = col("variant")

    def should_keep(gram: Column) -> Column:
        hash_bucket = pmod(xxhash64("grams", variant, gram), lit(100))
        return (variant == 0) | (hash_bucket >= _DROPPED_PERCENT)

    replicated = examples.withColumn("variant", explode(lit(list(range(_VARIANTS)))))
    held_out = (variant >= _VARIANTS - _HELD_OUT_VARIANTS).alias("held_out")
    return replicated.select(
        "family", F.filter("grams", should_keep).alias("grams"), held_out
    )


def _sample_word_fragments(examples: DataFrame) -> DataFrame:
    """Sample the examples' words, singly and in small groups, as negatives mimicking plain text."""
    grams = examples.select(explode("grams").alias("word")).distinct()
    words, metrics = materialize_with_metrics(
        grams.filter(~col("word").contains(" ")), n=count("*")
    )
    replicated = words.withColumn("deal", explode(lit(list(range(_VARIANTS)))))
    num_buckets = ceil(metrics["n"] / (1 + col("deal") % 3))
    bucketed = replicated.groupBy("deal", pmod(xxhash64("deal", "word"), num_buckets))
    fragments = bucketed.agg(collect_list("word").alias("grams"))
    held_out = (col("deal") >= _VARIANTS - _HELD_OUT_VARIANTS).alias("held_out")
    return fragments.select(lit(UNKNOWN).alias("family"), "grams", held_out)


def _fit_calibration(predictions: DataFrame) -> tuple[float, float]:
    def calibrate_logit(logit: Column, index: Column) -> Column:
        return col("scale") * logit + when(index == 0, col("offset")).otherwise(0.0)

    trials = (
        predictions.select("label", vector_to_array("rawPrediction").alias("raw"))
        .withColumn("scale", explode(lit(_SCALES)))
        .withColumn("offset", explode(lit(_UNKNOWN_OFFSETS)))
    )
    likelihood = softmax(transform("raw", calibrate_logit))[col("label")]
    loss = avg(-log(greatest(likelihood, lit(1e-12)))).alias("loss")
    best = (
        trials.groupBy("scale", "offset")
        .agg(loss)
        .orderBy("loss", "scale", "offset")
        .first()
    )
    return best.scale, best.offset
