"""Scan documents for licence statements using only built-in Spark functions.

A classifier predicts each paragraph's licence family or labels it unknown. A predicted family is
then confirmed if the paragraph also contains most of one of that family's templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from footfall.llm.corpus import TEXT_KEY, lookup_text_attributes, read_table, text_hash
from footfall.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    fit_license_model,
    softmax,
    standard_examples,
    word_ngrams,
)
from footfall.llm.texts import text_or_empty
from footfall.operators.joins import lookup_join

# A newline ends a paragraph after a sentence or before a blank line. Otherwise it is a line wrap.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)\s*+|[ \t\r]*+\n\s*+)"


def classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the `family` and its `probability` for each paragraph with in-vocabulary n-grams.

    Also returns doc_id, text_hash, `paragraph` (zero-based) and the matched `grams`. All other
    paragraphs are omitted and count as unknown.
    """
    exploded = posexplode(split(text_or_empty(), _PARAGRAPH_END)).alias(
        "paragraph", "text"
    )
    paragraphs = docs.select("doc_id", text_hash(), "text").select(*TEXT_KEY, exploded)
    grams = paragraphs.select(
        *TEXT_KEY, "paragraph", explode(word_ngrams("text")).alias("gram")
    )
    # Safe to broadcast: the vocabulary size is capped when the model is fitted.
    features = grams.join(broadcast(model.weights), "gram")
    paragraph_features = features.groupBy(*TEXT_KEY, "paragraph").agg(
        collect_set("gram").alias("grams"),
        array(*(avg(col("weights")[i]) for i in range(len(model.families)))).alias(
            "mean"
        ),
    )
    # Multiply the mean weight by the distinct n-gram count to avoid double-counting duplicate rows.
    logits = zip_with(
        "mean", lit(model.intercepts), lambda w, bias: bias + w * size("grams")
    )
    argmax = array_position("probabilities", array_max("probabilities")).cast("int")
    return paragraph_features.withColumn("probabilities", softmax(logits)).select(
        *TEXT_KEY,
        "paragraph",
        "grams",
        element_at(lit(model.families), argmax).alias("family"),
        F.round(array_max("probabilities"), 4).alias("probability"),
    )


def find_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.8
) -> DataFrame:
    """Find paragraphs classified as a known family and check them against its templates.

    Returns doc_id, paragraph, family, probability, `similarity` (the largest fraction of any
    template's n-grams found in the paragraph), confirmed and text_hash. Null and empty texts have
    no findings. Each text is evaluated once and independently, even with a null or duplicate id.
    """

    def compute_containment(template: Column) -> Column:
        return size(array_intersect(template, "grams")) / size(template)

    similarity = array_max(transform("templates", compute_containment))
    classified = lookup_join(
        classify_paragraphs(docs, model), model.templates, ["family"]
    )
    findings = classified.withColumn("similarity", similarity)
    confirmed = (col("similarity") >= min_similarity).alias("confirmed")
    return findings.select(
        "doc_id",
        "paragraph",
        "family",
        "probability",
        "similarity",
        confirmed,
        "text_hash",
    )


def document_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Summarize the licence findings for each row of `docs`.

    Returns doc_id, the most probable confirmed `license`, all confirmed `families`, and `findings`.
    A document without a confirmed finding has the licence `UNKNOWN` and no families.
    """
    findings = find_licenses(docs, model)
    top_confirmed = F.max(when(col("confirmed"), struct("probability", "family")))
    finding = struct(*findings.drop(*TEXT_KEY).columns)
    summaries = findings.groupBy(TEXT_KEY).agg(
        top_confirmed["family"].alias("license"),
        sort_array(collect_set(when(col("confirmed"), col("family")))).alias(
            "families"
        ),
        sort_array(collect_list(finding)).alias("findings"),
    )
    return lookup_text_attributes(docs, summaries).select(
        "doc_id",
        coalesce("license", lit(UNKNOWN)).alias("license"),
        *(coalesce(name, array()).alias(name) for name in ("families", "findings")),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's licence among the common public licence families."""
    model = fit_license_model(standard_examples(spark))
    return document_licenses(read_table(spark, sf_dir, "documents"), model)
