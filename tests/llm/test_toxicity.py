"""Test CRF marginals against brute force, and toxicity scoring on synthetic texts and insults."""

import re
from itertools import product
from random import Random

import numpy as np
import pytest

from footfall.llm import span_tagger
from footfall.llm.crf import ForwardBackward, Tokenizer
from footfall.llm.span_tagger import fit_span_tagger
from footfall.llm.toxicity import (
    HELD_OUT,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.samples import make_df, collect_sorted

INSULTS = ["zorbix", "quaxel", "wümph"]


def generate_toxic_text(seed):
    rng = Random(seed)
    words = generate_text(seed).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), f"{insult} la")
    return " ".join(words)


@pytest.mark.parametrize("length", [1, 2, 5, 8, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    weights = rng.normal(size=12) * 2
    features = rng.integers(0, 10, (2, length))
    transition_mask = np.append(False, rng.random(length - 1) < 0.8)
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    tag_pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:]
    emissions = weights[features].sum(axis=0) + weights[-2]
    potentials = np.exp(
        tag_sequences @ emissions + tag_pairs @ transition_mask[1:] * weights[-1]
    )
    crf = ForwardBackward.of(weights, features, transition_mask)
    assert crf.marginals() == pytest.approx(
        potentials @ tag_sequences / potentials.sum()
    )
    assert crf.pair_marginals() == pytest.approx(
        potentials @ tag_pairs / potentials.sum()
    )


def test_tokenizer_returns_offsets_and_case_and_position_invariant_features():
    texts = [text or "" for text in EDGE_CASE_TEXTS[:9]] + ["😀 wÜmph, x WümpH"]
    tokens = Tokenizer()(texts)
    expected = [
        (n, *m.span())
        for n, text in enumerate(texts)
        for m in re.finditer(r"\w+", text)
    ]
    assert list(zip(tokens.text, tokens.start, tokens.end)) == expected
    word_features, other_features, repeated_features = tokens.features.T[-3:].tolist()
    assert word_features == repeated_features != other_features


def test_annotated_phrases_are_tagged_as_whole_spans(spark, monkeypatch):
    monkeypatch.setattr(span_tagger, "_BYTES_PER_SHARD", 10_000)
    phrase = "utter zorbix fool"
    rows = [
        (f"{phrase} {generate_text(n)}", [{"start": 0, "end": len(phrase)}])
        for n in range(30)
    ]
    rows += [(f"{generate_text(-n)} an utter joy", None) for n in range(30)] + [
        (None, [])
    ]
    train_df = make_df(
        spark, "text string, spans array<struct<start: int, end: int>>", rows
    )
    docs_df = documents(
        spark, [(1, "😀 la, UTTER zorbix fool! ba"), (2, "an utter joy")]
    )
    spans_df = docs_df.select("doc_id", fit_span_tagger(train_df).tag("text")["spans"])
    assert [[span[:2] for span in spans] for _, spans in collect_sorted(spans_df)] == [
        [(6, 23)],
        [],
    ]


def test_learns_toxic_spans_from_document_level_labels(spark):
    texts = [
        generate_toxic_text(n) if n % 4 == 0 else generate_text(n) for n in range(240)
    ]
    # Near-duplicates of one toxic text share a non-toxic word.
    texts[:16:4] = [f"{generate_toxic_text(0)} harmless {n}" for n in range(4)]
    texts += ["la harmless ba", None, generate_text("long", 30_000)]
    docs_df = documents(spark, enumerate(texts))
    labels_df = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n % 4 == 0)) for n in range(160)]
    )
    scores_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels_df, per_label=100))
    assert "Exchange" not in get_physical_plan(scores_df)
    for doc_id, score, _, spans in collect_sorted(scores_df):
        text = texts[doc_id] or ""
        insult_spans = [m.span() for m in re.finditer("|".join(INSULTS), text)]
        assert [span[:2] for span in spans] == insult_spans and (score >= 0.3) == bool(
            insult_spans
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    texts = [
        generate_toxic_text(n) if n % 3 == 0 else generate_text(n) for n in range(90)
    ]
    labels_df = make_df(
        spark, SCHEMAS["labels"], [(n, 1, int(n % 3 == 0)) for n in range(90)]
    )
    flipped_df = labels_df.withColumn(
        "toxic", labels_df["toxic"].bitwiseXOR(HELD_OUT.flag().cast("int"))
    )
    results = []
    for name, variant_df in [("truthful", labels_df), ("lying", flipped_df)]:
        documents(spark, enumerate(texts)).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        variant_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        results.append(collect_sorted(toxicity_scores(spark, f"{tmp_path}/{name}")))
    assert results[0] == results[1]
