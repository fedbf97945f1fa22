"""Test automaton token counts against naive greedy matching and a WordPiece library."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from footfall.llm.piece_automaton import PieceAutomaton
from footfall.llm.token_counts import count_tokens, read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)
from tests.support.samples import collect_sorted


def count_greedy_pieces(word, vocabulary, max_piece_length):
    """Return a word's greedy longest-match piece count, or 0 if it cannot be tokenized."""
    word, start, piece_count = b" " + word, 0, 0
    while start < len(word):
        ends = range(min(len(word), start + max_piece_length), start, -1)
        end = next((end for end in ends if word[start:end] in vocabulary), None)
        if end is None:
            return 0
        start, piece_count = end, piece_count + 1
    return piece_count


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.sets(st.from_regex(rb" ?[ab]{0,4}", fullmatch=True)),
    st.sampled_from([(), (b" ", b"a"), (b" ", b"a", b"b")]),
    st.lists(st.from_regex(rb"[ab]{1,9}", fullmatch=True), max_size=5),
)
def test_automaton_counts_match_greedy_tokenization(pieces, alphabet, words):
    vocabulary, words = pieces.union(alphabet), [*words, b"".join(words) * 100 + b"a"]
    counts = PieceAutomaton.of(vocabulary).count(pa.array(words))
    assert counts.tolist() == [
        count_greedy_pieces(word, vocabulary, 5) for word in words
    ]


def test_wordpiece_counts_match_tokenizers_library(spark, tmp_path):
    pieces = "[UNK] ba bade badefi de f fi go ku la ##a ##ba ##de ##defi ##fi ##fig ##l".split()
    (tmp_path / "vocab.txt").write_text("\n".join(pieces))
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    words = generate_text(1, 3000).split()
    tokens = [token.value for word in words for token in model.tokenize(word)]
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(
        documents(spark, [(None, " ".join(words))] * 2), vocabulary
    )
    assert (
        collect_sorted(counts_df)
        == [(None, 3000, len(tokens), tokens.count("[UNK]"))] * 2
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"])
def test_public_vocabularies_tokenize_edge_case_texts(spark, name):
    vocabulary = set(read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], name))))
    max_piece_length = max(map(len, vocabulary))
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        words = (text or "").encode().split()
        piece_counts = [
            count_greedy_pieces(word, vocabulary, max_piece_length) for word in words
        ]
        expected.append((doc_id, len(piece_counts), sum(piece_counts), 0))
    assert (
        collect_sorted(
            count_tokens(documents(spark, enumerate(EDGE_CASE_TEXTS)), vocabulary)
        )
        == expected
    )


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary"):
        read_vocabulary("merges.json")
