"""Language-independent text quality statistics and the model features derived from them."""

from __future__ import annotations

import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, greatest, lit, sqrt

from footfall.llm.texts import iter_texts, text_bytes

# In UTF-8, each non-ASCII code point has exactly one of these bytes.
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_COUNTS = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + _LEADING_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_exclamations": b"!",
    "n_capitals": string.ascii_uppercase.encode(),
}
_WORD_COUNTS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
    "n_top_word",
)
_COUNTS = (*_WORD_COUNTS, *_CHARACTER_COUNTS)

# Each rate is (numerator, denominator, smoothing). Smoothing the denominator keeps a few
# characters, or one repeated sentence, from inflating the rate in a short text.
_RATES = (
    ("n_symbols", "word_chars", 50),
    ("n_punctuation", "word_chars", 50),
    ("n_exclamations", "word_chars", 50),
    ("n_capitals", "word_chars", 50),
    ("n_words", "word_chars", 0),
    ("n_repeat_words", "n_words", 200),
    ("n_echo_words", "n_words", 10),
    ("n_top_word", "n_words", 20),
    ("n_dup_lines", "n_lines", 10),
)
FEATURE_COUNT = len(_RATES)


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all zero if it is null or empty.

    Words are split on ASCII whitespace, and lines on line feeds.

    - `word_chars`: code points in words. Of those, `n_symbols` counts `#*$%&|<>`, `n_punctuation`
      counts ASCII punctuation, `n_exclamations` counts `!` and `n_capitals` counts A-Z.
    - `n_lines`: non-blank lines. Of those, `n_dup_lines` counts duplicates of an earlier line.
    - `n_words`: all words. Of those, `n_repeat_words` counts words in a repeated trigram,
      `n_echo_words` counts words equal to the previous word, and `n_top_word` counts occurrences
      of the most frequent word.
    """
    schema = ", ".join(f"{name} bigint" for name in _COUNTS)
    return arrow_udf(_count_texts, schema)(text_bytes(text))


def features_from_counts(counts: Column) -> Column:
    """Return the array of rate features, with a square-root transform to stabilise variance."""
    rates = (
        counts[numerator] / greatest(counts[denominator] + smoothing, lit(1))
        for numerator, denominator, smoothing in _RATES
    )
    return array(*map(sqrt, rates))


def _count_texts(texts: pa.Array) -> pa.Array:
    class_masks = [
        np.isin(range(256), list(chars)) for chars in _CHARACTER_COUNTS.values()
    ]
    mask_matrix = np.array(class_masks, np.int64)
    counts = np.empty((len(_COUNTS), len(texts)), np.int64)
    for row, text in enumerate(iter_texts(texts)):
        char_counts = mask_matrix @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        counts[:, row] = *_count_words(text), *char_counts
    return pa.StructArray.from_arrays(list(counts), _COUNTS)


def _count_words(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _words_in_repeated_windows(words),
        sum(map(operator.eq, words, words[1:])),
        max(Counter(words).values(), default=0),
    )


def _words_in_repeated_windows(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
