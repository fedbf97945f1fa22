"""A linear-chain conditional random field (Lafferty et al., 2001) with the tags 0 and 1.

A tagging scores the feature weights of each token that it tags 1, plus a transition weight for each
two such tokens in a row. With two tags, that is all a chain can express. These steps run inside
tasks, on the tokens of many texts laid end to end.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

FEATURE_BITS = 20
BIAS = 1 << FEATURE_BITS
TRANSITION = BIAS + 1
WEIGHT_COUNT = BIAS + 2

_PREFIX_LENGTHS = (4, 5)
_SUFFIX_LENGTHS = (4,)
# Two arbitrary odd numbers: the base of the polynomial hash, and the multiplier that mixes it.
_HASH_BASE = 0x100000001B3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MAX_SCORE = 40.0


class Tokens(NamedTuple):
    """Per token: the number of its text, its offsets there in code points, and its feature ids."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    def continues(self) -> np.ndarray:
        """Whether each token follows another of the same text."""
        return np.diff(self.text, prepend=-1) == 0


class Tokenizer:
    """Finds runs of letters and digits, and hashes each in lower case: whole, and by its ends."""

    def __init__(self) -> None:
        self._folded = np.full(sys.maxunicode + 1, -1, np.int32)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, texts: Sequence[str]) -> Tokens:
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        folded = self._fold(np.frombuffer(joined, "<u4"))
        start, end = (np.flatnonzero(np.diff(folded > 0)) + 1).reshape(-1, 2).T.copy()
        self._extend_powers(len(folded))
        sums = np.cumsum(folded.astype(np.uint64) * self._powers[: len(folded)])

        parts = [(start, end)]
        parts += [
            (start, np.minimum(start + length, end)) for length in _PREFIX_LENGTHS
        ]
        parts += [(np.maximum(end - length, start), end) for length in _SUFFIX_LENGTHS]
        features = np.empty((len(parts), len(start)), np.int32)
        for kind, (first, stop) in enumerate(parts):
            hashes = (sums[stop - 1] - sums[first - 1]) * self._inverse_powers[
                first - 1
            ]
            features[kind] = (hashes + kind) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS

        origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, origins))
        )
        return Tokens(text, start - origins[text], end - origins[text], features)

    def _fold(self, points: np.ndarray) -> np.ndarray:
        """Letters and digits in lower case, and 0 for everything else."""
        folded = self._folded[points]
        unseen = np.unique(points[folded < 0]).tolist()
        for character in map(chr, unseen):
            self._folded[ord(character)] = (
                ord(character.lower()[0]) if character.isalnum() else 0
            )
        return self._folded[points] if unseen else folded

    def _extend_powers(self, count: int) -> None:
        if count > len(self._powers):
            self._powers = np.cumprod(np.full(count, _HASH_BASE, np.uint64))
            self._inverse_powers = np.cumprod(
                np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64)
            )


@dataclass(frozen=True)
class ForwardBackward:
    """The forward and backward passes, as each token's odds of tag 1 given one side and itself."""

    own: np.ndarray
    coupling: np.ndarray
    forward: np.ndarray
    backward: np.ndarray

    @classmethod
    def of(
        cls, weights: np.ndarray, features: np.ndarray, continues: np.ndarray
    ) -> ForwardBackward:
        """Run both passes. The last two weights are the bias and the transition."""
        scores = weights[features].sum(axis=0, dtype=float) + weights[-2]
        own = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
        coupling = np.where(continues, np.exp(float(weights[-1])), 1.0)
        forward = _solve_recurrence(own * coupling, own, np.ones_like(own))
        backward = _solve_recurrence(
            (own * np.roll(coupling, -1))[::-1], own[::-1], np.ones_like(own)
        )
        return cls(own, coupling, forward, backward[::-1])

    def marginals(self) -> np.ndarray:
        """Each token's probability of tag 1."""
        odds = self.forward * self.backward / self.own
        return odds / (1 + odds)

    def pair_marginals(self) -> np.ndarray:
        """For each token but the first, the probability that it and the one before have tag 1."""
        before = self.forward[:-1]
        after = self.backward[1:]
        both = before * after * self.coupling[1:]
        return both / (1 + before + after + both)


def fit_weights(
    tokens: Tokens, tags: np.ndarray, penalty: float, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ids and values of the weights that maximise the L2-penalised likelihood of `tags`.

    Rprop (Riedmiller and Braun, 1993) follows only the gradient's signs, so rare features are
    learnt as fast as common ones.
    """
    present = np.bincount(tokens.features.ravel(), minlength=BIAS) > 0
    features = (np.cumsum(present) - 1)[tokens.features]
    continues = tokens.continues()
    weights = np.zeros(present.sum() + 2)
    weights[-2] = np.log((tags.sum() + 0.5) / (len(tags) - tags.sum() + 0.5))
    steps = np.full_like(weights, 0.3)
    last_signs = np.zeros_like(weights)
    for _ in range(iterations):
        chain = ForwardBackward.of(weights, features, continues)
        errors = tags - chain.marginals()
        gradient = sum(np.bincount(ids, errors, len(weights)) for ids in features)
        gradient -= penalty * weights
        gradient[-2] = errors.sum()
        gradient[-1] += ((tags[:-1] & tags[1:]) - chain.pair_marginals())[
            continues[1:]
        ].sum()
        agreement = np.sign(gradient) * last_signs
        steps = np.minimum(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0), 1.0
        )
        last_signs = np.sign(gradient) * (agreement >= 0)
        weights += steps * last_signs
    return np.append(np.flatnonzero(present), [BIAS, TRANSITION]), weights


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """All r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + 1), starting from 0.

    Two such steps make one of the same form, so the chain is halved instead of walked in Python.
    """
    if len(b) <= 1:
        return b
    first = slice(0, len(b) - 1, 2)
    second = slice(1, None, 2)
    scale = c[second] * b[first] + 1
    result = np.empty_like(b)
    result[0] = b[0]
    result[second] = _solve_recurrence(
        (a[second] * a[first] + b[second] * c[first]) / scale,
        (a[second] * b[first] + b[second]) / scale,
        (c[second] * a[first] + c[first]) / scale,
    )
    before = result[1:-1:2]
    result[2::2] = (a[2::2] * before + b[2::2]) / (c[2::2] * before + 1)
    return result
