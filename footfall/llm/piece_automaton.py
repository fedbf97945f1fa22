"""Count word pieces under greedy longest-match-first tokenization.

The naive algorithm is quadratic in word length. A trie with failure links (Song et al., "Fast
WordPiece Tokenization", 2021) reads each byte once. The paper stores the pieces emitted by each
failure transition; this implementation stores only their count.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_START = b" "

# No piece contains this byte, so it forces the failure links to be followed back to the root.
_WORD_END = b"\n"
_ROOT = 0
_NO_NODE = -1
_MAX_LOCKSTEP_LENGTH = 256


@dataclass(frozen=True)
class PieceAutomaton:
    """A vocabulary trie with failure links.

    `edges` holds `parent << 8 | byte` for each non-root node, in ascending order. When a node has
    no edge for the next byte, `popped[node]` pieces are emitted and matching resumes at
    `failure[node]`, the node for the remaining suffix.
    """

    edges: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> PieceAutomaton:
        """Build the automaton. Word-initial pieces must be prefixed with `WORD_START`."""
        pieces = {piece for piece in vocabulary if _WORD_END not in piece}
        prefixes = {
            piece[:length] for piece in pieces for length in range(1, len(piece) + 1)
        }
        nodes = {b"": _ROOT}
        edges = {}
        failure = [_NO_NODE]
        popped = [0]
        for prefix in sorted(prefixes, key=lambda prefix: (len(prefix), prefix)):
            parent, byte = nodes[prefix[:-1]], prefix[-1]
            nodes[prefix] = edges[parent << 8 | byte] = len(failure)
            if prefix in pieces:
                target, count = _ROOT, 1
            else:
                fallback, count = failure[parent], popped[parent]
                while fallback != _NO_NODE and fallback << 8 | byte not in edges:
                    fallback, count = failure[fallback], count + popped[fallback]
                target = edges.get(fallback << 8 | byte, _NO_NODE)
            failure.append(target)
            popped.append(count)
        return cls(
            *(np.fromiter(values, np.int32) for values in (edges, failure, popped))
        )

    def count(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the piece count of each word, or 0 if greedy matching cannot tokenize it.

        Matching is vectorized across words. Very long words are matched individually so they do
        not stall the batch.
        """
        delimited = pc.binary_join_element_wise(WORD_START, words, _WORD_END, b"")
        is_long = pc.binary_length(delimited).to_numpy() > _MAX_LOCKSTEP_LENGTH
        counts = np.empty(len(delimited), np.int64)
        counts[is_long] = [
            self._walk_alone(word) for word in delimited.filter(is_long).to_pylist()
        ]
        counts[~is_long] = self._walk_in_step(delimited.filter(~is_long))
        return counts

    def _walk_alone(self, word: bytes) -> int:
        children, failure, popped = self._as_python
        node, count = _ROOT, 0
        for byte in word:
            while (child := children.get(node << 8 | byte)) is None:
                if failure[node] == _NO_NODE:
                    return count if node == _ROOT and byte == _WORD_END[0] else 0
                node, count = failure[node], count + popped[node]
            node = child
        raise ValueError("the word lacks its end mark")

    def _walk_in_step(self, words: pa.BinaryArray) -> np.ndarray:
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2], np.uint8)
        pos = np.cumsum(sizes) - sizes
        node, counts, results = np.zeros((3, len(words)), np.int64)
        word_ids = np.arange(len(words))
        while len(word_ids):
            child = self._children(node << 8 | data[pos])
            failed = child == _ROOT
            next_node = np.where(failed, self.failure[node], child).astype(np.int64)
            counts += self.popped[node] * failed
            finished = np.flatnonzero(next_node == _NO_NODE)
            matched = (node[finished] == _ROOT) & (data[pos[finished]] == _WORD_END[0])
            results[word_ids[finished]] = counts[finished] * matched
            active, pos = next_node != _NO_NODE, pos + ~failed
            word_ids = word_ids[active]
            pos = pos[active]
            node = next_node[active]
            counts = counts[active]
        return results

    def _children(self, keys: np.ndarray) -> np.ndarray:
        """Return each edge key's child node (its bitmap rank), or the root if there is no edge."""
        bits, ranks = self._edge_bitmap
        block = keys >> 6
        prefix_bits = bits[block] << (63 - (keys & 63)).astype(np.uint8)
        return (ranks[block] + np.bitwise_count(prefix_bits)) * (prefix_bits >= 1 << 63)

    @cached_property
    def _edge_bitmap(self) -> tuple[np.ndarray, np.ndarray]:
        bits = np.zeros(len(self.failure) * 256 // 64, np.uint64)
        np.bitwise_or.at(
            bits, self.edges >> 6, np.uint64(1) << (self.edges & 63).astype(np.uint8)
        )
        counts = np.bitwise_count(bits)
        return bits, np.cumsum(counts, dtype=np.int32) - counts

    @cached_property
    def _as_python(self) -> tuple[dict[int, int], list[int], list[int]]:
        children = {key: node for node, key in enumerate(self.edges.tolist(), 1)}
        return children, self.failure.tolist(), self.popped.tolist()
