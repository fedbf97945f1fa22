"""Count the subword tokens in each text without materializing them."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import read_table
from footfall.llm.piece_automaton import WORD_START, PieceAutomaton
from footfall.llm.texts import batch_slices, text_bytes
from footfall.operators.kernels import Batches

_DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
_CHUNK_BYTES = 4 << 20


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read the pieces from a `.tiktoken`, SentencePiece `.model` or WordPiece `.txt` file.

    Defaults to the multilingual vocabulary in `TOKENIZER_DIR`. Only the pieces are used, so counts
    may differ slightly from those of a BPE tokenizer that applies its merges.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a vocabulary file, or set TOKENIZER_DIR")
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_VOCABULARY)
    )
    if file.suffix == ".tiktoken":
        return [
            base64.b64decode(line.split()[0]) for line in file.read_bytes().splitlines()
        ]
    if file.suffix == ".txt":
        lines = file.read_bytes().split()
        return [
            line[2:] if line.startswith(b"##") else WORD_START + line for line in lines
        ]
    if file.suffix == ".model":
        return list(_read_sentencepiece_vocabulary(file))
    raise ValueError(f"{file} is no .tiktoken, .model or .txt vocabulary")


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return doc_id, n_words, n_tokens and n_unknown for each row, without a shuffle.

    Words are split on ASCII whitespace. A word that cannot be tokenized counts as one unknown
    token, regardless of length. Null and empty texts have no tokens; null and duplicate ids pass
    through.
    """
    texts = docs.select(docs["doc_id"].cast("bigint"), text_bytes().alias("text"))
    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return texts.mapInArrow(
        partial(_count_batches, PieceAutomaton.of(vocabulary)), schema
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens using the default vocabulary."""
    return count_tokens(read_table(spark, sf_dir, "documents"), read_vocabulary())


def _count_batches(automaton: PieceAutomaton, batches: Batches) -> Batches:
    """Count pieces once per distinct word in each chunk, then sum the counts per text."""
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in batch_slices(batch["text"], _CHUNK_BYTES)
        ):
            word_lists = pc.ascii_split_whitespace(
                chunk["text"].cast(pa.string(), safe=False)
            )
            words = word_lists.flatten().cast(pa.binary()).dictionary_encode()
            # Splitting yields empty strings for empty texts and leading or trailing whitespace.
            is_word = pc.binary_length(words.dictionary).to_numpy() > 0
            piece_counts = automaton.count(words.dictionary)
            per_word = {
                "n_words": 1,
                "n_tokens": np.maximum(piece_counts, 1),
                "n_unknown": piece_counts == 0,
            }
            word_indices, starts = (
                words.indices.to_numpy(),
                word_lists.offsets.to_numpy()[:-1],
            )
            totals = {
                name: np.add.reduceat(
                    (values * is_word)[word_indices], starts, dtype=np.int64
                )
                for name, values in per_word.items()
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **totals})


def _read_sentencepiece_vocabulary(file: Path) -> Iterable[bytes]:
    model = sentencepiece.SentencePieceProcessor(model_file=str(file))
    for index in range(len(model)):
        piece = model.id_to_piece(index)
        if model.is_byte(index):
            yield bytes([int(piece.strip("<>"), 16)])
        elif not (model.is_control(index) or model.is_unknown(index)):
            yield piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
