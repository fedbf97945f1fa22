"""Handing whole texts to expressions and to Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

_BYTES_PER_BATCH = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """The text, empty where it is null."""
    return coalesce(text, lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    """The text in UTF-8, empty where it is null.

    Python's `split`, `strip` and `lower` touch only ASCII white space and A-Z when given bytes.
    """
    return text_or_empty(text).cast("binary")


def batch_slices(texts: pa.Array, size: int = _BYTES_PER_BATCH) -> Iterator[slice]:
    """Cut a batch into runs of whole texts of about `size` bytes, to bound working memory."""
    sizes = pc.binary_length(texts).to_numpy()
    portion = (np.cumsum(sizes) - sizes) // size
    starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def portions(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch, in order, about a megabyte at a time."""
    return (texts[portion].to_pylist() for portion in batch_slices(texts))


def iter_texts(texts: pa.Array) -> Iterator[bytes]:
    """The texts of a batch, one by one."""
    for portion in portions(texts):
        yield from portion
