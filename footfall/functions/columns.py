"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    transform,
    trim,
    when,
)


def as_column(value: Column | str) -> Column:
    """Return a Column from a column or column name, as the built-in functions do."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expression: Column) -> Column:
    """Evaluate `expression` once per row, however often it is referenced downstream.

    Catalyst inlines a column's expression into every filter on that column, which would parse each
    log timestamp twice. It never inlines through a generator, and exploding a single-element array
    preserves every row. Use this only as a top-level expression in `select` or `withColumn`.
    """
    return explode(array(expression))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(trim(text))


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only bit `position` set, for building bitsets with `bit_or`."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
