"""Texts as templates: their numbers, names and units become typed slots.

"Ann walks 3 miles" and "Bob walks 12 km" both read "<name> walks <number> <unit>". Case, spacing
and punctuation are ignored otherwise. Everything here is a built-in function.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.texts import text_or_empty

_TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[\p{Sc}%°]"
_MIN_PLAIN_WORDS = 3

# English numbers in words.
_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
    fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
    ninety hundred thousand million billion""".split()
# Units of length, weight, volume, time, money and degree: words that take a plural s, and symbols.
_UNIT_WORDS = """millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard
    mile milligram gram kilogram ounce pound ton tonne milliliter liter millilitre litre cup pint
    quart gallon second minute hour day week month year cent dollar euro degree""".split()
_UNIT_SYMBOLS = (
    """mm cm m km inch inches foot feet ft mg g kg oz lb lbs ml l sec min h hr hrs mph
    kph $ € £ ¥ % percent °""".split()
)
_UNITS = [*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_UNIT_SYMBOLS]
# Pronouns that change along with a name.
_PRONOUNS = "he she him her his hers himself herself".split()
# English words that often open a sentence, and so are capitalised without being names.
_SENTENCE_STARTERS = """a after all an and answer are as at because before but by calculate can compute did
    do does each every find for from given how if in is it now of on so solve suppose that the then
    there these they this to we what when where which while who why with you""".split()


class Slot(Enum):
    """The types of slot, by their placeholders. A token takes the first that fits it."""

    NUMBER = "<number>"
    UNIT = "<unit>"
    PRONOUN = "<pronoun>"
    NAME = "<name>"

    def fits(self, token: Column, word: Column) -> Column:
        """Whether a token, whose lower case is `word`, can fill such a slot."""
        match self:
            case Slot.NUMBER:
                return token.rlike(r"^\p{N}") | word.isin(_NUMBERS)
            case Slot.UNIT:
                return word.isin(_UNITS)
            case Slot.PRONOUN:
                return word.isin(_PRONOUNS)
            case Slot.NAME:
                return (
                    (token != word)
                    & token.rlike(r"^\p{Lu}\p{Ll}")
                    & ~word.isin(_SENTENCE_STARTERS)
                )


def tokenize(text: Column | str) -> Column:
    """A text's words, numbers and unit signs. A null text has none."""
    return regexp_extract_all(text_or_empty(text), lit(_TOKEN), 0)


def template_windows(
    rows: DataFrame, widths: Sequence[int], slots: Collection[Slot] = tuple(Slot)
) -> DataFrame:
    """Every window of each width over the rows' `tokens`, beside their other columns.

    Adds `start` (from 1), `width`, `key`, the hash of the window's template, and `fillers`, the
    space-separated values of its slots. A window with fewer than three plain words would fit any
    table of figures or list of names, so it has no slots and only matches word for word.
    """

    def canonical(token: Column, word: Column) -> Column:
        typed = (
            when(slot.fits(token, word), slot.value) for slot in Slot if slot in slots
        )
        return coalesce(*typed, word)

    def filler(word: Column, in_template: Column) -> Column:
        return when(word != in_template, word)

    start, width = col("start"), col("width")
    last_start = size("words") - width + 1
    windows = (
        rows.withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("template", zip_with("tokens", "words", canonical))
        .withColumn("values", zip_with("words", "template", filler))
        .withColumn("width", explode(lit(list(widths)).cast("array<int>")))
        .withColumn(
            "start", explode(when(last_start >= 1, sequence(lit(1), last_start)))
        )
    )
    plain_words = sum(
        ((offset < width) & get("values", start + offset - 1).isNull()).cast("int")
        for offset in range(max(widths, default=1))
    )
    has_slots = plain_words >= _MIN_PLAIN_WORDS
    template, words, values = (
        F.slice(name, start, width) for name in ("template", "words", "values")
    )
    return windows.select(
        *rows.drop("tokens").columns,
        start,
        width,
        xxhash64(when(has_slots, template).otherwise(words)).alias("key"),
        concat_ws(" ", when(has_slots, values)).alias("fillers"),
    )
