"""Timestamp expressions that are independent of the session time zone.

The logs have no usable time zone, so all timestamps are TIMESTAMP_NTZ. Unlike `date_trunc`,
`date_format` and `unix_millis`, these helpers never convert through the session time zone, so
results are identical on every cluster, even in the hour skipped by daylight saving time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    instr,
    lit,
    pmod,
    substring_index,
    when,
)

from footfall.functions.columns import as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_log_timestamp(date_col: Column | str, time_col: Column | str) -> Column:
    """Parse a log's date and time fields into a timestamp, returning null if invalid.

    Components may be unpadded (`2017-6-9`, `1:2:3`). Spaces, fractional seconds and time zones are
    rejected.
    """
    # This runs on every log row, and a regex would triple its cost. Given a four-digit year, the
    # cast validates the rest; appending ".0" makes it reject any other suffix.
    date_col = as_column(date_col)
    has_four_digit_year = (instr(date_col, "-") == 5) & (date_col >= "0001")
    timestamp_str = concat(date_col, lit(" "), time_col, lit(".0"))
    return when(has_four_digit_year, timestamp_str.try_cast("timestamp_ntz"))


def time_literal(moment: datetime) -> Column:
    """Convert a naive `datetime` to a TIMESTAMP_NTZ literal."""
    return lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def time_text(moment: Column | str) -> Column:
    """Format a timestamp as `YYYY-MM-DD HH:MM:SS`."""
    return substring_index(
        as_column(moment).cast("timestamp_ntz").cast("string"), ".", 1
    )


def add_seconds(moment: Column | str, seconds: Column | int) -> Column:
    """Add `seconds` to a timestamp. Dates are treated as midnight."""
    return as_column(moment).cast("timestamp_ntz") + lit(seconds).cast(
        "interval second"
    )


def epoch_seconds(moment: Column | str) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, treating it as UTC."""
    return (as_column(moment).cast("timestamp_ntz") - expr(_EPOCH)).cast("bigint")


def epoch_millis(moment: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds at second precision, for chart time axes."""
    return epoch_seconds(moment) * 1000


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return add_seconds(expr(_EPOCH), as_column(seconds))


def floor_timestamp(moment: Column | str, interval: int, offset: int = 0) -> Column:
    """Add `offset` seconds to a timestamp, then round down to a multiple of `interval` seconds."""
    return from_epoch_seconds(
        floor((epoch_seconds(moment) + offset) / interval) * interval
    )


def nearest_grid_point(moment: Column | str, minutes: Column | int = 1) -> Column:
    """Round a timestamp half up to the nearest multiple of `minutes` since midnight.

    If the interval does not divide a day evenly, the result can fall on the next date: with a
    seven-minute interval, 23:59:00 rounds to 00:02:00.
    """
    seconds = epoch_seconds(moment)
    second_of_day = pmod(seconds, lit(DAY))
    interval = lit(minutes) * MINUTE
    return from_epoch_seconds(
        seconds
        - second_of_day
        + floor((second_of_day + interval / 2) / interval) * interval
    )
