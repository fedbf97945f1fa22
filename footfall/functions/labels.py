"""Assign requests to hourly, daily and monthly time buckets.

Buckets are numbered per grain, starting at the Unix epoch. Numbers are cheaper to compute and group
by than timestamps, so log scans use bucket numbers and convert them to labels afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    trunc,
    when,
    year,
)

from footfall.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
)
from footfall.functions.columns import as_column


class Grain(StrEnum):
    """Rollup time granularities, from finest to coarsest."""

    HOURLY = "hourly"
    DAILY = "daily"
    MONTHLY = "monthly"

    def label(self, number: Column | str) -> Column:
        """Convert a bucket number to its timestamp label."""
        if self is Grain.HOURLY:
            return from_epoch_seconds(as_column(number) * HOUR)
        day = _date_of_day(number) if self is Grain.DAILY else first_of_month(number)
        return day.cast("timestamp_ntz")


@dataclass(frozen=True)
class Labelling:
    """A bucketing rule that maps timestamps to hours, hours to days and days to months.

    Buckets nest, so each method returns the same result for a request's timestamp and for any of
    its finer-grained labels. Coarser rollups can therefore be aggregated from finer ones.
    """

    name: str
    hour_shift_minutes: int
    day_shift_hours: int

    def number(self, grain: Grain, timestamp: Column | str) -> Column:
        """Return the number of the bucket containing a timestamp."""
        if grain is Grain.MONTHLY:
            return month_of_day(self.number(Grain.DAILY, timestamp))
        width, shift_hours = (
            (DAY, self.day_shift_hours) if grain is Grain.DAILY else (HOUR, 0)
        )
        shift_seconds = shift_hours * HOUR + self.hour_shift_minutes * MINUTE
        return floor((epoch_seconds(timestamp) + shift_seconds) / width)

    def label(self, grain: Grain, timestamp: Column | str) -> Column:
        """Return the label of the enclosing bucket as a timestamp."""
        return grain.label(self.number(grain, timestamp))

    def hour(self, timestamp: Column | str) -> Column:
        """Return the hour label as a timestamp."""
        return self.label(Grain.HOURLY, timestamp)

    def day(self, timestamp: Column | str) -> Column:
        """Return the day label as a date."""
        return _date_of_day(self.number(Grain.DAILY, timestamp))

    def month(self, timestamp: Column | str) -> Column:
        """Return the month label as the date of the month's first day."""
        return trunc(self.day(timestamp), "month")


# Dashboard labels: round to the nearest hour, then to the nearest midnight. Hour 01:00 covers
# 00:30:00 to 01:29:59, and a day covers 11:30:00 on the previous day to 11:29:59 on that day.
NEAREST = Labelling("nearest", hour_shift_minutes=30, day_shift_hours=12)

# Truncate the request time to its calendar hour, day and month.
CALENDAR = Labelling("calendar", hour_shift_minutes=0, day_shift_hours=0)

LABELLINGS = {labelling.name: labelling for labelling in (NEAREST, CALENDAR)}


def cell_label(grain: Column | str, number: Column | str) -> Column:
    """Apply `Grain.label` to rows with mixed grains."""
    labels = [
        when(as_column(grain) == member.value, member.label(number)) for member in Grain
    ]
    return coalesce(*labels)


def month_of_day(epoch_day: Column) -> Column:
    """Convert days since the epoch to months since the epoch."""
    date = _date_of_day(epoch_day)
    return ((year(date) - 1970) * 12 + F.month(date) - 1).cast("bigint")


def first_of_month(epoch_month: Column | str) -> Column:
    """Convert months since the epoch to the month's start date."""
    return add_months(expr("DATE '1970-01-01'"), as_column(epoch_month).cast("int"))


def _date_of_day(epoch_day: Column | str) -> Column:
    return date_from_unix_date(as_column(epoch_day).cast("int"))
