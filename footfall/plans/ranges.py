"""Dashboard time ranges: parsing, formatting, presets and routing to rollup tables."""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get, regexp_extract, when

from footfall.functions.clock import epoch_seconds, time_literal
from footfall.functions.columns import evaluate_once
from footfall.functions.labels import Grain

# The dashboard's initial range, and the longest span served from the hourly rollup.
DEFAULT_RANGE = "2017-06-03 08:00 - 2017-06-16 08:00"
LONGEST_HOURLY_SPAN = timedelta(days=7)

# The names of the dashboard's relative ranges.
PRESETS = (
    "Today",
    "Yesterday",
    "Last 7 Days",
    "Last 30 Days",
    "This Month",
    "Last Month",
)

_TIMESTAMP_PATTERN = (
    r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-9]{2})"
)
_RANGE_PATTERN = f"{_TIMESTAMP_PATTERN} - {_TIMESTAMP_PATTERN}"


@dataclass(frozen=True)
class TimeRange:
    """A range of labels from `start` to `end` inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts ({self.start}) after it ends ({self.end})"
            )

    @classmethod
    def parse(cls, text: str) -> TimeRange:
        """Parse a range in the format `YYYY-MM-DD HH:MM - YYYY-MM-DD HH:MM`."""
        match = re.fullmatch(_RANGE_PATTERN, text)
        if not match:
            raise ValueError(f"expected a range like {DEFAULT_RANGE!r}, not {text!r}")
        return cls(*map(datetime.fromisoformat, match.groups()))

    def __str__(self) -> str:
        return " - ".join(
            bound.isoformat(" ", "minutes") for bound in (self.start, self.end)
        )

    @property
    def grain(self) -> Grain:
        """The grain of the rollup that serves this range."""
        return (
            Grain.DAILY if self.end - self.start > LONGEST_HOURLY_SPAN else Grain.HOURLY
        )

    @property
    def bounds(self) -> tuple[Column, Column]:
        """The start and end as literal columns."""
        return time_literal(self.start), time_literal(self.end)


def preset_ranges(now: datetime) -> dict[str, TimeRange]:
    """Return the dashboard's preset ranges relative to `now`.

    As in the dashboard's date picker, "Today" and "Yesterday" are single instants.
    """
    yesterday = now - timedelta(days=1)
    this_month = _month_range(now)
    ranges = [
        TimeRange(now, now),
        TimeRange(yesterday, yesterday),
        TimeRange(now - timedelta(days=6), now),
        TimeRange(now - timedelta(days=29), now),
        this_month,
        _month_range(this_month.start - timedelta(days=1)),
    ]
    return dict(zip(PRESETS, ranges, strict=True))


def route_forms(forms: DataFrame) -> DataFrame:
    """Parse the `date_time_range` of submitted forms using the same rules as `TimeRange`.

    Adds `status` (`ok`, `reversed` or `malformed`), `range_start` and `range_end` (null if
    malformed) and the `grain` that serves the range (null unless the status is `ok`).
    """
    start, end = (
        regexp_extract("date_time_range", rf"^{_RANGE_PATTERN}\z", group).try_cast(
            "timestamp_ntz"
        )
        for group in (1, 2)
    )
    bounds = when(start.isNotNull() & end.isNotNull(), array(start, end))
    span = epoch_seconds("range_end") - epoch_seconds("range_start")
    status = when(span >= 0, "ok").when(span < 0, "reversed").otherwise("malformed")
    exceeds_hourly_span = span > LONGEST_HOURLY_SPAN.total_seconds()
    grain = when(exceeds_hourly_span, Grain.DAILY.value).when(
        span >= 0, Grain.HOURLY.value
    )
    return (
        forms.withColumn("ends", evaluate_once(bounds))
        .withColumns({"range_start": get("ends", 0), "range_end": get("ends", 1)})
        .withColumns({"status": status, "grain": grain})
        .drop("ends")
    )


def _month_range(timestamp: datetime) -> TimeRange:
    month_start = datetime(timestamp.year, timestamp.month, 1)
    last_day = calendar.monthrange(timestamp.year, timestamp.month)[1]
    return TimeRange(month_start, month_start.replace(day=last_day, hour=23, minute=59))
