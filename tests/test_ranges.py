"""Tests for time range parsing, grain routing and decomposition into rollup cells."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from footfall.dashboard.forms import decompose_ranges
from footfall.functions.labels import CALENDAR, NEAREST
from footfall.plans.cover import CellRange, aligned_blocks
from footfall.plans.ranges import TimeRange, preset_ranges, route_forms
from tests.support.samples import at, make_df, collect_sorted

HOUR = timedelta(hours=1)

ROUTES = {
    "2017-06-01 08:00 - 2017-06-01 08:00": "hourly",
    "2017-06-01 08:00 - 2017-06-08 08:00": "hourly",
    "2017-06-01 08:00 - 2017-06-08 08:01": "daily",
    "2017-06-02 08:00 - 2017-06-01 08:00": None,
    "2017-02-29 08:00 - 2017-06-01 08:00": None,
    "2017-06-01 08:00 - 2017-06-01 24:00": None,
    "2017-06-01 8:00 - 2017-06-08 08:00": None,
    "2017-06-01 08:00 - 2017-06-08 08:00\n": None,
}


def forms(spark, range_strings):
    return make_df(
        spark, "request_id bigint, date_time_range string", enumerate(range_strings)
    )


def cover_by_enumeration(start, end, shift):
    """Return the coarsest cell fully contained in the range for each of its hour labels."""
    cells = set()
    for hour_offset in range((end - start.replace(minute=0)) // HOUR + 1):
        hour = start.replace(minute=0) + hour_offset * HOUR
        day = (hour + shift).replace(hour=0)
        month = day.replace(day=1)
        next_month = (month + timedelta(days=31)).replace(day=1)
        if start <= month - shift and next_month - shift - HOUR <= end:
            cells.add(("monthly", month))
        elif start <= day - shift and day - shift + 23 * HOUR <= end:
            cells.add(("daily", day))
        elif start <= hour:
            cells.add(("hourly", hour))
    return cells


@pytest.mark.parametrize(("text", "grain"), list(ROUTES.items()))
def test_parse_selects_grain_or_rejects_invalid_range(text, grain):
    if grain:
        assert TimeRange.parse(text).grain == grain
    else:
        with pytest.raises(ValueError):
            TimeRange.parse(text)


def test_route_forms_selects_same_grain_as_parse(spark):
    routed_df = route_forms(forms(spark, ROUTES))
    assert dict(collect_sorted(routed_df, "date_time_range", "grain")) == ROUTES


def test_presets_handle_year_boundary_and_leap_day():
    presets = preset_ranges(at("2016-01-03 10:00"))
    assert presets["Last 7 Days"] == TimeRange(
        at("2015-12-28 10:00"), at("2016-01-03 10:00")
    )
    assert presets["Last Month"] == TimeRange(
        at("2015-12-01 00:00"), at("2015-12-31 23:59")
    )
    assert preset_ranges(at("2016-02-10"))["This Month"].end == at("2016-02-29 23:59")


@pytest.mark.parametrize("labelling", [NEAREST, CALENDAR])
def test_decompose_ranges_uses_coarsest_cells(spark, labelling):
    rng = Random(2)
    month_starts = [at(f"2016-{month:02}-01") for month in range(1, 5)]
    endpoints = [
        month + half_hours * HOUR / 2
        for month in month_starts
        for half_hours in range(-75, 50)
    ]
    ranges = [sorted(rng.choices(endpoints, k=2)) for _ in range(600)]
    range_strings = [
        f"{start:%Y-%m-%d %H:%M} - {end:%Y-%m-%d %H:%M}" for start, end in ranges
    ]
    expected = [
        (request_id, *cell)
        for request_id, bounds in enumerate(ranges)
        for cell in cover_by_enumeration(*bounds, labelling.day_shift_hours * HOUR)
    ]
    assert collect_sorted(
        decompose_ranges(forms(spark, range_strings), labelling)
    ) == sorted(expected)


def test_aligned_blocks_cover_each_cell_exactly_once(spark):
    ranges = [
        (first, first + length)
        for first in range(-20, 20)
        for length in range(0, 70, 3)
    ]
    blocks_col = aligned_blocks(CellRange(col("first"), col("stop")), [1, 4, 16])
    blocks_df = make_df(spark, "first bigint, stop bigint", ranges).select(
        "*", blocks_col
    )
    for first, stop, blocks in blocks_df.collect():
        cells = [
            block * width + offset for width, block in blocks for offset in range(width)
        ]
        assert sorted(cells) == list(range(first, stop))
        assert len(blocks) <= 12 + (stop - first) // 16
