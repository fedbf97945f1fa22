"""Tests for column expressions against plain Python reference implementations."""

import math
import re
from datetime import date, datetime, timedelta
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from footfall.functions import clock
from footfall.functions.keys import (
    accession_key,
    is_registrant_key,
    list_key,
    subject_key,
)
from footfall.functions.labels import CALENDAR, NEAREST, Grain
from footfall.functions.responses import response_size, response_status
from footfall.functions.sketches import validate_lg_k, merged_estimate, visitor_sketch
from tests.support.samples import at, make_df


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return df.select(column_fn("value")).toArrow()[0].to_pylist()


def assert_maps(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def generate_corruptions(text, characters):
    """Return all prefixes and single-character edits (delete, insert, replace) of `text`."""
    positions = range(len(text) + 1)
    edits = product(positions, ["", *characters], [0, 1])
    return sorted(
        {text[:pos] for pos in positions}
        | {
            text[:pos] + char + text[pos + num_deleted :]
            for pos, char, num_deleted in edits
        }
    )


@pytest.fixture(scope="module")
def moments():
    rng = Random(1)
    half_minutes = [
        at("2017-03-12") + timedelta(seconds=30 * step) for step in range(2880)
    ]
    sampled = [
        at("1968-01-01") + timedelta(seconds=rng.randrange(2**31)) for _ in range(2000)
    ]
    return [
        *sampled,
        *half_minutes,
        *(ts - timedelta(seconds=1) for ts in half_minutes),
    ]


def test_parse_log_timestamp_accepts_only_complete_valid_timestamps(spark):
    def reference_parse(day, time):
        pattern = r"[0-9]{4}(-[0-9]{1,2}){2}\|[0-9]{1,2}(:[0-9]{1,2}){2}"
        if not re.fullmatch(pattern, f"{day}|{time}"):
            return None
        try:
            return datetime(*map(int, day.split("-") + time.split(":")))
        except ValueError:
            return None

    characters = "0369 -+:.TZ\t\n٣"
    days = [
        *generate_corruptions("2016-02-29", characters),
        "0000-01-01",
        "2017-1-1 1:1:1",
        "epoch",
    ]
    times = [
        *generate_corruptions("23:59:09", characters),
        "24:00:00",
        "1:1:1 UTC",
        "1:1:1+01:00",
    ]
    pairs = [
        *product(days, ["1:2:3", "", "3", "2:3"]),
        *product(["2017-6-9", "2017-6", "2017-6-9T1:", ""], times),
    ]
    df = make_df(spark, "day string, time string", pairs)
    actual = (
        df.select(clock.parse_log_timestamp("day", "time")).toArrow()[0].to_pylist()
    )
    assert dict(zip(pairs, actual)) == {pair: reference_parse(*pair) for pair in pairs}


def test_response_size_accepts_only_finite_decimals(spark):
    def reference_parse(text):
        match = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text or ""
        )
        return float(text) if match and math.isfinite(float(text)) else 0.0

    characters = "09 +-.,eEdDfFxp_\t\n\0٣"
    inputs = [None, "nan", "NaN", "inf", "-Infinity", "1e999", "0x1p3", "1_000"]
    inputs += generate_corruptions("-12.5e3", characters) + generate_corruptions(
        "7", characters
    )
    assert_maps(spark, response_size, {text: reference_parse(text) for text in inputs})


def test_response_status_accepts_only_http_status_codes(spark):
    def reference_parse(text):
        return int(text[:3]) if re.fullmatch(r"[1-5][0-9]{2}(\.0)?", text) else None

    inputs = generate_corruptions("404.0", "069 +-.e") + generate_corruptions(
        "200", "069 +-.e"
    )
    assert_maps(
        spark, response_status, {text: reference_parse(text) for text in inputs}
    )


@pytest.mark.parametrize("minutes", [1, 7, 60, 1440])
def test_nearest_grid_point_aligns_to_midnight_and_rounds_half_up(
    spark, moments, minutes
):
    def round_half_up(ts):
        interval = timedelta(minutes=minutes)
        offset = (ts - ts.replace(hour=0, minute=0, second=0)) % interval
        return ts - offset if offset < interval / 2 else ts - offset + interval

    column_fn = partial(clock.nearest_grid_point, minutes=minutes)
    assert evaluate(spark, column_fn, moments, "timestamp_ntz") == list(
        map(round_half_up, moments)
    )


@pytest.mark.parametrize(
    ("time", "hour", "day", "month"),
    [
        ("2017-06-10 00:29:59", "2017-06-10 00:00", "2017-06-10", "2017-06-01"),
        ("2017-06-10 00:30:00", "2017-06-10 01:00", "2017-06-10", "2017-06-01"),
        ("2017-06-10 23:30:00", "2017-06-11 00:00", "2017-06-11", "2017-06-01"),
        ("2016-12-31 11:29:59", "2016-12-31 11:00", "2016-12-31", "2016-12-01"),
        ("2016-12-31 11:30:00", "2016-12-31 12:00", "2017-01-01", "2017-01-01"),
    ],
)
def test_nearest_labels(spark, time, hour, day, month):
    labels = [NEAREST.label(grain, clock.time_literal(at(time))) for grain in Grain]
    assert spark.range(1).select(labels).first() == (at(hour), at(day), at(month))


@pytest.mark.parametrize("labelling", [NEAREST, CALENDAR])
def test_labels_are_consistent_across_grains(spark, moments, labelling):
    def is_consistent(ts):
        day = labelling.day(labelling.hour(ts))
        return (day == labelling.day(ts)) & (
            labelling.month(day) == labelling.month(ts)
        )

    assert all(evaluate(spark, is_consistent, moments, "timestamp_ntz"))


def test_time_text_and_epoch_millis_ignore_session_time_zone(spark, moments):
    millis = [(ts - at("1970-01-01")) // timedelta(milliseconds=1) for ts in moments]
    assert evaluate(spark, clock.epoch_millis, moments, "timestamp_ntz") == millis
    assert evaluate(spark, clock.time_text, moments, "timestamp_ntz") == list(
        map(str, moments)
    )
    assert evaluate(spark, clock.epoch_millis, [date(1970, 1, 2)], "date") == [
        86_400_000
    ]


def test_accession_key_extracts_prefix_without_normalizing(spark):
    cases = {
        "0000000042-17-1": "0000000042",
        "42": "42",
        " 42-1": " 42",
        "-42": "",
        None: None,
    }
    assert_maps(spark, accession_key, cases)


def test_list_key_pads_without_truncating(spark):
    cases = {
        " 42 ": "0000000042",
        "n/a": "0000000n/a",
        "12345678901": "12345678901",
        " ": None,
    }
    assert_maps(spark, list_key, cases)


def test_subject_key_normalizes_only_valid_formats(spark):
    valid_cases = dict.fromkeys(
        ["42", "42.0", "0000000042", "42.0-x", "42-1"], "0000000042"
    )
    assert_maps(
        spark,
        subject_key,
        valid_cases | dict.fromkeys(["", ".0", "42.00", " 42", "42\n"]),
    )


def test_registrant_keys_have_ten_digits(spark):
    assert_maps(
        spark,
        is_registrant_key,
        {"0000000042": True, "42": False, "0000000042\n": False},
    )


def test_merged_sketches_deduplicate_visitors(spark):
    ip = (col("id") % 100_000).cast("string")
    sketches_df = (
        spark.range(300_000).groupBy(col("id") % 7).agg(visitor_sketch(ip).alias("hll"))
    )
    estimate, max_bytes = sketches_df.agg(
        merged_estimate(), F.max(octet_length("hll"))
    ).first()
    assert estimate == pytest.approx(100_000, rel=0.05)
    assert max_bytes < 9000


@pytest.mark.parametrize("lg_k", [3, 22])
def test_validate_lg_k_rejects_out_of_range_values(lg_k):
    with pytest.raises(ValueError, match="lg_k"):
        validate_lg_k(lg_k)
