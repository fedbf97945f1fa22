"""Scalability tests for query plans and the accuracy of sketches at capacity."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql.functions import col, lit, when

from footfall.analytics.visitors import find_heavy_hitter_ips
from footfall.audiences.pairs import top_company_overlaps, store_audience_sketches
from footfall.dashboard.forms import (
    _resolve_form_ranges,
    dashboard_trend_charts,
    top_lists_by_reach,
    read_matching_sketches,
)
from footfall.dashboard.reach import window_reach
from footfall.dashboard.top_lists import top_by_summed_visitors
from footfall.dashboard.trends import chart_series, trend
from footfall.functions.clock import time_literal
from footfall.functions.labels import Grain
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.joins import BROADCAST_THRESHOLD_SETTING
from footfall.operators.ranking import top_per_group
from footfall.operators.rollups import merge_cells_for_write, sketch_cells
from footfall.plans.ranges import DEFAULT_RANGE
from footfall.sources.dataset import SCHEMAS, Dataset
from tests.support.odd_dataset import LEADER
from tests.support.samples import at, make_df, collect_sorted


def get_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE)


def scanned_months(df):
    """Return the (grain, month) partitions that contain the DataFrame's input files."""
    return set(
        re.findall(r"unique_requests_(\w+)/month=(\d+)", " ".join(df.inputFiles()))
    )


@pytest.fixture(scope="module")
def odd(spark, folders):
    return Dataset(spark, folders["odd"])


@pytest.fixture(scope="module")
def store(odd):
    return build_temp_rollups(odd, *Grain)


def test_log_is_pruned_filtered_and_sketched_before_single_shuffle(odd):
    cells_df = sketch_cells(odd.tracked_visits(), Grain.HOURLY)
    assert (
        "struct<ip:string,req_date:string,req_time:string,accession:string>"
        in get_plan(cells_df)
    )
    assert [
        op
        for op in get_plan_operators(cells_df)
        if op not in ("Project", "Filter", "Scan")
    ] == [
        "BroadcastExchange",
        "BroadcastHashJoin",
        "Generate",
        "ObjectHashAggregate",
        "Exchange",
        "ObjectHashAggregate",
        "AdaptiveSparkPlan",
    ]


def test_tracked_list_above_threshold_is_not_broadcast(odd, setting):
    expected = odd.tracked_visits().count()
    setting(BROADCAST_THRESHOLD_SETTING, "1")
    setting("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "BroadcastExchange" not in get_plan_operators(odd.tracked_visits())
    assert odd.tracked_visits().count() == expected


def test_top_list_prunes_partitions_and_sketch_column(odd, store):
    plan = get_plan(top_by_summed_visitors(store, odd.names(), DEFAULT_RANGE))
    assert scanned_months(
        top_by_summed_visitors(store, odd.names(), DEFAULT_RANGE)
    ) == {("daily", "201706")}
    assert "GreaterThanOrEqual(date_time,2017-06-03T08:00)" in plan
    assert "TakeOrderedAndProject" in plan and "hll" not in plan


def test_trend_pushes_down_company_filter(store):
    assert f"EqualTo(cik,{LEADER})" in get_plan(trend(store, LEADER, DEFAULT_RANGE))


def test_chart_series_is_empty_without_companies(odd, store):
    assert chart_series(store, odd.names(), [], DEFAULT_RANGE).isEmpty()


def test_one_year_window_merges_twelve_sketches(store):
    reach_df = window_reach(store, "2016-06-30 12:00 - 2017-06-30 11:00")
    assert dict(collect_sorted(reach_df, "cik", "cells_merged"))[LEADER] == 12


def test_window_scans_each_grain_once_and_fine_grains_only_at_boundaries(store):
    reach_df = window_reach(store, "2017-01-20 05:00 - 2017-06-10 17:00")
    assert get_plan_operators(reach_df).count("Scan") == 3
    fine_grain_months = {
        month for grain, month in scanned_months(reach_df) if grain != "monthly"
    }
    assert fine_grain_months == {"201701", "201706"}


def test_rollup_to_coarser_grain_uses_one_shuffle(store):
    merged_df = merge_cells_for_write(
        store.read(Grain.HOURLY), Grain.DAILY, store.labelling, 3
    )
    assert get_plan_operators(merged_df).count("Exchange") == 1


def test_sketches_are_filtered_before_any_shuffle(spark, store, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    cell = ("monthly", at("2017-06-01"), LEADER)
    keys_df = make_df(
        spark, "grain string, date_time timestamp_ntz, cik string", [cell]
    )
    sketches_df = read_matching_sketches(keys_df, store)
    assert "Exchange" not in get_plan_operators(sketches_df)
    assert {month for _, month in scanned_months(sketches_df)} == {"201706"}
    assert collect_sorted(sketches_df, *keys_df.columns) == [cell]


def test_oversized_ranges_are_clamped_to_stored_data(spark, odd, store):
    ranges = [
        "0001-01-01 00:00 - 9999-12-31 23:59",
        "1900-01-01 00:00 - 2100-01-01 00:00",
    ]
    rows = [
        (request_id, None, text, [LEADER]) for request_id, text in enumerate(ranges)
    ]
    forms_df = make_df(spark, SCHEMAS["range_requests"], rows)
    assert (
        _resolve_form_ranges(forms_df, store.read_all())
        .select("first", "stop")
        .distinct()
        .count()
        == 1
    )
    top_rows = collect_sorted(top_lists_by_reach(forms_df, store, odd.names()))
    assert (
        [row[1:] for row in top_rows if row[0] == 0]
        == [row[1:] for row in top_rows if row[0]]
        != []
    )


def test_ranges_are_matched_to_cells_with_equi_join(spark, folders):
    operators = get_plan_operators(dashboard_trend_charts(spark, folders["odd"]))
    assert not {"BroadcastNestedLoopJoin", "CartesianProduct"}.intersection(operators)


def test_top_per_group_applies_limit_before_shuffle(odd):
    operators = get_plan_operators(
        top_per_group(odd.table("access_log"), ["cik"], ["ip"], 3)
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    ip = (
        when(bucket < 333, "a third")
        .when(bucket < 338, "just heavy")
        .when(bucket < 341, "too light")
        .otherwise(col("id").cast("string"))
    )
    request_time = time_literal(at("2017-06-05")).alias("request_time")
    heavy_hitters_df = find_heavy_hitter_ips(
        spark.range(1_000_000).select(ip.alias("ip"), request_time)
    )
    assert dict(collect_sorted(heavy_hitters_df, "ip", "requests")) == {
        "a third": pytest.approx(333_000, abs=1000),
        "just heavy": pytest.approx(5000, abs=1000),
    }


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark, tmp_path):
    def make_audience(cik, start, stop):
        return spark.range(start, stop).select(lit(cik), col("id").cast("string"))

    visits_df = (
        make_audience("a", 0, 90_000)
        .union(make_audience("b", 60_000, 200_000))
        .toDF("cik", "ip")
    )
    [pair] = top_company_overlaps(
        store_audience_sketches(visits_df, str(tmp_path)).read()
    ).collect()
    assert pair.either_visitors == pytest.approx(200_000, rel=0.05)
    assert pair.shared_visitors == pytest.approx(30_000, rel=0.1)
