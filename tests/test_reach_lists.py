"""Tests for computing reach over many ranges that share a small set of sketches."""

import re

import pytest

from footfall.dashboard.forms import reach_in_ranges
from footfall.jobs.rollup import build_rollups
from footfall.sinks.rollups import RollupStore
from tests.support.samples import ACME, BOLT, make_df, collect_sorted, visits

# Synthetic visits on the hour: each timestamp has one recurring visitor and one new visitor.
TIMES = [f"2017-0{month}-{day} 09:00" for month in (4, 5, 6) for day in (10, 20)]
VISITS = [(time, ACME, ip) for time in TIMES for ip in ("regular", time)] + [
    (TIMES[0], BOLT, "a")
]
RANGES = [(start, end) for start in TIMES for end in TIMES if start <= end]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = RollupStore(spark, str(tmp_path_factory.mktemp("store")))
    build_rollups(visits(spark, VISITS), store)
    return store


@pytest.mark.parametrize("ranges_per_share", [4, 100])
def test_sketches_are_not_shuffled_or_sorted_after_join(
    spark, store, setting, ranges_per_share
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    requests, expected = [], []
    for request_id, (start, end) in enumerate(RANGES):
        for cik in (ACME, BOLT):
            visitors = {
                ip
                for time, visit_cik, ip in VISITS
                if visit_cik == cik and start <= time <= end
            }
            requests.append((request_id, cik, f"{start} - {end}"))
            expected.append((request_id, cik, len(visitors)))
    schema = "request_id bigint, cik string, date_time_range string"
    reach_df = reach_in_ranges(
        make_df(spark, schema, requests), store, ranges_per_share
    )
    assert collect_sorted(reach_df) == sorted(expected)

    plan = reach_df._jdf.queryExecution().executedPlan().toString()
    operators = re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE)
    post_join_operators = operators[: operators.index("ShuffledHashJoin")]
    assert set(post_join_operators) == {
        "AdaptiveSparkPlan",
        "Project",
        "Filter",
        "Window",
    }
