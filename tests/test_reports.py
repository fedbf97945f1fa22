"""Compare each report with its reference SQL, if any, on the sample and edge-case datasets."""

from pathlib import Path

import pytest

from footfall.reports import all_reports
from tests.support.sql import (
    assert_same_rows,
    run_report_sql,
    estimated,
    has_sql,
    roughly_estimated,
)

REPORTS = all_reports()


def same_charts(charts, true_charts):
    for points, expected_points in zip(charts, true_charts):
        assert points == [pytest.approx(point, abs=0.03) for point in expected_points]


def same_pages(charts, true_charts):
    for points, expected_points in zip(charts, true_charts):
        assert [point["x"] for point in points] == [
            point["x"] for point in expected_points
        ]
        assert points == [pytest.approx(point, rel=0.05) for point in expected_points]


def estimate_checks(*columns):
    return dict.fromkeys(columns or ["unique_requests"], estimated)


# Columns estimated from sketches. All other columns must match the reference SQL exactly.
ESTIMATE_CHECKS = {
    "audience_overlap": estimate_checks("either_visitors", "shared_visitors"),
    "company_trend": estimate_checks(),
    "dashboard_preset_pages": {
        "data": same_pages,
        **estimate_checks("sum_unique_requests"),
    },
    "dashboard_reach_lists": estimate_checks("sum_unique_requests", "window_uniques"),
    "document_uniques": estimate_checks(),
    "industry_popularity": estimate_checks(),
    "normalised_trends": {"data": same_charts},
    "rolling_uniques": estimate_checks("uniques_7d", "uniques_30d"),
    "rollup_backfill_resume": estimate_checks(),
    "rollup_consistency_audit": estimate_checks(
        "from_hourly", "from_daily", "from_monthly"
    ),
    "rollup_merge_new_files": estimate_checks(),
    "rollup_replace_corrected_days": estimate_checks(),
    "rollup_retrack": estimate_checks(),
    "rollup_shrink_sketches": {"unique_requests": roughly_estimated},
    "site_traffic_hourly": estimate_checks(),
    "top_by_window_uniques": estimate_checks("sum_unique_requests", "window_uniques"),
    "top_companies": estimate_checks("sum_unique_requests"),
    "uniques_by_subject_company": estimate_checks(),
    "uniques_calendar_rollups": estimate_checks(),
    "uniques_daily_from_hourly": estimate_checks(),
    "uniques_hourly": estimate_checks(),
    "uniques_monthly_from_daily": estimate_checks(),
    "window_uniques": estimate_checks("window_uniques"),
    "year_uniques_from_monthly": estimate_checks("uniques_to_date"),
}


@pytest.mark.parametrize("dataset", ["sample", "odd"])
@pytest.mark.parametrize(
    "report", [report for report in REPORTS.values() if has_sql(report)]
)
def test_report_matches_reference_sql(result, report, dataset, folders):
    expected = run_report_sql(report, folders[dataset])
    assert_same_rows(result, expected, ESTIMATE_CHECKS.get(report.__name__, {}))


def test_every_report_is_documented():
    report_docs = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [name for name in REPORTS if f"`{name}`" not in report_docs] == []
