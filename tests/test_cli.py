"""End-to-end CLI tests, from synthetic input files to dashboard query results."""

import json
import shlex

import pytest

from footfall.cli import main
from footfall.plans.ranges import DEFAULT_RANGE
from footfall.sinks.database import embedded_database
from footfall.sources.dataset import SCHEMAS
from tests.support.samples import (
    ACME,
    BOLT,
    CORE,
    make_df,
    make_log_line,
    write_log,
    write_tracked_list,
)

JUNE_RANGE_ARG = "--range '2017-06-01 00:00 - 2017-06-30 00:00'"


@pytest.fixture
def footfall(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@` to the test's temporary directory.

    The runner returns the printed JSON rows, or stderr when a nonzero status is expected.
    """
    for day, visitors in [
        ("05", {ACME: "a", BOLT: "ab", CORE: "c"}),
        ("06", {ACME: "a"}),
    ]:
        time = f"2017-06-{day} 09:00:00"
        lines = [
            make_log_line(time, cik, ip) for cik, ips in visitors.items() for ip in ips
        ]
        write_log(tmp_path / "logs" / f"log201706{day}.csv", lines)
    correction = [make_log_line("2017-06-06 09:00:00", BOLT, "z")]
    write_log(tmp_path / "landing" / "file_id=1" / "log20170606.csv", correction)
    write_tracked_list(tmp_path / "list.csv", ACME, BOLT)
    write_tracked_list(tmp_path / "next.csv", BOLT, CORE)
    (tmp_path / "names.txt").write_text(f"ACME:{ACME}:\nBOLT:{BOLT}:\n")

    def run(command, status=0):
        assert main(shlex.split(command.replace("@", f"{tmp_path}/")), spark) == status
        captured = capsys.readouterr()
        return (
            captured.err
            if status
            else [json.loads(line) for line in captured.out.splitlines()]
        )

    return run


def by_company(rows, column):
    return {row["cik"]: row[column] for row in rows}


def test_rollup_query_and_publish_end_to_end(spark, footfall, setting):
    [report] = footfall("rollup --logs @logs --tracked @list.csv --store @store")
    assert report["cells"] == {"hourly": 3, "daily": 3, "monthly": 2}
    assert "load-names" in footfall("top --store @store", status=2)
    footfall("load-names --names @names.txt --store @store")

    assert by_company(footfall("top --store @store"), "rank") == {ACME: 1, BOLT: 2}
    assert by_company(footfall("top-reach --store @store"), "rank") == {
        BOLT: 1,
        ACME: 2,
    }
    assert [
        row["unique_requests"] for row in footfall(f"trend --store @store --cik {BOLT}")
    ] == [2]
    chart = by_company(footfall(f"chart --store @store --ciks {ACME} {BOLT}"), "data")
    assert [point["y"] for point in chart[ACME]] == [0.5, 0.5]
    preset_args = "--store @store --preset Yesterday --now '2017-06-07 09:00'"
    assert by_company(footfall(f"top {preset_args}"), "sum_unique_requests") == {
        ACME: 1
    }
    assert by_company(footfall(f"chart {preset_args} --ciks {BOLT}"), "data") == {
        BOLT: []
    }
    assert footfall("audit --store @store") == []
    assert "expected a range" in footfall("top --store @store --range today", status=2)

    assert "FOOTFALL_DATABASE_URL" in footfall("publish --store @store", status=2)
    with embedded_database(spark) as database:
        setting("spark.footfall.database.url", database.options["url"])
        assert [row["row_count"] for row in footfall("publish --store @store")] == [
            3,
            3,
            2,
            2,
        ]


def test_incremental_store_updates(footfall):
    footfall("stream live_rollups --logs @logs --tracked @list.csv --store @store")
    footfall("merge --landing @landing --tracked @list.csv --store @store")
    footfall(
        "retrack --logs @logs --previous @list.csv --tracked @next.csv --store @store"
    )
    footfall("shrink --store @store --output @small --lg-k 5")
    reach = footfall(f"reach --store @small {JUNE_RANGE_ARG}")
    assert by_company(reach, "window_uniques") == {BOLT: 3, CORE: 1}


def test_corrected_file_replaces_original_data(footfall):
    footfall("start-corrections --logs @logs --tracked @list.csv --store @store")
    footfall("correct --landing @landing --tracked @list.csv --store @store")
    reach = footfall(f"reach --store @store {JUNE_RANGE_ARG}")
    assert by_company(reach, "cells_merged") == {ACME: 1, BOLT: 2}


def test_ingest_load_tracked_and_backfill(footfall):
    assert footfall("ingest --landing @landing --store @store")[0]["requests"] == 1
    footfall("load-tracked --tracked @list.csv --store @store")
    changes = footfall("load-tracked --tracked @next.csv --store @store")
    assert by_company(changes, "action") == {ACME: "delete", CORE: "insert"}
    [summary] = footfall("backfill --logs @logs --tracked @list.csv --store @store")
    assert len(summary["portions"]) == 2
    reach = footfall(f"reach --store @store {JUNE_RANGE_ARG}")
    assert by_company(reach, "window_uniques") == {ACME: 1, BOLT: 2}


def test_quarantine_replay_compaction_and_point_in_time_query(footfall):
    assert "no quarantine" in footfall(
        "replay --landing @landing --store @store", status=2
    )
    footfall("ingest --landing @landing --store @store --quarantine")
    [replay_result] = footfall("replay --landing @landing --store @store")
    assert replay_result == {"file_id": 1, "recovered": 0, "remaining": 1}
    assert [row["files_after"] for row in footfall("compact --store @store")] == [1]
    footfall("store-versions --logs @logs --tracked @list.csv --store @store")
    snapshot = footfall("as-known --store @store --on 2017-06-05")
    assert by_company(snapshot, "visitors") == {ACME: 1, BOLT: 2}


def test_reports_run_on_dataset_created_from_files(spark, footfall, tmp_path):
    footfall(
        "create-dataset --logs @logs --tracked @list.csv --names @names.txt --dataset @data"
    )
    untracked = footfall("report untracked_candidates --dataset @data")
    assert by_company(untracked, "company_name") == {CORE: None}
    assert len(footfall("report daily_leaderboard --dataset @data --limit 2")) == 2
    assert footfall("report daily_leaderboard --dataset @data --save @saved") == []
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 3
    assert "no table log_files" in footfall(
        "report log_file_quality --dataset @data", status=2
    )


def test_create_dataset_supports_all_report_input_tables(spark, footfall, tmp_path):
    form = {
        "request_id": 1,
        "submitted_at": "2017-07-01T08:00:00",
        "checked_ciks": [ACME],
    }
    (tmp_path / "forms.json").write_text(
        json.dumps({**form, "date_time_range": DEFAULT_RANGE})
    )
    footfall(
        "create-dataset --logs @logs --tracked @list.csv --names @names.txt --dataset @data "
        "--landing @landing --revision @next.csv --forms @forms.json"
    )
    for name, schema in SCHEMAS.items():
        table_df = spark.read.parquet(str(tmp_path / "data" / f"{name}.parquet"))
        assert (
            table_df.dtypes == make_df(spark, schema, []).dtypes
            and not table_df.isEmpty()
        )
    assert footfall("report log_header_check --dataset @data")[0]["header_ok"]
    assert (
        footfall("report range_request_routing --dataset @data")[0]["grain"] == "daily"
    )


def test_missing_input_prints_descriptive_error(footfall):
    assert "no rollups" in footfall("top --store @nowhere", status=2)
    assert "nothing is at" in footfall(
        "load-names --names @nothing --store @store", status=2
    )
    assert "--tracked" in footfall(
        "stream surge_alerts --logs @logs --store @store", status=2
    )
