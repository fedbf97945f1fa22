"""Tests for quarantine replay and compaction of the requests table, using synthetic logs."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, md5

from footfall.functions.clock import time_literal
from footfall.jobs.compaction import CompactionError, compact
from footfall.jobs.ingest import (
    append_requests,
    quarantine_table,
    requests_table,
    split_lines,
)
from footfall.jobs.replay import replay_quarantine
from footfall.quality.deliveries import check_headers
from footfall.sinks.tables import Table
from footfall.sources.access_log import HEADER, parse_requests
from footfall.sources.deliveries import LINE_SCHEMA, LISTING_SCHEMA
from tests.support.samples import (
    ACME,
    at,
    data_files,
    make_df,
    make_log_line,
    make_log_df,
    request,
    collect_sorted,
)

FIFTH = "2017-06-05 09:00:00"
SIXTH = "2017-06-06 09:00:00"


def stop_after_clearing(table, rows, partitions):
    """Simulate a crash during a partition overwrite, after the old files have been deleted."""
    for (partition_value,) in partitions:
        for path in data_files(table.path):
            if path.parent.name.endswith(f"={partition_value}"):
                path.unlink()
    raise InterruptedError


@pytest.fixture
def headers(spark, tmp_path):
    """Ingest one delivery with shifted columns and one with an invalid header."""
    shifted_lines = [f"extra,{make_log_line(FIFTH, ACME, 'a')}"] * 2
    file_lines = {
        1: [
            f"extra,{HEADER}",
            *shifted_lines,
            shifted_lines[0][:40],
            make_log_line(SIXTH, ACME, "b"),
        ],
        2: [f"ip,{HEADER}", *shifted_lines],
    }
    listing_df = make_df(
        spark,
        LISTING_SCHEMA,
        [(n, f"log2017060{n}.csv", at(SIXTH)) for n in file_lines],
    )
    rows = [
        (file_id, *numbered_line)
        for file_id in file_lines
        for numbered_line in enumerate(file_lines[file_id])
    ]
    lines_df = make_df(spark, LINE_SCHEMA, rows)
    split_lines(listing_df, lines_df, str(tmp_path))
    return check_headers(listing_df, lines_df)


@pytest.mark.parametrize("stopped", [False, True])
def test_replay_moves_each_line_exactly_once(spark, tmp_path, headers, stopped):
    root = str(tmp_path)
    if stopped:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "_put", stop_after_clearing)
            replay_quarantine(headers, root)
    else:
        assert collect_sorted(replay_quarantine(headers, root)) == [
            (1, 2, 2),
            (2, 0, 3),
        ]
    assert collect_sorted(replay_quarantine(headers, root)) == [(1, 0, 2), (2, 0, 3)]
    stored_df = requests_table(spark, root).read()
    assert collect_sorted(stored_df, "line_no", "ip") == [(1, "a"), (2, "a"), (4, "b")]
    assert quarantine_table(spark, root).read().count() == 5


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a table with three separately appended June 5 requests and one June 6 request."""
    table = requests_table(spark, str(tmp_path))
    for times in ([FIFTH], [FIFTH], [FIFTH, SIXTH]):
        log_df = make_log_df(
            spark, {"log20170606.csv": [request(time, ACME, "a") for time in times]}
        )
        append_requests(table, parse_requests(log_df))
    return table


def test_compaction_rewrites_only_partitions_with_multiple_small_files(loaded):
    def list_files(day):
        return data_files(f"{loaded.path}/request_date=2017-06-0{day}")

    rows = collect_sorted(loaded.read())
    june_6_files = list_files(6)
    assert collect_sorted(compact(loaded)) == [
        (date(2017, 6, 5), 3, 1),
        (date(2017, 6, 6), 1, 1),
    ]
    june_5_files = list_files(5)
    assert collect_sorted(compact(loaded), "files_before") == [(1,), (1,)]
    assert (collect_sorted(loaded.read()), list_files(5), list_files(6)) == (
        rows,
        june_5_files,
        june_6_files,
    )


def test_compaction_of_empty_table_is_noop(loaded):
    loaded.clear()
    assert compact(loaded).isEmpty()


def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(loaded):
    rows = collect_sorted(loaded.read())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_put", stop_after_clearing)
        compact(loaded)
    assert collect_sorted(compact(loaded), "files_after") == [(1,), (1,)]
    assert collect_sorted(loaded.read()) == rows


def test_compaction_keeps_original_files_if_staged_data_differs(loaded, monkeypatch):
    original_files = set(loaded.read().inputFiles())
    original_stage = loaded.stage
    monkeypatch.setattr(loaded, "stage", lambda df: original_stage(df.distinct()))
    with pytest.raises(CompactionError):
        compact(loaded)
    assert set(loaded.read().inputFiles()) == original_files


def test_compaction_splits_large_partition_and_is_idempotent(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = requests_table(spark, str(tmp_path))
    columns = {
        "ip": md5(col("id").cast("string")),
        "request_time": time_literal(at(FIFTH)),
    }
    columns |= dict.fromkeys(["accession", "cik", "doc_size"], lit("1"))
    for start in range(0, 5000, 1000):
        append_requests(table, spark.range(start, start + 1000).withColumns(columns))
    [(_, files_before, files_after)] = collect_sorted(
        compact(table, target_bytes=80_000)
    )
    assert files_before == 5 and 1 < files_after < 4
    compacted_files = table.read().inputFiles()
    compact(table, target_bytes=80_000)
    assert (table.read().inputFiles(), table.read().count()) == (compacted_files, 5000)
