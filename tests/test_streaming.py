"""Test the streaming jobs on synthetic daily files: late data, restarts, and batch replays."""

from collections import Counter
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest

from footfall.sinks.rollups import RollupStore
from footfall.sinks.tables import DatedTable
from footfall.sources.access_log import HEADER
from footfall.sources.deliveries import LINE_SCHEMA, LISTING_SCHEMA
from footfall.streaming.counts import FirstVisits, MonthlyTopLists, SurgeAlerts
from footfall.streaming.ingest import HourlyBytes, LineIngest
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.sketches import ClosedHours, LiveRollups, SlidingVisitors
from tests.support.feed import Feed
from tests.support.samples import (
    ACME,
    BOLT,
    make_arrow_table,
    at,
    data_files,
    make_df,
    make_keys_df,
    make_log_line,
    collect_sorted,
    write_log,
)


@pytest.fixture
def feed(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "2")
    return Feed(spark, tmp_path)


def make_visitor_log_lines(timestamp, cik, ips):
    return [make_log_line(timestamp, cik, ip) for ip in ips]


def test_hourly_bytes_counts_late_rows_exactly_once(spark, feed):
    job = HourlyBytes(spark, feed.root)
    feed.deliver(job, "20170504")
    feed.deliver(
        job, "20170505", *make_visitor_log_lines("2017-05-05 09:00:00", ACME, "aa")
    )
    feed.deliver(
        job, "20170605", make_log_line("2017-05-05 09:29:59", BOLT, None, size="5")
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result()) == [(at("2017-05-05 09:00"), 3, 205.0)]


def test_running_stream_picks_up_new_files(spark, feed, tmp_path):
    job = HourlyBytes(spark, feed.root)
    query = job.start(feed.source, interval="1 second")
    try:
        for expected_requests, file_name in enumerate(
            ["log20170605.csv", "log20170606.csv"], 1
        ):
            write_log(
                tmp_path / file_name, [make_log_line("2017-06-05 09:00:00", ACME, "a")]
            )
            (tmp_path / file_name).rename(feed.landing / file_name)
            # Wait twice: the first call can return based on a listing taken just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted(job.result(), "requests") == [(expected_requests,)]
    finally:
        query.stop()


def test_live_rollups_deduplicate_visitors_across_batches(spark, feed):
    job = LiveRollups(RollupStore(spark, feed.root), make_keys_df(spark, ACME))
    assert job.result().isEmpty()
    feed.deliver(
        job, "20170605", *make_visitor_log_lines("2017-06-05 21:00:00", ACME, "ab")
    )
    feed.deliver(
        job, "20170606", *make_visitor_log_lines("2017-06-06 09:00:00", ACME, "bc")
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result(), "grain", "unique_requests") == [
        ("daily", 3),
        ("hourly", 2),
        ("hourly", 2),
        ("monthly", 3),
    ]


def test_sliding_window_end_is_exclusive(spark, feed):
    job = SlidingVisitors(spark, feed.root, make_keys_df(spark, ACME))
    feed.deliver(job, "20170605", make_log_line("2017-06-05 06:00:00", ACME, "a"))
    feed.deliver(job, "20170606", make_log_line("2017-06-05 05:59:59", ACME, "b"))
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result(), "window_end", "unique_requests") == [
        (at("2017-06-05 06:00"), 1),
        (at("2017-06-05 12:00"), 2),
        (at("2017-06-05 18:00"), 2),
        (at("2017-06-06 00:00"), 2),
        (at("2017-06-06 06:00"), 1),
    ]


def test_monthly_top_list_drops_outranked_company(spark, feed):
    companies_df = make_df(
        spark, "cik string, company_name string", [(ACME, "Acme"), (BOLT, "Bolt")]
    )
    job = MonthlyTopLists(
        spark, feed.root, make_keys_df(spark, ACME, BOLT), companies_df, n=1
    )
    timestamp = "2017-06-05 09:00:00"
    feed.deliver(
        job,
        "20170605",
        *make_visitor_log_lines(timestamp, ACME, "ab"),
        *make_visitor_log_lines(timestamp, BOLT, "a"),
    )
    assert collect_sorted(job.result(), "company_name") == [("Acme",)]
    feed.deliver(
        job,
        "20170606",
        *make_visitor_log_lines(timestamp, ACME, "ab"),
        *make_visitor_log_lines(timestamp, BOLT, "abc"),
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result()) == [(date(2017, 6, 1), 1, BOLT, "Bolt", 3)]


def test_late_rows_from_previous_month_retract_surge_alert(spark, feed):
    job = SurgeAlerts(spark, feed.root, make_keys_df(spark, ACME))
    feed.deliver(
        job, "20170601", *make_visitor_log_lines("2017-06-01 00:00:00", ACME, "abc")
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result()) == [(at("2017-06-01 00:00"), ACME, 3, 0)]
    feed.deliver(
        job, "20170602", *make_visitor_log_lines("2017-05-31 23:00:00", ACME, "ab")
    )
    assert collect_sorted(job.result()) == []


def test_late_row_updates_first_visit_date(spark, feed):
    job = FirstVisits(spark, feed.root, make_keys_df(spark, ACME))
    feed.deliver(
        job, "20170605", *make_visitor_log_lines("2017-06-05 09:00:00", ACME, "ab")
    )
    next_day_lines = make_visitor_log_lines("2017-06-06 09:00:00", ACME, "bc")
    feed.deliver(
        job,
        "20170606",
        make_log_line("2017-05-01 09:00:00", ACME, "a"),
        *next_day_lines,
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(
        job.result(), "day_label", "new_visitors", "returning_visitors"
    ) == [
        (date(2017, 5, 1), 1, 0),
        (date(2017, 6, 5), 1, 1),
        (date(2017, 6, 6), 1, 1),
    ]


def test_late_row_merges_sessions_across_month_boundary(spark, feed):
    job = VisitorSessions(spark, feed.root)
    timestamps = ["2017-05-31 23:40:00", "2017-06-01 00:40:00", "2017-06-01 01:10:01"]
    feed.deliver(job, "20170531")
    feed.deliver(
        job,
        "20170601",
        *(make_log_line(timestamp, ACME, "a") for timestamp in timestamps),
    )
    assert job.result().count() == 3
    feed.deliver(
        job, "20170602", *make_visitor_log_lines("2017-06-01 00:10:00", BOLT, "aab")
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result()) == [
        ("a", at(timestamps[0]), at(timestamps[1]), 4, 2),
        ("a", at(timestamps[2]), at(timestamps[2]), 1, 1),
        ("b", at("2017-06-01 00:10"), at("2017-06-01 00:10"), 1, 1),
    ]


def test_documents_are_deduplicated_again_only_for_multipart_sessions(spark, feed):
    def make_document_log_lines(timestamp, ip, accessions):
        return [
            make_log_line(timestamp, ACME, ip, accession=accession)
            for accession in accessions
        ]

    def read_staging_table(table_name):
        return spark.read.parquet(f"{feed.root}/streams/{job.name}/{table_name}")

    job = VisitorSessions(spark, feed.root)
    feed.deliver(
        job,
        "20170605",
        *make_document_log_lines("2017-06-05 09:00:00", "brief", "abcabc"),
        *make_document_log_lines("2017-06-05 09:00:00", "lost", [None]),
        *make_document_log_lines("2017-06-05 23:50:00", "night", "ab"),
        *make_document_log_lines("2017-06-06 00:10:00", "night", "bc"),
    )
    expected = [("brief", 6, 3), ("lost", 1, 0), ("night", 4, 3)]
    assert collect_sorted(job.result(), "ip", "requests", "documents") == expected
    assert read_staging_table("changes").count() == 4
    assert collect_sorted(read_staging_table("documents"), "ip", "accession") == [
        ("night", accession) for accession in "abc"
    ]

    feed.deliver(
        job,
        "20170606",
        *make_document_log_lines("2017-06-05 09:10:00", "brief", "cd"),
        *make_document_log_lines("2017-06-05 09:10:00", "lost", [None]),
        *make_document_log_lines("2017-06-05 23:25:00", "night", "ad"),
    )
    feed.repeat_last_batch(job)
    expected = [("brief", 8, 4), ("lost", 2, 0), ("night", 6, 4)]
    assert collect_sorted(job.result(), "ip", "requests", "documents") == expected


def test_closed_hours_drop_late_rows_and_ignore_mistyped_years(spark, feed):
    job = ClosedHours(spark, feed.root, make_keys_df(spark, ACME))
    timestamps = ["2017-06-05 19:00:00", "2017-06-05 22:00:00", "2071-06-05 22:00:00"]
    feed.deliver(
        job,
        "20170605",
        *(make_log_line(timestamp, ACME, "a") for timestamp in timestamps),
    )
    late_lines = [make_log_line(timestamp, ACME, "late") for timestamp in timestamps]
    feed.deliver(
        job, "20170606", *late_lines, make_log_line("2017-06-06 09:00:00", ACME, "a")
    )
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result(), "date_time", "unique_requests") == [
        (at(timestamps[0]), 1),
        (at(timestamps[1]), 2),
    ]
    assert collect_sorted(job.too_late.read(), "date_time", "requests") == [
        (at(timestamps[0]), 1)
    ]


@pytest.mark.parametrize("name", ["20170605", "20179999"], ids=["dated", "undated"])
def test_future_dated_row_is_counted_without_advancing_watermark(spark, feed, name):
    job = ClosedHours(spark, feed.root, make_keys_df(spark, ACME))
    future_line = make_log_line("2017-06-06 23:10:00", ACME, "early")
    feed.deliver(
        job,
        name,
        *make_visitor_log_lines("2017-06-05 09:00:00", ACME, "ab"),
        future_line,
    )
    hours = [f"2017-06-06 {hour:02}:00:00" for hour in range(24)]
    feed.deliver(job, "20170606", *(make_log_line(hour, ACME, "a") for hour in hours))
    feed.deliver(job, "20170607", make_log_line("2017-06-07 09:00:00", ACME, "a"))
    counts_by_hour = dict(collect_sorted(job.result(), "date_time", "unique_requests"))
    assert [counts_by_hour.get(at(hour)) for hour in hours] == [1] * 23 + [2]
    assert job.too_late.read().isEmpty()


def test_extending_previous_month_session_preserves_other_sessions(spark, feed):
    job = VisitorSessions(spark, feed.root)
    timestamps_by_ip = {
        "x": "2017-05-10 09:00:00",
        "y": "2017-05-20 09:00:00",
        "a": "2017-05-31 23:50:00",
    }
    may_lines = [
        make_log_line(timestamp, ACME, ip) for ip, timestamp in timestamps_by_ip.items()
    ]
    feed.deliver(
        job, "20170601", *may_lines, make_log_line("2017-06-01 00:15:00", ACME, "a")
    )
    feed.deliver(job, "20170602", make_log_line("2017-06-01 00:40:00", ACME, "a"))
    assert collect_sorted(job.result(), "ip", "requests") == [
        ("a", 3),
        ("x", 1),
        ("y", 1),
    ]


def test_long_session_extends_across_restart_without_reading_old_partitions(
    spark, feed, monkeypatch
):
    def make_half_hourly_log_lines(day):
        timestamps = (
            f"2017-06-0{day} {step // 2}:{step % 2 * 30}:00" for step in range(48)
        )
        return [
            make_log_line(timestamp, ACME, "robot", accession=f"{day}-{len(timestamp)}")
            for timestamp in timestamps
        ]

    def raise_interrupted(*args):
        raise InterruptedError

    job = VisitorSessions(spark, feed.root)
    for day in (1, 2):
        feed.deliver(job, f"2017060{day}", *make_half_hourly_log_lines(day))
    for path in data_files(feed.root):
        if "day_of_month=1" in path.parts and "session_documents" in path.parts:
            path.write_text("made unreadable, because it must not be needed again")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(DatedTable, "revise", raise_interrupted)
        feed.deliver(
            job,
            "20170603",
            *make_half_hourly_log_lines(3),
            *make_half_hourly_log_lines(1),
        )
    job.catch_up(feed.source)
    assert collect_sorted(job.result()) == [
        ("robot", at("2017-06-01"), at("2017-06-03 23:30"), 4 * 48, 9)
    ]


@pytest.mark.parametrize("kind", [LiveRollups, SlidingVisitors, VisitorSessions])
def test_small_batch_rewrites_only_affected_day_partitions(spark, feed, kind):
    job = {
        LiveRollups: lambda: kind(
            RollupStore(spark, feed.root, by_day=True), make_keys_df(spark, ACME)
        ),
        SlidingVisitors: lambda: kind(spark, feed.root, make_keys_df(spark, ACME)),
        VisitorSessions: lambda: kind(spark, feed.root),
    }[kind]()

    def get_partition_files(day):
        return {
            path
            for path in data_files(feed.root)
            if f"day_of_month={day}" in path.parts
        }

    feed.deliver(
        job,
        "20170609",
        *(make_log_line(f"2017-06-0{day} 09:00:00", ACME, "a") for day in (5, 9)),
    )
    day_5_files = get_partition_files(5)
    day_9_files = get_partition_files(9)
    feed.deliver(job, "20170610", make_log_line("2017-06-09 09:20:00", ACME, "a"))
    assert (
        day_5_files
        and get_partition_files(5) == day_5_files
        and get_partition_files(9) != day_9_files
    )


def test_lines_are_buffered_until_file_is_listed(spark, feed):
    listing = []
    job = LineIngest(spark, feed.root, lambda: make_df(spark, LISTING_SCHEMA, listing))
    feed.source = spark.readStream.schema(LINE_SCHEMA).parquet(str(feed.landing))
    rows = [
        (1, 0, HEADER),
        (1, 1, make_log_line("2017-06-05 09:00:00", ACME, "a")),
        (2, 0, "a note"),
    ]
    pq.write_table(make_arrow_table(LINE_SCHEMA, rows), feed.landing / "early.parquet")
    job.catch_up(feed.source)
    assert (job.result().count(), job.parked.read().count()) == (0, 3)

    listing += [
        (1, "log20170605.csv", at("2017-06-07")),
        (2, "notes", at("2017-06-07")),
    ]
    expected = [(1, None, 1, 0.0), (1, date(2017, 6, 5), 1, 100.0)]
    job.catch_up(feed.source)
    assert collect_sorted(job.result()) == expected and job.parked.read().isEmpty()
    feed.repeat_last_batch(job)
    assert collect_sorted(job.result()) == expected


@pytest.mark.parametrize("seed", [0, 1])
def test_lines_and_listing_can_arrive_in_any_order(spark, feed, seed):
    rng, listing = Random(seed), []
    job = LineIngest(spark, feed.root, lambda: make_df(spark, LISTING_SCHEMA, listing))
    feed.source = spark.readStream.schema(LINE_SCHEMA).parquet(str(feed.landing))
    dates_by_line = {
        make_log_line("2017-06-05 09:00:00", ACME, "a"): date(2017, 6, 5),
        HEADER: None,
        "": None,
    }
    rows = [
        (rng.randrange(3), line_number, rng.choice([*dates_by_line]))
        for line_number in range(60)
    ]
    for batch_index, file_id in enumerate(rng.sample(range(3), 3)):
        listing.append((file_id, f"log2017060{file_id}.csv", at("2017-06-07")))
        pq.write_table(
            make_arrow_table(LINE_SCHEMA, rows[batch_index::3]),
            feed.landing / f"{batch_index}.parquet",
        )
        job.catch_up(feed.source)
    actual_counts = {
        (file_id, day): count for file_id, day, count, _ in collect_sorted(job.result())
    }
    assert actual_counts == Counter(
        (file_id, dates_by_line[line]) for file_id, _, line in rows
    )


def test_lines_are_appended_exactly_once_including_newly_listed_files(spark, feed):
    listing = []
    job = LineIngest(spark, feed.root, lambda: make_df(spark, LISTING_SCHEMA, listing))
    feed.source = spark.readStream.schema(LINE_SCHEMA).parquet(str(feed.landing))
    line = make_log_line("2017-06-05 09:00:00", ACME, "a")
    lines_by_file = {
        "log20170605.csv": [line, line],
        "notes": [line],
        "log20170606.csv": [HEADER, line],
    }
    for file_id, (file_name, lines) in enumerate(lines_by_file.items()):
        listing.append((file_id, file_name, at("2017-06-07")))
        rows = [(file_id, *numbered_line) for numbered_line in enumerate(lines)]
        pq.write_table(
            make_arrow_table(LINE_SCHEMA, rows), feed.landing / f"{file_id}.parquet"
        )
        job.catch_up(feed.source)
    feed.repeat_last_batch(job)
    day = date(2017, 6, 5)
    assert collect_sorted(job.result()) == [
        (0, day, 2, 200.0),
        (2, None, 1, 0.0),
        (2, day, 1, 100.0),
    ]
    assert collect_sorted(job.quarantine.read(), "reason", "line_text") == [
        ("header", HEADER)
    ]
