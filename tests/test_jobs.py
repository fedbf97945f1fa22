"""Tests for batch jobs on small synthetic inputs: output tables, reports and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from footfall.functions.labels import Grain
from footfall.functions.sketches import merged_estimate
from footfall.jobs import dimensions, ingest
from footfall.jobs.backfill import Backfill, simulate_interruption
from footfall.jobs.corrections import CorrectableBytes, CorrectableRollups
from footfall.jobs.merge import merge_deliveries
from footfall.jobs.point_in_time import store_versions, visitors_as_known_on
from footfall.jobs.retrack import retrack
from footfall.jobs.rollup import (
    RollupReport,
    build_rollups,
    rejects_table,
    run_rollup_job,
)
from footfall.jobs.shrink import shrink_rollups
from footfall.operators.joins import semi_join_companies
from footfall.quality.rollups import find_inconsistent_cells
from footfall.sinks.database import Database, embedded_database
from footfall.sinks.rollups import RollupStore
from footfall.sources.access_log import parse_requests, parse_tracked_visits
from footfall.sources.deliveries import LINE_SCHEMA, LISTING_SCHEMA
from tests.support import samples
from tests.support.samples import (
    ACME,
    BOLT,
    CORE,
    UNLISTED,
    at,
    make_df,
    make_keys_df,
    make_log_line,
    request,
    collect_sorted,
)

MAY = "2017-05-05 09:00:00"
MORNING = "2017-06-05 09:00:00"
EVENING = "2017-06-05 21:00:00"


@pytest.fixture
def store(spark, tmp_path):
    """Return a rollup store with one visitor in May and two in June."""
    store = RollupStore(spark, str(tmp_path / "store"))
    rows = [(MAY, ACME, "a"), (MORNING, ACME, "a"), (MORNING, BOLT, "b")]
    build_rollups(samples.visits(spark, rows), store)
    return store


def make_deliveries(spark, *files):
    """Build the listing and line DataFrames from (name, lines) pairs given in arrival order."""
    listing_rows, line_rows = [], []
    for file_id, (name, lines) in enumerate(files, 1):
        listing_rows.append((file_id, name, at(f"2017-07-{file_id:02}")))
        line_rows += [
            (file_id, line_number, line) for line_number, line in enumerate(lines)
        ]
    return make_df(spark, LISTING_SCHEMA, listing_rows), make_df(
        spark, LINE_SCHEMA, line_rows
    )


def monthly(store):
    rows = collect_sorted(
        store.read(Grain.MONTHLY), "date_time", "cik", "unique_requests"
    )
    return {(month.month, cik): visitors for month, cik, visitors in rows}


def may_files(store):
    return [
        samples.data_files(f"{store.table(grain).path}/month=201705") for grain in Grain
    ]


def test_rollup_job_returns_report_and_overwrites_tables(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "store")
    lines = [
        *[make_log_line(MORNING, ACME, "a")] * 2,
        make_log_line(MORNING, ACME, "b", size="nan"),
        make_log_line(MORNING, ACME, None),
        make_log_line(MORNING, UNLISTED, "c"),
        make_log_line(EVENING, ACME, "a"),
        *[make_log_line("2017-06-31 09:00:00", ACME, "d")] * 2,
        make_log_line(MORNING, ACME, "cut off").rsplit(",", 7)[0],
    ]
    samples.write_log(log_dir / "log20170605.csv", lines)
    for tracked_ciks in [(UNLISTED,), (ACME, ACME)]:
        tracked_path = samples.write_tracked_list(tmp_path / "list.csv", *tracked_ciks)
        report = run_rollup_job(spark, str(log_dir), tracked_path, output_dir)

    assert report == RollupReport(
        header_lines=1,
        short_lines=1,
        bad_times=2,
        byte_hours=2,
        first_hours={MORNING: 400.0, EVENING: 100.0},
        cells={"hourly": 2, "daily": 2, "monthly": 1},
    )
    store = RollupStore.open(spark, output_dir)
    assert collect_sorted(store.read(Grain.DAILY).drop("hll")) == [
        (at("2017-06-05"), ACME, 2),
        (at("2017-06-06"), ACME, 1),
    ]
    assert collect_sorted(store.read(Grain.MONTHLY).drop("hll")) == [
        (date(2017, 6, 1), ACME, 2)
    ]
    rejects_df = rejects_table(spark, output_dir).read()
    assert collect_sorted(rejects_df, "reason", "copies") == [
        ("bad_time", 2),
        ("header", 1),
        ("short", 1),
    ]


@pytest.mark.parametrize("requests", [[], [MORNING, MORNING, MAY]])
def test_ingest_counts_rejects_and_is_idempotent(spark, tmp_path, requests):
    landing_dir = tmp_path / "landing"
    lines = [make_log_line(ts, ACME, "a") for ts in requests]
    samples.write_log(landing_dir / "file_id=1" / "log20170605.csv", [*lines, "cut"])
    samples.write_log(landing_dir / "file_id=2" / "notes.txt", lines)
    for _ in range(2):
        report = ingest.ingest_landing_folder(spark, str(landing_dir), str(tmp_path))
    assert report == ingest.IngestReport(len(requests), rejected_lines=2)
    assert ingest.requests_table(spark, str(tmp_path)).read().count() == len(requests)
    partitions = {
        path.parent.name for path in samples.data_files(tmp_path / "requests")
    }
    assert partitions == {f"request_date={ts[:10]}" for ts in requests}


def test_merge_upserts_cells_without_rewriting_other_months(spark, store):
    files_before = may_files(store)
    late = (
        "log20170701.csv",
        [make_log_line(MORNING, ACME, "a"), make_log_line(MORNING, ACME, "new")],
    )
    july = (
        "log20170702.csv",
        [make_log_line("2017-06-30 11:30:00", cik, "a") for cik in (BOLT, UNLISTED)],
    )
    tracked_df = make_keys_df(spark, ACME, BOLT)
    assert merge_deliveries(store, *make_deliveries(spark, late), tracked_df) == 1
    assert (
        merge_deliveries(store, *make_deliveries(spark, late, july, late), tracked_df)
        == 2
    )
    assert (
        merge_deliveries(store, *make_deliveries(spark, late, july, late), tracked_df)
        == 0
    )
    assert monthly(store) == {(5, ACME): 1, (6, ACME): 2, (6, BOLT): 1, (7, BOLT): 1}
    assert may_files(store) == files_before
    assert find_inconsistent_cells(store).isEmpty()


def test_deliveries_are_merged_again_after_a_rebuild(spark, store):
    deliveries = make_deliveries(
        spark, ("log20170701.csv", [make_log_line(MORNING, CORE, "c")])
    )
    merge_deliveries(store, *deliveries, make_keys_df(spark, CORE))
    build_rollups(samples.visits(spark, [(MAY, ACME, "a")]), store)
    merge_deliveries(store, *deliveries, make_keys_df(spark, CORE))
    assert monthly(store) == {(5, ACME): 1, (6, CORE): 1}


@pytest.fixture
def archive(spark):
    """Return a log archive of three files.

    The June 5 file has a late-arriving row and shares the June 6 day label with the next file.
    """
    files = {
        "log20170505.csv": [request(MAY, ACME, "a")],
        "log20170605.csv": [
            request(EVENING, ACME, "withdrawn"),
            request(EVENING, BOLT, "withdrawn"),
            request("2017-04-05 09:00:00", ACME, "withdrawn"),
        ],
        "log20170606.csv": [request("2017-06-06 09:00:00", ACME, "neighbour")],
    }
    return samples.make_log_df(spark, files)


def test_correction_retracts_only_visitors_from_replaced_file(spark, tmp_path, archive):
    store = RollupStore(spark, str(tmp_path))
    job = CorrectableRollups(store, make_keys_df(spark, ACME, BOLT))
    job.load_archive(parse_requests(archive))
    files_before = may_files(store)
    job.apply(
        *make_deliveries(
            spark, ("log20170605.csv", [make_log_line(EVENING, ACME, "corrected")])
        )
    )
    assert monthly(store) == {(5, ACME): 1, (6, ACME): 2}
    assert may_files(store) == files_before
    assert find_inconsistent_cells(store).isEmpty()


def test_byte_totals_count_each_file_once_after_interruption(spark, tmp_path, archive):
    job = CorrectableBytes(spark, str(tmp_path))
    job.load_archive(parse_requests(archive))
    first = (
        "log20170605.csv",
        [make_log_line("2017-03-01 09:00:00", ACME, "a", size="1")],
    )
    second = ("log20170605.csv", [make_log_line(EVENING, ACME, "a", size="7")] * 2)
    deliveries = make_deliveries(spark, first, second, ("log20170606.csv", []))
    job.update(*make_deliveries(spark, first))
    job.update(*deliveries)
    assert [job.apply(*deliveries), job.apply(*deliveries)] == [2, 0]
    assert collect_sorted(job.totals.read()) == [
        (at(MAY), 1, 100.0),
        (at(EVENING), 2, 14.0),
    ]


def test_corrections_require_loaded_archive(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="load the archive first"):
        CorrectableBytes(spark, str(tmp_path)).apply(*make_deliveries(spark))


def test_merges_and_corrections_cannot_be_mixed(spark, store, archive):
    tracked_df = make_keys_df(spark, ACME)
    deliveries = make_deliveries(spark)
    job = CorrectableRollups(store, tracked_df)
    job.load_archive(parse_requests(archive))
    with pytest.raises(ValueError, match="no other updates"):
        merge_deliveries(store, *deliveries, tracked_df)
    build_rollups(samples.visits(spark, [(MAY, ACME, "a")]), store)
    with pytest.raises(ValueError, match="takes no corrections"):
        job.apply(*deliveries)


def test_backfill_reruns_only_uncommitted_batches(spark, tmp_path, archive):
    def make_backfill(num_batches):
        return Backfill(
            archive,
            make_keys_df(spark, ACME),
            RollupStore(spark, str(tmp_path)),
            num_batches,
        )

    _, second, third = make_backfill(num_batches=3).pending()
    simulate_interruption(make_backfill(num_batches=3))

    restarted = make_backfill(num_batches=2)
    assert restarted.run() == [second, third]
    assert restarted.run() == []
    assert collect_sorted(
        restarted.daily.read(), "day_label", "requests", "unique_requests"
    ) == [
        (date(2017, 4, 5), 1, 1),
        (date(2017, 5, 5), 1, 1),
        (date(2017, 6, 6), 2, 2),
    ]


def test_backfill_with_late_arriving_files_matches_full_build(spark, tmp_path, archive):
    tracked_df = make_keys_df(spark, ACME, BOLT)
    backfilled, full_build = (
        RollupStore(spark, str(tmp_path / name)) for name in ("filled", "built")
    )
    simulate_interruption(Backfill(archive, tracked_df, backfilled, portions=3))
    # The first batch after the restart has no tracked requests, but must still overwrite the
    # uncommitted cells.
    for name, cik in [("log20170101.csv", UNLISTED), ("log20170102.csv", BOLT)]:
        archive = archive.union(
            samples.make_log_df(spark, {name: [request(EVENING, cik, "new")]})
        )
        restarted = Backfill(archive, tracked_df, backfilled, portions=3)
        restarted.run()

    build_rollups(parse_tracked_visits(archive, tracked_df), full_build)
    reopened = RollupStore.open(spark, backfilled.root)
    assert collect_sorted(reopened.read_all().drop("hll")) == collect_sorted(
        full_build.read_all().drop("hll")
    )
    assert restarted.daily.read().agg(F.sum("requests")).first()[0] == 6


def test_visitor_counts_are_point_in_time_correct(spark, tmp_path):
    files = {
        "log20170605.csv": [
            request(MORNING, ACME, "a"),
            request("2017-06-09 09:00:00", BOLT, "a"),
        ],
        "log20170607.csv": [request(MORNING, ACME, "a")],
        "log20170701.csv": [request(MORNING, ACME, "late")],
        "undated.csv": [request(MORNING, ACME, "b")],
    }
    assert (
        store_versions(parse_requests(samples.make_log_df(spark, files)), str(tmp_path))
        == 3
    )

    def get_counts_as_of(month, day):
        counts_df = visitors_as_known_on(spark, str(tmp_path), date(2017, month, day))
        return dict(collect_sorted(counts_df, "cik", "visitors"))

    assert [get_counts_as_of(6, 4), get_counts_as_of(6, 8)] == [{}, {ACME: 2}]
    assert [get_counts_as_of(6, 30), get_counts_as_of(7, 1)] == [
        {ACME: 2, BOLT: 1},
        {ACME: 3, BOLT: 1},
    ]


def test_retrack_preserves_retained_sketches_and_is_idempotent(spark, store):
    def collect_retained_rows():
        return collect_sorted(
            semi_join_companies(store.read_all(), make_keys_df(spark, ACME))
        )

    rows_before = collect_retained_rows()
    files_before = may_files(store)
    requests = [request(EVENING, CORE, "c"), request(EVENING, ACME, "not read again")]
    history_df = samples.make_log_df(spark, {"log20170605.csv": requests})
    for _ in range(2):
        retrack(
            store,
            history_df,
            make_keys_df(spark, ACME, BOLT),
            make_keys_df(spark, ACME, CORE),
        )
    assert monthly(store) == {(5, ACME): 1, (6, ACME): 1, (6, CORE): 1}
    assert (collect_retained_rows(), may_files(store)) == (rows_before, files_before)
    assert find_inconsistent_cells(store).isEmpty()


def test_merge_tracked_list_is_idempotent(spark, tmp_path):
    schema = "cik string, company_name string, ticker string, exchange_name string, sic string"
    table = dimensions.tracked_table(spark, str(tmp_path))
    table.overwrite(make_df(spark, schema, [(ACME, "Acme", "A"), (BOLT, "Bolt", "B")]))
    snapshot_df = make_df(spark, schema, [(ACME, "Acme", None), (CORE, None, None)])
    actions = [
        collect_sorted(dimensions.merge_tracked_list(table, snapshot_df), "action")
        for _ in range(2)
    ]
    assert actions == [[("delete",), ("insert",), ("update",)], [("keep",), ("keep",)]]
    assert collect_sorted(table.read()) == collect_sorted(snapshot_df)


def test_downsampled_sketches_merge_with_low_precision_sketches(spark, tmp_path):
    visits_df = samples.visits(spark, [(MORNING, ACME, f"ip{i}") for i in range(5000)])
    visits_df = visits_df.union(samples.visits(spark, [(MORNING, BOLT, "b")]))
    large, small = (
        RollupStore(spark, str(tmp_path / str(lg_k)), lg_k) for lg_k in (13, 8)
    )
    for store in (large, small):
        build_rollups(visits_df, store, [Grain.DAILY])
    downsampled_df = shrink_rollups(large, str(tmp_path / "shrunk"), 8).read(
        Grain.DAILY
    )

    merged_df = (
        downsampled_df.union(small.read(Grain.DAILY))
        .groupBy("cik")
        .agg(merged_estimate())
    )
    assert dict(merged_df.collect()) == {ACME: pytest.approx(5000, rel=0.2), BOLT: 1}
    assert downsampled_df.agg(F.max(octet_length("hll"))).first()[0] < 300
    with pytest.raises(ValueError, match="cannot grow"):
        shrink_rollups(small, str(tmp_path / "grown"), 13)
    with pytest.raises(ValueError, match="already"):
        shrink_rollups(large, large.root, 8)


def test_audit_detects_duplicate_missing_and_orphaned_cells(spark, store):
    daily_table = store.table(Grain.DAILY)
    june_df = daily_table.read_months([201706]).filter(col("cik") == ACME)
    daily_table.revise_months(june_df.union(june_df), [201706])
    assert collect_sorted(find_inconsistent_cells(store)) == [
        ("daily", at("2017-06-05"), ACME, "repeated"),
        ("daily", at("2017-06-05"), BOLT, "missing"),
        ("monthly", at("2017-06-01"), BOLT, "without_finer_cells"),
    ]
