"""CLI subcommands. Each returns a DataFrame to print or save, or a dict summarizing the run."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from footfall.cli.options import (
    BY_DAY,
    DATASET,
    LABELLING,
    LANDING,
    LG_K,
    LOGS,
    NAMES,
    RANGE,
    ROWS,
    STORE,
    TRACKED,
    option,
)
from footfall.dashboard.reach import window_reach
from footfall.dashboard.top_lists import top_by_summed_visitors, top_by_reach
from footfall.dashboard.trends import chart_series, trend
from footfall.functions.labels import LABELLINGS
from footfall.jobs import dimensions
from footfall.jobs.archive import create_dataset
from footfall.jobs.backfill import Backfill
from footfall.jobs.compaction import TARGET_BYTES, compact
from footfall.jobs.corrections import CorrectableBytes, CorrectableRollups
from footfall.jobs.ingest import ingest_landing_folder, requests_table, split_lines
from footfall.jobs.merge import merge_deliveries
from footfall.jobs.point_in_time import store_versions, visitors_as_known_on
from footfall.jobs.publish import publish, published_summary
from footfall.jobs.replay import replay_quarantine
from footfall.jobs.retrack import retrack
from footfall.jobs.rollup import run_rollup_job
from footfall.jobs.shrink import shrink_rollups
from footfall.plans.ranges import preset_ranges
from footfall.quality.deliveries import check_headers
from footfall.quality.rollups import find_inconsistent_cells
from footfall.reports import all_reports
from footfall.sinks.database import Database
from footfall.sinks.rollups import RollupStore
from footfall.sources import access_log, deliveries
from footfall.sources.companies import read_tracked_keys
from footfall.streaming.counts import FirstVisits, MonthlyTopLists, SurgeAlerts
from footfall.streaming.ingest import HourlyBytes
from footfall.streaming.job import StreamJob
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.sketches import ClosedHours, LiveRollups, SlidingVisitors

Command = Callable[[SparkSession, Namespace], DataFrame | dict]

COMMANDS: dict[str, tuple[Command, Sequence[ArgumentParser]]] = {}

_SITE_STREAMS = (HourlyBytes, VisitorSessions)
_SKETCH_STREAMS = (LiveRollups, SlidingVisitors, ClosedHours)
_COUNT_STREAMS = (MonthlyTopLists, SurgeAlerts, FirstVisits)
_STREAMS = {
    job.name: job for job in (*_SITE_STREAMS, *_SKETCH_STREAMS, *_COUNT_STREAMS)
}


def _register_command(
    name: str, *options: ArgumentParser
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command("rollup", LOGS, TRACKED, STORE, LG_K, LABELLING, BY_DAY)
def _rollup(spark: SparkSession, args: Namespace) -> dict:
    """Build the hourly, daily and monthly rollups and hourly byte totals from the daily logs."""
    report = run_rollup_job(
        spark,
        args.logs,
        args.tracked,
        args.store,
        lg_k=args.lg_k,
        labelling=LABELLINGS[args.labelling],
        name_glob=args.name_glob,
        quoted=args.quoted,
        by_day=args.by_day,
    )
    return asdict(report)


@_register_command("load-names", NAMES, STORE)
def _load_names(spark: SparkSession, args: Namespace) -> dict:
    """Overwrite the company name dimension table."""
    return asdict(dimensions.load_company_names(spark, args.names, args.store))


@_register_command("load-tracked", TRACKED, STORE, ROWS)
def _load_tracked(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a snapshot of the tracked companies into the stored table and list the changes."""
    snapshot = dimensions.load_tracked_list(spark, args.tracked)
    changes = dimensions.merge_tracked_list(
        dimensions.tracked_table(spark, args.store), snapshot
    )
    return changes.filter(col("action") != "keep")


@_register_command("top", STORE, RANGE, ROWS)
def _top(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the top ten companies in a time range by summed visitor count."""
    return top_by_summed_visitors(
        RollupStore.open(spark, args.store),
        _read_names(spark, args),
        _resolve_range(args),
    )


@_register_command("top-reach", STORE, RANGE, ROWS)
def _top_reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Re-rank a time range's top companies by distinct visitors and list the top ten."""
    return top_by_reach(
        RollupStore.open(spark, args.store),
        _read_names(spark, args),
        _resolve_range(args),
    )


@_register_command(
    "trend",
    STORE,
    option("--cik", required=True, help="a ten-character key"),
    RANGE,
    ROWS,
)
def _trend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one company's visitor time series over a time range."""
    return trend(RollupStore.open(spark, args.store), args.cik, _resolve_range(args))


@_register_command(
    "chart", STORE, option("--ciks", required=True, nargs="+"), RANGE, ROWS
)
def _chart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show visitor time series for several companies, normalized to a common scale."""
    store = RollupStore.open(spark, args.store)
    return chart_series(
        store, _read_names(spark, args), args.ciks, _resolve_range(args)
    )


@_register_command("reach", STORE, RANGE, ROWS)
def _reach(spark: SparkSession, args: Namespace) -> DataFrame:
    """Estimate distinct visitors per company over a time range of any length."""
    reach = window_reach(RollupStore.open(spark, args.store), _resolve_range(args))
    return reach.orderBy(desc("window_uniques"), "cik")


@_register_command("audit", STORE, ROWS)
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List rollup cells that are duplicated, are missing or have no finer-grained cells."""
    return find_inconsistent_cells(RollupStore.open(spark, args.store))


@_register_command("publish", STORE, ROWS)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage the rollups and names in the configured database, verify them, and swap them in."""
    database = Database.configured(spark)
    if database is None:
        raise ValueError("set FOOTFALL_DATABASE_URL or spark.footfall.database.url")
    publish(RollupStore.open(spark, args.store), _read_names(spark, args), database)
    return published_summary(database)


@_register_command(
    "ingest",
    LANDING,
    STORE,
    option(
        "--quarantine",
        action="store_true",
        help="number the lines and keep the rejected ones",
    ),
)
def _ingest(spark: SparkSession, args: Namespace) -> dict:
    """Parse the files in a landing folder into the typed requests table."""
    if args.quarantine:
        return asdict(split_lines(*_read_numbered_landing(spark, args), args.store))
    return asdict(ingest_landing_folder(spark, args.landing, args.store))


@_register_command("replay", LANDING, STORE, ROWS)
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move quarantined lines that parse with their delivery's header into the requests table."""
    return replay_quarantine(
        check_headers(*_read_numbered_landing(spark, args)), args.store
    )


@_register_command(
    "compact", STORE, option("--target-bytes", type=int, default=TARGET_BYTES), ROWS
)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact small files in the requests table; rerun to resume after an interruption."""
    return compact(requests_table(spark, args.store), args.target_bytes).orderBy(
        "request_date"
    )


@_register_command("store-versions", LOGS, TRACKED, STORE)
def _store_versions(spark: SparkSession, args: Namespace) -> dict:
    """Store point-in-time versions of the daily visitor counts."""
    tracked = read_tracked_keys(spark, args.tracked)
    visits = access_log.parse_tracked_visits(_read_log_rows(spark, args), tracked)
    return {"versions": store_versions(visits, args.store)}


@_register_command(
    "as-known", STORE, option("--on", required=True, type=date.fromisoformat), ROWS
)
def _as_known(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the daily visitor counts known as of a given date."""
    return visitors_as_known_on(spark, args.store, args.on).orderBy("day_label", "cik")


@_register_command("merge", LANDING, TRACKED, STORE)
def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Incrementally merge visitors from new deliveries into the rollups."""
    store = RollupStore.open(spark, args.store)
    tracked = read_tracked_keys(spark, args.tracked)
    return {"merged": merge_deliveries(store, *_read_landing(spark, args), tracked)}


@_register_command("start-corrections", LOGS, TRACKED, STORE, LG_K)
def _start_corrections(spark: SparkSession, args: Namespace) -> dict:
    """Initialize the rollups and byte totals so that corrected files can replace archived ones."""
    store = RollupStore(spark, args.store, args.lg_k)
    requests = access_log.parse_requests(_read_log_rows(spark, args))
    CorrectableRollups(store, read_tracked_keys(spark, args.tracked)).load_archive(
        requests
    )
    CorrectableBytes(spark, args.store).load_archive(requests)
    return _cell_counts(store)


@_register_command("correct", LANDING, TRACKED, STORE)
def _correct(spark: SparkSession, args: Namespace) -> dict:
    """Apply the latest delivery of each daily file to the rollups and byte totals."""
    store = RollupStore.open(spark, args.store)
    tracked = read_tracked_keys(spark, args.tracked)
    landing_dfs = _read_landing(spark, args)
    return {
        "applied_to_rollups": CorrectableRollups(store, tracked).apply(*landing_dfs),
        "applied_to_bytes": CorrectableBytes(spark, args.store).apply(*landing_dfs),
    }


@_register_command(
    "retrack",
    LOGS,
    option("--previous", required=True, help="the old list"),
    TRACKED,
    STORE,
)
def _retrack(spark: SparkSession, args: Namespace) -> dict:
    """Backfill companies added to the tracked list and delete those removed from it."""
    store = RollupStore.open(spark, args.store)
    old_keys, new_keys = (
        read_tracked_keys(spark, path) for path in (args.previous, args.tracked)
    )
    retrack(store, _read_log_rows(spark, args), old_keys, new_keys)
    return _cell_counts(store)


@_register_command(
    "backfill",
    LOGS,
    TRACKED,
    STORE,
    option("--portions", type=int, default=12),
    LG_K,
    BY_DAY,
)
def _backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill the rollups in batches; rerun to resume or to pick up new files."""
    file_names = access_log.list_daily_logs(spark, args.logs, args.name_glob)
    log_rows = _read_log_rows(spark, args)
    tracked = read_tracked_keys(spark, args.tracked)
    store = _open_store_or_default(
        RollupStore(spark, args.store, args.lg_k, by_day=args.by_day)
    )
    completed_batches = Backfill(
        log_rows, tracked, store, args.portions, file_names
    ).run()
    return {"portions": [asdict(batch) for batch in completed_batches]}


@_register_command(
    "shrink", STORE, option("--output", required=True, help="folder of the copy"), LG_K
)
def _shrink(spark: SparkSession, args: Namespace) -> dict:
    """Copy the rollups with lower-precision HLL sketches."""
    return _cell_counts(
        shrink_rollups(RollupStore.open(spark, args.store), args.output, args.lg_k)
    )


@_register_command(
    "stream",
    option("job", choices=_STREAMS),
    LOGS,
    option(
        "--tracked",
        help="CSV list of the tracked companies, for jobs that count per company",
    ),
    STORE,
    option(
        "--interval", help="keep running, with a batch this often, such as '5 minutes'"
    ),
    option(
        "--files-per-batch", type=int, help="the most log files to take into one batch"
    ),
    ROWS,
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job on the daily logs it has not yet processed."""
    job = _build_stream_job(spark, args)
    log_stream = access_log.stream_daily_logs(
        spark,
        args.logs,
        args.files_per_batch,
        args.name_glob,
        args.quoted,
        job.bytes_per_batch(),
    )
    job.run(log_stream, args.interval)
    return job.result()


@_register_command(
    "create-dataset",
    LOGS,
    TRACKED,
    NAMES,
    DATASET,
    option("--landing", help="folder of deliveries, for the reports on updates"),
    option(
        "--revision",
        help="the tracked list's next edition, for the reports on its change",
    ),
    option(
        "--forms",
        help="JSON lines of submitted forms, for the reports that answer them",
    ),
)
def _create_dataset(spark: SparkSession, args: Namespace) -> dict:
    """Convert the raw files into the Parquet tables used by reports."""
    extra_paths = args.landing, args.revision, args.forms
    return create_dataset(
        _read_log_rows(spark, args),
        args.tracked,
        args.names,
        args.dataset,
        *extra_paths,
    )


@_register_command(
    "report",
    option(
        "name",
        choices=sorted(all_reports()),
        metavar="NAME",
        help="one of: %(choices)s",
    ),
    DATASET,
    ROWS,
)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a dataset."""
    return all_reports()[args.name](spark, args.dataset)


def _read_log_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    return access_log.read_daily_logs(
        spark, args.logs, name_glob=args.name_glob, quoted=args.quoted
    )


def _read_landing(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    listing = deliveries.read_landing_listing(spark, args.landing)
    return listing, deliveries.read_landing_lines(spark, args.landing)


def _read_numbered_landing(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    listing = deliveries.read_landing_listing(spark, args.landing)
    return listing, deliveries.read_numbered_landing_lines(spark, args.landing)


def _resolve_range(args: Namespace) -> str:
    if args.preset is None:
        return args.range
    return str(
        preset_ranges((args.now or datetime.now()).replace(tzinfo=None))[args.preset]
    )


def _open_store_or_default(default: RollupStore) -> RollupStore:
    return (
        RollupStore.open(default.spark, default.root) if default.grains() else default
    )


def _read_names(spark: SparkSession, args: Namespace) -> DataFrame:
    table = dimensions.names_table(spark, args.store)
    if not table.exists():
        raise FileNotFoundError(
            f"no names are stored at {args.store}; run load-names first"
        )
    return table.read()


def _cell_counts(store: RollupStore) -> dict[str, int]:
    return {grain.value: store.read(grain).count() for grain in store.grains()}


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_cls = _STREAMS[args.job]
    if job_cls in _SITE_STREAMS:
        return job_cls(spark, args.store)
    if not args.tracked:
        raise ValueError(f"{args.job} needs --tracked")
    tracked = read_tracked_keys(spark, args.tracked)
    if job_cls is LiveRollups:
        return job_cls(
            _open_store_or_default(RollupStore(spark, args.store, by_day=True)), tracked
        )
    if job_cls is MonthlyTopLists:
        return job_cls(spark, args.store, tracked, _read_names(spark, args))
    return job_cls(spark, args.store, tracked)
