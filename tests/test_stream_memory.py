"""Tests that streaming task input stays bounded for any backlog size, using synthetic logs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import input_file_block_length, spark_partition_id

from footfall.cli import main
from footfall.sinks.rollups import RollupStore
from footfall.streaming import sketches
from footfall.streaming.counts import FirstVisits
from footfall.streaming.sketches import LiveRollups
from tests.support.feed import Feed
from tests.support.samples import (
    ACME,
    make_keys_df,
    make_log_line,
    collect_sorted,
    write_log,
    write_tracked_list,
)

BYTES_PER_TASK_KEY = "spark.footfall.streamBytesPerTask"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def feed(spark, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "2")
    setting(BYTES_PER_TASK_KEY, "2000")
    return Feed(spark, tmp_path)


def make_visitor_log_lines(time, visitor_ids):
    return [
        make_log_line(time, ACME, f"v{visitor_id:03}") for visitor_id in visitor_ids
    ]


@pytest.mark.parametrize(
    ("kind", "chosen", "split"),
    [(FirstVisits, None, 2000), (LiveRollups, "1g", 2000), (LiveRollups, "1000", 1000)],
)
def test_input_split_size_is_bounded(spark, feed, setting, kind, chosen, split):
    if chosen:
        setting(MAX_PARTITION_BYTES_KEY, chosen)
    lines = make_visitor_log_lines("2017-06-05 09:00:00", range(100))
    write_log(feed.landing / "log20170605.csv", lines)
    if kind is FirstVisits:
        job = FirstVisits(spark, feed.root, make_keys_df(spark, ACME))
        count_col = "new_visitors"
    else:
        job = kind(RollupStore(spark, feed.root), make_keys_df(spark, ACME))
        count_col = "unique_requests"

    # The filter drops oversized splits, so their visitors would be missing from the result.
    job.catch_up(feed.source.filter(input_file_block_length().between(1, split)))

    assert set(collect_sorted(job.result(), count_col)) == {(100,)}
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen


@pytest.mark.parametrize(
    ("options", "batches"), [([], 3), (["--files-per-batch", "2"], 2)]
)
def test_backlog_is_processed_in_multiple_micro_batches(
    spark, feed, tmp_path, options, batches
):
    for file_day, event_day, start_id in [
        ("05", "06-05", 0),
        ("06", "06-06", 20),
        ("07", "05-01", 10),
    ]:
        lines = make_visitor_log_lines(
            f"2017-{event_day} 09:00:00", range(start_id, start_id + 40)
        )
        write_log(feed.landing / f"log201706{file_day}.csv", lines)
    tracked_path = write_tracked_list(tmp_path / "list.csv", ACME)
    path_args = [
        "--logs",
        str(feed.landing),
        "--tracked",
        tracked_path,
        "--store",
        feed.root,
    ]

    assert main(["stream", "first_visits", *path_args, *options], spark) == 0

    assert len(list(tmp_path.rglob("commits/[0-9]*"))) == batches
    assert collect_sorted(
        FirstVisits(spark, feed.root, make_keys_df(spark, ACME)).result()
    ) == [
        (date(2017, 5, 1), ACME, 40, 0),
        (date(2017, 6, 5), ACME, 10, 30),
        (date(2017, 6, 6), ACME, 10, 30),
    ]


def test_daily_and_monthly_rollups_merge_bounded_hourly_partitions(
    spark, feed, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", "1")
    setting(BYTES_PER_TASK_KEY, "4000")
    original_merge = sketches.merge_hourly_cells
    cells_per_task = []

    def merge_spy(store, hourly_df):
        cells_per_task.extend(
            collect_sorted(hourly_df.groupBy(spark_partition_id()).count(), "count")
        )
        original_merge(store, hourly_df)

    monkeypatch.setattr(sketches, "merge_hourly_cells", merge_spy)
    ciks = [f"{i:010}" for i in range(200)]
    job = LiveRollups(RollupStore(spark, feed.root), make_keys_df(spark, *ciks))
    cells = [(f"2017-06-05 0{hour}:00:00", cik) for hour in range(10) for cik in ciks]
    feed.deliver(
        job,
        "20170605",
        *(make_log_line(*cell, f"v{n}") for n, cell in enumerate(cells)),
    )

    assert sum(count for (count,) in cells_per_task) == 2000
    assert max(count for (count,) in cells_per_task) <= 1000
    assert Counter(collect_sorted(job.result(), "grain", "unique_requests")) == {
        ("hourly", 1): 2000,
        ("daily", 10): 200,
        ("monthly", 10): 200,
    }
