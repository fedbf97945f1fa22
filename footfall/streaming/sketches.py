"""Streaming jobs that maintain HLL visitor sketches per tracked company from access log rows."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_date,
    when,
)

from footfall.functions.clock import (
    DAY,
    HOUR,
    epoch_seconds,
    floor_timestamp,
    from_epoch_seconds,
    add_seconds,
)
from footfall.functions.labels import NEAREST, Grain
from footfall.functions.sketches import DEFAULT_LG_K, visitor_sketch
from footfall.jobs.merge import merge_hourly_cells
from footfall.operators.rollups import sketch_cells
from footfall.session import run_concurrently, sketch_settings
from footfall.sinks import files
from footfall.sinks.rollups import RollupStore, unite_sketches
from footfall.sinks.tables import DatedTable, Table
from footfall.sources.access_log import file_date, parse_tracked_visits
from footfall.streaming.job import UpdatingJob


class LiveRollups(UpdatingJob):
    """Incrementally updates a store's hourly, daily and monthly rollup tables.

    The stored sketches are the only state, and merging a batch into them is idempotent. If the
    store is partitioned `by_day`, a batch rewrites only its own days and their monthly cells.
    """

    name = "live_rollups"

    def __init__(self, store: RollupStore, tracked: DataFrame) -> None:
        super().__init__(store.spark, store.root)
        store.check_open_to_updates()
        store.create_missing()
        self.settings = sketch_settings(store.lg_k)
        self._store = store
        self._tracked = tracked

    def result(self) -> DataFrame:
        return self._store.read_all()

    def _stream(self, source: DataFrame) -> DataFrame:
        return parse_tracked_visits(source, self._tracked).select(
            "request_time", "cik", "ip"
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        return sketch_cells(
            batch, Grain.HOURLY, self._store.lg_k, self._store.labelling
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        merge_hourly_cells(self._store, changes)


class SlidingVisitors(UpdatingJob):
    """Maintains unique visitors per company over 24-hour windows that slide every six hours.

    Requests are sketched once per six-hour pane, and only the sketches fan out to four windows.
    """

    name = "sliding_visitors"
    settings = sketch_settings(DEFAULT_LG_K)

    _LENGTH = DAY
    _SLIDE = 6 * HOUR

    def __init__(self, spark: SparkSession, root: str, tracked: DataFrame) -> None:
        super().__init__(spark, root)
        self._tracked = tracked
        self._windows = DatedTable(
            spark,
            f"{root}/sliding_visitors",
            "window_start timestamp_ntz, cik string, hll binary, unique_requests bigint",
            key=["window_start", "cik"],
            dated_by="window_start",
            by_day=True,
        )

    def result(self) -> DataFrame:
        window_end = add_seconds("window_start", self._LENGTH).alias("window_end")
        return self._windows.read().select(
            "window_start", "cik", window_end, "unique_requests"
        )

    def _stream(self, source: DataFrame) -> DataFrame:
        return parse_tracked_visits(source, self._tracked).select(
            "request_time", "cik", "ip"
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        starts = array(
            [
                add_seconds("pane", -offset)
                for offset in range(0, self._LENGTH, self._SLIDE)
            ]
        )
        return (
            batch.groupBy(
                floor_timestamp("request_time", self._SLIDE).alias("pane"), "cik"
            )
            .agg(visitor_sketch().alias("hll"))
            .withColumn("window_start", explode(starts))
            .groupBy("window_start", "cik")
            .agg(hll_union_agg("hll").alias("hll"))
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._windows.upsert(changes, unite_sketches)


class ClosedHours(UpdatingJob):
    """Appends each hour's company sketches once, when the watermark reaches the end of the hour.

    The watermark is the maximum event time minus `lateness`. It ignores requests dated after their
    log file, so a bad timestamp cannot close an hour early; such rows still count when their hour
    closes. Files with no date in their name use the date of their median request. Late requests for
    a closed hour are excluded from it, and are counted and sketched in `too_late`. The state
    consists of the maximum event time and the sketches for open hours.
    """

    name = "closed_hours"
    settings = sketch_settings(DEFAULT_LG_K)

    _CELL = "date_time timestamp_ntz, cik string, hll binary"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tracked: DataFrame,
        lateness: timedelta = timedelta(hours=2),
    ) -> None:
        super().__init__(spark, root)
        self._tracked = tracked
        self._lateness = int(lateness.total_seconds())

        def make_table(name: str, value_schema: str) -> Table:
            schema = f"{self._CELL}, {value_schema}, batch_id bigint"
            return Table(spark, f"{root}/{name}", schema, ["batch_id"])

        self._hours = make_table("closed_hours", "unique_requests bigint")
        self.too_late = make_table(
            "closed_hours_too_late", "log_file string, requests bigint"
        )

    def result(self) -> DataFrame:
        return self._hours.read().drop("batch_id")

    def _stream(self, source: DataFrame) -> DataFrame:
        visits = parse_tracked_visits(source, self._tracked)
        return visits.select("log_file", "request_time", "cik", "ip")

    def _changes(self, batch: DataFrame) -> DataFrame:
        hour = NEAREST.hour("request_time").alias("date_time")
        return batch.groupBy("log_file", hour, "cik").agg(
            visitor_sketch().alias("hll"),
            count("*").alias("requests"),
            F.max(epoch_seconds("request_time")).alias("latest"),
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        # Alternate between two state tables so that a replayed batch starts from the same state.
        prev_state, next_state = (
            Table(
                self.spark,
                f"{self._progress}/open-{version % 2}",
                self._CELL,
                rebalance=False,
            )
            for version in (batch_id - 1, batch_id)
        )
        prev_max_event_time = files.read_json(
            self.spark, f"{prev_state.path}/_clock.json"
        )
        max_event_time = _max_valid_event_time(changes, prev_max_event_time)

        was_closed = self._closed_at(prev_max_event_time)
        is_closed = self._closed_at(max_event_time)
        cells = (
            prev_state.read()
            .unionByName(changes.filter(~was_closed), allowMissingColumns=True)
            .groupBy("date_time", "cik")
            .agg(hll_union_agg("hll").alias("hll"))
            .withColumn("unique_requests", hll_sketch_estimate("hll"))
            .withColumn("batch_id", lit(batch_id))
        )
        late_cells = changes.filter(was_closed).withColumn("batch_id", lit(batch_id))
        run_concurrently(
            self.spark,
            [
                partial(self._hours.overwrite_partitions, cells.filter(is_closed)),
                partial(self.too_late.overwrite_partitions, late_cells),
                partial(next_state.overwrite, cells.filter(~is_closed)),
            ],
        )
        files.write_json(self.spark, f"{next_state.path}/_clock.json", max_event_time)

    def _closed_at(self, max_event_time: int | None) -> Column:
        watermark = from_epoch_seconds(
            lit(max_event_time).cast("bigint") - self._lateness
        )
        return (col("date_time") < NEAREST.hour(watermark)).eqNullSafe(True)


def _max_valid_event_time(cells: DataFrame, prev_max: int | None) -> int | None:
    """Return the running maximum event time, ignoring requests dated after their log file."""
    hours = cells.groupBy("log_file", "date_time").agg(
        F.max("latest").alias("latest"), F.sum("requests").alias("requests")
    )
    day = floor(col("latest") / DAY)
    file_window = Window.partitionBy("log_file")
    reaches_median = 2 * F.sum("requests").over(file_window.orderBy("latest")) >= F.sum(
        "requests"
    ).over(file_window)
    median_day = F.min(when(col("past_half"), day)).over(file_window)
    file_day = coalesce(unix_date(file_date("log_file")), median_day)
    with_file_day = hours.withColumn("past_half", reaches_median).withColumn(
        "file_day", file_day
    )
    batch_max = F.max(when(day <= col("file_day"), col("latest")))
    return with_file_day.agg(greatest(batch_max, lit(prev_max))).first()[0]
