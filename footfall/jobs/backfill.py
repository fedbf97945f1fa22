"""Backfill historical logs in checkpointed batches, so a failure loses at most one batch's work."""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from footfall.functions.labels import Grain
from footfall.functions.sketches import visitor_sketch
from footfall.jobs.merge import merge_hourly_cells
from footfall.operators.rollups import merge_cells
from footfall.session import default_settings, run_concurrently, sketch_settings
from footfall.sinks import files
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import materialize, release, scratch_folder
from footfall.sinks.tables import DatedTable, Table, month_number
from footfall.sources.access_log import parse_tracked_visits
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)

_CELL_SCHEMA = "date_time timestamp_ntz, cik string, requests bigint, hll binary"


@dataclass(frozen=True)
class FileBatch:
    """A numbered batch of whole log files, identified by name."""

    number: int
    files: tuple[str, ...]


class Backfill:
    """Backfill log `rows` into a store's three rollups and a `daily` table of exact request counts.

    Each run splits the unprocessed files into at most `portions` batches, so files may arrive at
    any time and under any name. Each batch overwrites its own directory with hourly aggregates,
    then writes a checkpoint marking its files as complete. Output without a checkpoint is ignored.
    Finally, the new batches are merged into the tables. The merge is idempotent.

    Pass `file_names` (with a `log_file` column) if deriving them from `rows` would require a full
    scan. List the files before creating `rows`, so that it includes every listed file.
    """

    def __init__(
        self,
        rows: DataFrame,
        tracked: DataFrame,
        store: RollupStore,
        portions: int,
        file_names: DataFrame | None = None,
    ) -> None:
        if portions < 1:
            raise ValueError("a backfill needs at least one portion")
        store.check_open_to_updates()
        store.create_missing()
        self._spark = store.spark
        self._rows = rows
        self._file_names = rows if file_names is None else file_names
        self._tracked = tracked
        self._store = store
        self._portions = portions
        schema = f"{_CELL_SCHEMA}, portion int"
        self._parts = Table(
            self._spark, f"{store.root}/backfill_portions", schema, ["portion"]
        )
        self.daily = DatedTable(
            self._spark,
            f"{store.root}/backfill_daily",
            "day_label date, cik string, requests bigint, hll binary, unique_requests bigint",
            key=["day_label", "cik"],
            dated_by="day_label",
        )

    def run(self) -> list[FileBatch]:
        """Process pending files, update the tables and return the processed batches."""
        pending = self.pending()
        for batch in pending:
            self.write(batch)
            self.record(batch)
        self._merge_finished()
        return pending

    def finished(self) -> list[FileBatch]:
        """Return the checkpointed batches in order."""
        checkpoints = (
            files.read_json(self._spark, self._marker(n)) for n in itertools.count()
        )
        completed = itertools.takewhile(bool, checkpoints)
        return [
            FileBatch(batch_id, tuple(names))
            for batch_id, names in enumerate(completed)
        ]

    def pending(self) -> list[FileBatch]:
        """Batch the unprocessed files by sorted name. Checkpoint the batches in this order."""
        completed = self.finished()
        all_names = {
            name for (name,) in self._file_names.select("log_file").distinct().collect()
        }
        names = sorted(all_names.difference(*(batch.files for batch in completed)))
        size = max(1, math.ceil(len(names) / self._portions))
        offsets = enumerate(range(0, len(names), size), len(completed))
        return [
            FileBatch(n, tuple(names[start : start + size])) for n, start in offsets
        ]

    def write(self, batch: FileBatch) -> None:
        """Write one batch's hourly aggregates. The scan skips files outside the batch."""
        store = self._store
        batch_df = self._rows.filter(col("log_file").isin(*batch.files))
        hourly_df = (
            parse_tracked_visits(batch_df, self._tracked)
            .groupBy(
                store.labelling.number(Grain.HOURLY, "request_time").alias("hour"),
                "cik",
            )
            .agg(
                count("*").alias("requests"),
                visitor_sketch("ip", store.lg_k).alias("hll"),
            )
            .withColumn("date_time", Grain.HOURLY.label("hour"))
        )
        batch_table = Table(
            self._spark, f"{self._parts.path}/portion={batch.number}", _CELL_SCHEMA
        )
        with default_settings(self._spark, sketch_settings(store.lg_k)):
            batch_table.overwrite(hourly_df, rebalance=False)

    def record(self, batch: FileBatch) -> None:
        """Checkpoint a written batch to mark its files as complete."""
        files.write_json(self._spark, self._marker(batch.number), batch.files)
        log.info("finished portion %d of %d files", batch.number, len(batch.files))

    def _merge_finished(self) -> None:
        store = self._store
        state_path = self._store.note_path("portions.json")
        n_merged = files.read_json(self._spark, state_path) or 0
        n_completed = len(self.finished())
        if n_merged == n_completed:
            return
        unmerged_df = self._cells(range(n_merged, n_completed))
        hourly_df = materialize(merge_cells(unmerged_df, Grain.HOURLY, store.labelling))
        months = store.table(Grain.HOURLY).months_of(hourly_df)
        daily_df = (
            self._cells(range(n_completed))
            .withColumn("day_label", store.labelling.day("date_time"))
            .filter(month_number("day_label").isin(months))
            .groupBy("day_label", "cik")
            .agg(F.sum("requests").alias("requests"), hll_union_agg("hll").alias("hll"))
            .withColumn("unique_requests", hll_sketch_estimate("hll"))
        )
        upsert = partial(merge_hourly_cells, store, hourly_df)
        run_concurrently(
            self._spark, [upsert, partial(self.daily.replace_months, daily_df, months)]
        )
        files.write_json(self._spark, state_path, n_completed)
        release(hourly_df)

    def _cells(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._parts.read_partitions([(str(batch_id),) for batch_id in batch_ids])

    def _marker(self, batch_id: int) -> str:
        return f"{self._store.root}/backfill_progress/portion-{batch_id}.json"


def simulate_interruption(backfill: Backfill) -> None:
    """Simulate a failure: complete one batch, then write the next without checkpointing it."""
    for index, batch in enumerate(backfill.pending()[:2]):
        backfill.write(batch)
        if not index:
            backfill.record(batch)


def rollup_backfill_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily requests and visitors per company after resuming an interrupted backfill."""
    dataset = Dataset(spark, sf_dir)
    store = RollupStore(spark, scratch_folder(spark))
    args = (dataset.table("access_log"), dataset.tracked_keys(), store)
    simulate_interruption(Backfill(*args, portions=3))
    resumed_job = Backfill(*args, portions=2)
    resumed_job.run()
    return resumed_job.daily.read().drop("hll")
