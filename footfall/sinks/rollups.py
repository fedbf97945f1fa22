"""Storage for hourly, daily and monthly rollups of visitor sketches or exact counts per company."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hll_sketch_estimate, lit

from footfall.functions.labels import LABELLINGS, NEAREST, Grain, Labelling
from footfall.functions.sketches import DEFAULT_LG_K, validate_lg_k, union_sketches
from footfall.plans.ranges import TimeRange
from footfall.session import default_settings, sketch_settings
from footfall.sinks import files
from footfall.sinks.tables import DatedTable, Partition, months_later

_LAYOUT_FILE = "_layout.json"


class RollupStore:
    """Hourly, daily and monthly tables of `date_time, cik, hll, unique_requests` under one root.

    `date_time` is the cell's time bucket label, `hll` its visitor sketch and `unique_requests` the
    sketch's estimate. Sketches with different sizes or labellings must not be merged, so each
    table records both in its layout metadata.

    With `by_day`, the hourly and daily tables are partitioned by day within each month. This
    creates more files, but updates rewrite only the affected days, which suits streaming and
    daily merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lg_k: int = DEFAULT_LG_K,
        labelling: Labelling = NEAREST,
        by_day: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root
        self.lg_k = validate_lg_k(lg_k)
        self.labelling = labelling
        self.by_day = by_day
        self._day = labelling.day("date_time")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> RollupStore:
        """Open the existing store at `root` using its saved layout."""
        layouts = [
            layout for grain in Grain if (layout := _read_layout(spark, root, grain))
        ]
        if not layouts:
            raise FileNotFoundError(f"no rollups are stored at {root}")
        layout = layouts[0]
        if any(other != layout for other in layouts):
            raise ValueError(
                f"the rollups at {root} differ in layout; rebuild them: {layouts}"
            )
        return cls(
            spark,
            root,
            layout["lg_k"],
            LABELLINGS[layout["labelling"]],
            layout["by_day"],
        )

    def table(self, grain: Grain) -> DatedTable:
        """Return the table for `grain`. Each cell's partition is derived from its day label."""
        label_type = "date" if grain is Grain.MONTHLY else "timestamp_ntz"
        return DatedTable(
            self.spark,
            _table_path(self.root, grain),
            f"date_time {label_type}, cik string, hll binary, unique_requests bigint",
            key=["date_time", "cik"],
            dated_by=self._day,
            by_day=self.by_day and grain is not Grain.MONTHLY,
        )

    def note_path(self, name: str) -> str:
        """Return the path of a marker file that records a job's writes. Rebuilds delete markers."""
        return f"{_table_path(self.root, Grain.HOURLY)}/_merged/{name}"

    def mark_correctable(self) -> None:
        """Mark the tables as correctable, meaning derived from per-log-file contributions."""
        files.write_json(self.spark, self.note_path("correctable.json"), True)

    def is_correctable(self) -> bool:
        """Return whether the tables have been marked correctable since the last rebuild."""
        return bool(files.read_json(self.spark, self.note_path("correctable.json")))

    def check_open_to_updates(self) -> None:
        """Raise if the store is correctable, as the next correction would overwrite any update."""
        if self.is_correctable():
            raise ValueError(
                f"the rollups at {self.root} take corrections, and no other updates"
            )

    def create_missing(self) -> None:
        """Initialize missing tables as empty and validate the layout of existing ones."""
        for grain in Grain:
            self._record_layout(grain)

    def grains(self) -> list[Grain]:
        """Return the stored grains, finest first."""
        return [
            grain
            for grain in Grain
            if files.exists(self.spark, _table_path(self.root, grain))
        ]

    def read(self, grain: Grain, months: Iterable[int] | None = None) -> DataFrame:
        """Read the table for `grain`, optionally limited to the given month partitions."""
        table = self._stored_table(grain)
        return table.read() if months is None else table.read_months(months)

    def read_all(self, months: Collection[int] | None = None) -> DataFrame:
        """Read and union all three tables, adding `grain` and casting labels to timestamps."""
        grain_dfs = [
            self.read(grain, months)
            .withColumn("date_time", col("date_time").cast("timestamp_ntz"))
            .select(lit(grain.value).alias("grain"), "*")
            for grain in Grain
        ]
        return reduce(DataFrame.unionByName, grain_dfs)

    def edge_months(self, span: TimeRange) -> tuple[int, int]:
        """Return the month partitions of the first and last hour labels in a time range."""
        is_aligned = span.start == span.start.replace(minute=0, second=0, microsecond=0)
        shift = self.labelling.day_shift_hours
        return _month_after_hours(
            span.start, shift + (not is_aligned)
        ), _month_after_hours(span.end, shift)

    def between(self, grain: Grain, span: TimeRange) -> DataFrame:
        """Read the cells whose `date_time` label falls within a time range."""
        table, (first, last) = self._stored_table(grain), self.edge_months(span)
        cells_df = table.read_months(
            month for month in table.months() if first <= month <= last
        )
        return cells_df.filter(col("date_time").between(*span.bounds))

    def overwrite(
        self, grain: Grain, cells_df: DataFrame, rebalance: bool = True
    ) -> int:
        """Overwrite one table with `cells_df` (date_time, cik, hll) and return its row count."""
        with default_settings(self.spark, sketch_settings(self.lg_k)):
            row_count = self.table(grain).overwrite(
                _with_visitor_estimate(cells_df), rebalance
            )
        self._record_layout(grain)
        return row_count

    def replace_months(
        self, grain: Grain, cells_df: DataFrame, months: Collection[int]
    ) -> None:
        """Overwrite the given months of one table with `cells_df` (date_time, cik, hll)."""
        self._record_layout(grain)
        self.table(grain).replace_months(_with_visitor_estimate(cells_df), months)

    def revise_months(
        self, grain: Grain, cells_df: DataFrame, months: Collection[int]
    ) -> None:
        """Overwrite the given months via staging, for cells derived from the table itself."""
        self._record_layout(grain)
        self.table(grain).revise_months(_with_visitor_estimate(cells_df), months)

    def unite(
        self,
        grain: Grain,
        cells_df: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Upsert `cells_df` by unioning its sketches with the stored ones. This is idempotent.

        If given, `partitions` must cover every row of `cells_df`.
        """
        self._record_layout(grain)
        self.table(grain).upsert(cells_df, unite_sketches, partitions)

    def _stored_table(self, grain: Grain) -> DatedTable:
        table = self.table(grain)
        if not table.exists():
            raise FileNotFoundError(f"no {grain} rollup is stored at {self.root}")
        return table

    def _record_layout(self, grain: Grain) -> None:
        layout = {
            "lg_k": self.lg_k,
            "labelling": self.labelling.name,
            "by_day": self.by_day,
        }
        stored = _read_layout(self.spark, self.root, grain)
        if stored is None:
            files.write_json(
                self.spark, f"{_table_path(self.root, grain)}/{_LAYOUT_FILE}", layout
            )
        elif stored != layout:
            raise ValueError(
                f"cannot add cells of layout {layout} to a table of layout {stored}"
            )


def unite_sketches(stored: Column, change: Column) -> dict[str, Column]:
    """Union the stored and incoming sketches in an upsert and recompute the estimate."""
    sketch = union_sketches(stored["hll"], change["hll"])
    return {"hll": sketch, "unique_requests": hll_sketch_estimate(sketch)}


def exact_rollup_table(spark: SparkSession, root: str) -> DatedTable:
    """Return the table of exact, non-mergeable visitor and request counts for all grains."""
    return DatedTable(
        spark,
        f"{root}/exact_requests",
        "grain string, date_time timestamp_ntz, cik string, "
        "unique_requests bigint, requests bigint",
        key=["grain", "date_time", "cik"],
        dated_by="date_time",
        partition_by=["grain"],
    )


def _table_path(root: str, grain: Grain) -> str:
    return f"{root}/unique_requests_{grain}"


def _read_layout(spark: SparkSession, root: str, grain: Grain) -> dict | None:
    layout = files.read_json(spark, f"{_table_path(root, grain)}/{_LAYOUT_FILE}")
    return layout and {"by_day": False, **layout}


def _month_after_hours(ts: datetime, hours: int) -> int:
    """Return the YYYYMM month of `ts` plus `hours` (at most 24), which may be in the year 10000."""
    is_last_day = ts.day == calendar.monthrange(ts.year, ts.month)[1]
    return months_later(ts.year * 100 + ts.month, is_last_day and ts.hour + hours >= 24)


def _with_visitor_estimate(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumn("unique_requests", hll_sketch_estimate("hll"))
