"""Incrementally merge new requests into stored rollups without rescanning the archive.

Sketch union is idempotent and commutative. Deliveries can therefore be merged in any order or more
than once, and an interrupted run can be retried. A union cannot remove a visitor from a sketch;
for corrected files, see `footfall.jobs.corrections`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.labels import Grain
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.joins import semi_join_companies
from footfall.operators.rollups import merge_cells, sketch_cells
from footfall.session import default_settings, run_concurrently, sketch_settings
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import materialize, release
from footfall.sinks.tables import Table
from footfall.sources import deliveries
from footfall.sources.access_log import filter_visits
from footfall.sources.dataset import Dataset


def merge_hourly_cells(store: RollupStore, hourly: DataFrame) -> None:
    """Upsert materialized hourly sketches into the affected partitions of all three rollups."""
    partitions = store.table(Grain.HOURLY).partitions_of(hourly)
    month_partitions = {partition[:1] for partition in partitions}
    daily, monthly = (
        merge_cells(hourly, grain, store.labelling)
        for grain in (Grain.DAILY, Grain.MONTHLY)
    )
    run_concurrently(
        store.spark,
        [
            partial(store.unite, Grain.HOURLY, hourly, partitions),
            partial(store.unite, Grain.DAILY, daily, partitions),
            partial(store.unite, Grain.MONTHLY, monthly, month_partitions),
        ],
    )


def merge_deliveries(
    store: RollupStore, listing: DataFrame, lines: DataFrame, tracked: DataFrame
) -> int:
    """Merge the unprocessed daily files in a listing and return the number of files merged."""
    store.check_open_to_updates()
    state_path = store.note_path("deliveries")
    processed = Table(
        store.spark, state_path, deliveries.LISTING_SCHEMA, rebalance=False
    )
    pending = deliveries.daily_deliveries(listing).join(
        processed.read(), "file_id", "left_anti"
    )
    visits = semi_join_companies(
        filter_visits(deliveries.delivered_requests(lines, pending)), tracked
    )
    with default_settings(store.spark, sketch_settings(store.lg_k)):
        hourly = materialize(
            sketch_cells(visits, Grain.HOURLY, store.lg_k, store.labelling)
        )
        merge_hourly_cells(store, hourly)
    release(hourly)
    return processed.append(pending)


def rollup_merge_new_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archive's rollups after merging deliveries in arrival order over two runs."""
    dataset = Dataset(spark, sf_dir)
    store = build_temp_rollups(dataset, *Grain)
    listing = dataset.table("log_files")
    for available_files in (deliveries.earliest_half_of_deliveries(listing), listing):
        merge_deliveries(
            store, available_files, dataset.table("log_lines"), dataset.tracked_keys()
        )
    return store.read_all().drop("hll")
