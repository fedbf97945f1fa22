"""Update stored rollups to match a new version of the tracked company list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from footfall.functions.labels import Grain
from footfall.jobs.rollup import build_temp_rollups
from footfall.operators.joins import (
    flag_companies,
    semi_join_companies,
    anti_join_companies,
)
from footfall.operators.rollups import merge_cells, sketch_cells
from footfall.sinks.rollups import RollupStore
from footfall.sinks.scratch import materialize
from footfall.sources.access_log import parse_tracked_visits
from footfall.sources.dataset import Dataset


def retrack(
    store: RollupStore, log_df: DataFrame, old_df: DataFrame, new_df: DataFrame
) -> None:
    """Backfill companies added to the tracked list and delete those removed from it.

    `log_df` is the full log history, but only rows for added companies are parsed. Sketches for
    retained companies are unchanged. The operation is idempotent.
    """
    store.check_open_to_updates()
    grains = store.grains()
    added = anti_join_companies(new_df, old_df)
    retained = semi_join_companies(new_df, old_df)
    visits = parse_tracked_visits(log_df, added)
    backfill = materialize(sketch_cells(visits, grains[0], store.lg_k, store.labelling))
    for grain in grains:
        table = store.table(grain)
        table.recover()
        inserts = (
            backfill
            if grain is grains[0]
            else merge_cells(backfill, grain, store.labelling)
        )
        deletes = anti_join_companies(table.read(), new_df).select(inserts.columns)
        months = table.months_of(inserts.unionByName(deletes))
        unchanged = semi_join_companies(table.read_months(months), retained).select(
            inserts.columns
        )
        store.revise_months(grain, unchanged.unionByName(inserts), months)


def rollup_retrack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily rollup after a tracked list update, flagging backfilled companies."""
    dataset = Dataset(spark, sf_dir)
    old_df = dataset.tracked_keys()
    new_df = dataset.tracked_keys("tracked_revision")
    store = build_temp_rollups(dataset, Grain.DAILY)
    retrack(store, dataset.table("access_log"), old_df, new_df)
    return flag_companies(store.read(Grain.DAILY), old_df, "listed_before").select(
        to_date("date_time").alias("day_label"),
        "cik",
        (~col("listed_before")).alias("backfilled"),
        "unique_requests",
    )
