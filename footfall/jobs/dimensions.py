"""Load the two company dimension tables: registrant names and tracked companies."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, struct, when

from footfall.sinks.scratch import materialize, scratch_folder
from footfall.sinks.tables import Table
from footfall.sources import companies
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NameLoadReport:
    """Counts of companies loaded and malformed lines skipped."""

    companies: int
    malformed_lines: int


def names_table(spark: SparkSession, root: str) -> Table:
    """Return the name dimension table, with one name per company key."""
    return Table(
        spark,
        f"{root}/company_names",
        "cik string, company_name string",
        sort_by=["cik"],
    )


def tracked_table(spark: SparkSession, root: str) -> Table:
    """Return the tracked companies table, with one row per company."""
    return Table(
        spark,
        f"{root}/tracked_companies",
        "cik string, company_name string, ticker string, exchange_name string, sic string",
    )


def load_company_names(spark: SparkSession, path: str, root: str) -> NameLoadReport:
    """Overwrite the name dimension under `root` with the contents of the public name file."""
    lines = companies.parse_name_lines(companies.read_name_file(spark, path))
    # Malformed lines are grouped under a null key and counted in the stage that writes valid rows.
    malformed = Observation()
    names = lines.groupBy("cik").agg(
        companies.first_company_name(), count("*").alias("lines")
    )
    df = names.observe(
        malformed, F.max(when(isnull("cik"), F.col("lines"))).alias("lines")
    )
    row_count = names_table(spark, root).overwrite(
        df.filter("cik IS NOT NULL"), rebalance=False
    )
    report = NameLoadReport(
        companies=row_count, malformed_lines=malformed.get["lines"] or 0
    )
    log.info("loaded %s: %s", path, report)
    return report


def load_tracked_list(spark: SparkSession, path: str) -> DataFrame:
    """Load tracked companies from CSV, normalizing their keys to match the logs."""
    return companies.tracked_companies(companies.read_tracked_list(spark, path))


def merge_tracked_list(target: Table, snapshot: DataFrame) -> DataFrame:
    """Sync the tracked companies table to a new snapshot and return the change for each company.

    The `action` is `insert`, `delete`, `update` (name or ticker changed) or `keep`. Merging the
    same snapshot again returns `keep` for every company.
    """
    old, new = F.col("old"), F.col("new")
    same_name, same_ticker = (
        old[col].eqNullSafe(new[col]) for col in ("company_name", "ticker")
    )
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(same_name & same_ticker, "keep")
        .otherwise("update")
    )
    target_df = target.read().select("cik", struct("*").alias("old"))
    source_df = snapshot.select("cik", struct("*").alias("new"))
    changes = materialize(
        target_df.join(source_df, "cik", "full").withColumn("action", action)
    )
    target.overwrite(changes.filter(F.col("action") != "delete").select("new.*"))
    return changes.select(
        "cik",
        "action",
        old["company_name"].alias("old_name"),
        old["ticker"].alias("old_ticker"),
        new["company_name"].alias("new_name"),
        new["ticker"].alias("new_ticker"),
    )


def tracked_list_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes from merging the tracked list's next snapshot into the stored table."""
    dataset = Dataset(spark, sf_dir)
    target = tracked_table(spark, scratch_folder(spark))
    target.overwrite(dataset.tracked_companies())
    return merge_tracked_list(target, dataset.tracked_companies("tracked_revision"))
