"""Convert raw files to a Parquet dataset so reports can prune columns instead of scanning CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks import files
from footfall.sources import deliveries
from footfall.sources.companies import read_name_file, read_tracked_list
from footfall.sources.dataset import SCHEMAS, Dataset
from footfall.sources.line_numbers import assign_line_numbers


def create_dataset(
    log_df: DataFrame,
    tracked_list_path: str,
    name_file_path: str,
    output_dir: str,
    landing_dir: str | None = None,
    revision_path: str | None = None,
    forms_path: str | None = None,
) -> dict[str, int]:
    """Write the logs and input files as raw tables and return each table's row count.

    `landing_dir`, `revision_path` (the tracked list's next version) and `forms_path` (submitted
    forms) are only needed by some reports. Raises ValueError if a target table already exists.
    """
    spark = log_df.sparkSession
    tables = {
        "access_log": log_df,
        "tracked_companies": assign_line_numbers(
            read_tracked_list(spark, tracked_list_path)
        ),
        "name_lookup": assign_line_numbers(read_name_file(spark, name_file_path)),
    }
    if landing_dir:
        tables["log_files"] = deliveries.read_landing_listing(spark, landing_dir)
        tables["log_lines"] = deliveries.read_numbered_landing_lines(spark, landing_dir)
    if revision_path:
        tables["tracked_revision"] = assign_line_numbers(
            read_tracked_list(spark, revision_path)
        )
    if forms_path:
        tables["range_requests"] = _read_forms(spark, forms_path)

    dataset = Dataset(spark, output_dir)
    if existing_tables := [
        name for name in tables if files.exists(spark, dataset.path(name))
    ]:
        raise ValueError(
            f"the dataset at {output_dir} already has {', '.join(existing_tables)}"
        )
    for name, df in tables.items():
        df.write.parquet(dataset.path(name))
    return {name: dataset.table(name).count() for name in tables}


def _read_forms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, SCHEMAS["range_requests"], mode="FAILFAST")
