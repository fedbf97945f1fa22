"""Intermediate results, written to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.session import is_local
from footfall.sinks.files import hadoop_path

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(_delete_on_exit(spark, tempfile.mkdtemp(prefix="footfall-")))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory, deleted when the application exits."""
    return _delete_on_exit(spark, f"{shared_folder(spark)}/footfall-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them back.

    This truncates the lineage and gives the planner accurate sizes for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    rows.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer in use; ignore other inputs."""
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            file_system, jvm_path = hadoop_path(df.sparkSession, path)
            file_system.cancelDeleteOnExit(jvm_path)
            file_system.delete(jvm_path, True)


def _delete_on_exit(spark: SparkSession, new_dir: str) -> str:
    file_system, jvm_path = hadoop_path(spark, new_dir)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return new_dir
