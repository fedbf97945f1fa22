"""Helpers for directories and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    sc = spark.sparkContext
    jvm_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(sc._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under `path`."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def list_paths(spark: SparkSession, glob: str) -> list[str]:
    """List the files and directories that match `glob`."""
    file_system, pattern = hadoop_path(spark, glob)
    return [
        status.getPath().toString() for status in file_system.globStatus(pattern) or ()
    ]


def list_files(spark: SparkSession, glob: str) -> Iterator[tuple[str, str, datetime]]:
    """Yield the parent directory name, file name and modification time (UTC) of each match."""
    file_system, pattern = hadoop_path(spark, glob)
    for status in file_system.globStatus(pattern):
        path = status.getPath()
        modified_at = datetime(1970, 1, 1) + timedelta(
            milliseconds=status.getModificationTime()
        )
        yield path.getParent().getName(), path.getName(), modified_at


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small, single-line JSON file. The trailing newline marks the write as complete."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path)) as stream:
        stream.write(f"{json.dumps(value)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file written by `write_json`. Return None if it is missing or partially written."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        line = bytes(stream.readAllBytes())
    return json.loads(line) if line.endswith(b"\n") else None
