"""Helpers for reading corpus tables, preparing labels and joining results back to documents."""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, crc32, lit, xxhash64

from footfall.operators.joins import fits_broadcast

# Join key for results. The hash distinguishes texts with duplicate or null ids.
TEXT_KEY = ["doc_id", "text_hash"]

_MAX_BROADCAST_VALUES = 2_000_000


@dataclass(frozen=True)
class HoldoutSplit:
    """Documents whose labels must be excluded from training: one of `folds`, by `doc_id` CRC-32."""

    folds: int
    fold: int

    def flag(self) -> Column:
        """Return whether a row's `doc_id` is held out. Null ids are never held out."""
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.fold).alias("held_out")


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query `<name>.sql` from this package."""
    return files(__package__).joinpath(f"{name}.sql").read_text()


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring non-binary values and resolving conflicts to 1."""
    label = col(label_col).cast("int")
    valid_labels = labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(label).alias("label"))


def text_hash() -> Column:
    """Hash `text` to produce the second column of `TEXT_KEY`."""
    return xxhash64("text").alias("text_hash")


def lookup_text_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join each row's `doc_id` to `attributes` on `TEXT_KEY`, without shuffling the text."""
    keys = docs.select("doc_id", text_hash())
    return _join_on_text_key(
        keys, col("text_hash"), attributes.hint("shuffle_hash"), "left"
    ).drop("text_hash")


def join_text_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join full documents on `TEXT_KEY` to a materialized table of numbers and numeric arrays.

    Small tables are broadcast to avoid shuffling the text. Otherwise a shuffle hash join shuffles
    it once, without sorting. File size alone is unreliable because identical results for duplicate
    documents compress very well, so the number of values is checked too.
    """
    can_broadcast = (
        fits_broadcast(results) and _count_values(results) <= _MAX_BROADCAST_VALUES
    )
    return _join_on_text_key(
        docs,
        text_hash(),
        results.hint("broadcast" if can_broadcast else "shuffle_hash"),
        how,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _count_values(df: DataFrame) -> int:
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    array_sizes = (coalesce(array_size(name), lit(0)) for name in array_cols)
    (total,) = df.agg(F.sum(sum(array_sizes, lit(len(df.columns))))).first()
    return total or 0


def _join_on_text_key(
    left: DataFrame, left_hash: Column, right: DataFrame, how: str
) -> DataFrame:
    right_id, right_hash = (
        unique_column_name(left, name) for name in ("fact_id", "fact_hash")
    )
    renamed_right = right.withColumnsRenamed(
        {"doc_id": right_id, "text_hash": right_hash}
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        left_hash == col(right_hash)
    )
    return left.join(renamed_right, join_condition, how).drop(right_id, right_hash)
