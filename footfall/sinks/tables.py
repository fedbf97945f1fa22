"""Parquet tables with an explicit schema and partition-level updates."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    dayofmonth,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import StructType

from footfall.sinks import files

MONTH = "month"
DAY_OF_MONTH = "day_of_month"

Combine = Callable[[Column, Column], Mapping[str, Column]]

# A table's partition column values as strings. A prefix of the values matches all partitions
# nested under it.
Partition = tuple[str, ...]


def month_number(date_col: Column | str) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer, such as 201706."""
    date_col = to_date(date_col)
    return year(date_col) * 100 + F.month(date_col)


def months_later(month: int, num_months: int) -> int:
    """Add `num_months` to a YYYYMM month."""
    year_offset, month_index = divmod(month % 100 - 1 + num_months, 12)
    return (month // 100 + year_offset) * 100 + month_index + 1


class Table:
    """A single-writer Parquet table. A table that has never been written reads as empty.

    Rows are rebalanced before writing, so small partitions get one file and large ones are split
    across tasks. Disable `rebalance` if the input partitions are already well sized.
    Partition columns hold numbers or dates. `derived` columns are computed on write and dropped
    on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        rebalance: bool = True,
        derived: Mapping[str, Column] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._sort_by = [
            *partition_by,
            *(name for name in sort_by if name not in partition_by),
        ]
        self._rebalance = rebalance
        self._derived = dict(derived or {})
        self._staged_rows = f"{path}/_update/rows"
        self._staged_partitions = f"{path}/_update/partitions.json"

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return self._scan([self.path] if self.exists() else []).drop(*self._derived)

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing other top-level partition directories."""
        top_level_dirs = map(
            self._folder, sorted({partition[:1] for partition in partitions})
        )
        df = self._scan(
            [path for path in top_level_dirs if files.exists(self.spark, path)]
        )
        return df.filter(self._within(partitions)).drop(*self._derived)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that `df` would be written to."""
        partition_values_df = df.withColumns(self._derived).select(self._partition_by)
        return _rows_to_partitions(partition_values_df.distinct().collect())

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> int:
        """Overwrite the whole table and return its row count."""
        return self._write(df, "overwrite", "static", count("*"), rebalance)

    def overwrite_partitions(self, df: DataFrame) -> list[Partition]:
        """Dynamically overwrite only the partitions present in `df`, and return them."""
        self.recover()
        return self._overwrite_partitions(df)

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        self.recover()
        return self._write(df, "append", "static", count("*"))

    def clear(self) -> None:
        """Truncate the table."""
        if self.exists():
            self.overwrite(self._scan([]))

    def clear_partitions(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given existing partitions."""
        empty_df = self._scan([]).drop(*self._partition_by)
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(self._folder(partition))

    def replace(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite `partitions` with the matching rows of `df`, truncating any that have none.

        Spark replaces partitions one at a time, so an interrupted write can leave some missing
        until it is retried. Use `revise` if `df` is derived from this table.
        """
        self.recover()
        if partitions:
            self._put(df, partitions)

    def revise(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite `partitions` via staging, for data that cannot be recomputed after a failure.

        Call `recover` before reading the rows that `df` is derived from.
        """
        if partitions:
            self.commit(self.stage(df), partitions)

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` to the staging directory and read it back (the first phase of `revise`)."""
        self._stored_form(df).write.mode("overwrite").parquet(self._staged_rows)
        return self._scan([self._staged_rows], self._staged_rows)

    def commit(self, staged_df: DataFrame, partitions: Collection[Partition]) -> None:
        """Overwrite `partitions` with the staged rows (the second phase of `revise`).

        The partitions are recorded first so that `recover` can complete an interrupted commit.
        """
        files.write_json(self.spark, self._staged_partitions, sorted(partitions))
        self._put(staged_df, partitions)
        files.write_json(self.spark, self._staged_partitions, [])

    def recover(self) -> None:
        """Complete an interrupted `commit`, if there is one."""
        if pending := files.read_json(self.spark, self._staged_partitions):
            self._put(
                self._scan([self._staged_rows], self._staged_rows),
                _rows_to_partitions(pending),
            )
            files.write_json(self.spark, self._staged_partitions, [])

    def _put(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        filtered_df = self._stored_form(df).filter(self._within(partitions))
        written = set(self._overwrite_partitions(filtered_df))
        for partition in set(partitions) - written:
            self.clear_partitions(
                set(self._stored(partition, len(self._partition_by))) - written
            )

    def _overwrite_partitions(self, df: DataFrame) -> list[Partition]:
        written_partitions = collect_set(struct(self._partition_by))
        return _rows_to_partitions(
            self._write(df, "overwrite", "dynamic", written_partitions)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str,
        metric: Column,
        rebalance: bool = True,
    ) -> int | list:
        df = self._stored_form(df)
        if self._rebalance and rebalance:
            df = df.hint("rebalance", *self._partition_by)
        observation = Observation()
        df = df.observe(observation, metric.alias("measure"))
        if self._sort_by:
            df = df.sortWithinPartitions(self._sort_by)
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(self._partition_by).parquet(self.path)
        return observation.get["measure"]

    def _scan(self, paths: Sequence[str], base_path: str | None = None) -> DataFrame:
        col_names = self._schema.names
        if not paths:
            empty_df = self.spark.range(0).selectExpr(
                [f"NULL AS {name}" for name in col_names]
            )
            return self._typed(empty_df).limit(0)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", base_path or self.path
        )
        return reader.parquet(*paths).selectExpr(*col_names)

    def _stored(self, prefix: Partition, depth: int) -> list[Partition]:
        """List the partitions at `depth` that start with `prefix` and have a directory."""
        pattern = self._folder((*prefix, *"*" * (depth - len(prefix))))
        split_paths = (
            path.split("/")[-depth:] for path in files.list_paths(self.spark, pattern)
        )
        return [
            tuple(name.partition("=")[2] for name in dir_names)
            for dir_names in split_paths
        ]

    def _folder(self, partition: Partition) -> str:
        return "/".join([self.path, *map("=".join, zip(self._partition_by, partition))])

    def _within(self, partitions: Collection[Partition]) -> Column:
        prefix_cols = self._partition_by[: max(map(len, partitions), default=1)]
        partition_key = concat_ws(
            "/", *(col(name).cast("string") for name in prefix_cols)
        )
        return partition_key.isin(["/".join(partition) for partition in partitions])

    def _stored_form(self, df: DataFrame) -> DataFrame:
        return self._typed(df.withColumns(self._derived))

    def _typed(self, df: DataFrame) -> DataFrame:
        col_types = {
            field.name: field.dataType.simpleString() for field in self._schema
        }
        return df.selectExpr(
            [
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in col_types.items()
            ]
        )


class DatedTable(Table):
    """A table partitioned by month, and optionally by day (`by_day`) for small, frequent updates.

    `dated_by` is the date or timestamp expression that determines a row's partition. Files are
    sorted by `key`, which lets Parquet skip row groups on its leading column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        dated_by: Column | str,
        partition_by: Sequence[str] = (),
        by_day: bool = False,
    ) -> None:
        date_cols = {MONTH: month_number(dated_by)}
        if by_day:
            date_cols[DAY_OF_MONTH] = dayofmonth(to_date(dated_by))
        ddl = ", ".join([schema, *(f"{name} int" for name in date_cols)])
        super().__init__(
            spark, path, ddl, [*date_cols, *partition_by], key, derived=date_cols
        )
        self.key = list(key)

    def months(self) -> list[int]:
        """Return the existing month partitions as sorted YYYYMM integers."""
        return sorted(int(month) for (month,) in self._stored((), 1))

    def months_of(self, df: DataFrame) -> list[int]:
        """Return the month partitions that `df` would be written to."""
        return _partitions_to_months(self.partitions_of(df))

    def largest_month_bytes(self) -> int:
        """Return the size in bytes of the largest month partition."""
        month_dirs = map(self._folder, _months_to_partitions(self.months()))
        return max((files.size(self.spark, path) for path in month_dirs), default=0)

    def read_months(self, months: Iterable[int]) -> DataFrame:
        """Read the given month partitions."""
        return self.read_partitions(_months_to_partitions(months))

    def replace_months(self, df: DataFrame, months: Iterable[int]) -> None:
        """Overwrite whole month partitions. See `replace`."""
        self.replace(df, _months_to_partitions(months))

    def revise_months(self, df: DataFrame, months: Iterable[int]) -> None:
        """Overwrite whole month partitions via staging. See `revise`."""
        self.revise(df, _months_to_partitions(months))

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Combine | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> list[int]:
        """Insert or update one row per key, and return the affected months.

        An incoming row replaces the existing row unless `merge_fn` is given. It receives the
        existing row (null if there is none) and the incoming row as structs, and returns the value
        columns to store. Only the partitions of `updates_df` are read and written; pass them as
        `partitions` to avoid scanning it twice.
        """
        self.recover()
        if partitions is None:
            partitions = self.partitions_of(updates_df)
        target_df = self.read_partitions(partitions)
        value_cols = [name for name in target_df.columns if name not in self.key]
        old, new = col("old"), col("new")
        updated = (
            merge_fn(old, new) if merge_fn else {name: new[name] for name in value_cols}
        )
        merged_cols = {
            name: when(new.isNull(), old[name]).otherwise(updated[name])
            for name in value_cols
        }
        joined_df = self._keyed(target_df, "old").join(
            self._keyed(updates_df, "new"), self.key, "full"
        )
        if any(
            files.exists(self.spark, self._folder(partition))
            for partition in partitions
        ):
            self.revise(joined_df.withColumns(merged_cols), partitions)
        else:
            self.replace(joined_df.withColumns(merged_cols), partitions)
        return _partitions_to_months(partitions)

    def _keyed(self, df: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [column for column in df.columns if column not in self.key]
        return df.select(*self.key, struct(value_cols).alias(struct_name))


def _rows_to_partitions(rows: Iterable[Iterable]) -> list[Partition]:
    return sorted(tuple(map(str, row)) for row in rows)


def _months_to_partitions(months: Iterable[int]) -> list[Partition]:
    return [(str(month),) for month in months]


def _partitions_to_months(partitions: Iterable[Partition]) -> list[int]:
    return sorted({int(partition[0]) for partition in partitions})
