"""A Python data source for web archives, registered as the `warc` format.

Archives are opened through PyArrow, so paths may be local or start with `file:`, `s3:`, `gs:` or
`hdfs:`. Each task keeps only one record and one batch of a few megabytes in memory at a time.
"""

from __future__ import annotations

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from http.client import responses
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.warc_records import (
    Content,
    Record,
    encode_fields,
    encode_record,
    gzip_member,
    read_records,
)

# Maps each single-header column to its WARC header name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMN_TYPES = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "archive": "string",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}

_PUSHABLE_COLUMNS = {*HEADER_COLUMNS, "content_length", "archive"}
_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
# As in Spark's built-in sources, a file or directory is hidden if its name starts with `_` or `.`.
_VISIBLE_ARCHIVE = re.compile(r"([^_./][^/]*/)*[^_./][^/]*\.warc(\.gz)?")
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_FILE_BYTES = 128 << 20

Fields = dict[str, Any]


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read records matching `where` from an archive or a directory of `.warc` and `.warc.gz` files.

    Filters on header columns are pushed down and evaluated before a record's block is read. Blocks
    are skipped entirely unless `columns` includes a content column. `where` can only reference the
    selected `columns`. Missing headers are null, and a corrupt archive fails the job with an error
    that names the file.
    """
    _register_data_source(spark)
    records = (
        spark.read.format(WarcSource.name())
        .schema(", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns))
        .option("minPartitions", spark.sparkContext.defaultParallelism)
        .load(path)
        .where(where)
    )
    # Spark caches one planned reader per `load`, so filters pushed down by one query on the result
    # would leak into the next. The generator expression blocks any further filter pushdown.
    return records.select(inline(array(struct(*columns))))


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = _FILE_BYTES
) -> None:
    """Append `records` to `output_dir` as compressed archives of up to roughly `file_bytes` each.

    Accepts any subset of the `read_warc` columns. A record with an `http_status` gets an HTTP
    header before its payload. Null headers are omitted, and a null payload is written as empty.
    Files become visible only after all tasks succeed, so task retries do not create duplicates.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format(WarcSource.name()).option("fileBytes", file_bytes)
    writer.mode("append").save(output_dir)


class WarcSource(source.DataSource):
    """WARC source. Read options: `minPartitions`, `partitionBytes`. Write option: `fileBytes`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        min_partitions = int(self.options.get("minPartitions", 1))
        max_bytes = int(self.options.get("partitionBytes", _FILE_BYTES))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), min_partitions, max_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", _FILE_BYTES))
        )


class WarcReader(source.DataSourceReader):
    """Plans partitions of whole files, and reads each record's headers before its block."""

    def __init__(
        self, path: str, schema: pa.Schema, min_partitions: int, partition_bytes: int
    ):
        self.path, self.schema = path, schema
        self.min_partitions = min_partitions
        self.partition_bytes = partition_bytes
        self.conditions: list[Callable[[Fields], bool | None]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for spark_filter in filters:
            if predicate := _filter_to_predicate(spark_filter):
                self.conditions.append(predicate)
            else:
                yield spark_filter

    def partitions(self) -> list[source.InputPartition]:
        """Bin-pack files into partitions, largest first.

        Files are not splittable, because payload bytes can look like a record boundary.
        """
        files = sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        )
        target_bytes = sum(file.size for file in files) / self.min_partitions
        groups, remaining_bytes = [], -1.0
        for file in files:
            if file.size > remaining_bytes:
                groups.append([])
                remaining_bytes = min(target_bytes, self.partition_bytes)
            groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [source.InputPartition(group) for group in groups or [[]]]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for path in partition.value:
            for row in self._rows(path):
                rows.append(row)
                batch_bytes += len(row.get("payload", b""))
                if batch_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, self.schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[Fields]:
        needs_content = not set(Content._fields).isdisjoint(self.schema.names)
        file_system, _ = _resolve_filesystem(self.path)
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for record in read_records(file):
                    row = _header_fields(record, path)
                    if all(predicate(row) for predicate in self.conditions):
                        yield row | record.content()._asdict() if needs_content else row
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"cannot read the archive {path}: {error}") from error


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The final names of one task's files, which are staged with a `_` prefix until commit."""

    names: list[str]


@dataclass
class WarcWriter(source.DataSourceArrowWriter):
    """Writes hidden staging files per task, and renames those of successful tasks on commit."""

    path: str
    file_bytes: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, output_dir = _resolve_filesystem(self.path)
        file_system.create_dir(output_dir)
        names, remaining_bytes = [], 0
        with ExitStack() as stack:
            for row in _iter_rows(iterator):
                if remaining_bytes <= 0:
                    stack.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    staging_path = f"{output_dir}/_{names[-1]}"
                    stream = file_system.open_output_stream(
                        staging_path, None, _BUFFER_BYTES
                    )
                    file, remaining_bytes = stack.enter_context(stream), self.file_bytes
                remaining_bytes -= file.write(gzip_member(_encode_row(row)))
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, output_dir = _resolve_filesystem(self.path)
        file_system.create_dir(output_dir)
        for message in messages:
            for name in message.names:
                file_system.move(f"{output_dir}/_{name}", f"{output_dir}/{name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, output_dir = _resolve_filesystem(self.path)
        for message in filter(None, messages):
            for name in message.names:
                file_system.delete_file(f"{output_dir}/_{name}")


def _register_data_source(spark: SparkSession) -> None:
    # Spark rejects readers that implement pushdown unless this is set, and checks only at query time.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Sources are looked up in the calling thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if not re.match(r"(?!file:)\w+://", path):
        return fs.LocalFileSystem(), os.path.abspath(re.sub(r"^file:(//)?", "", path))
    return fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", path))


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, base_path = _resolve_filesystem(path)
    if (file_info := file_system.get_file_info(base_path)).is_file:
        return [file_info]
    entries = file_system.get_file_info(fs.FileSelector(base_path, recursive=True))
    candidates = (
        (file, file.path.removeprefix(base_path).lstrip("/")) for file in entries
    )
    return [
        file
        for file, name in candidates
        if file.is_file and _VISIBLE_ARCHIVE.fullmatch(name)
    ]


def _filter_to_predicate(
    spark_filter: source.Filter,
) -> Callable[[Fields], bool | None] | None:
    """Convert a filter to a header predicate with SQL null semantics, or None if unsupported."""
    if isinstance(spark_filter, source.Not):
        child = _filter_to_predicate(spark_filter.child)
        return child and (
            lambda row: None if (result := child(row)) is None else not result
        )
    column = ".".join(spark_filter.attribute)
    if column not in _PUSHABLE_COLUMNS:
        return None
    match spark_filter:
        case source.IsNull():
            return lambda row: row[column] is None
        case source.IsNotNull():
            return lambda row: row[column] is not None
        case source.EqualNullSafe(value=value):
            return lambda row: row[column] == value
        case source.In(value=values) if None not in values:
            return lambda row: None if row[column] is None else row[column] in values
    if compare := _COMPARISONS.get(type(spark_filter)):
        return lambda row: (
            None if row[column] is None else compare(row[column], spark_filter.value)
        )
    return None


def _header_fields(record: Record, archive: str) -> Fields:
    row = {
        column: record.headers.get(name.lower())
        for column, name in HEADER_COLUMNS.items()
    }
    return {
        **row,
        "content_length": record.length,
        "archive": archive,
        "headers": record.headers,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Fields]:
    for batch in batches:
        chunk_rows = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), chunk_rows):
            yield from batch.slice(start, chunk_rows).to_pylist()


def _encode_row(row: Fields) -> bytes:
    headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
    reserved = {
        "content-length",
        *(name.lower() for name in headers if headers[name] is not None),
    }
    extra_headers = row.get("headers") or ()
    headers |= {
        name: value for name, value in extra_headers if name.lower() not in reserved
    }
    block = row.get("payload") or b""
    if (status := row.get("http_status")) is not None:
        # Drop Transfer-Encoding: the payload is stored unchunked, regardless of how it was sent.
        http_headers = row.get("http_headers") or ()
        fields = {
            name: value
            for name, value in http_headers
            if name.lower() != "transfer-encoding"
        }
        block = (
            encode_fields(f"HTTP/1.1 {status} {responses.get(status, '')}", fields)
            + block
        )
    return encode_record(headers, block)
