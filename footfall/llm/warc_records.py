"""Parsing and serialization of WARC records (ISO 28500), uncompressed or gzipped."""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

_LINE_END = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes.
# Crawlers write it so that readers can skip a record without decompressing it.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_SIZED_HEADER_MARKERS = (_GZIP_MAGIC + b"\x08\x04", b"\x0c\x00sl\x08\x00")
_COMPRESSION_LEVEL = 4


class Content(NamedTuple):
    """A record's decoded block. The HTTP fields are None unless it holds an HTTP message."""

    http_status: int | None
    http_headers: dict[str, str] | None
    payload: bytes


@dataclass(frozen=True)
class Record:
    """A WARC record with parsed headers, keyed by lowercase name, and a lazily read block."""

    headers: dict[str, str]
    length: int
    stream: BinaryIO

    def content(self) -> Content:
        """Read and decode the block. Call at most once, before advancing to the next record."""
        block = self.stream.read(self.length)
        if len(block) < self.length:
            raise ValueError("a record is cut off")
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return Content(None, None, block)
        message = io.BytesIO(block)
        code = b"".join(message.readline().split()[1:2])
        headers = _read_fields(message)
        body = message.read()
        if headers.get("transfer-encoding", "").lower() == "chunked":
            body = _decode_chunked(body)
        return Content(
            int(code) if len(code) == 3 and code.isdigit() else None, headers, body
        )


def encode_fields(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting null fields and percent-encoding line breaks."""
    headers = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    lines = (
        line.replace("\r", "%0D").replace("\n", "%0A")
        for line in (start_line, *headers, "")
    )
    return b"".join(line.encode() + _LINE_END for line in lines)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete WARC record, setting its Content-Length."""
    header = encode_fields("WARC/1.1", {**headers, "Content-Length": len(block)})
    return b"".join([header, block, _LINE_END, _LINE_END])


def gzip_member(record: bytes) -> bytes:
    """Compress a record into a standalone gzip member with its sizes in the header."""
    deflated = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER_BYTES + len(deflated) + len(trailer)
    return (
        struct.pack(_SIZED_HEADER, *_SIZED_HEADER_MARKERS, size, len(record))
        + deflated
        + trailer
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file, skipping blocks that the caller does not read.

    Skipped blocks are not decompressed, provided the gzip member headers include their sizes.
    """
    while sizes := _member_sizes(_peek(file, _SIZED_HEADER_BYTES)):
        compressed_size, uncompressed_size = sizes
        member = file.read(compressed_size)
        if len(member) < compressed_size:
            raise ValueError("a record is cut off")
        yield from _read_member_records(member, uncompressed_size)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if _peek(file, 2) == _GZIP_MAGIC
        else file
    )
    while record := _next_record(stream):
        block_end = stream.tell() + record.length
        yield record
        _skip_to(stream, block_end)


def _read_member_records(member: bytes, uncompressed_size: int) -> Iterator[Record]:
    """Yield a gzip member's records (usually one), decompressing the last block only on demand."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(member))
    while record := _next_record(stream):
        block_start = stream.tell()
        block_end = block_start + record.length
        yield record
        if (
            stream.tell() == block_start
            and block_end + 2 * len(_LINE_END) == uncompressed_size
        ):
            return
        # Reading to the end of the member also verifies its checksum.
        _skip_to(stream, block_end)


def _skip_to(stream: BinaryIO, block_end: int) -> None:
    if stream.tell() < block_end:
        stream.seek(block_end - 1)
        if not stream.read(1):
            raise ValueError("a record is cut off")


def _peek(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    file.seek(-len(data), io.SEEK_CUR)
    return data


def _member_sizes(header: bytes) -> tuple[int, int] | None:
    if len(header) < _SIZED_HEADER_BYTES:
        return None
    *markers, size, uncompressed_size = struct.unpack(_SIZED_HEADER, header)
    return (
        (size, uncompressed_size)
        if size and tuple(markers) == _SIZED_HEADER_MARKERS
        else None
    )


def _next_record(stream: BinaryIO) -> Record | None:
    version = next((line for line in iter(stream.readline, b"") if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {version[:40]!r}")
    headers = _read_fields(stream)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return Record(headers, int(headers["content-length"]), stream)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to an empty line, joining folded lines and repeated fields."""
    fields: dict[str, str] = {}
    name = None
    while line := stream.readline().rstrip(_LINE_END).decode(errors="replace"):
        if line[0] in " \t" and name is not None:
            fields[name] += f" {line.strip()}"
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, or return it unchanged if it cannot be parsed.

    Some crawlers keep the Transfer-Encoding header but store the body already decoded.
    """
    chunks, stream = [], io.BytesIO(body)
    try:
        while (size := int(stream.readline().split(b";")[0], 16)) > 0:
            chunks.append(stream.read(min(size, len(body))))
            stream.readline()
    except ValueError:
        return body
    return b"".join(chunks)
