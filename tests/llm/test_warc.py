"""Test WARC reads and writes on synthetic pages and records, some deliberately corrupt."""

import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from footfall.llm.page_archive import archive_pages, restore_pages
from footfall.llm.warc import read_warc, write_warc
from footfall.llm.warc_records import encode_record, gzip_member
from tests.llm.support import SCHEMAS, get_physical_plan, generate_text
from tests.support.samples import make_df, collect_sorted

HTTP = "application/http; msgtype=response"
CHUNKED = b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: a\r\n b\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    encode_record(
        {"WARC-Type": "request", "WARC-Target-URI": "http://a.example/"}, b""
    ),
    encode_record(
        {
            "WARC-Type": "response",
            "WARC-Target-URI": "http://b.example/",
            "Content-Type": HTTP,
        },
        CHUNKED,
    ),
]


@pytest.fixture
def foreign(tmp_path):
    """Write the same three records uncompressed, as one gzip stream, and gzipped per record."""
    (tmp_path / "plain.warc").write_bytes(b"".join(EXTERNAL_RECORDS))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_RECORDS))
    )
    (tmp_path / "_unfinished.warc.gz").write_bytes(b"never read")
    return str(tmp_path)


def test_round_trip_preserves_page_bytes(spark, tmp_path):
    large_html = "é" * 500
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    htmls = [
        large_html,
        large_html,
        large_html,
        large_html[1:] + "x",
        large_html[1:] + "x",
        warc_like_html,
        "",
        None,
    ]
    rows = [
        (page_id, f"http://example.com/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [
        rows[2],
        (None, None, large_html),
        (8, "http://x/\r\nWARC-Type: forged", generate_text(1, 90_000)),
    ]
    pages_df = make_df(spark, SCHEMAS["pages"], rows).withColumn(
        "digest", lit("clashing name")
    )
    archive_pages(pages_df, str(tmp_path))

    expected = []
    for page_id, _, html in rows:
        is_revisit = html == large_html and page_id != 2
        type_and_ref = ("revisit", 2) if is_revisit else ("response", None)
        expected.append((page_id, *type_and_ref, (html or "").encode()))
    restored_df = restore_pages(spark, str(tmp_path))
    actual = collect_sorted(
        restored_df, "page_id", "record_type", "refers_to", "payload"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert decompressed.count(large_html.encode()) == 2
    assert (
        decompressed.count(
            f"sha1:{hashlib.sha1(large_html.encode()).hexdigest()}".encode()
        )
        == 5
    )


def test_reads_externally_written_archives(spark, foreign):
    records_df = read_warc(spark, foreign).withColumn("note", col("headers")["note"])
    assert collect_sorted(
        records_df, "record_type", "note", "http_status", "payload"
    ) == [
        *[("request", None, None, b"")] * 3,
        *[("response", None, 404, b"abc")] * 3,
        *[("warcinfo", "a b", None, b"info")] * 3,
    ]
    assert records_df.select(spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize(
    "condition, kinds",
    [
        ("record_type IN ('request', 'warcinfo') AND content_length > 0", ["warcinfo"]),
        ("target_uri <> 'http://a.example/'", ["response"]),
        ("NOT (target_uri <=> 'http://a.example/')", ["response", "warcinfo"]),
        ("target_uri LIKE 'http://a%' AND content_type IS NULL", ["request"]),
    ],
)
def test_header_predicates_are_pushed_down(spark, foreign, condition, kinds):
    records_df = read_warc(spark, f"{foreign}/plain.warc", where=condition)
    assert "Filter " not in get_physical_plan(records_df)
    assert [
        record_type for (record_type,) in collect_sorted(records_df, "record_type")
    ] == kinds


def test_downstream_filter_does_not_affect_source_dataframe(spark, foreign):
    records_df = read_warc(spark, foreign, where="length(payload) > 0")
    assert records_df.filter("record_type = 'response'").count() == 3
    assert records_df.count() == 6


def test_pruned_or_filtered_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_member = bytearray(
        gzip_member(
            encode_record({"WARC-Type": "a"}, generate_text(1, 90_000).encode())
        )
    )
    corrupt_member[-5000:-1000] = b"\xff" * 4000
    valid_member = gzip_member(encode_record({"WARC-Type": "b"}, b"fine"))
    (tmp_path / "damaged.warc.gz").write_bytes(corrupt_member + valid_member)
    assert collect_sorted(read_warc(spark, str(tmp_path), ["record_type"])) == [
        ("a",),
        ("b",),
    ]
    filtered_df = read_warc(spark, str(tmp_path), where="record_type = 'b'")
    assert collect_sorted(filtered_df, "payload") == [(b"fine",)]
    with pytest.raises(PySparkException, match="damaged.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_failed_write_commits_no_output_and_files_roll_over(spark, tmp_path):
    records_df = spark.range(0, 40, 1, 2).withColumn("record_type", lit("resource"))
    failing_payload = when(col("id") == 39, raise_error("made-up failure")).cast(
        "binary"
    )
    with pytest.raises(Exception, match="made-up failure"):
        write_warc(records_df.withColumn("payload", failing_payload), str(tmp_path))
    write_warc(records_df, str(tmp_path), file_bytes=500)
    archives = collect_sorted(read_warc(spark, str(tmp_path), ["archive"]))
    assert len(archives) == 40 and len(set(archives)) > 2


@pytest.mark.parametrize("columns", [["record_type"], ["record_type", "payload"]])
def test_reads_multiple_records_from_gzip_member_with_size_header(
    spark, tmp_path, columns
):
    (tmp_path / "packed.warc.gz").write_bytes(
        gzip_member(b"".join(EXTERNAL_RECORDS)) * 2
    )
    record_types = collect_sorted(
        read_warc(spark, str(tmp_path), columns), "record_type"
    )
    assert record_types == sorted([("request",), ("response",), ("warcinfo",)] * 2)


def test_skips_archives_in_hidden_subdirectories(spark, tmp_path):
    root = tmp_path / "_crawl"
    for subdir in ("2017/06", "_temporary/0", "2017/.trash"):
        (root / subdir).mkdir(parents=True)
        (root / subdir / "part.warc").write_bytes(EXTERNAL_RECORDS[0])
    assert collect_sorted(read_warc(spark, f"{root}/", ["archive"])) == [
        (f"{root}/2017/06/part.warc",)
    ]
