"""Tests for the raw file readers, using synthetic data with some deliberately corrupt records."""

import gzip
import os
from datetime import date

import pytest

from footfall.jobs.dimensions import load_company_names, load_tracked_list, names_table
from footfall.sources import access_log, companies, deliveries
from footfall.sources.access_log import FIELDS, HEADER, read_daily_logs, parse_requests
from tests.support.samples import (
    ACME,
    at,
    make_df,
    make_log_line,
    collect_sorted,
    write_log,
)

NOON = "2017-06-05 12:00:00"


def test_reads_only_daily_log_files(spark, tmp_path):
    for name in [
        "log20170605.csv",
        "2016/log20160605.csv",
        "log20170605.csv.tmp",
        "log2017.csv",
    ]:
        write_log(tmp_path / name, [make_log_line(NOON, ACME, "a")])
    requests_df = parse_requests(read_daily_logs(spark, str(tmp_path)))
    assert collect_sorted(requests_df, "log_file") == [
        ("log20160605.csv",),
        ("log20170605.csv",),
    ]
    assert collect_sorted(
        access_log.list_daily_logs(spark, str(tmp_path))
    ) == collect_sorted(requests_df, "log_file")


@pytest.mark.parametrize("quoted", [False, True])
def test_pruned_files_are_not_opened(spark, tmp_path, quoted):
    write_log(tmp_path / "log20170605.csv", [make_log_line(NOON, ACME, "a")])
    (tmp_path / "log20170606.csv.gz").write_text(
        "not compressed, so reading it would fail"
    )
    log_df = read_daily_logs(spark, str(tmp_path), name_glob="log*", quoted=quoted)
    assert parse_requests(log_df.filter("log_file <= 'log20170605.csv'")).count() == 1
    assert access_log.list_daily_logs(spark, str(tmp_path), "log*").count() == 2


def test_reads_compressed_files_with_custom_glob(spark, tmp_path):
    (tmp_path / "log20030605.csv.gz").write_bytes(
        gzip.compress(make_log_line(NOON, ACME, "a").encode())
    )
    log_df = read_daily_logs(spark, str(tmp_path), name_glob="log*.csv.gz")
    assert collect_sorted(log_df, "ip") == [("a",)]


def test_malformed_lines_do_not_fail_scan(spark, tmp_path):
    lines = [
        make_log_line(NOON, ACME, "fourteen").removesuffix(","),
        make_log_line(NOON, ACME, "quote", extention='"open.htm'),
        make_log_line(NOON, ACME, "glued") * 3000,
        "cut,2017-06-05",
        "",
        "\0\0\0",
    ]
    write_log(tmp_path / "log20170605.csv", lines)
    requests_df = parse_requests(read_daily_logs(spark, str(tmp_path)))
    assert collect_sorted(requests_df, "ip", "cik", "doc_size") == [
        (ip, ACME, 100.0) for ip in ("fourteen", "glued", "quote")
    ]


def test_line_truncated_before_size_is_read_but_not_parsed_as_request(spark, tmp_path):
    fields = make_log_line(NOON, ACME, "a").split(",")
    lines = [",".join(fields[:9]), ",".join(fields[:8]), "", " ", ",,", "#"]
    write_log(tmp_path / "log20170605.csv", lines)
    log_df = read_daily_logs(spark, str(tmp_path))
    assert (log_df.count(), parse_requests(log_df).count()) == (len(lines) + 1, 1)


def test_plain_and_quoted_readers_match_on_complete_unquoted_lines(spark, tmp_path):
    line = make_log_line(NOON, ACME, " é ", browser="mac")
    lines = [
        line,
        f"{line},more",
        line * 3000,
        line.rsplit(",", 4)[0],
        "," * 9,
        f"#{line}",
    ]
    write_log(tmp_path / "log20170605.csv", lines)
    plain_df, quoted_df = (
        read_daily_logs(spark, str(tmp_path), quoted=flag) for flag in (False, True)
    )
    assert plain_df.columns == quoted_df.columns
    assert collect_sorted(plain_df) == collect_sorted(quoted_df)


def test_quoted_reader_preserves_commas_in_quoted_fields(spark, tmp_path):
    write_log(
        tmp_path / "log20170605.csv",
        [make_log_line(NOON, ACME, "a", extention='"a,""b"".htm"')],
    )
    requests_df = parse_requests(read_daily_logs(spark, str(tmp_path), quoted=True))
    assert collect_sorted(requests_df, "extention", "doc_size") == [
        ('a,"b".htm', 100.0)
    ]


@pytest.mark.parametrize(
    "fields", [FIELDS[1:], (*FIELDS, "size"), ("cik", *FIELDS[1:])]
)
def test_rejects_layout_with_missing_or_duplicate_required_fields(
    spark, tmp_path, fields
):
    with pytest.raises(ValueError, match="unusable log layout"):
        read_daily_logs(spark, str(tmp_path), fields)


def test_parses_date_from_file_name(spark):
    dates = {
        "log20160229.csv": date(2016, 2, 29),
        "log20170229.csv": None,
        "log20170605": None,
    }
    names_df = make_df(spark, "name string", [(name,) for name in dates])
    assert (
        dict(names_df.select("name", access_log.file_date("name")).collect()) == dates
    )


def test_reports_first_matching_rejection_reason(spark):
    reasons = {
        "  ": "blank",
        HEADER: "header",
        "ip,date,time": "header",
        "\t": "short",
        "a,2017-06-05,12:00:00,,,,,": "short",
        "a,2017-06-05,12:00:00,,,,,,": None,
        make_log_line("2017-06-31 12:00:00", ACME, "a"): "bad_time",
        make_log_line("2017-6-5 1:2:3", ACME, None, size="nan"): None,
    }
    parsed_df = deliveries.parse_lines(
        make_df(spark, "line_text string", [(text,) for text in reasons])
    )
    assert dict(collect_sorted(parsed_df, "line_text", "reason")) == reasons


def test_empty_landing_directory_returns_no_rows(spark, tmp_path):
    assert deliveries.read_landing_listing(spark, str(tmp_path)).isEmpty()
    assert deliveries.read_landing_lines(spark, str(tmp_path)).isEmpty()


def test_landing_listing_includes_empty_files(spark, tmp_path):
    for file_id, text in [(7, HEADER), (8, "")]:
        path = tmp_path / f"file_id={file_id}" / "log20170605.csv"
        path.parent.mkdir()
        path.write_text(text)
        os.utime(path, (0, file_id * 86400))
    assert collect_sorted(deliveries.read_landing_listing(spark, str(tmp_path))) == [
        (7, "log20170605.csv", at("1970-01-08")),
        (8, "log20170605.csv", at("1970-01-09")),
    ]


def test_tracked_list_keeps_last_row_per_company(spark, tmp_path):
    lines = [
        ",".join(companies.LIST_COLUMNS),
        "42,OLD,Old Name,NYSE,2834",
        '7,QT," Quote ""Co"", Inc. ",NYSE,2834',
        " 0000000042 , ,Société",
        ",NONE,No Key",
    ]
    (tmp_path / "list.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert collect_sorted(load_tracked_list(spark, str(tmp_path / "list.csv"))) == [
        ("0000000007", 'Quote "Co", Inc.', "QT", "NYSE", "2834"),
        ("0000000042", "Société", None, None, None),
    ]


def test_load_company_names_is_idempotent(spark, tmp_path):
    lines = [
        '# CAFÉ: "A", B :0000000042:',
        "LATER:0000000042:",
        "SHORT: 42 ",
        ":7:",
        "",
        "BAD:x:",
    ]
    (tmp_path / "names.txt").write_text("\n".join(lines), encoding="iso-8859-1")
    for _ in range(2):
        report = load_company_names(spark, str(tmp_path / "names.txt"), str(tmp_path))
    assert (report.companies, report.malformed_lines) == (3, 2)
    assert collect_sorted(names_table(spark, str(tmp_path)).read()) == [
        ("0000000042", '# CAFÉ: "A", B'),
        ("42", "SHORT"),
        ("7", ""),
    ]


def test_keeps_first_name_per_company_across_splits_and_part_files(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"NAME {i}:{i % 150}:\n" for i in range(900)]
    (tmp_path / "part-1").write_text("".join(lines[:50]))
    (tmp_path / "part-2").write_text("".join(lines[50:]))
    names_df = companies.company_names(companies.read_name_file(spark, str(tmp_path)))
    assert dict(collect_sorted(names_df)) == {
        str(key): f"NAME {key}" for key in range(150)
    }


def test_lines_are_numbered_per_file_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "500")
    for file_id, name in [(1, "log20170605.csv"), (2, "notes.txt")]:
        write_log(tmp_path / f"file_id={file_id}" / name, map(str, range(2, 600)))
    rows = collect_sorted(deliveries.read_numbered_landing_lines(spark, str(tmp_path)))
    lines = [HEADER, *map(str, range(2, 600))]
    assert rows == [
        (file_id, *numbered_line)
        for file_id in (1, 2)
        for numbered_line in enumerate(lines, 1)
    ]
