"""Archive web pages as WARC records with payload deduplication, and restore them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    struct,
    when,
)

from footfall.llm.corpus import read_table
from footfall.llm.texts import text_bytes
from footfall.llm.warc import read_warc, write_warc
from footfall.operators.joins import spread_join
from footfall.sinks.scratch import materialize, release, scratch_folder

_PAGE_HEADER = "Page-ID"
_NO_URL = "about:blank"
# Standard WARC profile for revisit records whose payload is identical to the referenced record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (page_id, url, html), dated `captured_at` (default: now).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest id is
    written as a response, and the others as revisits that refer to it. Smaller pages are always
    responses. A null html becomes an empty payload, a null url becomes `about:blank`, and a null id
    sorts lowest. Duplicate rows produce identical records. Empty input produces an empty directory.
    """
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit(_NO_URL)).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    page = struct("page_id", "url")
    originals = materialize(
        hashed_pages.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(page).alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )

    original = col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(col("page_id"))
    date = lit(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    headers = {
        _PAGE_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, date),
    }
    http_headers = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": length("payload").cast("string"),
    }
    records = spread_join(hashed_pages, originals, ["digest"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(page).alias("record_id"),
        date.alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _record_id(original)).alias("refers_to"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        _as_map(headers).alias("headers"),
        lit(200).alias("http_status"),
        _as_map(http_headers).alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)
    release(originals)


def restore_pages(
    spark: SparkSession, archive_dir: str, **payload_exprs: Column
) -> DataFrame:
    """Return page_id, url, record_type, refers_to and the full `payload` for each archived page.

    A revisit takes the payload of the response it references, and `refers_to` is that response's
    page id. If named `payload_exprs` are given, they are returned instead of the payload, which
    then never leaves the task that reads it. If the referenced response is missing from the
    archive, `refers_to` and the payload columns are null.
    """
    output_exprs = payload_exprs or {"payload": col("payload")}
    page_columns = (
        col("headers")[_PAGE_HEADER.lower()].try_cast("bigint").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    )

    def read_records(record_type: str, *columns: str) -> DataFrame:
        columns = ("record_type", "headers", "target_uri", *columns)
        return read_warc(spark, archive_dir, columns, col("record_type") == record_type)

    payload_columns = [expr.alias(name) for name, expr in output_exprs.items()]
    responses = materialize(
        read_records("response", "record_id", "payload").select(
            *page_columns, "record_id", *payload_columns
        )
    )
    revisits = materialize(
        read_records("revisit", "refers_to").select(
            *page_columns, col("refers_to").alias("record_id")
        )
    )
    originals = (
        responses.join(
            revisits.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select("record_id", col("page_id").alias("refers_to"), *output_exprs)
        .distinct()
    )
    resolved = spread_join(revisits, originals, ["record_id"], "left")
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return the size and SHA-1 of each payload."""
    archive_dir = scratch_folder(spark)
    archive_pages(read_table(spark, sf_dir, "pages"), archive_dir)
    size = length("payload").cast("bigint")
    digest = sha1("payload")
    restored = restore_pages(
        spark, archive_dir, payload_bytes=size, payload_digest=digest
    )
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    name_hash = md5(concat_ws(" ", "digest", page["page_id"], page["url"]))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _as_map(entries: dict[str, Column]) -> Column:
    return map_from_arrays(lit(list(entries)), array(*entries.values()))
