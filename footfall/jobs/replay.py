"""Reprocess quarantined lines from deliveries whose column positions have changed.

Lines are reparsed using the column positions in their delivery's header. Recovered lines are
appended to the requests table unless already present, and only then removed from quarantine. An
interrupted or repeated replay therefore neither loses nor duplicates lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from footfall.jobs.ingest import (
    append_requests,
    quarantine_table,
    requests_table,
    split_lines,
)
from footfall.operators.joins import lookup_join
from footfall.quality.deliveries import check_headers
from footfall.sinks.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_folder,
)
from footfall.sources import deliveries
from footfall.sources.dataset import Dataset

log = logging.getLogger(__name__)

_LINE = ["file_id", "line_no"]


def replay_quarantine(headers: DataFrame, root: str) -> DataFrame:
    """Reparse quarantined lines using their headers and move valid ones to the requests table.

    `headers` holds each delivery's `positions`, as returned by `check_headers`. Returns the number
    of lines `recovered` by this run and `remaining` in quarantine for each `file_id`.
    """
    spark = headers.sparkSession
    target = requests_table(spark, root)
    quarantine = quarantine_table(spark, root)
    if not quarantine.exists():
        raise FileNotFoundError(f"no quarantine is stored at {root}")
    target.recover()
    quarantine.recover()
    positions = materialize(headers.select("file_id", "positions"))
    lines = lookup_join(quarantine.read(), positions, ["file_id"], "left")
    parsed = materialize(deliveries.parse_at_positions(lines))
    recovered = deliveries.filter_accepted(parsed)

    if dates := target.partitions_of(recovered):
        existing = (
            target.read_partitions(dates)
            .select(_LINE)
            .join(recovered, _LINE, "left_semi")
        )
        append_requests(
            target, recovered.join(materialize(existing), _LINE, "left_anti")
        )
        quarantine.revise(
            deliveries.filter_rejected(parsed), quarantine.partitions_of(recovered)
        )

    counts = parsed.groupBy("file_id").agg(
        count("request_time").alias("recovered"),
        count_if(col("request_time").isNull()).alias("remaining"),
    )
    report, totals = materialize_with_metrics(
        counts, recovered=F.sum("recovered"), remaining=F.sum("remaining")
    )
    release(positions, parsed)
    log.info("replayed the quarantine at %s: %s", root, totals)
    return report


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every originally quarantined line, with its request fields if replay recovered it."""
    dataset = Dataset(spark, sf_dir)
    root = scratch_folder(spark)
    listing = dataset.table("log_files")
    lines = dataset.table("log_lines")
    split_lines(listing, lines, root)
    quarantine = quarantine_table(spark, root)
    quarantined_keys = materialize(quarantine.read().select(_LINE))
    replay_quarantine(check_headers(listing, lines), root)

    recovered = (
        requests_table(spark, root).read().join(quarantined_keys, _LINE, "left_semi")
    )
    is_recovered = col("request_time").isNotNull().alias("recovered")
    return recovered.unionByName(quarantine.read(), allowMissingColumns=True).select(
        *_LINE, is_recovered, "request_time", "ip", "accession", "doc_size"
    )
