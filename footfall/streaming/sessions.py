"""Sessionize visitors from a stream of access log rows.

Spark's session windows require a watermark, which would drop late rows, and they sort all requests
from an IP in one task. This job instead pre-aggregates requests into time slots as long as the
session gap. All of an IP's requests in a slot belong to one session, so sessionization reduces to
merging intervals, and even the busiest bot has at most 48 slots a day. Each slot is one row holding
its distinct documents, so documents are deduplicated again only for sessions with multiple parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from footfall.functions.clock import DAY, epoch_seconds, add_seconds
from footfall.operators.joins import spread_join
from footfall.operators.sequences import SESSION_GAP
from footfall.sinks.tables import DatedTable, month_number
from footfall.sources.access_log import parse_requests, filter_visits
from footfall.streaming.job import UpdatingJob

_KEY = ["ip", "session_start"]


class VisitorSessions(UpdatingJob):
    """Maintains request and distinct document counts per session, partitioned by end date.

    A second table stores all of a session's documents under the same date. Extending or merging
    sessions therefore reads and rewrites only their end-date partitions, regardless of start time.
    Each session records the ID of the batch that last updated it, which makes replays idempotent.
    """

    name = "visitor_sessions"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._sessions = DatedTable(
            spark,
            f"{root}/sessions",
            "ip string, session_start timestamp_ntz, session_end timestamp_ntz, "
            "requests bigint, documents bigint, batch_id bigint",
            key=_KEY,
            dated_by="session_end",
            by_day=True,
        )
        # `listed_at` is one of the session's request times, so it always stays within the session.
        self._documents = DatedTable(
            spark,
            f"{root}/session_documents",
            "ip string, listed_at timestamp_ntz, accession string, batch_id bigint",
            key=["ip", "listed_at"],
            dated_by="listed_at",
            partition_by=["batch_id"],
            by_day=True,
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("batch_id")

    def _stream(self, source: DataFrame) -> DataFrame:
        return filter_visits(parse_requests(source)).select(
            "ip", "accession", "request_time"
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        slots = batch.groupBy("ip", _slot("request_time").alias("slot")).agg(
            count("*").alias("requests"),
            F.min("request_time").alias("session_start"),
            F.max("request_time").alias("session_end"),
            sort_array(collect_set("accession")).alias("accessions"),
        )
        return slots.withColumn("documents", size("accessions").cast("bigint"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        self._sessions.recover()
        slots = changes.drop("accessions")
        changed = self._staged(
            "sessions", _merge_sessions(self._stored_near(changes), slots)
        )
        replaced = changed.select("ip", inline("replaces"))
        if not replaced.filter(col("batch_id") == batch_id).isEmpty():
            return

        old_partitions = self._sessions.partitions_of(replaced)
        stored_docs = self._documents.read_partitions(old_partitions).filter(
            col("batch_id") < batch_id
        )
        merged = changed.filter(col("parts") > 1).drop("documents")
        documents = self._staged(
            "documents", _get_session_documents(merged, changes, stored_docs)
        )
        batch_docs = changes.select(
            "ip", "session_end", explode("accessions").alias("accession")
        )
        carryover_docs = documents.filter(~col("listed")).select(batch_docs.columns)
        docs_to_write = batch_docs.union(carryover_docs).withColumnRenamed(
            "session_end", "listed_at"
        )
        self._documents.overwrite_partitions(
            docs_to_write.withColumn("batch_id", lit(batch_id))
        )

        doc_counts = documents.groupBy(_KEY).agg(count("*").alias("documents"))
        recounted = merged.join(doc_counts, _KEY, "left").fillna({"documents": 0})
        with_counts = changed.filter(col("parts") == 1).unionByName(recounted)
        partitions = {*old_partitions, *self._sessions.partitions_of(changed)}
        unchanged = self._sessions.read_partitions(partitions).join(
            replaced, _KEY, "left_anti"
        )
        updated = with_counts.withColumn("batch_id", lit(batch_id)).select(
            unchanged.columns
        )
        self._sessions.revise(unchanged.union(updated), partitions)

    def _stored_near(self, changes: DataFrame) -> DataFrame:
        """Return stored sessions of the batch's IPs that span a day within the gap of any slot."""
        bounds = add_seconds("session_start", -SESSION_GAP), add_seconds(
            "session_end", SESSION_GAP
        )
        bounds_df = changes.select(explode(array(*bounds)).alias("edge"))
        days, first_month = bounds_df.agg(
            collect_set(_day("edge")), month_number(F.min("edge"))
        ).first()
        months = [
            month for month in self._sessions.months() if days and month >= first_month
        ]
        session_days = sequence(_day("session_start"), _day("session_end"))
        overlaps = arrays_overlap(session_days, lit(days).cast("array<bigint>"))
        batch_ips = changes.select("ip").distinct()
        return (
            self._sessions.read_months(months)
            .filter(overlaps)
            .join(batch_ips, "ip", "left_semi")
        )


def _merge_sessions(stored_sessions: DataFrame, slots: DataFrame) -> DataFrame:
    """Merge new slots with stored sessions and return the sessions that contain a new slot.

    `replaces` lists the superseded stored sessions, and `parts` counts the merged slots and stored
    sessions. With multiple parts, `documents` is null and must be recomputed.
    """
    ip_window = Window.partitionBy("ip").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_struct = struct("session_start", "session_end", "batch_id")
    return (
        stored_sessions.unionByName(slots, allowMissingColumns=True)
        .withColumn(
            "opens",
            epoch_seconds("session_start") - epoch_seconds(prev_end) > SESSION_GAP,
        )
        .withColumn("number", count_if("opens").over(ip_window))
        .groupBy("ip", "number")
        .agg(
            *_session_aggregates(),
            count("*").alias("parts"),
            when(count("*") == 1, F.max("documents")).alias("documents"),
            count("slot").alias("new_slots"),
            collect_list(when(isnull("slot"), session_struct)).alias("replaces"),
        )
        .filter(col("new_slots") > 0)
        .drop("number", "new_slots")
    )


def _get_session_documents(
    sessions: DataFrame, new_slots: DataFrame, stored_docs: DataFrame
) -> DataFrame:
    """Return each session's distinct documents, flagged as `listed` if stored under its end date.

    Documents in `new_slots` are treated as stored under their slot's date.
    """
    existing = stored_docs.withColumn("slot", _slot("listed_at")).drop("batch_id")
    incoming = new_slots.select(
        "ip", "slot", col("session_end").alias("listed_at"), "accessions"
    )
    slots = sequence(_slot("session_start"), _slot("session_end"))
    session_slots = sessions.select(*_KEY, "session_end", explode(slots).alias("slot"))
    return (
        incoming.join(session_slots, ["ip", "slot"])
        .withColumn("accession", explode("accessions"))
        .drop("accessions")
        .unionByName(spread_join(existing, session_slots, ["ip", "slot"]))
        .groupBy(*_KEY, "session_end", "accession")
        .agg(bool_or(_day("listed_at").eqNullSafe(_day("session_end"))).alias("listed"))
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests"),
    ]


def _day(timestamp_col: str) -> Column:
    return floor(epoch_seconds(timestamp_col) / DAY)


def _slot(timestamp_col: str) -> Column:
    return floor(epoch_seconds(timestamp_col) / SESSION_GAP)
