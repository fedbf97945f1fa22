"""Exact visitor counts from a stream of log rows: top-N rankings, surge alerts and first visits.

The state store tracks previously seen visitors and is partitioned by visitor, which avoids skew
from popular companies. Each micro-batch updates only its own visitors' state and emits small
increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    struct,
    trunc,
)

from footfall.functions.clock import HOUR, epoch_seconds
from footfall.functions.labels import NEAREST
from footfall.operators.joins import semi_join_companies
from footfall.operators.ranking import top_per_group
from footfall.sinks.scratch import materialize
from footfall.sinks.tables import DatedTable, months_later
from footfall.sources.access_log import parse_tracked_visits
from footfall.streaming.job import (
    VisitorStateJob,
    add_counts,
    batch_marker,
    deduplicate_stream,
)


class MonthlyTopLists(VisitorStateJob):
    """Maintains each month's top `n` named companies by the sum of their daily unique visitors."""

    name = "monthly_top_lists"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tracked: DataFrame,
        names: DataFrame,
        n: int = 10,
    ) -> None:
        super().__init__(spark, root)
        self._named = materialize(semi_join_companies(names, tracked))
        self._n = n
        self._sums = DatedTable(
            spark,
            f"{root}/monthly_visitor_sums",
            "month_start date, cik string, sum_unique_requests bigint, batch_id bigint",
            key=["month_start", "cik"],
            dated_by="month_start",
        )
        self._lists = DatedTable(
            spark,
            f"{root}/monthly_top_lists",
            "month_start date, rank int, cik string, company_name string, "
            "sum_unique_requests bigint",
            key=["month_start", "rank"],
            dated_by="month_start",
        )

    def result(self) -> DataFrame:
        return self._lists.read()

    def _stream(self, source: DataFrame) -> DataFrame:
        visits = parse_tracked_visits(source, self._named)
        return deduplicate_stream(
            visits.select(NEAREST.day("request_time").alias("day_label"), "cik", "ip")
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        month = trunc("day_label", "month").alias("month_start")
        return batch.groupBy(month, "cik").agg(count("*").alias("sum_unique_requests"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        months = add_counts(self._sums, changes, ["sum_unique_requests"], batch_id)
        order_by = [desc("sum_unique_requests"), "cik"]
        top_n = top_per_group(
            self._sums.read_months(months), ["month_start"], order_by, self._n
        )
        self._lists.replace_months(top_n.join(self._named, "cik"), months)


class SurgeAlerts(VisitorStateJob):
    """Flags hours in which a company has at least `factor` times the previous hour's visitors.

    Late-arriving rows can create or update an alert, or retract one by increasing the previous
    hour's count.
    """

    name = "surge_alerts"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tracked: DataFrame,
        factor: int = 3,
        min_visitors: int = 3,
    ) -> None:
        super().__init__(spark, root)
        self._tracked = tracked
        self._factor = factor
        self._min_visitors = min_visitors
        schema = "date_time timestamp_ntz, cik string, visitors bigint"
        key = ["date_time", "cik"]
        self._visitors = DatedTable(
            spark,
            f"{root}/hourly_visitors",
            f"{schema}, batch_id bigint",
            key,
            "date_time",
        )
        self._alerts = DatedTable(
            spark,
            f"{root}/surge_alerts",
            f"{schema}, previous_visitors bigint",
            key,
            "date_time",
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _stream(self, source: DataFrame) -> DataFrame:
        visits = parse_tracked_visits(source, self._tracked)
        return deduplicate_stream(
            visits.select(NEAREST.hour("request_time").alias("date_time"), "cik", "ip")
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("date_time", "cik").agg(count("*").alias("visitors"))

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        updated_months = add_counts(self._visitors, changes, ["visitors"], batch_id)
        # The last hour of a month is the baseline for the first hour of the next month.
        months = {
            *updated_months,
            *(months_later(month, 1) for month in updated_months),
        }
        counts = self._visitors.read_months(
            {*months, *(months_later(month, -1) for month in months)}
        )
        prev_hour_window = (
            Window.partitionBy("cik")
            .orderBy(epoch_seconds("date_time"))
            .rangeBetween(-HOUR, -HOUR)
        )
        baseline = coalesce(F.sum("visitors").over(prev_hour_window), lit(0))
        cutoff = greatest(
            col("previous_visitors") * self._factor, lit(self._min_visitors)
        )
        alerts = counts.withColumn("previous_visitors", baseline).filter(
            col("visitors") >= cutoff
        )
        self._alerts.replace_months(alerts, months)


class FirstVisits(VisitorStateJob):
    """Maintains daily counts of new and returning visitors per company.

    The state holds the visit days for each company and visitor, tagged with the batch that
    reported them. When a late-arriving row moves a first visit to an earlier day, the new visitor
    count of the previous first day is decremented.
    """

    name = "first_visits"

    def __init__(self, spark: SparkSession, root: str, tracked: DataFrame) -> None:
        super().__init__(spark, root)
        self._tracked = tracked
        self._days = DatedTable(
            spark,
            f"{root}/first_visits",
            "day_label date, cik string, visitors bigint, new_visitors bigint, batch_id bigint",
            key=["day_label", "cik"],
            dated_by="day_label",
        )

    def result(self) -> DataFrame:
        returning_visitors = (col("visitors") - col("new_visitors")).alias(
            "returning_visitors"
        )
        return self._days.read().select(
            "day_label", "cik", "new_visitors", returning_visitors
        )

    def _stream(self, source: DataFrame) -> DataFrame:
        current_batch = batch_marker()
        visit = struct(
            NEAREST.day("request_time").alias("day"), current_batch.alias("batch")
        )
        history = F.filter("sightings", lambda x: x["batch"] != current_batch)
        return (
            parse_tracked_visits(source, self._tracked)
            .select("cik", "ip", visit.alias("sighting"))
            .groupBy("cik", "ip")
            .agg(collect_set("sighting").alias("sightings"))
            .select(
                "cik",
                col("sightings.day").alias("days"),
                history["day"].alias("known_days"),
            )
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        day = col("day_label")
        first = array_min("days")
        old_first = array_min("known_days")
        affected_days = array_append(array_except("days", "known_days"), old_first)
        return (
            batch.select(
                "cik",
                first.alias("first"),
                old_first.alias("old_first"),
                explode(affected_days).alias("day_label"),
            )
            .filter(day.isNotNull())
            .groupBy("day_label", "cik")
            .agg(
                count_if(~day.eqNullSafe(col("old_first"))).alias("visitors"),
                (
                    count_if(day == col("first")) - count_if(day == col("old_first"))
                ).alias("new_visitors"),
            )
            .filter((col("visitors") != 0) | (col("new_visitors") != 0))
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        add_counts(self._days, changes, ["visitors", "new_visitors"], batch_id)
