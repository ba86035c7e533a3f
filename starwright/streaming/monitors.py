"""Completion feed monitors: daily report counts and alerts for overdue order lines.

Reports may arrive months late and must still be counted, so neither job uses a watermark.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType

from starwright.functions.times import time_literal
from starwright.model import bigint, timestamp
from starwright.operators.batches import BatchKeys
from starwright.operators.facts import COMPLETE_TIME_COLUMN, exclude_existing_lines
from starwright.operators.joins import lookup
from starwright.plans.lines import LINE_ID, assemble_lines, add_order_time
from starwright.session import run_concurrently, session_settings
from starwright.sources.parquet import BatchTable, overwrite_table
from starwright.spec import Field, TableSpec
from starwright.streaming.inbox import start
from starwright.streaming.ranges import RangeIndexedBatchTable

LATE_AFTER_HOURS = 48
DUE_AFTER_HOURS = 168

# State grows with the feed, so it must be stored on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DAILY_COUNTS = TableSpec(
    "daily_counts",
    (Field("completion_date", DateType()), bigint("reports"), bigint("late_reports")),
)
_DEADLINES = TableSpec(
    "deadlines",
    (
        bigint(LINE_ID),
        bigint("order_id"),
        timestamp("order_time"),
        timestamp("due_time"),
    ),
)
_REPORTS = TableSpec(
    "reports",
    (bigint(LINE_ID), timestamp(COMPLETE_TIME_COLUMN), Field("met", BooleanType())),
)
_CLOCK = TableSpec("clock", (timestamp("received_at"),))

_REPORT_KEY = [LINE_ID, COMPLETE_TIME_COLUMN]
_LINE_RANGES = {LINE_ID: LINE_ID}
# Day numbers match ``datetime.toordinal``.
_LINE_AND_DAY_RANGES = {
    **_LINE_RANGES,
    "due_day": "datediff(due_time, DATE '0001-01-01') + 1",
}


class DailyCompletionMonitor:
    """Maintains running counts of distinct reports and late reports per completion date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._counts = BatchTable(spark, f"{folder}/daily_counts", _DAILY_COUNTS.schema)

    def counts(self) -> DataFrame:
        """Read the counts as of the latest completed batch."""
        return self._counts.read_latest()

    def start(
        self,
        feed: DataFrame,
        state_partitions: int,
        late_after_hours: int = LATE_AFTER_HOURS,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start aggregating the feed. ``state_partitions`` cannot be changed after the first run.

        A report is late if none of its rows arrived on time. The state store holds one entry per report,
        with its total and on-time row counts. Subtracting the current batch's rows shows how the report
        was previously counted, so the results do not depend on arrival order.
        """
        on_time_sql = (
            f"received_at <= {COMPLETE_TIME_COLUMN} + INTERVAL {late_after_hours} HOURS"
        )
        rows = feed.dropna(subset=_REPORT_KEY).selectExpr(
            *_REPORT_KEY, f"({on_time_sql}) IS TRUE AS timely"
        )
        totals = rows.groupBy(*_REPORT_KEY).agg(
            expr("count(*) AS all_rows"), expr("count_if(timely) AS timely_rows")
        )
        totals_and_rows = totals.unionByName(rows, allowMissingColumns=True)
        settings = _ROCKSDB_STATE_CONF | {
            "spark.sql.shuffle.partitions": str(state_partitions)
        }
        with session_settings(feed.sparkSession, settings):
            return start(
                totals_and_rows, self._store, self.folder, every, output_mode="update"
            )

    def _store(self, totals_and_rows: DataFrame, batch: int) -> None:
        if self._counts.is_published(batch):
            # A replayed batch has nothing to publish, but must still run so that Spark commits its state.
            totals_and_rows.write.format("noop").mode("overwrite").save()
            return
        reports = totals_and_rows.groupBy(*_REPORT_KEY).agg(
            expr("max(all_rows) = count(timely) AS is_new"),
            expr("max(timely_rows) = 0 AS is_late"),
            expr("max(timely_rows) = count_if(timely) AS lacked_timely_row"),
        )
        deltas = reports.selectExpr(
            f"to_date({COMPLETE_TIME_COLUMN}) AS completion_date",
            "bigint(is_new) AS reports",
            "bigint(is_late) - bigint(NOT is_new AND lacked_timely_row) AS late_reports",
        )
        previous_counts = self._counts.read_batches([batch - 1] if batch else [])
        by_date = deltas.unionByName(previous_counts).groupBy("completion_date")
        self._counts.publish(
            batch,
            by_date.agg(*(F.sum(c).alias(c) for c in ("reports", "late_reports"))),
        )


class OverdueLineMonitor:
    """Joins a stream of order lines with a stream of reports, regardless of arrival order.

    State is append-only: each batch adds the deadlines of its lines, the reports that meet a deadline,
    and the reports with no matching line yet. The clock is the feed's maximum ``received_at``. A batch
    raises an alert for each newly due line that has no report meeting its deadline.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self._deadlines = RangeIndexedBatchTable(
            spark, f"{folder}/deadlines", _DEADLINES.schema, ranges=_LINE_AND_DAY_RANGES
        )
        self._reports = RangeIndexedBatchTable(
            spark,
            f"{folder}/reports",
            _REPORTS.schema,
            partition_by=("met",),
            ranges=_LINE_RANGES,
        )
        self._clock = BatchTable(spark, f"{folder}/clock", _CLOCK.schema)
        self.raised = BatchTable(spark, f"{folder}/raised", _DEADLINES.schema)

    def start(
        self,
        order_items: DataFrame,
        feed: DataFrame,
        orders: DataFrame,
        due_after_hours: int = DUE_AFTER_HOURS,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start processing both streams. Lines must arrive in ``row_no`` order; ``orders`` is static."""

        def publish_deadlines(incoming_lines: DataFrame, batch: int) -> None:
            deadlines = add_order_time(
                BatchKeys(incoming_lines, "order_id").narrow(orders)
            ).selectExpr(
                "order_id",
                "order_time",
                f"order_time + INTERVAL {due_after_hours} HOURS AS due_time",
            )
            existing_lines = self._deadlines.matching(
                BatchKeys(incoming_lines, LINE_ID)
            )
            new_lines = exclude_existing_lines(
                existing_lines, incoming_lines, LINE_ID, ["row_no"]
            )
            self._deadlines.publish(batch, assemble_lines(new_lines, deadlines))

        def process_batch(events: DataFrame, batch: int) -> None:
            times = events.select("received_at").union(self._clock.read_latest())
            run_concurrently(
                events.sparkSession,
                lambda: publish_deadlines(events.filter("row_no IS NOT NULL"), batch),
                lambda: self._clock.publish(
                    batch, times.agg(F.max("received_at").alias("received_at"))
                ),
            )
            self._reports.publish(
                batch,
                self._settle(
                    events.select(LINE_ID, COMPLETE_TIME_COLUMN).dropna(), batch
                ),
            )
            self.raised.publish(batch, self._unmet(self._newly_due(batch)))

        events = order_items.select(LINE_ID, "row_no", "order_id").unionByName(
            feed.select(LINE_ID, COMPLETE_TIME_COLUMN, "received_at"),
            allowMissingColumns=True,
        )
        return start(events, process_batch, self.folder, every)

    def open_alerts(self) -> DataFrame:
        """Read the alerts raised so far, excluding those resolved by a late-arriving report."""
        return self._unmet(self.raised.read())

    def write_alerts(self, now: datetime | None = None) -> DataFrame:
        """Write and return the lines that missed their deadline. Without ``now``, treat all deadlines as past."""
        is_due = (
            col("due_time").isNotNull()
            if now is None
            else col("due_time") < time_literal(now)
        )
        return overwrite_table(
            self._unmet(self._deadlines.read().filter(is_due)), f"{self.folder}/alerts"
        )

    def _settle(self, reports: DataFrame, batch: int) -> DataFrame:
        """Return new or pending reports that meet a deadline, plus new reports with no matching line yet."""
        new_line_keys = BatchKeys(self._deadlines.read_batches([batch]), LINE_ID)
        pending = (
            self._reports.matching(new_line_keys)
            .filter("NOT met")
            .withColumnRenamed("met", "is_new")
        )
        reports = reports.withColumn("is_new", lit(True)).unionByName(pending)
        lines = self._deadlines.matching(BatchKeys(reports, LINE_ID)).withColumn(
            "arrived", lit(True)
        )
        return (
            lookup(reports, lines, [LINE_ID])
            .filter(
                f"is_new AND arrived IS NULL OR {COMPLETE_TIME_COLUMN} BETWEEN order_time AND due_time"
            )
            .selectExpr(LINE_ID, COMPLETE_TIME_COLUMN, "arrived IS NOT NULL AS met")
        )

    def _newly_due(self, batch: int) -> DataFrame:
        previous_time, now = (
            self._time_of(batch_id) for batch_id in (batch - 1, batch)
        )
        candidate_batches = self._deadlines.overlapping(
            "due_day", [(previous_time.toordinal(), now.toordinal())]
        )
        earlier_lines = self._deadlines.read_batches(
            [batch_id for batch_id in candidate_batches if batch_id < batch]
        )
        pending = earlier_lines.filter(col("due_time") >= time_literal(previous_time))
        lines = pending.union(self._deadlines.read_batches([batch]))
        return lines.filter(col("due_time") < time_literal(now))

    def _time_of(self, batch: int) -> datetime:
        received_at = (
            self._clock.read_batches([batch]).first()[0] if batch >= 0 else None
        )
        return received_at or datetime.min

    def _unmet(self, lines: DataFrame) -> DataFrame:
        met_reports = self._reports.matching(BatchKeys(lines, LINE_ID)).filter("met")
        return lines.join(met_reports.select(LINE_ID).distinct(), LINE_ID, "left_anti")
