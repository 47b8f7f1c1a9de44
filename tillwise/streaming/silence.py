"""Inactivity alerts for customers with no purchase in a given number of days, corrected for late-arriving sales.

The state is each customer's *sessions* (the ``spells`` table): runs of sales with no gap longer than the
inactivity threshold. The end of each session is a candidate alert. Sessions are more than the threshold
apart, so their number is bounded by elapsed time regardless of purchase volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import period_index
from tillwise.operators.cleaning import extract_sales
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.batches import AppendTable
from tillwise.sources.scratch import materialize
from tillwise.sources.state import UpsertTable, TimeSortedLog
from tillwise.streaming.runner import start_query

ACTIVITY_SPANS_SCHEMA = {
    "customer_id": "bigint",
    "active_from": "timestamp_ntz",
    "quiet_since": "timestamp_ntz",
}
SESSIONS_SCHEMA = {
    **ACTIVITY_SPANS_SCHEMA,
    "alert_at": "timestamp_ntz",
    "returned_at": "timestamp_ntz",
    "raised": "boolean",
}
EVENT_CLOCK_SCHEMA = {"was": "timestamp_ntz", "now": "timestamp_ntz"}


def sessionize_spans(spans_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's spans (``active_from`` to ``quiet_since``) that overlap or are at most ``gap_days`` apart."""
    customer_window = "PARTITION BY customer_id ORDER BY active_from, quiet_since"
    preceding_window = (
        f"{customer_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    session_gap = f"INTERVAL '{gap_days}' DAY"
    return (
        spans_df.selectExpr("*", f"max(quiet_since) OVER ({preceding_window}) AS seen")
        .selectExpr(
            "*",
            f"count_if(active_from > seen + {session_gap}) OVER ({customer_window}) AS spell",
        )
        .groupBy("customer_id", "spell")
        .agg(
            expr("min(active_from) AS active_from"),
            expr("max(quiet_since) AS quiet_since"),
        )
        .selectExpr(
            "*",
            f"quiet_since + {session_gap} AS alert_at",
            f"lead(active_from) OVER ({customer_window}) AS returned_at",
        )
    )


class InactivityAlerts:
    """Maintains customer sessions in ``<folder>/spells``. Rows with ``raised`` set are the alerts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quiet_days: int = 30,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.folder = folder
        self.quiet_days = quiet_days
        self.policy = policy
        self.spells = UpsertTable(
            spark, f"{folder}/spells", SESSIONS_SCHEMA, ["customer_id"]
        )
        self._spans = TimeSortedLog(
            spark, f"{folder}/spans", ACTIVITY_SPANS_SCHEMA, "quiet_since"
        )
        self._clock = AppendTable(spark, f"{folder}/clock", EVENT_CLOCK_SCHEMA)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw invoice lines."""
        sales_df = (
            extract_sales(lines, self.policy)
            .filter("invoice_date IS NOT NULL")
            .select("customer_id", "invoice_date")
        )
        return start_query(sales_df, self.folder, self._apply, every)

    def _apply(self, sales_df: DataFrame, batch_id: int) -> None:
        # No gap within a ``quiet_days`` bucket can exceed the threshold, so only its first and last sale are needed.
        spans_df = sales_df.groupBy(
            "customer_id", period_index("invoice_date", self.quiet_days).alias("period")
        )
        spans_df = spans_df.agg(
            expr("min(invoice_date) AS active_from"),
            expr("max(invoice_date) AS quiet_since"),
        )
        spans_df = self._spans.write(spans_df, batch_id)

        # The clock is the maximum event time across all sales. As it advances, alerts for inactive customers become due.
        previous_clock_df = self._clock.read_batches(
            [batch_id - 1] if batch_id else []
        ).selectExpr("now AS was", "now")
        event_times_df = previous_clock_df.union(
            spans_df.selectExpr("NULL", "quiet_since")
        )
        clock = collect_as_literals(
            self._clock.write(
                event_times_df.selectExpr("max(was) AS was", "max(now) AS now"),
                batch_id,
            )
        )
        previous_cutoff, current_cutoff = (
            ts - expr(f"INTERVAL '{self.quiet_days}' DAY") for ts in clock.values()
        )
        newly_due_df = self._spans.read(before=batch_id).filter(
            col("quiet_since") > previous_cutoff
        )
        newly_due_df = newly_due_df.filter(col("quiet_since") <= current_cutoff)
        affected_customers_df = materialize(
            spans_df.union(newly_due_df).select("customer_id").distinct(), "affected"
        )

        existing_sessions_df = self.spells.lookup(
            affected_customers_df, before=batch_id
        ).select(*ACTIVITY_SPANS_SCHEMA)
        sessions_df = sessionize_spans(
            existing_sessions_df.union(spans_df), self.quiet_days
        )
        self.spells.write(
            sessions_df.withColumn("raised", col("alert_at") <= clock["now"]), batch_id
        )

    def result(self) -> DataFrame:
        """Return the raised alerts, each with the time of the customer's next purchase, if any."""
        return (
            self.spells.read()
            .filter("raised")
            .select("customer_id", "quiet_since", "alert_at", "returned_at")
        )
