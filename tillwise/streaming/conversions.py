"""Streaming attribution of sales to campaign messages, allowing out-of-order and arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import period_index, add_days
from tillwise.operators import campaigns
from tillwise.operators.cleaning import extract_sales
from tillwise.operators.joins import prefilter_by_keys
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sizing import bounded_tasks
from tillwise.sources.scratch import materialize
from tillwise.sources.state import UpsertTable, TimeSortedLog
from tillwise.streaming.runner import start_query

START_EVENTS_SCHEMA = {
    "event_id": "bigint",
    "message_id": "bigint",
    "customer_id": "bigint",
    "campaign": "string",
    "event_type": "string",
    "event_time": "timestamp_ntz",
}
PURCHASES_SCHEMA = {
    "customer_id": "bigint",
    "invoice_date": "timestamp_ntz",
    "revenue": "decimal(38,4)",
}
CONVERSIONS_SCHEMA = {
    "event_id": "bigint",
    "message_id": "bigint",
    "customer_id": "bigint",
    "campaign": "string",
    "arm": "string",
    "message_time": "timestamp_ntz",
    "first_sale_time": "timestamp_ntz",
    "revenue": "decimal(38,4)",
}


class CampaignConversions:
    """Maintains the ``conversions`` table under ``folder``, with one row per message.

    A stream-stream join would pair each of a customer's messages with all of their sales, and could
    not retract a match when an earlier send event arrives late. Instead, both streams are logged and
    each micro-batch recomputes only the messages it can affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        days: int = campaigns.CONVERSION_DAYS,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.folder = folder
        self.days = days
        self.policy = policy
        self.conversions = UpsertTable(
            spark, f"{folder}/conversions", CONVERSIONS_SCHEMA, ["message_id"]
        )
        self._starts = TimeSortedLog(
            spark, f"{folder}/starts", START_EVENTS_SCHEMA, "event_time"
        )
        self._purchases = TimeSortedLog(
            spark, f"{folder}/purchases", PURCHASES_SCHEMA, "invoice_date"
        )

    def start(
        self, events: DataFrame, lines: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on streams of campaign events and raw invoice lines."""
        start_events = events.filter(campaigns.IS_MESSAGE_START).select(
            *START_EVENTS_SCHEMA
        )
        sales = extract_sales(lines, self.policy).select(*PURCHASES_SCHEMA)
        return start_query(
            start_events.unionByName(sales, allowMissingColumns=True),
            self.folder,
            self._apply,
            every,
        )

    def _near(
        self,
        df: DataFrame,
        time_col: str,
        anchor_df: DataFrame,
        anchor_time_col: str,
        days: int,
    ) -> DataFrame:
        """Prefilter ``df`` to rows that may fall within ``days`` after an anchor row for the same customer.

        A negative ``days`` looks back instead. Filtering on the overall time range lets the scan skip
        old files, and matching on customer and period prunes the remaining rows.
        """
        endpoints = anchor_df.select(
            "customer_id",
            explode(array(anchor_time_col, add_days(anchor_time_col, days))).alias(
                "end"
            ),
        )
        bounds = collect_as_literals(
            endpoints.selectExpr("min(end) AS first", "max(end) AS last")
        )
        in_range_df = df.filter(col(time_col).between(bounds["first"], bounds["last"]))
        period_keys = endpoints.select(
            "customer_id", period_index("end", self.days).alias("period")
        )
        return prefilter_by_keys(
            in_range_df.withColumn("period", period_index(time_col, self.days)),
            period_keys,
        ).drop("period")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # An event redelivered in a later batch is logged again, but cannot change a message's earliest event.
        new_starts = self._starts.write(
            batch_df.filter("event_id IS NOT NULL")
            .select(*START_EVENTS_SCHEMA)
            .distinct(),
            batch_id,
        )
        new_purchases = self._purchases.write(
            campaigns.aggregate_purchases(batch_df), batch_id
        )

        affected_ids = new_starts.select("message_id")
        if batch_id:
            candidate_starts = self._near(
                self._starts.read(batch_id),
                "event_time",
                new_purchases,
                "invoice_date",
                -self.days,
            )
            affected_ids = materialize(
                affected_ids.union(candidate_starts.select("message_id")).distinct(),
                "affected",
            )
        existing_messages = self.conversions.lookup(affected_ids, before=batch_id).drop(
            "first_sale_time", "revenue"
        )
        earliest_starts = (
            existing_messages.union(new_starts)
            .groupBy("message_id")
            .agg(
                expr(
                    "min(struct(message_time, event_id, customer_id, campaign, arm)) AS start"
                )
            )
        )
        messages = materialize(
            earliest_starts.select("message_id", "start.*"), "messages"
        )
        purchases = self._near(
            self._purchases.read(batch_id + 1),
            "invoice_date",
            messages,
            "message_time",
            self.days,
        )
        self.conversions.write(
            campaigns.with_attributed_sales(messages, purchases, self.days), batch_id
        )

    def result(self) -> DataFrame:
        """Materialize and return the messages that have converted so far, with first sale time and revenue."""
        is_converted = f"{campaigns.IS_ATTRIBUTABLE} AND first_sale_time IS NOT NULL"
        with bounded_tasks(self.conversions.spark, self.conversions.stored_rows()):
            return materialize(
                self.conversions.read().filter(is_converted).drop("event_id"),
                "converted",
            )
