"""Streaming aggregation of sales and returns by day and country, updated until each day closes.

Whether a line is late depends only on its invoice date and load date. A watermark would also make it
depend on batch boundaries, and a single future-dated line could close days early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise import schemas
from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals
from tillwise.operators.cleaning import IS_RETURN, IS_SALE, clean_lines
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.batches import AppendTable
from tillwise.sources.state import CompactedTable, TimeSortedLog, make_upsert_combiner
from tillwise.streaming.runner import start_query

_DAY_KEY_FIELDS = {"trade_day": "date", "country": "string"}
_AMOUNT_FIELDS = {"revenue": "decimal(38,4)", "return_amount": "decimal(38,4)"}
CUSTOMER_DAYS_SCHEMA = {
    **_DAY_KEY_FIELDS,
    "customer_id": "bigint",
    "sale_rows": "bigint",
    **_AMOUNT_FIELDS,
}
DAILY_METRICS_SCHEMA = {
    **_DAY_KEY_FIELDS,
    "sale_rows": "bigint",
    "buyers": "bigint",
    **_AMOUNT_FIELDS,
}
QUARANTINE_SCHEMA = {
    **schemas.INVOICE_LINES_SCHEMA,
    "kind": "string",
    "reason": "string",
}


class DailyRevenue:
    """Maintains the ``daily`` table under ``folder`` and quarantines undated or too-late lines in ``set_aside``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        open_days: int = 7,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.folder = folder
        self.open_days = open_days
        self.policy = policy
        self.daily = CompactedTable(
            spark,
            f"{folder}/daily",
            DAILY_METRICS_SCHEMA,
            make_upsert_combiner(*_DAY_KEY_FIELDS),
        )
        self.set_aside = AppendTable(spark, f"{folder}/set_aside", QUARANTINE_SCHEMA)
        self._customer_days = TimeSortedLog(
            spark, f"{folder}/customer_days", CUSTOMER_DAYS_SCHEMA, "trade_day"
        )

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw invoice lines."""
        flagged_lines = clean_lines(lines, self.policy).selectExpr(
            "*",
            f"""CASE WHEN invoice_date IS NULL THEN 'undated'
                     WHEN datediff(loaded_on, invoice_date) > {self.open_days} THEN 'too_late' END AS reason""",
        )
        return start_query(flagged_lines, self.folder, self._apply, every)

    def _apply(self, lines: DataFrame, batch_id: int) -> None:
        self.set_aside.write(lines.filter("reason IS NOT NULL"), batch_id)
        customer_totals = (
            lines.filter("reason IS NULL")
            .groupBy(expr("date(invoice_date) AS trade_day"), "country", "customer_id")
            .agg(
                expr(f"count_if({IS_SALE}) AS sale_rows"),
                money_sum("revenue", IS_SALE).alias("revenue"),
                money_sum("revenue", IS_RETURN).alias("return_amount"),
            )
        )
        appended_df = self._customer_days.write(customer_totals, batch_id)
        # Re-aggregate only the days that are still open. The filter skips the files of closed days.
        first_open_day = collect_as_literals(
            appended_df.selectExpr("min(trade_day) AS day")
        )["day"]
        daily_metrics = (
            self._customer_days.read(before=batch_id + 1)
            .filter(col("trade_day") >= first_open_day)
            .groupBy(*_DAY_KEY_FIELDS)
            .agg(
                expr("sum(sale_rows) AS sale_rows"),
                expr("count(DISTINCT if(sale_rows > 0, customer_id, NULL)) AS buyers"),
                *[
                    money_sum(amount_col).alias(amount_col)
                    for amount_col in _AMOUNT_FIELDS
                ],
            )
        )
        self.daily.write(daily_metrics, batch_id)

    def result(self) -> DataFrame:
        """Return the current metrics for each day and country, including days that are still open."""
        return self.daily.read()
