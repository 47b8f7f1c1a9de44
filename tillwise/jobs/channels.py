"""Build a single cleaned ledger across all sales channels and reconcile it against its sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from tillwise import schemas
from tillwise.functions.exact import money_sum
from tillwise.functions.times import month_label
from tillwise.jobs.layout import OutputFolder
from tillwise.operators.cleaning import (
    IS_RETURN,
    IS_SALE,
    coerce_types,
    classify_line,
    line_revenue,
)
from tillwise.operators.joins import lookup_join
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.csv_exports import read_csv_exports
from tillwise.sources.scratch import materialize, short_lived_scratch
from tillwise.sources.tables import save_table
from tillwise.sources.workbooks import find_duplicate_files, read_workbooks

_IS_BOOKED = "outcome IN ('sale', 'return')"


class ReconciliationError(RuntimeError):
    """Raised when the row counts of the saved tables do not match the input row counts."""


def _union_channels(**channels: DataFrame) -> DataFrame:
    channel_dfs = [
        df.withColumnRenamed("row_no", "line_no").withColumn("channel", lit(channel))
        for channel, df in channels.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        channel_dfs,
    )


def _union_ledger_and_quarantine(ledger: DataFrame, quarantine: DataFrame) -> DataFrame:
    dropped_df = quarantine.filter("stage = 'cleaning'").selectExpr(
        "channel", "invoice_date", "reason AS kind"
    )
    return ledger.unionByName(dropped_df, allowMissingColumns=True)


def _build_reconciliation(saved_lines: DataFrame) -> DataFrame:
    return saved_lines.groupBy(
        "channel", month_label("invoice_date").alias("trade_month")
    ).agg(
        expr("count(*) AS read_rows"),
        expr("count_if(kind = 'copy') AS copied_rows"),
        expr("count_if(kind NOT IN ('copy', 'sale', 'return')) AS dropped_rows"),
        expr(f"count_if({IS_SALE}) AS sale_rows"),
        expr(f"count_if({IS_RETURN}) AS return_rows"),
        expr(f"count(DISTINCT if({IS_SALE}, customer_id, NULL)) AS buyers"),
        money_sum("revenue", IS_SALE).alias("revenue"),
        money_sum("revenue", IS_RETURN).alias("return_amount"),
    )


def save_ledger(
    web: DataFrame,
    workbooks: DataFrame,
    export_rows: DataFrame,
    outputs: OutputFolder,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Overwrite the ``ledger`` and ``ledger_quarantine`` tables and return a reconciliation by channel and month.

    The quarantine's ``stage`` is ``loading`` for files and rows that could not be parsed, and ``cleaning``
    for dropped lines and lines from duplicate workbook uploads. The job fails unless the saved row
    count matches the input row count for every channel.
    """
    schemas.require_columns(
        web.columns, schemas.BASE_LINE_SCHEMA, "The web shop's table"
    )
    with short_lived_scratch(web.sparkSession):
        stores = read_workbooks(workbooks)
        resellers = read_csv_exports(export_rows)
        store_lines = lookup_join(
            stores.lines,
            materialize(find_duplicate_files(workbooks), "copies"),
            "file_name",
            how="left",
        )
        lines = _union_channels(
            web=coerce_types(web.select(*schemas.BASE_LINE_SCHEMA)),
            store=store_lines,
            reseller=resellers.lines,
        )
        classified_df = lines.withColumn(
            "outcome", when(isnull("copy_of"), classify_line(policy)).otherwise("copy")
        )

        booked_df = line_revenue(classified_df.filter(_IS_BOOKED)).withColumnRenamed(
            "outcome", "kind"
        )
        ledger = save_table(
            booked_df.select(*schemas.BASE_LINE_SCHEMA, "kind", "revenue", "channel"),
            outputs.table("ledger"),
        )
        dropped_df = classified_df.filter(f"NOT {_IS_BOOKED}").withColumnRenamed(
            "outcome", "reason"
        )
        rejected_df = _union_channels(
            store=stores.quarantine, reseller=resellers.quarantine
        )
        rejected_df = rejected_df.withColumn("stage", lit("loading"))
        quarantine_df = dropped_df.withColumn("stage", lit("cleaning")).unionByName(
            rejected_df, allowMissingColumns=True
        )
        saved_lines = _union_ledger_and_quarantine(
            ledger, save_table(quarantine_df, outputs.table("ledger_quarantine"))
        )

        read_counts, saved_counts = (
            dict(df.groupBy("channel").count().collect()) for df in (lines, saved_lines)
        )
    if read_counts != saved_counts:
        raise ReconciliationError(f"Read {read_counts} lines, but saved {saved_counts}")
    return _build_reconciliation(saved_lines)
