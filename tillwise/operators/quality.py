"""Daily data quality checks for issues that the cleaning step does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from tillwise.operators.cleaning import is_service
from tillwise.operators.joins import broadcast_if_small
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sizing import bounded_tasks
from tillwise.sources.scratch import materialize

REQUIRED_COLUMNS = (
    "invoice_no",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
)


def load_quality_report(
    lines: DataFrame,
    products: DataFrame,
    grace_days: int = 1,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Count incomplete, late, unknown-product and duplicate raw lines per load date.

    Lines that match on every column except ``loaded_on`` are duplicates, apart from one original on
    the earliest load date. That grouping has nearly one group per line, so the report is
    materialized eagerly with bounded task sizes.
    """
    catalogue_df = broadcast_if_small(
        products.selectExpr("stock_code", "true AS listed")
    )
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in REQUIRED_COLUMNS)
    is_unknown_product = expr(
        "stock_code IS NOT NULL AND listed IS NULL"
    ) & ~is_service(policy)
    issue_counts_df = (
        lines.join(catalogue_df, "stock_code", "left")
        .groupBy("loaded_on")
        .agg(
            expr("count(*) AS line_count"),
            expr(f"count_if({is_incomplete}) AS incomplete"),
            expr(f"count_if(datediff(loaded_on, invoice_date) > {grace_days}) AS late"),
            count_if(is_unknown_product).alias("unknown_codes"),
        )
    )
    deduplicated_counts_df = (
        lines.groupBy(*[column for column in lines.columns if column != "loaded_on"])
        .agg(expr("min(loaded_on) AS loaded_on"))
        .groupBy("loaded_on")
        .agg(expr("count(*) AS originals"))
    )
    report_df = issue_counts_df.join(
        deduplicated_counts_df, "loaded_on", "left"
    ).selectExpr(
        *issue_counts_df.columns, "line_count - coalesce(originals, 0) AS repeats"
    )
    with bounded_tasks(lines.sparkSession, lines.count()):
        return materialize(report_df, "load-quality")
