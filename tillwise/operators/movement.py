"""Customer segment transitions: quarterly history, recent migration and projected segment sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, explode, expr

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals, create_literal_df
from tillwise.functions.times import add_days, quarter_start
from tillwise.operators.scoring import assign_segments, rfm_scores, segment_customers
from tillwise.operators.totals import customer_spend, recency
from tillwise.policy import DEFAULT_POLICY, SEGMENTS, Policy
from tillwise.sources.scratch import materialize


def _next_quarter_start(timestamp_column: str) -> Column:
    """Return the first day of the next quarter, which is the cutoff of the first run to include the timestamp."""
    return add_months(quarter_start(timestamp_column), 3)


def _quarterly_totals(sales: DataFrame) -> DataFrame:
    """Compute each customer's cumulative totals as of the ``cutoff`` of every quarter in which they purchased."""
    dated_sales = sales.filter("invoice_date IS NOT NULL").withColumn(
        "cutoff", _next_quarter_start("invoice_date")
    )
    # An invoice whose lines span two quarters counts as an order in the earlier one.
    orders = dated_sales.groupBy("customer_id", "invoice_no").agg(
        expr("min(cutoff) AS cutoff")
    )
    quarterly_deltas = (
        dated_sales.select("customer_id", "cutoff", "invoice_date", "revenue")
        .unionByName(orders, allowMissingColumns=True)
        .groupBy("customer_id", "cutoff")
        .agg(
            expr("max(invoice_date) AS last_purchase"),
            expr("count(invoice_no) AS orders"),
            money_sum("revenue").alias("revenue"),
        )
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY cutoff)"
    return quarterly_deltas.selectExpr(
        "customer_id",
        "cutoff",
        "last_purchase",
        f"sum(orders) {customer_window} AS frequency",
        f"sum(revenue) {customer_window} AS monetary",
        f"lead(cutoff) {customer_window} AS next_cutoff",
    )


def quarterly_segments(
    sales: DataFrame, since: date | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each customer's segment at every quarterly ``cutoff``, optionally only on or after ``since``.

    Each quarter with a dated sale defines one run. A run includes the sales before its cutoff (the first
    day of the next quarter) and has its own snapshot date and ranks. All runs are scored together.
    """
    totals = materialize(_quarterly_totals(sales), "quarterly-totals")
    runs = totals.groupBy("cutoff").agg(
        add_days("max(last_purchase)", 1).alias("snapshot")
    )
    if since is not None:
        runs = runs.filter(col("cutoff") >= since)
    runs_array = collect_as_literals(
        runs.selectExpr("collect_list(struct(cutoff, snapshot)) AS runs")
    )["runs"]
    as_of_totals = (
        totals.withColumn("run", explode(runs_array))
        .filter(
            "run.cutoff >= cutoff AND (next_cutoff IS NULL OR run.cutoff < next_cutoff)"
        )
        .select(
            "customer_id",
            "run.cutoff",
            "run.snapshot",
            "last_purchase",
            "frequency",
            "monetary",
        )
    )
    scored = rfm_scores(recency(as_of_totals), by=["cutoff"])
    return assign_segments(scored, policy.segment_rules).select(
        "customer_id", "cutoff", "segment"
    )


def merge_segment_history(history: DataFrame, new_segments: DataFrame) -> DataFrame:
    """Merge later ``quarterly_segments`` into an SCD Type 2 history, closing changed rows and opening new ones."""
    customer_window = "OVER (PARTITION BY customer_id ORDER BY valid_from)"
    return (
        history.select("customer_id", "valid_from", "segment")
        .unionByName(new_segments.withColumnRenamed("cutoff", "valid_from"))
        .selectExpr("*", f"lag(segment) {customer_window} AS earlier_segment")
        .filter("NOT segment <=> earlier_segment")
        .selectExpr(
            "customer_id",
            "valid_from",
            f"lead(valid_from) {customer_window} AS valid_to",
            "segment",
        )
    )


def segment_migration(
    sales: DataFrame, days: int = 90, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count segment transitions over the last ``days`` days, and the customers who purchased in that period.

    Previous segments are recomputed as of the start of the period. Customers with no purchase by then
    get the ``from_segment`` label ``"None"``.
    """
    current = segment_customers(sales, policy.segment_rules)
    cutoff = collect_as_literals(
        current.agg(add_days("max(snapshot)", -days).alias("cutoff"))
    )["cutoff"]
    previous = segment_customers(
        sales.filter(col("invoice_date") < cutoff), policy.segment_rules
    )
    return (
        current.selectExpr("customer_id", "segment AS to_segment")
        .join(
            previous.selectExpr("customer_id", "segment AS from_segment"),
            "customer_id",
            "left",
        )
        .join(
            customer_spend(sales.filter(col("invoice_date") >= cutoff)),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": "None"})
        .groupBy("from_segment", "to_segment")
        .agg(
            expr("count(*) AS customers"),
            expr("count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share"),
            expr("count(monetary) AS buyers"),
            money_sum("monetary").alias("new_revenue"),
        )
    )


def segment_mix_projection(
    migration: DataFrame, periods: int = 8, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Project expected segment sizes per period with a Markov chain based on the ``migration`` transitions.

    Assumes no new customers. A segment that was empty at the start of the migration is an absorbing state.
    """
    segment_index = {segment: index for index, segment in enumerate(segments)}
    current_sizes = np.zeros(len(segments))
    transition_counts = np.zeros((len(segments), len(segments)))
    # Safe to collect: a migration has at most one row per pair of segments.
    for source, target, customer_count in migration.select(
        "from_segment", "to_segment", "customers"
    ).collect():
        current_sizes[segment_index[target]] += customer_count
        if source in segment_index:
            transition_counts[segment_index[source], segment_index[target]] = (
                customer_count
            )
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (period, segment, float(expected))
        for period in range(periods + 1)
        for segment, expected in zip(
            segments,
            current_sizes @ np.linalg.matrix_power(transition_matrix, period),
            strict=True,
        )
    ]
    schema = {"period_no": "int", "segment": "string", "expected_customers": "double"}
    return create_literal_df(migration.sparkSession, rows, schema)
