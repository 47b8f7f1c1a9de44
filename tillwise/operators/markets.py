"""Per-country segmentation, so that customers in small markets are ranked against their local peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.operators.scoring import SCORE_COLUMNS, assign_segments, rfm_scores
from tillwise.operators.totals import recency, rfm_totals, with_snapshot
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.scratch import materialize


def get_home_countries(sales: DataFrame) -> DataFrame:
    """Return the most frequent country in each customer's sales, breaking ties by code point order."""
    return (
        sales.filter("country IS NOT NULL")
        .groupBy("customer_id", "country")
        .agg(expr("count(*) AS sale_rows"))
        .groupBy("customer_id")
        .agg(expr("min(struct(-sale_rows, country)).country AS home_country"))
    )


def country_segments(sales: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score and segment customers within their home country. Customers with a null country form their own group."""
    totals = rfm_totals(sales).join(get_home_countries(sales), "customer_id", "left")
    scored = rfm_scores(
        recency(with_snapshot(materialize(totals, "rfm-totals"))), by=["home_country"]
    )
    segmented = assign_segments(scored, policy.segment_rules)
    return segmented.select("customer_id", "home_country", *SCORE_COLUMNS, "segment")
