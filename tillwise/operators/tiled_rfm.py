"""The simplified RFM segmentation that analysts run in SQL, and its comparison with the main segmentation.

The differences are intentional: simpler cleaning, recency in calendar days to a fixed date, equal-sized
NTILE buckets instead of quintile thresholds, five segments, and a single row for all guest customers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lit

from tillwise.functions.exact import money_sum
from tillwise.operators.cleaning import is_credit_note
from tillwise.operators.cuts import tile_cuts, with_cuts
from tillwise.operators.scoring import assign_segments
from tillwise.policy import STANDARD_RULES

DEFAULT_AS_OF = date(2011, 12, 10)
TILED_SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Need Attention", "Lost")

# Out-of-range sentinels for nulls: guests sort after every customer ID, and null recency ranks as least recent.
_GUESTS_LAST = f"coalesce(customer_id, {2**63}BD)"
_UNDATED_FIRST = f"coalesce(-recency, {-(2**31)}L)"


def rfm_base(lines: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute recency, frequency and spend from invoiced lines with a positive quantity and price."""
    return (
        lines.filter(~is_credit_note())
        .filter("invoice_no IS NOT NULL AND quantity > 0 AND unit_price > 0")
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("invoice_date")).cast("bigint").alias("recency"),
            expr("count(DISTINCT invoice_no) AS frequency"),
            money_sum("quantity * unit_price").alias("monetary"),
        )
    )


def ntile_segments(rfm: DataFrame) -> DataFrame:
    """Split a materialized ``rfm_base`` into five NTILE buckets per measure and assign customer segments."""
    cuts_by_score = {
        "r_score": tile_cuts("_recency_tiles", (_UNDATED_FIRST, _GUESTS_LAST), 5),
        "f_score": tile_cuts("_frequency_tiles", ("frequency", _GUESTS_LAST), 5),
        "m_score": tile_cuts("_monetary_tiles", ("monetary", _GUESTS_LAST), 5),
    }
    scored = with_cuts(rfm, list(cuts_by_score.values())).withColumns(
        {score: cuts.band() for score, cuts in cuts_by_score.items()}
    )
    rules = [rule for rule in STANDARD_RULES if rule.segment in TILED_SEGMENTS]
    return assign_segments(scored, rules).selectExpr(
        "customer_id", "r_score AS r", "f_score AS f", "m_score AS m", "segment"
    )


def scoring_agreement(features: DataFrame, tiled_segments: DataFrame) -> DataFrame:
    """Cross-tabulate the two segmentations. Customers missing from one side are labelled ``"None"`` there."""
    main_segments = features.withColumnRenamed("segment", "main_segment")
    sql_segments = tiled_segments.filter("customer_id IS NOT NULL").withColumnRenamed(
        "segment", "sql_segment"
    )
    return (
        main_segments.join(sql_segments, "customer_id", "full")
        .fillna("None", ["main_segment", "sql_segment"])
        .groupBy("main_segment", "sql_segment")
        .agg(
            expr("count(*) AS customers"),
            expr(
                "count_if(r_score = r AND f_score = f AND m_score = m) AS same_scores"
            ),
            money_sum("monetary").alias("revenue"),
        )
    )
