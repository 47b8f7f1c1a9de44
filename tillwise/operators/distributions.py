"""Scatter plot, histogram and box plot datasets derived from the feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillwise.operators.cuts import percentile_cuts, with_cuts
from tillwise.sources.scratch import materialize

KEY_SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Lost")


def customer_chart_points(features: DataFrame, frequency_cap: int = 50) -> DataFrame:
    """Return one data point per customer for the recency-revenue chart and the two loyalty charts."""
    return features.selectExpr(
        "customer_id",
        "segment",
        "recency",
        "dependency_score",
        "log1p(monetary) AS log_revenue",
        f"least(frequency, {frequency_cap}) AS capped_frequency",
        "if(loyal_defa = 1, 'Loyal', 'Discount Hunter') AS label_a",
        "if(loyal_defb = 1, 'Loyal', 'Non-Loyal') AS label_b",
    )


def _histogram(
    value_counts: DataFrame, by: Sequence[str], bins: int, ticks_per_unit: int
) -> DataFrame:
    """Sum ``customers`` into equal-width bins that span each ``by`` group's value range.

    ``value_counts`` must be small, with values scaled to integer ``ticks`` to avoid rounding errors at
    bin edges. Bins include their left edge, and the last bin includes both edges. If a group has only
    one distinct value, its range is padded by half a unit on each side.
    """
    window = Window.partitionBy(*by)
    min_ticks = F.min("ticks").over(window)
    max_ticks = F.max("ticks").over(window)
    padding = when(min_ticks == max_ticks, ticks_per_unit // 2).otherwise(0)
    bin_sql = f"least((ticks - low) * {bins} DIV span + 1, {bins})"
    return (
        value_counts.withColumns(
            {"low": min_ticks - padding, "span": max_ticks - min_ticks + 2 * padding}
        )
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .groupBy(
            *by,
            "bin_no",
            expr(
                f"(low * {bins} + span * (bin_no - 1)) / {bins * ticks_per_unit} AS bin_left"
            ),
            expr(
                f"(low * {bins} + span * bin_no) / {bins * ticks_per_unit} AS bin_right"
            ),
        )
        .agg(expr(f"sum(if(bin_no = {bin_sql}, customers, 0)) AS customers"))
    )


def dependency_histogram(features: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of the dependency score per value tier, along with the overall mean."""
    value_counts = (
        features.groupBy(
            "value_tier", expr("bigint(rint(dependency_score * 10000)) AS ticks")
        )
        .agg(expr("count(*) AS customers"))
        .selectExpr(
            "*",
            "sum(ticks * customers) OVER () / (10000 * sum(customers) OVER ()) AS overall_mean",
        )
    )
    return (
        _histogram(
            value_counts, ["value_tier", "overall_mean"], bins, ticks_per_unit=10000
        )
        .select(
            "value_tier", "bin_no", "bin_left", "bin_right", "customers", "overall_mean"
        )
        .orderBy("value_tier", "bin_no")
    )


def frequency_histogram(
    features: DataFrame, cap: int = 30, bins: int = 40
) -> DataFrame:
    """Compute a histogram of order frequency clipped at ``cap``, along with the unclipped median.

    The per-frequency aggregate stays small: k distinct frequencies require about k * k / 2 orders.
    """
    value_counts = (
        features.groupBy("frequency")
        .agg(expr("count(*) AS customers"))
        .selectExpr(
            "*",
            "2 * sum(customers) OVER (ORDER BY frequency) - sum(customers) OVER () AS past_middle",
        )
        .selectExpr(
            f"2 * least(frequency, {cap}) AS ticks",
            "customers",
            "(min(if(past_middle >= 0, frequency, NULL)) OVER ()"
            " + min(if(past_middle > 0, frequency, NULL)) OVER ()) / 2 AS median_frequency",
        )
    )
    return (
        _histogram(value_counts, ["median_frequency"], bins, ticks_per_unit=2)
        .select("bin_no", "bin_left", "bin_right", "customers", "median_frequency")
        .orderBy("bin_no")
    )


def revenue_box_stats(
    features: DataFrame, segments: Sequence[str] = KEY_SEGMENTS, reach: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of log revenue for each of ``segments``.

    Each whisker extends to the furthest value within ``reach`` times the interquartile range (IQR) of
    the box, and never ends inside the box.
    """
    filtered = features.filter(col("segment").isin(*segments))
    log_revenue = materialize(
        filtered.selectExpr("segment", "customer_id", "log1p(monetary) AS value"),
        "log-revenue",
    )
    quartiles = {
        f"q{n}": percentile_cuts(f"_q{n}_cuts", ("value", "customer_id"), 25 * n)
        for n in (1, 2, 3)
    }
    is_inlier = f"value BETWEEN q1 - {reach} * (q3 - q1) AND q3 + {reach} * (q3 - q1)"
    return (
        with_cuts(log_revenue, [cuts for cuts, _ in quartiles.values()], by=["segment"])
        .withColumns({name: quartile for name, (_, quartile) in quartiles.items()})
        .groupBy("segment", *quartiles)
        .agg(
            expr("count(*) AS customers"),
            expr(f"least(q1, min(value) FILTER (WHERE {is_inlier})) AS whisker_low"),
            expr(
                f"greatest(q3, max(value) FILTER (WHERE {is_inlier})) AS whisker_high"
            ),
            expr(f"count_if(NOT {is_inlier}) AS outliers"),
        )
        .select(
            "segment",
            "customers",
            *quartiles,
            "whisker_low",
            "whisker_high",
            "outliers",
        )
    )
