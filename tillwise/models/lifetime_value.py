"""Customer lifetime value: expected purchase days multiplied by expected spend per purchase day.

Unlike the regression in ``forecasts``, which predicts a typical spend, these estimates are means.
They can be summed into a budget for a segment or for the whole business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.literals import collect_as_literals
from tillwise.models.repeat_buying import PARAMETERS, repeat_buying
from tillwise.sources.scratch import materialize


def expected_visits(fitted_df: DataFrame, horizon: int) -> DataFrame:
    """Add the expected number of purchase days in the next ``horizon`` days to the ``repeat_buying`` output.

    The expectation is the sum over k of the probability that a customer would buy more than k times
    and does not churn after any of the first k purchases. The series is truncated far enough into the
    negative binomial tail that the remaining terms are negligible. It is evaluated once per distinct
    combination of repeat count and customer age.
    """
    max_k_sql = "int(ceil((shape * pace + 10 * sqrt(shape * pace) + 30) / (1 - pace)))"
    next_log_pmf_sql = "term.log_exactly + ln((shape + k) / (k + 1) * pace)"
    series_sql = f"""
        aggregate(
            sequence(0, {max_k_sql}),
            struct(shape * log1p(-pace) AS log_exactly, 1 - pow(1 - pace, shape) AS more, 1D AS stays, 0D AS total),
            (term, k) -> struct(
                {next_log_pmf_sql} AS log_exactly,
                term.more - exp({next_log_pmf_sql}) AS more,
                term.stays * (loyalty + k) / (a + loyalty + k) AS stays,
                term.total + greatest(term.more, 0) * term.stays AS total),
            term -> term.total)"""
    distinct_inputs_df = (
        fitted_df.select("repeats", "age_days", *PARAMETERS)
        .distinct()
        .repartition(fitted_df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            "r + repeats AS shape",
            f"{horizon} / (alpha + age_days + {horizon}) AS pace",
            "b + repeats AS loyalty",
        )
    )
    if_alive_df = materialize(
        distinct_inputs_df.selectExpr(
            "repeats", "age_days", f"{series_sql} AS if_alive"
        ),
        "visits-if-alive",
    )
    return fitted_df.join(if_alive_df, ["repeats", "age_days"]).selectExpr(
        "*", "p_alive * if_alive AS expected_visits"
    )


def estimate_daily_spend(visits_df: DataFrame) -> DataFrame:
    """Estimate each customer's spend per purchase day, shrunk towards the population mean.

    Customers with fewer purchase days are shrunk more. The weight is the Buhlmann credibility factor,
    based on the ratio of within-customer to between-customer variance.
    """
    customer_stats_df = visits_df.groupBy("customer_id").agg(
        expr("count(*) AS n"),
        expr("avg(spend) AS own"),
        expr("count(*) * var_pop(spend) AS squares"),
    )
    customer_stats_df = materialize(customer_stats_df, "spend-per-visit")
    within_var_sql = "coalesce(try_divide(sum(squares), sum(n - 1)), 0)"
    population_stats_df = customer_stats_df.selectExpr(
        "avg(own) AS usual",
        f"{within_var_sql} AS within",
        f"greatest(var_pop(own) - {within_var_sql} * avg(1 / n), 0) AS among",
    )
    credibility_sql = "coalesce(try_divide(n * among, n * among + within), 0)"
    return customer_stats_df.withColumns(
        collect_as_literals(population_stats_df)
    ).selectExpr(
        "customer_id", f"usual + {credibility_sql} * (own - usual) AS spend_per_visit"
    )


def lifetime_value(sales_df: DataFrame, horizon: int = 365) -> DataFrame:
    """Return each customer's expected purchase days, spend per day and revenue over the next ``horizon`` days."""
    visits_df = (
        sales_df.filter("invoice_date IS NOT NULL")
        .groupBy(
            "customer_id",
            expr("CAST(date(invoice_date) AS TIMESTAMP_NTZ) AS invoice_date"),
        )
        .agg(expr("double(coalesce(sum(revenue), 0)) AS spend"))
    )
    visits_df = materialize(visits_df, "visits")
    return (
        expected_visits(repeat_buying(visits_df), horizon)
        .join(estimate_daily_spend(visits_df), "customer_id")
        .selectExpr(
            "customer_id",
            "p_alive",
            "expected_visits",
            "spend_per_visit",
            "expected_visits * spend_per_visit AS expected_revenue",
        )
    )
