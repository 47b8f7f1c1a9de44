"""Predict which customers will reach the High value tier from their behaviour in the first weeks."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get, stddev_pop, when

from tillwise.functions.exact import money_sum
from tillwise.models.regression import ModelRun, compute_roc_auc, fit_logistic
from tillwise.operators.cleaning import IS_RETURN, IS_SALE
from tillwise.operators.features import value_tier
from tillwise.operators.joins import salted_join
from tillwise.operators.totals import is_promo_month, tenure, with_snapshot
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.scratch import materialize

FEATURES = {
    "log_revenue": "log1p(early_revenue)",
    "log_revenue_squared": "pow(log1p(early_revenue), 2)",
    "log_buying_days": "log1p(buying_days)",
    "log_lines": "log1p(sale_rows)",
    "log_units": "log1p(units)",
    "return_share": "return_rows / (sale_rows + return_rows)",
    "promo_share": "promo_rows / sale_rows",
}


def _aggregate_by_customer_time(cleaned: DataFrame, policy: Policy) -> DataFrame:
    """Aggregate sales and returns by customer and invoice timestamp. Null timestamps form their own group."""
    return (
        cleaned.groupBy("customer_id", "invoice_date")
        .agg(
            expr(f"count_if({IS_SALE}) AS sale_rows"),
            expr(f"count_if({IS_RETURN}) AS return_rows"),
            expr(f"sum(if({IS_SALE}, quantity, 0)) AS units"),
            money_sum("revenue", IS_SALE).alias("revenue"),
        )
        .withColumn(
            "promo_rows", when(is_promo_month(policy), col("sale_rows")).otherwise(0)
        )
    )


def _label_customers(
    activity: DataFrame, mature_days: int, policy: Policy
) -> DataFrame:
    """Return each buyer's ``first_purchase`` and ``is_high`` label, which is null below ``mature_days`` of tenure."""
    totals = (
        activity.filter("sale_rows > 0")
        .groupBy("customer_id")
        .agg(
            expr("min(invoice_date) AS first_purchase"),
            expr("max(invoice_date) AS last_purchase"),
            expr("sum(revenue) AS monetary"),
        )
    )
    return value_tier(
        tenure(with_snapshot(materialize(totals, "buyers"))), policy
    ).selectExpr(
        "customer_id",
        "first_purchase",
        f"if(tenure_days >= {mature_days}, int(value_tier = 'High'), NULL) AS is_high",
    )


def _with_early_totals(
    activity: DataFrame, customers: DataFrame, early_days: int
) -> DataFrame:
    """Aggregate each customer's activity dated before their first purchase plus ``early_days``."""
    sum_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in ("sale_rows", "return_rows", "promo_rows", "units", "revenue")
    ]
    return (
        salted_join(activity, customers, "customer_id")
        .filter(f"invoice_date < first_purchase + INTERVAL '{early_days}' DAY")
        .groupBy("customer_id", "is_high", expr("date(invoice_date)"))
        .agg(*sum_exprs)
        .groupBy("customer_id", "is_high")
        .agg(*sum_exprs, expr("count_if(sale_rows > 0) AS buying_days"))
        .withColumnRenamed("revenue", "early_revenue")
    )


def predict_early_high_value(
    cleaned: DataFrame,
    early_days: int = 30,
    mature_days: int = 180,
    folds: int = 3,
    policy: Policy = DEFAULT_POLICY,
) -> ModelRun:
    """Predict each customer's probability of reaching the High tier using only their first ``early_days``.

    Labels come from customers with at least ``mature_days`` of tenure. All predictions are out-of-fold,
    which prevents label leakage. The report compares the model with an early-revenue baseline and gives
    each feature's effect on the log-odds per standard deviation.
    """
    activity = materialize(_aggregate_by_customer_time(cleaned, policy), "moments")
    early_totals = _with_early_totals(
        activity, _label_customers(activity, mature_days, policy), early_days
    )
    column_exprs = {**FEATURES, "fold": f"int(pmod(xxhash64(customer_id), {folds}))"}
    examples = materialize(
        early_totals.withColumns(
            {name: expr(formula) for name, formula in column_exprs.items()}
        ),
        "early",
    )

    labelled = examples.filter("is_high IS NOT NULL")
    models = [
        fit_logistic(labelled.filter(f"fold != {fold}"), list(FEATURES), "is_high")
        for fold in range(folds)
    ]
    fallback_probability = expr("log_revenue / (log_revenue + 10)")
    probability = get(
        array(
            *[
                model.probability() if model else fallback_probability
                for model in models
            ]
        ),
        "fold",
    )
    scores = examples.select(
        "customer_id", "early_revenue", "is_high", probability.alias("high_probability")
    )

    score_exprs = {
        "model_auc": "high_probability",
        "baseline_auc": "log1p(early_revenue)",
    }
    report = compute_roc_auc(scores, "is_high", score_exprs)
    stddevs = labelled.agg(
        *[stddev_pop(name).alias(name) for name in FEATURES]
    ).collect()[0]
    for name in FEATURES:
        weights = [model.weights[name] for model in models if model]
        report[f"effect_of_{name}"] = (
            fmean(weights) * stddevs[name] if weights else None
        )
    return ModelRun(scores, report)
