"""Forecast each customer's churn risk and revenue for the next period.

The last ``horizon`` days before the snapshot are held out for testing, starting at the *cutoff*.
Training examples are built the same way one horizon earlier, so their labels are known by the
cutoff. No data from the cutoff onwards leaks into a feature or a training label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, expr, greatest, lit

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import collect_as_literals
from tillwise.functions.times import add_days, full_days_between
from tillwise.models.regression import (
    ModelRun,
    compute_roc_auc,
    fit_least_squares,
    fit_logistic,
)
from tillwise.operators.totals import snapshot_date
from tillwise.sources.scratch import materialize

HORIZON_DAYS = 90

FEATURES = {
    "log_days_quiet": "log1p(days_quiet)",
    "years_quiet": "least(days_quiet / 365, 5)",
    "log_tenure": "log1p(tenure_days)",
    "log_visits": "log1p(visits)",
    "log_prior_visits": "log1p(prior_visits)",
    "log_revenue": "log1p(past_revenue)",
    "log_prior_revenue": "log1p(prior_revenue)",
    "log_missed_visits": "log1p(days_quiet * (visits - 1) / (tenure_days - days_quiet + 30))",
}


def holdout_cutoff(sales: DataFrame, horizon: int = HORIZON_DAYS) -> Column:
    """Return the timestamp ``horizon`` days before the snapshot as a literal column."""
    return collect_as_literals(
        snapshot_date(sales).select(add_days("snapshot", -horizon).alias("cutoff"))
    )["cutoff"]


def _build_train_test_sets(
    sales: DataFrame, cutoff: Column, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Build per-customer features and labels as of one horizon before the cutoff (train) and as of the cutoff (test)."""
    period = f"INTERVAL '{horizon}' DAY"
    # Align daily buckets to the cutoff's time of day so that none straddles a period boundary.
    visits = (
        sales.filter("invoice_date IS NOT NULL")
        .withColumn("cutoff", cutoff)
        .groupBy(
            "customer_id",
            "cutoff",
            expr("date(invoice_date - (cutoff - CAST(date(cutoff) AS TIMESTAMP_NTZ)))"),
        )
        .agg(expr("max(invoice_date) AS at"), expr("sum(revenue) AS revenue"))
    )
    in_history = "at < origin"
    in_prior_period = f"at < origin AND at >= origin - {period}"
    in_label_period = f"at >= origin AND at < origin + {period}"
    examples = (
        visits.selectExpr(
            "*",
            f"stack(2, true, cutoff - {period}, false, cutoff) AS (for_training, origin)",
        )
        .groupBy("customer_id", "for_training", "origin")
        .agg(
            full_days_between(f"max(if({in_history}, at, NULL))", "origin").alias(
                "days_quiet"
            ),
            full_days_between(f"min(if({in_history}, at, NULL))", "origin").alias(
                "tenure_days"
            ),
            expr(f"count_if({in_history}) AS visits"),
            expr(f"count_if({in_prior_period}) AS prior_visits"),
            money_sum("revenue", in_history).alias("past_revenue"),
            money_sum("revenue", in_prior_period).alias("prior_revenue"),
            money_sum("revenue", in_label_period).alias("actual_revenue"),
            expr(f"int(count_if({in_label_period}) = 0) AS churned"),
        )
        .filter("visits > 0")
        .withColumns({name: expr(formula) for name, formula in FEATURES.items()})
    )
    materialized = materialize(examples, "forecast-examples")
    return materialized.filter("for_training"), materialized.filter("NOT for_training")


def _fit_churn_model(train_df: DataFrame, horizon: int) -> Column:
    """Fit the churn model and return its probability column.

    If there is too little history to train on, fall back to a probability that increases with days of inactivity.
    """
    model = fit_logistic(train_df, list(FEATURES), "churned")
    probability = (
        model.probability() if model else expr(f"days_quiet / (days_quiet + {horizon})")
    )
    return probability.alias("churn_probability")


def _fit_revenue_model(train_df: DataFrame) -> Column:
    """Fit the revenue model and return its prediction column.

    If there is too little history to train on, fall back to the prior period's revenue.
    """
    model = fit_least_squares(train_df, list(FEATURES), "log1p(actual_revenue)")
    prediction = (
        expm1(greatest(model.value(), lit(0.0)))
        if model
        else expr("double(prior_revenue)")
    )
    return prediction.alias("predicted_revenue")


def predict_churn_risk(sales: DataFrame, horizon: int = HORIZON_DAYS) -> ModelRun:
    """Predict each customer's probability of no purchase in the holdout period. The baseline is days of inactivity."""
    train_df, test_df = _build_train_test_sets(
        sales, holdout_cutoff(sales, horizon), horizon
    )
    scores = test_df.select(
        "customer_id", "days_quiet", "churned", _fit_churn_model(train_df, horizon)
    )
    score_exprs = {
        "model_auc": "churn_probability",
        "baseline_auc": "log1p(days_quiet)",
    }
    return ModelRun(scores, compute_roc_auc(scores, "churned", score_exprs))


def predict_future_revenue(sales: DataFrame, horizon: int = HORIZON_DAYS) -> ModelRun:
    """Predict each customer's revenue in the holdout period. The baseline is their prior-period revenue.

    The model minimises the squared error of ``log(1 + revenue)``, so it predicts a typical value
    rather than the mean.
    """
    train_df, test_df = _build_train_test_sets(
        sales, holdout_cutoff(sales, horizon), horizon
    )
    scores = test_df.select(
        "customer_id", "prior_revenue", "actual_revenue", _fit_revenue_model(train_df)
    )
    errors = scores.selectExpr(
        "avg(pow(log1p(predicted_revenue) - log1p(actual_revenue), 2)) AS model_error",
        "avg(pow(log1p(prior_revenue) - log1p(actual_revenue), 2)) AS baseline_error",
    )
    return ModelRun(scores, errors.collect()[0].asDict())


def customer_outlook(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast churn and revenue for the period after the snapshot, training on all sales with no holdout."""
    train_df, scoring_df = _build_train_test_sets(
        sales, holdout_cutoff(sales, horizon=0), horizon
    )
    forecasts = [_fit_churn_model(train_df, horizon), _fit_revenue_model(train_df)]
    return scoring_df.select("customer_id", "days_quiet", "prior_revenue", *forecasts)
