"""Tests for model features and labels, holdout performance and data leakage."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import run_reference_sql
from tests.support.tables import make_df, stored_rows, write_input_tables
from tillwise.models import lifetime_value, repeat_buying, uplift
from tillwise.plans import inputs, predictions


def load_sales_and_cutoff(folder):
    """Return sales with a non-null invoice date and the cutoff 90 days before the snapshot date."""
    sales_pdf = pd.DataFrame(run_reference_sql(folder, "sales")).dropna(
        subset="invoice_date"
    )
    return sales_pdf, sales_pdf["invoice_date"].max() - timedelta(89)


def to_pandas_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def spend(sales_pdf, customer_ids):
    return list(
        sales_pdf.groupby("customer_id")["revenue"]
        .sum()
        .reindex(customer_ids, fill_value=0)
    )


def auc(scores, labels):
    n_positive = labels.sum()
    return (
        scores.astype(float).rank()[labels == 1].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * (len(labels) - n_positive))


def mean_squared_log_error(predicted, actual):
    return np.mean(
        (np.log1p(np.array(predicted, float)) - np.log1p(np.array(actual, float))) ** 2
    )


def report(folder, name):
    return json.loads((folder / f"{name}.json").read_text())


def test_churn_model_auc_is_on_par_with_recency_baseline(spark, sample_dir, tmp_path):
    scores = to_pandas_by_customer(
        predictions.churn_risk_model(spark, sample_dir, str(tmp_path))
    )
    model_auc = auc(scores["churn_probability"], scores["churned"])
    baseline_auc = auc(scores["days_quiet"], scores["churned"])
    assert scores["churn_probability"].between(0, 1).all()
    assert model_auc > baseline_auc - 0.01
    expected = {"model_auc": model_auc, "baseline_auc": baseline_auc}
    assert report(tmp_path, "churn_risk_model") == pytest.approx(expected, abs=1e-3)


def test_revenue_model_outperforms_prior_period_baseline(spark, sample_dir, tmp_path):
    scores = to_pandas_by_customer(
        predictions.future_revenue_model(spark, sample_dir, str(tmp_path))
    )
    model_error = mean_squared_log_error(
        scores["predicted_revenue"], scores["actual_revenue"]
    )
    baseline_error = mean_squared_log_error(
        scores["prior_revenue"], scores["actual_revenue"]
    )
    assert (scores["predicted_revenue"] >= 0).all()
    assert model_error < 0.9 * baseline_error
    assert report(tmp_path, "future_revenue_model") == pytest.approx(
        {"model_error": model_error, "baseline_error": baseline_error}
    )


def test_high_value_model_outperforms_early_revenue_baseline(
    spark, sample_dir, tmp_path
):
    scores = to_pandas_by_customer(
        predictions.high_value_early_model(spark, sample_dir, str(tmp_path))
    )
    labelled = scores.dropna(subset="is_high")
    assert scores["high_probability"].between(0, 1).all()
    assert auc(labelled["high_probability"], labelled["is_high"]) > auc(
        labelled["early_revenue"], labelled["is_high"]
    )
    assert report(tmp_path, "high_value_early_model")["effect_of_log_buying_days"] > 0


def reference_log_likelihood(histories, r, alpha, a, b):
    total = 0
    for x, t_x, age in histories:
        log_alive = -(r + x) * math.log(alpha + age)
        log_churned = (
            math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + t_x)
            if x
            else -math.inf
        )
        total += (
            math.lgamma(r + x)
            - math.lgamma(r)
            + r * math.log(alpha)
            + np.logaddexp(log_alive, log_churned)
        )
        total += (
            math.lgamma(a + b)
            + math.lgamma(b + x)
            - math.lgamma(b)
            - math.lgamma(a + b + x)
        )
    return total / len(histories)


def test_bg_nbd_fit_recovers_simulation_parameters(spark):
    rng = np.random.default_rng(4)
    histories = []
    for age in rng.integers(20_000, 70_000, 20_000):
        purchase_times = np.sort(
            rng.uniform(0, age, rng.poisson(rng.gamma(0.8, 1 / 4000) * age))
        )
        observed_times = purchase_times[: rng.geometric(rng.beta(1.2, 4))]
        histories.append(
            {
                "repeats": len(observed_times),
                "last_day": int(observed_times.max(initial=0)),
                "age_days": int(age),
            }
        )
    fitted_params = repeat_buying.fit_parameters(
        make_df(spark, histories, dict.fromkeys(histories[0], "bigint"))
    )
    assert fitted_params == pytest.approx(
        {"r": 0.8, "alpha": 4000, "a": 1.2, "b": 4}, rel=0.12
    )


@pytest.mark.parametrize(("repeats", "age_days"), [(0, 10), (4, 300), (200, 400)])
def test_expected_visits_match_monte_carlo_simulation(spark, repeats, age_days):
    r, alpha, a, b = 0.5, 30.0, 0.9, 6.0
    rng = np.random.default_rng(6)
    visits_without_churn = rng.poisson(
        365 * rng.gamma(r + repeats, 1 / (alpha + age_days), 400_000)
    )
    simulated_mean = np.minimum(
        visits_without_churn, rng.geometric(rng.beta(a, b + repeats, 400_000))
    ).mean()
    customer = {
        "repeats": repeats,
        "age_days": age_days,
        "r": r,
        "alpha": alpha,
        "a": a,
        "b": b,
        "p_alive": 0.5,
    }
    result_df = lifetime_value.expected_visits(
        make_df(spark, [customer], dict.fromkeys(customer, "double")), horizon=365
    )
    assert result_df.first().expected_visits == pytest.approx(
        0.5 * simulated_mean, rel=0.01
    )


def test_expected_visits_for_daily_buyer_are_not_truncated_at_horizon(spark):
    r, alpha, a, b = 0.5, 30.0, 0.9, 6.0
    rng = np.random.default_rng(6)
    visits_without_churn = rng.poisson(
        365 * rng.gamma(r + 730, 1 / (alpha + 738), 2_000_000)
    )
    simulated_mean = np.minimum(
        visits_without_churn, rng.geometric(rng.beta(a, b + 730, 2_000_000))
    ).mean()
    customer = {
        "repeats": 730,
        "age_days": 738,
        "r": r,
        "alpha": alpha,
        "a": a,
        "b": b,
        "p_alive": 1,
    }
    result_df = lifetime_value.expected_visits(
        make_df(spark, [customer], dict.fromkeys(customer, "double")), horizon=365
    )
    assert result_df.first().expected_visits == pytest.approx(simulated_mean, rel=0.002)


def test_uplift_model_identifies_persuadable_customers(spark):
    # High spenders repurchase regardless of treatment; low spenders repurchase only when sent a message.
    customers_df = spark.range(2000).selectExpr(
        "id AS customer_id", "id % 2 = 0 AS big", "id % 3 > 0 AS mailed"
    )

    def make_purchases(buyers_df, date):
        return buyers_df.selectExpr(
            "customer_id",
            f"TIMESTAMP_NTZ '{date}' AS invoice_date",
            "if(big, 900, 5) AS revenue",
        )

    sales_df = make_purchases(customers_df, "2011-01-01").union(
        make_purchases(customers_df.filter("big OR mailed"), "2011-03-05")
    )
    events_df = customers_df.selectExpr(
        "customer_id",
        "customer_id AS event_id",
        "customer_id AS message_id",
        "'Hello' AS campaign",
        "if(mailed, 'sent', 'held_out') AS event_type",
        "TIMESTAMP_NTZ '2011-03-01' AS event_time",
    )
    result = uplift.campaign_uplift(
        events_df,
        sales_df.union(
            make_purchases(customers_df.filter("customer_id = 0"), "2011-05-01")
        ),
    )
    advice_counts_df = (
        result.scores.join(customers_df, "customer_id").groupBy("big", "advice").count()
    )
    assert sorted(advice_counts_df.collect()) == [
        (False, "keep_offers", 1000),
        (True, "stop_offers", 1000),
    ]
    assert (result.report["lift_if_kept"], result.report["lift_if_stopped"]) == (1, 0)


def test_stop_list_flags_only_campaigns_without_uplift(spark):
    customers_df = spark.range(4000).selectExpr(
        "id AS customer_id",
        "if(id % 2 = 0, 'Works', 'Idle') AS campaign",
        "id % 3 > 0 AS mailed",
    )

    def make_purchases(condition, date):
        buyers_df = customers_df.filter(condition)
        return buyers_df.selectExpr(
            "customer_id", f"TIMESTAMP_NTZ '{date}' AS invoice_date", "5 AS revenue"
        )

    repurchase_condition = (
        "customer_id % 5 = 0 OR (mailed AND campaign = 'Works' AND customer_id % 5 = 1)"
    )
    sales_df = make_purchases("true", "2011-01-01").union(
        make_purchases(repurchase_condition, "2011-03-05")
    )
    events_df = customers_df.selectExpr(
        "*",
        "customer_id AS event_id",
        "customer_id AS message_id",
        "if(mailed, 'sent', 'held_out') AS event_type",
        "TIMESTAMP_NTZ '2011-03-01' AS event_time",
    )
    assignments_df = customers_df.selectExpr(
        "customer_id",
        "'Lost' AS segment",
        "posexplode(array('Works', 'Idle', 'New', NULL)) AS (campaign_no, title)",
    )
    sales_df = sales_df.union(make_purchases("customer_id = 0", "2011-05-01"))
    result = uplift.campaign_stop_list(
        assignments_df, events_df, sales_df, min_uplift=0.1
    )
    assert set(result.scores.groupBy("title", "advice").count().collect()) == {
        ("Works", "keep_offers", 4000),
        ("Idle", "stop_offers", 4000),
        ("New", "untested", 4000),
        (None, "untested", 4000),
    }
    assert result.report["lift_if_stopped"] < 0.1 < result.report["lift_if_kept"]


def test_holdout_lift_is_lower_for_stop_offers_group(spark, data_folder, tmp_path):
    scores = to_pandas_by_customer(
        predictions.campaign_uplift_model(spark, data_folder("sf0.1"), str(tmp_path))
    )
    lifts = report(tmp_path, "campaign_uplift_model")
    assert set(scores["advice"]) == {"keep_offers", "stop_offers"}
    assert lifts["lift_if_stopped"] < lifts["lift_of_all"] < lifts["lift_if_kept"]


@pytest.mark.parametrize(
    ("model", "rows"),
    [
        (predictions.rfm_clusters, 1),
        (predictions.repeat_buying_model, 1),
        (predictions.churn_risk_model, 0),
        (predictions.future_revenue_model, 0),
        (predictions.high_value_early_model, 1),
        (predictions.product_recommendations, 0),
        (predictions.campaign_uplift_model, 1),
        (predictions.customer_lifetime_value, 1),
    ],
)
def test_models_handle_empty_and_single_sale_inputs(spark, data_folder, model, rows):
    assert model(spark, data_folder("empty")).isEmpty()
    assert (
        model(spark, data_folder("single_sale")).drop("is_high").dropna().count()
        == rows
    )
