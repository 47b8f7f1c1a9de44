"""Tests for report rounding, label boundaries and sort order, using hand-built feature rows."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from tests.support.compare import collect_column_by_key, collect_rows
from tests.support.tables import make_df, make_line
from tillwise import customer_features, schemas
from tillwise.functions.exact import RoundingMode, mean
from tillwise.operators import (
    audiences,
    concentration,
    distributions,
    playbook,
    profiles,
    questions,
)
from tillwise.plans import insights, lifecycle, retention
from tillwise.policy import SEGMENTS
from tillwise.sources.tables import read_table


def customers(spark, columns: str, *rows: tuple, **defaults):
    """Build a features DataFrame with IDs from 1, ``columns`` filled from ``rows`` and ``defaults`` on every row."""
    features = [
        {
            "customer_id": customer_id,
            **defaults,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for customer_id, row in enumerate(rows, start=1)
    ]
    return make_df(
        spark,
        [row | {"monetary": Decimal(row.get("monetary", 0))} for row in features],
        schemas.FEATURES_SCHEMA,
    )


def labels(df, column):
    return [
        label
        for _, label in sorted(collect_column_by_key(df, "customer_id", column).items())
    ]


@pytest.mark.parametrize(
    ("amounts", "away", "even"),
    [
        (["1.005"], 1.01, 1.0),
        (["2.67", "2.68"], 2.68, 2.68),
        (["1.005"] * 999 + ["1.0049"], 1.0, 1.0),
    ],
)
def test_mean_rounds_exact_decimal_value(spark, amounts, away, even):
    features_df = customers(spark, "monetary", *zip(amounts))
    assert features_df.select(
        mean("monetary", 2), mean("monetary", 2, halves=RoundingMode.TO_EVEN)
    ).first() == (away, even)


def test_reports_handle_amounts_that_overflow_decimal_division(spark):
    features_df = customers(
        spark,
        "monetary dependency_score",
        (10**30, 1.0),
        (3 * 10**30, 0.0),
        segment="Lost",
    )
    candidate = questions.promo_sunset_candidates(features_df).first()
    assert (candidate.avg_revenue, candidate.at_risk_revenue) == pytest.approx(
        (2e30, 2e30)
    )
    assert profiles.segment_profile(features_df).first().revenue_share_pct == 100
    assert [
        row.pct_revenue for row in concentration.pareto_with_ties(features_df).collect()
    ] == [75, 100]


def test_at_risk_revenue_is_total_times_mean_dependency(spark):
    features_df = customers(spark, "monetary dependency_score", (101, 1.0), (300, 0.0))
    assert questions.promo_sunset_candidates(features_df).first().at_risk_revenue == 201


def test_rollout_phase_boundaries(spark):
    cases = [
        (0.8, "299.9999"),
        (0.8, 300),
        (0.7999, 1),
        (0.6, 599),
        (0.6, 600),
        (0.4, 1),
        (0.3999, 1),
    ]
    phases = questions.promo_rollout_phases(
        customers(spark, "dependency_score monetary", *cases)
    ).collect()
    assert [(row.rollout_phase[:7], row.customers) for row in phases] == [
        ("No chan", 1),
        ("Phase 1", 1),
        ("Phase 2", 3),
        ("Phase 3", 2),
    ]


def test_promo_sunset_action_boundaries(spark):
    cases = [
        ("a", 0.7001, 4, 0),
        ("b", 0.7, 4, 501),
        ("c", 0.8, 5, 500),
        ("d", 0.4, 1, 900),
        ("e", 0.3999, 1, 0),
    ]
    candidates_df = questions.promo_sunset_candidates(
        customers(spark, "segment dependency_score frequency monetary", *cases)
    )
    actions = {
        segment: action.split()[1]
        for segment, action in collect_column_by_key(
            candidates_df, "segment", "promo_action"
        ).items()
    }
    assert actions == {
        "a": "Phase",
        "b": "Reduce",
        "c": "Monitor",
        "d": "Monitor",
        "e": "Maintain",
    }


def test_high_value_warning_boundaries(spark):
    cases = [(91, 0.9, 0.9), (90, 0.7001, 0.9), (None, 0.7, 0.3001), (90, 0.7, 0.3)]
    features_df = customers(
        spark, "recency dependency_score return_rate", *cases, value_tier="High"
    )
    flags = labels(questions.high_value_warnings(features_df), "risk_flag")
    assert flags == ["Long-Inactive High Value", "Promo Dependent", "High Returner"]


def test_audience_thresholds_use_unrounded_spend(spark):
    at_risk_df = customers(
        spark,
        "monetary",
        ("1000.0001",),
        (1000,),
        ("500.0001",),
        (500,),
        segment="At Risk",
    )
    assert [
        action[5] for action in labels(audiences.winback_list(at_risk_df), "action")
    ] == ["1", "2", "2", "3"]
    lost_df = customers(
        spark,
        "dependency_score monetary",
        (0.7001, 999),
        (0.7, "300.0001"),
        (0.7, 300),
        segment="Lost",
    )
    recommendations = labels(audiences.lost_sunset_list(lost_df), "recommendation")
    assert recommendations == ["Phase Out Now", "Last-Chance Offer", "Suppress"]


def test_full_customer_spend_is_attributed_to_each_country_meeting_min_size(spark):
    features_df = customers(spark, "monetary", *[(100,)] * 10, dependency_score=0.4)
    country_sizes = {"four": 4, "five": 5, None: 9, "ten": 10}
    lines_df = make_df(
        spark,
        [
            make_line(n + 1, country=country)
            for country, size in country_sizes.items()
            for n in range(size)
        ]
        * 2,
    )
    demand_df = questions.country_demand(features_df, lines_df).select(
        "country", "total_revenue", "demand_type"
    )
    assert demand_df.collect() == [("ten", 1000, "Mixed")]
    assert [
        row.country
        for row in questions.country_opportunity(features_df, lines_df).collect()
    ] == ["five", "ten", None]


def test_pareto_curves_differ_on_ties(spark):
    features_df = customers(spark, "monetary", (50,), (20,), (20,), (10,))
    assert labels(concentration.pareto_curve(features_df), "cum_pct_revenue") == [
        50,
        70,
        90,
        100,
    ]
    assert [
        row.pct_revenue for row in concentration.pareto_with_ties(features_df).collect()
    ] == [50, 90, 90, 100]
    assert concentration.pareto_threshold(features_df).first() == (3, 75)
    assert concentration.pareto_threshold(features_df, revenue_pct=70).first() == (
        2,
        50,
    )


def test_frequency_histogram_matches_numpy(spark):
    frequencies = [0, 1, 1, 3, 3, 6, 15, 29, 30, 400]
    bins = collect_rows(
        distributions.frequency_histogram(
            customers(spark, "frequency", *zip(frequencies))
        )
    )
    counts, edges = np.histogram(np.minimum(frequencies, 30), bins=40)
    assert [row["customers"] for row in bins] == list(counts)
    assert [row["bin_left"] for row in bins] == pytest.approx(edges[:-1])
    assert {row["median_frequency"] for row in bins} == {4.5}


def test_executive_kpis_weight_segments_equally(spark):
    # One year's profile of a shop with 4,334 customers: revenue, dependency and satisfaction per segment.
    segment_metrics = [
        (5846872.22, 0.35, 0.60),
        (1767266.81, 0.19, 0.70),
        (185939.58, 0.42, 0.33),
        (56039.43, 0.96, 0.09),
        (72777.00, 0.33, 0.64),
        (216310.09, 0.18, 0.63),
        (228270.21, 0.14, 0.42),
        (394277.31, 0.13, 0.10),
    ]
    profile_df = spark.createDataFrame(
        segment_metrics, ["total_revenue", "avg_dependency", "pct_satisfied"]
    )
    kpis = playbook.executive_kpis(spark.range(4334), profile_df).first()
    assert tuple(kpis) == (
        4334,
        8767752.65,
        pytest.approx(0.3375),
        pytest.approx(43.875),
    )


@pytest.fixture(scope="module")
def sample_features(spark, sample_dir):
    return customer_features(read_table(spark, sample_dir, "invoice_lines"))


@pytest.mark.parametrize(
    ("report", "key"),
    [
        (questions.loyalty_classes, lambda row: -row.avg_revenue),
        (questions.loyal_revenue_quintiles, lambda row: row.revenue_quintile),
        (questions.value_tier_profile, lambda row: -row.avg_revenue),
        (questions.high_value_warnings, lambda row: -row.lifetime_revenue),
        (questions.promo_sunset_candidates, lambda row: -row.at_risk_revenue),
        (questions.segment_priorities, lambda row: row.retention_priority),
        (audiences.champions_list, lambda row: -row.lifetime_revenue),
        (audiences.winback_list, lambda row: -row.revenue),
        (profiles.segment_profile, lambda row: SEGMENTS.index(row.segment)),
        (profiles.segment_overview, lambda row: row.display_order),
        (profiles.rf_density, lambda row: -row.r_score),
    ],
)
def test_reports_are_sorted(sample_features, report, key):
    keys = [key(row) for row in report(sample_features).collect()]
    assert len(keys) > 2
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (insights.country_demand, lambda row: -row.total_revenue),
        (lifecycle.cohort_retention, lambda row: (row.cohort_month, row.month_number)),
        (retention.promo_revenue_exposure, lambda row: row.exposure),
    ],
)
def test_query_results_are_sorted(spark, sample_dir, query, key):
    keys = [key(row) for row in query(spark, sample_dir).collect()]
    assert len(keys) > 2
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    "orders", [[["10.00"], ["10.01"]], [["10", "10", "10.01"], ["10", "10", "10.02"]]]
)
def test_avg_order_value_rounds_half_cent_up(spark, orders):
    lines = [
        make_line(customer_id, f"{invoice_no}", unit_price=price)
        for customer_id, prices in enumerate(orders)
        for invoice_no, price in enumerate(prices)
    ]
    assert (
        questions.kpi_summary(customer_features(make_df(spark, lines)))
        .first()
        .avg_order_value
        == 10.01
    )
