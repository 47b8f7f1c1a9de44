"""Tests for cleaning, features, scoring and segmentation against hand-computed expected values."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, collect_column_by_key, collect_rows
from tests.support.tables import day, make_df, make_line
from tillwise import Policy, SegmentRule, customer_features, schemas
from tillwise.operators import cleaning, scoring, tiled_rfm
from tillwise.policy import SCORE_RANGE, scores_at_least
from tillwise.sources.tables import read_table

at = datetime.fromisoformat

SAMPLE_LINES = [
    make_line(1, "1001", "A1", 2, "5", at("2011-01-10 09:00")),
    make_line(1, "1001", "B2", 1, "10", at("2011-01-10 09:00")),
    make_line(1, "1002", "A1", 3, "10", at("2011-12-08 23:00")),
    make_line(1, "C1003", "A1", -2, "5", at("2011-12-20 10:00")),
    make_line(2, "1004", "A1", 1, "7.5", at("2011-12-09 12:00")),
    make_line(2, "1004", "A1", 1, "7.5", at("2011-12-09 12:00")),
    make_line(2, "1005", "post", 1, "18", at("2011-06-01 10:00")),
    make_line(2, "1006", "A1", 4, "0", at("2011-06-01 10:00")),
    make_line(2, "1007", "A1", -1, "5", at("2011-06-01 10:00")),
    make_line(None, "1008", "A1", 1, "5", at("2011-06-01 10:00")),
    make_line(3, "C1009", "A1", -1, "0", at("2011-06-01 10:00")),
    make_line(4, "c1010", None, 1, None, at("2011-03-01 12:00")),
]


def collect_sorted_by_customer(df, column):
    return [
        value
        for _, value in sorted(collect_column_by_key(df, "customer_id", column).items())
    ]


def test_cleaning_audit_accounts_for_every_line(spark):
    assert cleaning.cleaning_audit(make_df(spark, SAMPLE_LINES)).first().asDict() == {
        "raw_rows": 12,
        "anonymous": 1,
        "service_code": 1,
        "return_rows": 2,
        "unpriced": 1,
        "no_quantity": 1,
        "sale_rows": 6,
    }


def test_customer_features_match_expected_values(spark):
    features_df = customer_features(make_df(spark, SAMPLE_LINES))
    actual = features_df.orderBy("customer_id").toArrow().to_pydict()
    expected = {
        "customer_id": [1, 2, 4],
        "recency": [1, 1, 284],
        "frequency": [2, 1, 1],
        "monetary": [50, 15, 0],
        "avg_order_val": [25, 15, 0],
        "n_items": [2, 1, 0],
        "tenure_days": [334, 1, 284],
        "return_rate": [2 / (8 + 1e-9), 0, 0],
        "satisfaction_flag": [0, 0, 0],
        "dependency_score": [0.5, 1, 0],
        "value_tier": ["High", "Mid", "Low"],
        "loyal_defa": [0, 0, 0],
        "loyal_defb": [1, 1, 0],
    }
    assert {name: actual[name] for name in expected} == expected
    assert features_df.dtypes == list(schemas.FEATURES_SCHEMA.items())


def test_division_by_zero_epsilon_rounds_halfway_values_down(spark):
    lines = [
        make_line(1, str(i), invoice_date=day(320 if i < 3 else 0)) for i in range(32)
    ]
    features_df = customer_features(
        make_df(spark, [*lines, make_line(2, invoice_no=None)])
    )
    assert collect_sorted_by_customer(features_df, "dependency_score") == [0.0937, 0]
    assert collect_sorted_by_customer(features_df, "satisfaction_flag") == [
        0,
        0,
    ], "nobody is strictly below a limit of 0"


def test_quintile_scores_differ_from_ntile_for_seven_tied_customers(spark):
    lines_df = make_df(spark, [make_line(customer_id) for customer_id in range(1, 8)])
    assert collect_sorted_by_customer(customer_features(lines_df), "f_score") == [
        1,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert collect_sorted_by_customer(
        tiled_rfm.ntile_segments(tiled_rfm.rfm_base(lines_df)), "f"
    ) == [1, 1, 2, 2, 3, 4, 5]


def test_tied_recencies_share_a_score_and_null_scores_lowest(spark):
    recencies = [1, 2, 2, 4, 5, 6, 7, 8, 9, 10, None]
    customers = [
        {"customer_id": customer_id, "recency": days}
        for customer_id, days in enumerate(recencies)
    ]
    scored_df = scoring.recency_score(
        make_df(spark, customers, schemas.FEATURES_SCHEMA)
    )
    assert collect_sorted_by_customer(scored_df, "r_score") == [
        5,
        5,
        5,
        4,
        3,
        3,
        2,
        2,
        1,
        1,
        1,
    ]


def test_each_segment_rule_matches_expected_number_of_rfm_combinations(spark):
    score_rows = [
        dict(zip(scoring.SCORE_COLUMNS, scores, strict=True))
        for scores in product(SCORE_RANGE, repeat=3)
    ]
    match_counts = Counter(
        row["rule_no"]
        for row in collect_rows(
            scoring.assign_segments(make_df(spark, score_rows, schemas.FEATURES_SCHEMA))
        )
    )
    assert [match_counts[rule_no] for rule_no in range(1, 10)] == [
        20,
        24,
        18,
        8,
        6,
        9,
        0,
        14,
        26,
    ]


def test_custom_policy_changes_cleaning_features_and_segments(spark):
    policy = Policy(
        service_codes=("FEE",),
        return_prefix="R",
        promo_months=(1,),
        segment_rules=(SegmentRule("Big", m=scores_at_least(5)),),
    )
    lines = [
        make_line(1, "C1", "POST", 3),
        make_line(1, "R2", quantity=-1),
        make_line(2, "3", "fee", 99),
        make_line(2, "4"),
    ]
    features_df = customer_features(make_df(spark, lines), policy).orderBy(
        "customer_id"
    )
    assert features_df.select("monetary", "promo_orders", "segment").collect() == [
        (30, 1, "Big"),
        (10, 1, None),
    ]


def test_features_do_not_depend_on_row_order(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "invoice_lines")
    assert_same_rows(
        customer_features(lines_df.repartition(17, "stock_code")),
        collect_rows(customer_features(lines_df)),
    )


def test_normalizes_raw_column_names_and_coerces_types(spark):
    raw_df = spark.createDataFrame(
        [
            (536365, "2.0", "3/4/2011 9:05", 2.55, 17850.0, "x"),
            (536366, "NaN", "", 1.0, float("nan"), "y"),
        ],
        [
            "Invoice",
            " QUANTITY ",
            "InvoiceDate",
            "Price",
            "Customer ID",
            "Till-Point Name",
        ],
    )
    typed_df = cleaning.coerce_types(cleaning.normalize_columns(raw_df))
    assert typed_df.columns == [
        "invoice_no",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "till_point_name",
    ]
    assert typed_df.collect() == [
        ("536365", 2, at("2011-03-04 09:05"), Decimal("2.55"), 17850, "x"),
        ("536366", None, None, 1, None, "y"),
    ]


def test_strict_type_coercion_error_includes_invalid_value(spark):
    with pytest.raises(PySparkException, match="Not a valid customer_id: guest"):
        cleaning.coerce_types(
            make_df(spark, [{"customer_id": "guest"}], {"customer_id": "string"})
        ).collect()
