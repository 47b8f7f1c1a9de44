"""Tests for the scorecard, win-backs, discount ceilings, returns and send lists, against hand-computed results."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal

import pandas as pd
import pytest

from tests.support.compare import collect_column_by_key
from tests.support.tables import (
    day,
    make_event,
    make_df,
    make_line,
    stored_rows,
    write_input_tables,
)
from tillwise import schemas
from tillwise.jobs.history import HISTORY_SCHEMA
from tillwise.operators import pricing, returns, reviews
from tillwise.operators.cleaning import clean_lines, extract_sales
from tillwise.plans import lifecycle, retention

PRODUCT = {"stock_code": "A", "list_price": Decimal(10)}


def test_scorecard_metrics_for_existing_and_new_customers(spark):
    # The snapshot is day 500 and the cutoff is day 410. At the cutoff, customers 1 and 2 are Champions and 3 is At Risk.
    # The previous review used days 401 and 311, with 1 as its only Champion and 5 as its only new customer.
    order_days = {
        1: [134, 135, 200, 300, 400, 499],
        2: [10, 20, 30, 390],
        3: [1, 2, 3, 410],
        4: [50, 60],
        5: [320],
        6: [410, 440],
        7: [470],
    }
    lines = [
        make_line(customer_id, f"{offset}", invoice_date=day(offset))
        for customer_id, days in order_days.items()
        for offset in days
    ]
    scorecard = {
        row[0]: row[1:]
        for row in reviews.success_scorecard(
            extract_sales(make_df(spark, lines))
        ).collect()
    }
    assert scorecard["champion_orders_per_year"] == (2, 3.0, 3.0, True, 5.0)
    assert scorecard["at_risk_winback_rate"] == (1, 1.0, 0.12, True, 0.0)
    assert scorecard["new_customer_retention_30"] == (2, 0.5, 0.35, True, 0.0)
    assert scorecard["avg_promo_dependency"][0] == 7


def test_scorecard_has_four_null_metrics_on_empty_input(spark, data_folder):
    scorecard_df = lifecycle.success_scorecard(spark, data_folder("empty"))
    assert (
        scorecard_df.select("customers", "measured", "met", "previous").collect()
        == [(0, None, None, None)] * 4
    )


def test_winback_retention_tracks_next_order(spark):
    at_risk_period = {
        "valid_from": date(2011, 1, 1),
        "valid_to": date(2011, 7, 1),
        "segment": "At Risk",
    }
    history_df = make_df(
        spark,
        [{"customer_id": customer_id, **at_risk_period} for customer_id in range(1, 7)],
        HISTORY_SCHEMA,
    )
    # Customers 1-6: retained at full price, retained at a discount, a day too late, too recent, after the period, before it.
    orders = [
        (1, 0, 10),
        (1, 90, 10),
        (2, 5, 8),
        (2, 6, 9),
        (3, 0, 10),
        (3, 91, 10),
        (4, 150, 10),
        (4, 151, 10),
    ]
    orders += [(5, 200, 10), (6, -1, 10)]
    lines = [
        make_line(customer_id, f"{offset}", unit_price=price, invoice_date=day(offset))
        for customer_id, offset, price in orders
    ]
    result_df = reviews.winback_retention(
        history_df,
        extract_sales(make_df(spark, lines)),
        make_df(spark, [PRODUCT], schemas.PRODUCTS_SCHEMA),
    )
    assert result_df.collect() == [(date(2011, 1, 1), 6, 4, 4 / 6, 38, 3, 2, 2 / 3, 1)]


def test_discount_breach_requires_at_least_one_cent_below_price_floor(spark):
    history_df = make_df(
        spark,
        [{"customer_id": 1, "valid_from": date(2011, 1, 1), "segment": "At Risk"}],
        HISTORY_SCHEMA,
    )
    products_df = make_df(
        spark,
        [{"stock_code": "A", "list_price": Decimal("10.0001")}],
        schemas.PRODUCTS_SCHEMA,
    )
    lines = [
        make_line(quantity=3, unit_price=price)
        for price in ("8.4901", "8.49", "8.49", None)
    ]
    sales_df = extract_sales(
        make_df(spark, [*lines, make_line(unit_price="1", invoice_date=day(-1))])
    )
    audit_df = pricing.discount_ceiling_audit(history_df, sales_df, products_df)
    assert audit_df.collect() == [
        ("2011-01", "At Risk", 15, 3, 2, 1, Decimal("0.060510"))
    ]


def test_returns_are_matched_to_sales_in_lifo_order(spark):
    sale_lines = [
        make_line(quantity=3, unit_price="10"),
        make_line(quantity=2, unit_price="7", invoice_date=day(2)),
    ]
    return_lines = [
        make_line(1, "C1", quantity=units, invoice_date=day(offset))
        for offset, units in [(-1, -1), (2, 3), (3, -4)]
    ]
    matches_df = returns.return_matching(
        clean_lines(make_df(spark, sale_lines + return_lines))
    ).drop("customer_id", "stock_code")
    assert set(matches_df.collect()) == {
        (day(-1), None, 1, None),
        (day(2), day(2), 2, 14.0),
        (day(2), day(0), 1, 10.0),
        (day(3), day(0), 2, 20.0),
        (day(3), None, 2, None),
    }


def test_new_run_overwrites_all_previous_send_lists(spark, tmp_path):
    titles = [None, "Hello / 50%", "hello / 50%"]
    playbook = [
        {
            "segment": "New Customers",
            "campaigns": [{"title": title} for title in titles],
        }
    ]
    events = []
    for run_id, expected in enumerate([*titles[1:], None]):
        data_dir = write_input_tables(
            tmp_path / f"run{run_id}",
            invoice_lines=[make_line()],
            playbook=playbook,
            campaign_events=events,
        )
        decisions_df = retention.campaign_send_list(
            spark, data_dir, str(tmp_path / "out")
        )
        assert collect_column_by_key(decisions_df, "status", "title") == {
            "send" if expected else "nothing_left": expected
        }
        send_lists = [
            pd.read_csv(part_file)
            for part_file in tmp_path.glob("out/send_lists/list=*/*.csv")
        ]
        assert [list(recipients.title) for recipients in send_lists] == (
            [[expected]] if expected else []
        )
        events.append(make_event(run_id, run_id, "held_out", campaign=expected))
