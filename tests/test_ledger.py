"""Tests for incremental distinct counts across batches, for regular and high-volume customers."""

from __future__ import annotations

import pytest

from tests.support.tables import day, make_df, make_line
from tillwise import schemas
from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.refresh import FeatureRefresh
from tillwise.operators import ledger
from tillwise.sources import state
from tillwise.streaming.runner import read_parquet_stream
from tillwise.streaming.totals import RunningTotals

COUNT_COLUMNS = ("customer_id", "frequency", "promo_orders", "n_items")
DECEMBER = day(-10)
# With MAX_PACKED_SALES = 3, customer 1 stays within the limit, 2 exceeds it in the first batch, and 3 in the second.
BATCHES = [
    [
        make_line(1, None, None),
        *[make_line(2, "1", code) for code in "ABCE"],
        make_line(3, "1", "A"),
        make_line(3, "2", "B"),
    ],
    [
        make_line(1, "A", "A"),
        make_line(2, "1", "A"),
        make_line(3, "1", "A", invoice_date=DECEMBER),
        make_line(3, "3", "C"),
    ],
    [
        make_line(1, "A", "B", invoice_date=DECEMBER),
        make_line(2, "C1", "Z"),
        make_line(3, "2", "C"),
        make_line(3, "3", "B"),
    ],
]
EXPECTED_COUNTS = [(1, 1, 1, 2), (2, 1, 0, 4), (3, 3, 1, 3)]


def test_refresh_stores_one_key_row_per_customer(spark, tmp_path):
    refresh = FeatureRefresh(spark, OutputFolder(str(tmp_path)))
    refresh.apply(
        "all",
        make_df(spark, [make_line(i % 2, f"{i // 10}", f"P{i}") for i in range(200)]),
    )
    assert (
        spark.read.parquet(str(tmp_path / "refresh" / "keys" / "batch=0")).count() == 2
    )
    assert sorted(refresh.totals().select(*COUNT_COLUMNS).collect()) == [
        (0, 20, 0, 100),
        (1, 20, 0, 100),
    ]


def test_keys_are_counted_once_when_customer_exceeds_packing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_PACKED_SALES", 3)
    monkeypatch.setattr(state, "FAN_IN", 2)
    refresh = FeatureRefresh(spark, OutputFolder(str(tmp_path)))
    for batch_id, lines in enumerate(BATCHES):
        refresh.apply(f"{batch_id}", make_df(spark, lines))
    assert sorted(refresh.totals().select(*COUNT_COLUMNS).collect()) == EXPECTED_COUNTS
    assert {
        row.customer_id
        for row in spark.read.parquet(str(tmp_path / "refresh/spread_keys")).collect()
    } == {2, 3}


def test_legacy_key_layout_is_rejected_to_avoid_double_counting(spark, tmp_path):
    legacy_keys = state.KeySet(
        spark,
        str(tmp_path / "refresh" / "keys"),
        ledger.KEYS_SCHEMA,
        list(ledger.KEYS_SCHEMA),
    )
    legacy_keys.write(
        make_df(
            spark, [{"customer_id": 1, "counter": 0, "key": "1"}], ledger.KEYS_SCHEMA
        ),
        0,
    )
    with pytest.raises(ValueError, match="older layout"):
        FeatureRefresh(spark, OutputFolder(str(tmp_path))).apply(
            "next", make_df(spark, [make_line()])
        )


def test_running_totals_pack_keys_only_for_customers_within_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_PACKED_SALES", 3)
    job = RunningTotals(spark, str(tmp_path / "out"))
    landing_dir = str(tmp_path / "landing")
    for lines in BATCHES:
        make_df(spark, lines).write.parquet(landing_dir, mode="append")
        job.start(
            read_parquet_stream(spark, landing_dir, schemas.INVOICE_LINES_SCHEMA)
        ).awaitTermination()
    assert sorted(job.result().select(*COUNT_COLUMNS).collect()) == EXPECTED_COUNTS
    packed_keys_df = spark.read.parquet(str(tmp_path / "out" / "keys" / "batch=0"))
    assert sorted(
        packed_keys_df.selectExpr("customer_id", "size(stock_code)").collect()
    ) == [(1, 0), (2, 0), (3, 2)]
