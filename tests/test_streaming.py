"""Tests for the streaming jobs across micro-batches, restarts and failures."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import collect_column_by_key
from tests.support.tables import (
    make_arrow_table,
    day,
    make_event,
    make_df,
    make_line,
    stored_rows,
)
from tillwise import schemas
from tillwise.operators import joins
from tillwise.sources import state
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table
from tillwise.streaming.conversions import CampaignConversions
from tillwise.streaming.daily_revenue import DailyRevenue
from tillwise.streaming.runner import read_parquet_stream
from tillwise.streaming.silence import InactivityAlerts
from tillwise.streaming.totals import RunningTotals


class StreamHarness:
    """Writes Parquet files to landing directories and runs a new job instance after each delivery."""

    def __init__(self, spark, folder: Path, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.feeds = (
            {"events": schemas.CAMPAIGN_EVENTS_SCHEMA}
            if job_type is CampaignConversions
            else {}
        )
        self.feeds["lines"] = schemas.INVOICE_LINES_SCHEMA
        for name in self.feeds:
            (folder / name).mkdir()

    def deliver(self, **rows_by_feed):
        for name in rows_by_feed.keys() & self.feeds.keys():
            landing_dir = self.folder / name
            path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(rows_by_feed[name], self.feeds[name]), path)
        job = self.job_type(self.spark, str(self.folder / "out"))
        streams = [
            read_parquet_stream(self.spark, str(self.folder / name), schema)
            for name, schema in self.feeds.items()
        ]
        job.start(*streams).awaitTermination()
        return job


def test_inactivity_alert_is_raised_then_retracted_by_late_sale(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, InactivityAlerts)

    def collect_alerts_after(*sales):
        job = harness.deliver(
            lines=[
                make_line(customer_id, invoice_date=day(offset))
                for customer_id, offset in sales
            ]
        )
        return job.result().collect()

    assert collect_alerts_after((1, 0), (2, 29)) == []
    assert collect_alerts_after((2, 30)) == [(1, day(0), day(30), None)]
    assert collect_alerts_after((1, 50)) == [(1, day(0), day(30), day(50))]
    assert collect_alerts_after((1, 30)) == []


def test_out_of_order_send_event_retracts_conversion(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, CampaignConversions)
    assert harness.deliver(lines=[make_line(invoice_date=day(40))]).result().isEmpty()
    send_event = make_event(2, message_id=1, event_time=day(10))
    conversions_df = harness.deliver(events=[send_event, send_event]).result()
    assert conversions_df.select("first_sale_time", "revenue").collect() == [
        (day(40), 10)
    ]
    assert (
        harness.deliver(
            events=[send_event, make_event(1, message_id=1, event_time=day(9))]
        )
        .result()
        .isEmpty()
    )


def test_late_and_undated_lines_are_quarantined(spark, tmp_path):
    delayed_lines = [
        make_line(loaded_on=day(0).date() + timedelta(delay), description="shirt")
        for delay in (7, 8)
    ]
    job = StreamHarness(spark, tmp_path, DailyRevenue).deliver(
        lines=[*delayed_lines, make_line(invoice_date=None)]
    )
    assert job.result().select("sale_rows", "buyers").collect() == [(1, 1)]
    assert collect_column_by_key(job.set_aside.read(), "reason", "description") == {
        "too_late": "shirt",
        "undated": None,
    }


def test_only_changed_customers_are_written(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, RunningTotals)
    harness.deliver(lines=[make_line(1), make_line(2)])
    job = harness.deliver(lines=[make_line(2)])
    assert job.totals.written_by(1).select(
        "customer_id", "frequency", "monetary"
    ).collect() == [(2, 1, 20)]


@pytest.mark.parametrize(
    "job_type", [RunningTotals, InactivityAlerts, CampaignConversions]
)
def test_small_batch_writes_few_rows_despite_large_state(
    spark, tmp_path, monkeypatch, job_type
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(state, "MAX_LISTED_KEYS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    harness = StreamHarness(session, tmp_path, job_type)
    customer_ids = range(2_000)
    send_events = [
        make_event(i, i, event_time=day(-1), customer_id=i) for i in customer_ids
    ]
    harness.deliver(lines=[make_line(i) for i in customer_ids], events=send_events)
    harness.deliver(
        lines=[make_line(5, "2", invoice_date=day(1))],
        events=[make_event(-1, -1, customer_id=6)],
    )
    assert (
        0
        < sum(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("out/*/batch=1/*.parquet")
        )
        <= 4
    )


def test_upsert_table_compacts_in_tiers_and_skips_uncommitted_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(state, "FAN_IN", 2)
    schema = {"key": "string", "value": "int"}
    table = state.UpsertTable(spark, str(tmp_path), schema, ["key"])
    for batch_id, keys in enumerate(["ab", "b", "c", "c", "d", "d"]):
        table.write(
            make_df(spark, [{"key": key, "value": batch_id} for key in keys], schema),
            batch_id,
        )
    (tmp_path / "batch=6").mkdir()
    pq.write_table(
        make_arrow_table([{"key": "a", "value": 6}], schema),
        tmp_path / "batch=6" / "part.parquet",
    )
    assert sorted(table.read().collect()) == [("a", 0), ("b", 1), ("c", 3), ("d", 5)]
    assert sorted(table.read(before=3).collect()) == [("a", 0), ("b", 1), ("c", 2)]
    assert table.runs() == [range(0, 4), range(4, 5), range(5, 6)]
    assert len(table.runs(before=1_000_000)) <= 21


def test_lookup_pushes_down_small_key_sets_and_never_shuffles_state(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = state.UpsertTable(
        session, str(tmp_path / "it's a table"), {"id": "bigint"}, ["id"]
    )
    table.write(session.range(5_000), 0)
    small_lookup_df, large_lookup_df = (
        table.lookup(session.range(4_998, end), before=1) for end in (5_001, 9_000)
    )
    assert (
        "In(key_hash" in small_lookup_df._jdf.queryExecution().executedPlan().toString()
    )
    plan = large_lookup_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning(key_hash") == 1
    )
    assert (
        sorted(small_lookup_df.collect())
        == sorted(large_lookup_df.collect())
        == [(4_998,), (4_999,)]
    )


def test_key_set_add_shuffles_only_incoming_batch(spark, tmp_path, monkeypatch):
    plans, original_save = [], state.save_bucketed

    def capture_plan_and_save(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_save(df, *args)

    monkeypatch.setattr(state, "save_bucketed", capture_plan_and_save)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_set = state.KeySet(session, str(tmp_path), {"id": "bigint"}, ["id"])
    assert [
        key_set.add(session.range(end), batch_id).count()
        for batch_id, end in enumerate([300, 500, 600])
    ] == [300, 200, 100]
    plans_above_state_scan = [
        join_plan.split("Bucketed: true")[0]
        for join_plan in plans[-1].split("LeftSemi")[1:]
    ]
    assert len(plans_above_state_scan) == 2 and not any(
        "Exchange" in fragment for fragment in plans_above_state_scan
    )
