"""Tests that larger inputs increase the number of tasks rather than the size of each task."""

from __future__ import annotations

from tests.support import tables
from tests.support.tasks import (
    make_one_sale_per_customer,
    make_underpartitioned_session,
    recorded_tasks,
)
from tillwise import plans, sizing

LINES, ROWS_PER_TASK = 4_000, 500


def run(spark, tmp_path, query_name, **other_tables):
    """Run a query over ``LINES`` sales and return its result rows and task metrics."""
    data_dir = tables.write_input_tables(
        tmp_path / "data",
        invoice_lines=make_one_sale_per_customer(LINES),
        **other_tables,
    )
    with recorded_tasks(spark, tmp_path / "events") as tasks:
        rows = plans.get_queries_by_name()[query_name](spark, data_dir).collect()
    return rows, tasks


def test_bounded_tasks_keeps_stricter_settings_and_restores_conf_on_exit(spark):
    session = spark.newSession()
    original_conf = {
        "spark.sql.files.maxPartitionBytes": "1GB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "4",
    }
    for name, value in original_conf.items():
        session.conf.set(name, value)
    with sizing.bounded_tasks(session, 1_000 * sizing.ROWS_PER_TASK):
        assert [session.conf.get(name) for name in original_conf] == [
            str(sizing.BYTES_PER_TASK),
            "16k",
            "1000",
        ]
    assert {name: session.conf.get(name) for name in original_conf} == original_conf


def test_recommendation_ranking_has_bounded_task_size(spark, tmp_path, monkeypatch):
    session = make_underpartitioned_session(spark, monkeypatch, ROWS_PER_TASK)
    products = [{"stock_code": f"P{i}", "category": f"{i % 3}"} for i in range(20)]
    recommendations, tasks = run(
        session, tmp_path, "product_recommendations", products=products
    )
    assert (
        len(recommendations)
        == 5 * len({row.customer_id for row in recommendations})
        > LINES
    )
    assert max(task.received for task in tasks) <= 2 * ROWS_PER_TASK


def test_lines_are_staged_and_routed_without_sorting(spark, tmp_path):
    counts, tasks = run(spark, tmp_path, "stream_clean_lines")
    assert sum(row.line_count for row in counts) == LINES
    assert {task.memory for task in tasks if task.saved} == {0}


def test_daily_revenue_backfill_has_bounded_task_size(spark, tmp_path, monkeypatch):
    daily_rows, tasks = run(
        make_underpartitioned_session(spark, monkeypatch, ROWS_PER_TASK),
        tmp_path,
        "stream_daily_revenue",
    )
    assert sum(row.buyers for row in daily_rows) == LINES
    assert max(task.received for task in tasks) <= 2 * ROWS_PER_TASK


def test_duplicate_detection_has_bounded_task_size(spark, tmp_path, monkeypatch):
    daily_rows, tasks = run(
        make_underpartitioned_session(spark, monkeypatch, ROWS_PER_TASK),
        tmp_path,
        "load_quality_report",
    )
    assert sum(row.line_count - row.repeats for row in daily_rows) == LINES
    assert max(task.received for task in tasks) <= 2 * ROWS_PER_TASK


def test_conversions_backfill_has_bounded_task_size(spark, tmp_path, monkeypatch):
    session = make_underpartitioned_session(spark, monkeypatch, ROWS_PER_TASK)
    send_events = [
        tables.make_event(i, i, event_time=tables.day(i % 300 - 1), customer_id=i)
        for i in range(LINES // 2)
    ]
    conversions, tasks = run(
        session, tmp_path, "stream_campaign_conversions", campaign_events=send_events
    )
    assert len(conversions) == len(send_events)
    assert max(task.received for task in tasks) <= 2 * ROWS_PER_TASK
