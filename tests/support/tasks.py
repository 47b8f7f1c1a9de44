"""Helpers for measuring Spark task sizes on synthetic invoice lines, with limits scaled down to match."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.tables import day, make_line
from tillwise import sizing


@dataclass(frozen=True)
class Task:
    """Metrics for one task: shuffle records read, output records written and peak execution memory in bytes."""

    received: int
    saved: int
    memory: int


@contextmanager
def recorded_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with the block's task metrics from the Spark event log."""
    folder.mkdir()
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_text().splitlines()):
        if metrics := event.get("Task Metrics"):
            records_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks.append(
                Task(
                    records_read,
                    metrics["Output Metrics"]["Records Written"],
                    metrics["Peak Execution Memory"],
                )
            )


def make_underpartitioned_session(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, rows_per_task: int
) -> SparkSession:
    """Create a session with a single shuffle partition, deliberately too few for the data."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_one_sale_per_customer(num_customers: int) -> list[dict]:
    """Build one sale per customer, spread over 20 products and 300 days."""
    return [
        make_line(i, f"{i}", f"P{i % 20}", invoice_date=day(i % 300))
        for i in range(num_customers)
    ]
