"""Backfill by replaying stored tables through a streaming job in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, floor
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.literals import collect_as_literals
from tillwise.sizing import bounded_tasks
from tillwise.sources.arrivals import laid_out
from tillwise.streaming.runner import read_parquet_stream


@dataclass(frozen=True)
class ReplaySource:
    """A stored table and the name of its arrival date column."""

    rows: DataFrame
    arrival: str


def _make_arrival_bucketizer(
    sources: Sequence[ReplaySource], num_buckets: int
) -> Callable[[str], Column]:
    """Return a function mapping an arrival date column to a zero-based index among equal-width date buckets."""
    arrival_dates = reduce(
        DataFrame.union, [source.rows.select(source.arrival) for source in sources]
    ).toDF("day")
    date_range = collect_as_literals(
        arrival_dates.selectExpr(
            "min(day) AS first", "datediff(max(day), min(day)) + 1 AS length"
        )
    )
    return lambda arrival_col: floor(
        datediff(arrival_col, date_range["first"]) * num_buckets / date_range["length"]
    )


def replay(
    sources: Sequence[ReplaySource],
    start_job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay all source rows in ``num_batches`` arrival date ranges, oldest first.

    The rows are staged once, partitioned by date range. ``start_job`` is then called for each range,
    with one stream per source over the partitions up to that range, and runs until it has caught up,
    like a scheduled job. Every batch after the first therefore resumes from the checkpoint. Batch size
    grows with the source tables, so task size is capped.
    """
    spark = sources[0].rows.sparkSession
    bucketize = _make_arrival_bucketizer(sources, num_batches)
    with ExitStack() as stack:
        dfs_by_dir = {
            stack.enter_context(
                laid_out(source.rows, bucketize(source.arrival))
            ): source.rows
            for source in sources
        }
        stack.enter_context(
            bounded_tasks(spark, sum(source.rows.count() for source in sources))
        )
        for batch_index in range(num_batches):
            partition_glob = (
                "delivery={" + ",".join(map(str, range(batch_index + 1))) + "}"
            )
            streams = [
                read_parquet_stream(
                    spark, f"{staging_dir}/{partition_glob}", dict(df.dtypes)
                )
                for staging_dir, df in dfs_by_dir.items()
            ]
            start_job(*streams).awaitTermination()
