"""Partition sizing that keeps task sizes bounded as the input grows.

By default, a Spark task reads up to 128 MB of files or 64 MB of shuffle data, and more when a shuffle has
too few partitions. Invoice lines compress to about ten bytes each, so a task of that size needs gigabytes
of memory to sort its rows or to group them by a high-cardinality key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from math import ceil

from pyspark.sql import SparkSession

from tillwise.session import SHUFFLE_PARTITIONS_KEY, setting, get_shuffle_partitions

ROWS_PER_TASK = 500_000
BYTES_PER_TASK = 8 * 1024 * 1024
BYTES_PER_BATCH = 6_000_000

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp])?", size.strip().lower()).groups("b")
    return int(number) * 1024 ** "bkmgtp".index(unit)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count needed to use all cores and process at most ``ROWS_PER_TASK`` rows per task."""
    return max(spark.sparkContext.defaultParallelism, ceil(rows / ROWS_PER_TASK))


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes for up to ``rows`` rows, keeping stricter session settings.

    Only actions run inside the context are affected, so materialize results before exiting it.
    """
    with ExitStack() as stack:
        for key in _PARTITION_SIZE_KEYS:
            size = spark.conf.get(key, None)
            if size is None or _parse_byte_size(size) > BYTES_PER_TASK:
                stack.enter_context(setting(spark, key, str(BYTES_PER_TASK)))
        if rows > get_shuffle_partitions(spark) * ROWS_PER_TASK:
            stack.enter_context(
                setting(
                    spark, SHUFFLE_PARTITIONS_KEY, str(estimate_task_count(spark, rows))
                )
            )
        yield


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python workers at ``BYTES_PER_BATCH``, keeping a lower session limit.

    Spark's default of 10,000 rows per batch amounts to tens of megabytes of documents. The executor and its
    Python worker hold several off-heap copies of each batch, and tend not to release that memory afterwards.

    Only actions run inside the context are affected, so materialize results before exiting it.
    """
    size = _parse_byte_size(spark.conf.get(_ARROW_BATCH_BYTES_KEY))
    return setting(spark, _ARROW_BATCH_BYTES_KEY, str(min(size, BYTES_PER_BATCH)))
