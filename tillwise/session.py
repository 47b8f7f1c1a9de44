"""SparkSession creation and configuration helpers, with defaults tuned for these jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One account can hold a third of all lines, so splitting the skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Queries share many stages, so cache their generated code, including across sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Results do not depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("tillwise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value. Contexts that set the same value may overlap."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def concurrent_partition_writers(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily let each task write up to ``max_partitions`` output partitions concurrently instead of sorting."""
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(max_partitions + 1)
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Uses the session's setting. If it is unset in local mode, uses the number of cores instead,
    because Spark's default would mostly add overhead.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
