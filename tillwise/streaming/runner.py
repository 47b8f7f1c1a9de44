"""Helpers for reading a landing folder as a stream and running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.schemas import Schema, to_ddl
from tillwise.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tillwise.sources.scratch import short_lived_scratch

# State never expires, so use RocksDB to keep it on disk rather than on the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with an explicit schema."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config at startup."""
    defaults = {
        **STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_query(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints under ``folder``.

    The query stops after processing all available data, unless ``trigger_interval`` is set (e.g. ``"5 minutes"``).
    After a failure, the uncommitted micro-batch is replayed with the same batch ID and rows.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        process_batch_with_cleanup
    )
    writer = (
        writer.trigger(availableNow=True)
        if trigger_interval is None
        else writer.trigger(processingTime=trigger_interval)
    )
    with _apply_state_store_defaults(stream_df.sparkSession):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()
