"""Stage a table partitioned by delivery (arrival batch), for backfilling incremental jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from tillwise.session import concurrent_partition_writers
from tillwise.sources import files
from tillwise.sources.scratch import new_scratch_path

# Smaller files let all cores read a delivery, even though its dates span only a few input partitions.
ROWS_PER_FILE = 200_000
# A task buffers one open file per delivery. Beyond this limit, it falls back to sorting its remaining rows.
MAX_CONCURRENT_WRITERS = 16


@contextmanager
def laid_out(rows: DataFrame, delivery: Column) -> Iterator[str]:
    """Write ``rows`` to a temporary directory, partitioned as ``delivery=<value>``, and yield its path.

    The table is scanned once regardless of its sort order, and each delivery can then be read independently.
    """
    spark = rows.sparkSession
    with files.temporary_folder(
        spark, new_scratch_path(spark, "deliveries")
    ) as staging_dir:
        writer = rows.withColumn("delivery", delivery).write.partitionBy("delivery")
        with concurrent_partition_writers(spark, MAX_CONCURRENT_WRITERS):
            writer.option("maxRecordsPerFile", ROWS_PER_FILE).mode("append").parquet(
                staging_dir
            )
        yield staging_dir
