"""Read and write Parquet tables: inputs in a data directory and saved results."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillwise import schemas
from tillwise.sources import files

INPUT_TABLES = {
    "invoice_lines": schemas.INVOICE_LINES_SCHEMA,
    "workbooks": schemas.WORKBOOKS_SCHEMA,
    "export_rows": schemas.EXPORT_ROWS_SCHEMA,
    "campaign_events": schemas.CAMPAIGN_EVENTS_SCHEMA,
    "products": schemas.PRODUCTS_SCHEMA,
    "playbook": schemas.PLAYBOOK_SCHEMA,
    "plan_steps": schemas.PLAN_STEPS_SCHEMA,
    "segment_rules": schemas.SEGMENT_RULES_SCHEMA,
}
# Entries Spark creates in a table directory: part files, staging directories and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|_temporary|\.spark-staging|\w+=")


def read_parquet(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a table with a declared schema, failing on missing columns instead of filling them with nulls."""
    schemas.require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from a data directory."""
    return read_parquet(spark, get_table_path(data_dir, name), INPUT_TABLES[name])


def create_table_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites the table at ``path`` and adds a ``_SUCCESS`` marker.

    Only a complete or partially written table may be overwritten. Anything else raises ``FileExistsError``.
    """
    spark = rows.sparkSession
    if not files.has_success_marker(spark, path) and not all(
        map(_TABLE_ENTRY_PATTERN.match, files.list_directory(spark, path))
    ):
        raise FileExistsError(f"{path} holds something other than a table")
    options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        "partitionOverwriteMode": "static",
    }
    return rows.write.mode("overwrite").options(**options)


def save_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    create_table_writer(rows, path).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark tracks bucketing only in the catalog. Dropping an external table does not delete its files.
    """
    table_name = f"tillwise_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def save_bucketed(rows: DataFrame, path: str, column: str, buckets: int) -> None:
    """Overwrite the Parquet table at ``path``, bucketed and sorted by ``column``, with one file per bucket."""
    writer = (
        create_table_writer(rows.repartition(buckets, column), path)
        .bucketBy(buckets, column)
        .sortBy(column)
    )
    with _temporary_table_name(rows.sparkSession) as table_name:
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=files.qualify_path(rows.sparkSession, path),
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: schemas.Schema, column: str, buckets: int
) -> DataFrame:
    """Read a table written by ``save_bucketed`` so that joins on ``column`` do not shuffle it."""
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"USING parquet CLUSTERED BY ({column}) INTO {buckets} BUCKETS LOCATION '{location}'"
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schemas.to_ddl(schema)}) {storage_clause}"
        )
        return spark.table(table_name)
