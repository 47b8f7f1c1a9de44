"""Append-only Parquet tables partitioned by batch ID.

Writes are idempotent: rewriting a batch overwrites its partition, and readers skip an uncommitted
partition. A restarted job therefore neither loses nor duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.literals import create_empty_df
from tillwise.schemas import Schema, to_ddl
from tillwise.sources import files
from tillwise.sources.tables import save_table


@dataclass(frozen=True)
class AppendTable:
    """An append-only table whose contents are the union of its committed batches."""

    spark: SparkSession
    path: str
    schema: Schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return the stored rows."""
        return save_table(df.selectExpr(*self.schema), self._folder(batch_id))

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        names = files.list_directory(self.spark, self.path)
        all_ids = sorted(
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        batch_ids = [
            batch_id for batch_id in all_ids if before is None or batch_id < before
        ]
        # Batches are written in order, so only the last one can be uncommitted.
        return (
            batch_ids[:-1]
            if batch_ids
            and not files.has_success_marker(self.spark, self._folder(batch_ids[-1]))
            else batch_ids
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batches(before)).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ids:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(to_ddl(schema))
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
