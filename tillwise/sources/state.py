"""Log-structured state for incremental jobs, keeping a batch's cost roughly proportional to its size.

Each batch writes only its own rows. Every ``FAN_IN`` batches are compacted into a run, every ``FAN_IN``
runs into a larger run, and so on. Readers therefore open O(log n) directories without having to list
any, and each row is rewritten O(log n) times. Every batch number must be written, even if the batch is
empty. Rewriting a batch overwrites it and invalidates all later batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillwise.functions.literals import create_empty_df
from tillwise.schemas import Schema, to_ddl
from tillwise.session import get_shuffle_partitions
from tillwise.sources import files
from tillwise.sources.batches import AppendTable
from tillwise.sources.scratch import drop_materialized, materialize
from tillwise.sources.tables import read_bucketed, save_bucketed, save_table

FAN_IN = 8
# Up to this many keys are pushed down as an IN filter, so Parquet can skip pages that contain none of them.
MAX_LISTED_KEYS = 256


def _compaction_ranges(num_batches: int) -> list[range]:
    """Return the largest runs that the first ``num_batches`` batches can be compacted into."""
    runs, run_size = [], 1
    while num_batches:
        while num_batches % (run_size * FAN_IN) == 0:
            run_size *= FAN_IN
        runs.insert(0, range(num_batches - run_size, num_batches))
        num_batches -= run_size
    return runs


def make_upsert_combiner(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies upserts by keeping only the rows from each key's latest batch."""
    latest_version = F.max("version").over(Window.partitionBy(*keys))
    return (
        lambda rows: rows.withColumn("latest", latest_version)
        .filter("version = latest")
        .drop("latest")
    )


@dataclass(frozen=True)
class _BatchLog(ABC):
    spark: SparkSession
    path: str
    schema: Schema

    @abstractmethod
    def _save(self, rows: DataFrame, folder: str, is_merge: bool) -> None:
        """Write rows and their ``version`` using the subclass's storage layout."""

    def write(self, rows: DataFrame, batch: int) -> DataFrame:
        """Compact earlier batches if due, then write this batch and return its stored rows."""
        if batch and batch % FAN_IN == 0:
            compacted_run = _compaction_ranges(batch)[-1]
            source_runs = [
                run for run in self.runs(batch) if run.start in compacted_run
            ]
            self._save(
                self._read(source_runs), self._folder(compacted_run), is_merge=True
            )
        batch_run = range(batch, batch + 1)
        self._save(
            rows.selectExpr(*self.schema, f"{batch}L AS version"),
            self._folder(batch_run),
            is_merge=False,
        )
        return self.written_by(batch)

    def runs(self, before: int | None = None) -> list[range]:
        """Return the batch ranges that make up the log, optionally as it was before batch ``before``."""
        if before is None:
            before = (
                max(
                    AppendTable(self.spark, self.path, self.schema).batches(),
                    default=-1,
                )
                + 1
            )
        return (
            [*_compaction_ranges(before - 1), range(before - 1, before)]
            if before
            else []
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows written by one batch."""
        return self._read([range(batch, batch + 1)]).drop("version")

    def stored_rows(self) -> int:
        """Count the rows a full read must scan, including superseded versions."""
        return self._read(self.runs()).count()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot before batch ``before``."""
        return self._current(self._read(self.runs(before))).select(*self.schema)

    def _current(self, rows: DataFrame) -> DataFrame:
        return rows

    def _read(self, runs: Sequence[range], **extra_columns: str) -> DataFrame:
        schema = {**self.schema, "version": "bigint", **extra_columns}
        if not runs:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(*map(self._folder, runs))

    def _folder(self, run: range) -> str:
        return (
            f"{self.path}/batch={run.start}"
            if len(run) == 1
            else f"{self.path}/_merged/{run.start}-{run[-1]}"
        )


@dataclass(frozen=True)
class TimeSortedLog(_BatchLog):
    """A log sorted by its ``time`` column, so time filters can skip data outside the requested range."""

    time: str

    def _save(self, rows: DataFrame, folder: str, is_merge: bool) -> None:
        save_table(
            (
                rows.orderBy(self.time, *self.schema)
                if is_merge
                else rows.sortWithinPartitions(self.time)
            ),
            folder,
        )


@dataclass(frozen=True)
class CompactedTable(_BatchLog):
    """A table without key lookups, whose batches are merged by ``combine`` on compaction and on read."""

    combine: Callable[[DataFrame], DataFrame]

    def _current(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows)

    def _save(self, rows: DataFrame, folder: str, is_merge: bool) -> None:
        save_table(self._current(rows) if is_merge else rows, folder)


@dataclass(frozen=True)
class _BucketedLog(_BatchLog):
    """A log bucketed by the hash of ``keys``, so a lookup shuffles only the requested keys.

    Assumes few rows per key. The bucket count is the session's shuffle partition count at the first write.
    """

    keys: Sequence[str]

    def _buckets(self) -> int:
        layout_path = f"{self.path}/_layout.json"
        if not files.exists(self.spark, layout_path):
            files.write_json_atomic(
                self.spark, layout_path, {"buckets": get_shuffle_partitions(self.spark)}
            )
        return files.read_json(self.spark, layout_path)["buckets"]

    def _save(self, rows: DataFrame, folder: str, is_merge: bool) -> None:
        hashed_df = (self._current(rows) if is_merge else rows).withColumn(
            "key_hash", xxhash64(*self.keys)
        )
        save_bucketed(hashed_df, folder, "key_hash", self._buckets())

    def _holding(self, wanted: DataFrame, before: int) -> list[DataFrame]:
        """Return DataFrames covering the ``wanted`` keys: a filtered scan for a few keys, else bucketed scans."""
        runs = self.runs(before)
        stored_df = self._read(runs, key_hash="bigint")
        hash_rows = (
            wanted.select(xxhash64(*self.keys)).take(MAX_LISTED_KEYS + 1)
            if runs
            else []
        )
        if len(hash_rows) <= MAX_LISTED_KEYS:
            return [
                stored_df.filter(col("key_hash").isin([row[0] for row in hash_rows]))
            ]
        schema = dict(stored_df.dtypes)
        num_buckets = self._buckets()
        return [
            read_bucketed(
                self.spark, self._folder(run), schema, "key_hash", num_buckets
            )
            for run in runs
        ]

    def lookup(self, wanted: DataFrame, before: int) -> DataFrame:
        """Return the rows for the keys in ``wanted``, as they were before batch ``before``.

        ``wanted`` should be materialized. The result also includes any keys with colliding hashes.
        """
        key_hashes = wanted.select(xxhash64(*self.keys).alias("key_hash"))
        matched_dfs = [
            df.join(key_hashes, "key_hash", "left_semi")
            for df in self._holding(wanted, before)
        ]
        return self._current(reduce(DataFrame.union, matched_dfs)).select(*self.schema)


class KeySet(_BucketedLog):
    """A bucketed set of keys, each stored by the first batch that contains it."""

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store and return the distinct keys not seen in any earlier batch."""
        batch_keys = materialize(rows.distinct(), "batch-keys")
        new_keys = self.write(
            batch_keys.join(
                self.lookup(batch_keys, before=batch), list(self.keys), "left_anti"
            ),
            batch,
        )
        drop_materialized(batch_keys)
        return new_keys


class UpsertTable(_BucketedLog):
    """A bucketed table in which each batch replaces all earlier rows for the keys it contains."""

    def _current(self, rows: DataFrame) -> DataFrame:
        return make_upsert_combiner(*self.keys)(rows)
