"""Incrementally refresh the feature table as batches of invoice lines arrive."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise import schemas
from tillwise.functions.times import quarter_start
from tillwise.jobs.layout import OutputFolder
from tillwise.operators import ledger
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.features import score_activity
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sizing import bounded_tasks
from tillwise.sources import files
from tillwise.sources.arrivals import laid_out
from tillwise.sources.scratch import materialize, short_lived_scratch
from tillwise.sources.state import CompactedTable
from tillwise.sources.tables import save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _AppliedBatch:
    """Journal entry for an applied batch. Backfill batches also record their last load date and row count."""

    name: str
    last_day: str | None = None
    lines: int = 0


def _get_quarter_start(day: str) -> date:
    load_date = date.fromisoformat(day)
    return date(load_date.year, load_date.month - (load_date.month - 1) % 3, 1)


class FeatureRefresh:
    """Merges named batches of invoice lines into persisted customer totals, exactly once per batch.

    A batch is committed by its journal entry, which is written last. Uncommitted output from an
    interrupted run is never read and is overwritten by the next batch. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        outputs: OutputFolder,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.spark = spark
        self.outputs = outputs
        self.policy = policy
        self._ledger = ledger.Ledger(spark, outputs.table("refresh"), policy)
        self._totals = CompactedTable(
            spark, outputs.table("refresh/totals"), ledger.TOTALS_SCHEMA, ledger.add_up
        )
        self._journals = outputs.table("refresh/journal")

    def _journal_names(self) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, self._journals)
            if name.endswith(".json")
        ]

    def _journal(self) -> list[_AppliedBatch]:
        file_names = self._journal_names()
        entries = (
            files.read_json(self.spark, f"{self._journals}/{file_names[-1]}")["applied"]
            if file_names
            else []
        )
        return [_AppliedBatch(**entry) for entry in entries]

    def _record(self, journal: Sequence[_AppliedBatch]) -> None:
        path = f"{self._journals}/{len(self._journal_names()):010}.json"
        files.write_json_atomic(
            self.spark, path, {"applied": [asdict(batch) for batch in journal]}
        )

    def _merge(self, batch: _AppliedBatch, lines: DataFrame) -> None:
        """Write the batch's previously unseen keys and its deltas to the customer totals, then commit it."""
        journal = self._journal()
        cleaned_df = clean_lines(lines, self.policy)
        with short_lived_scratch(self.spark), bounded_tasks(
            self.spark, batch.lines or lines.count()
        ):
            _, entries = self._ledger.enter(cleaned_df, len(journal))
            self._totals.write(ledger.add_up(entries), len(journal))
        self._record([*journal, batch])
        log.info("Applied batch %s", batch.name)

    def applied(self) -> set[str]:
        """Return the names of the batches applied so far."""
        return {batch.name for batch in self._journal()}

    def totals(self) -> DataFrame:
        """Return per-customer totals across the applied batches, including customers who only have returns."""
        return self._totals.read(before=len(self._journal()))

    def apply(self, name: str, lines: DataFrame) -> bool:
        """Merge a batch of raw lines. Returns False without reading them if the batch was already applied."""
        if name in self.applied():
            log.info("Skipping batch %s, which is already applied", name)
            return False
        self._merge(_AppliedBatch(name), lines)
        return True

    def _days_to_apply(self, lines: DataFrame) -> dict[str, int]:
        """Return the row count for each unprocessed day, after rolling back any batch with late-arriving rows."""
        journal = self._journal()
        if batch_end_days := [batch.last_day for batch in journal if batch.last_day]:
            lines = lines.filter(
                col("loaded_on") >= _get_quarter_start(batch_end_days[-1])
            )
        daily_counts = {
            day.isoformat(): count
            for day, count in sorted(lines.groupBy("loaded_on").count().collect())
        }
        for index, batch in enumerate(journal):
            batch_days = [
                day for day in daily_counts if batch.last_day and day <= batch.last_day
            ]
            row_count = sum(daily_counts[day] for day in batch_days)
            if row_count not in (0, batch.lines):
                if row_count < batch.lines or not all(
                    entry.last_day for entry in journal[index:]
                ):
                    raise ValueError(
                        f"Cannot redo batch {batch.name}: it had {batch.lines} lines, now {row_count}"
                    )
                log.info(
                    "Withdrawing batch %s and those after it, since it has gained lines",
                    batch.name,
                )
                self._record(journal[:index])
                break
            for day in batch_days:
                del daily_counts[day]
        return daily_counts

    def backfill(self, lines: DataFrame) -> None:
        """Apply new rows from an append-only table, one batch per calendar quarter of ``loaded_on``, oldest first.

        A quarter is closed, and never rechecked, once a later one has been applied. New days in the open
        quarter form a separate batch. Its already applied days are only checked by row count, and are
        reprocessed if they have late-arriving rows.
        """
        daily_counts = self._days_to_apply(lines)
        if not daily_counts:
            return
        new_lines = lines.filter(
            col("loaded_on") >= date.fromisoformat(min(daily_counts))
        ).drop("description", "country")
        with laid_out(new_lines, quarter_start("loaded_on")) as staging_dir:
            for quarter, quarter_days in groupby(daily_counts, _get_quarter_start):
                days = list(quarter_days)
                batch = _AppliedBatch(
                    f"{days[0]} to {days[-1]}",
                    days[-1],
                    sum(daily_counts[day] for day in days),
                )
                self._merge(
                    batch,
                    self.spark.read.schema(new_lines.schema).parquet(
                        f"{staging_dir}/delivery={quarter}"
                    ),
                )

    def publish(self) -> DataFrame:
        """Rescore all customers from their totals and overwrite the ``current_features`` table."""
        with short_lived_scratch(self.spark):
            features = score_activity(materialize(self.totals(), "totals"), self.policy)
            output_df = features.selectExpr(*schemas.FEATURES_SCHEMA, "last_loaded_on")
            return save_table(output_df, self.outputs.table("current_features"))
