"""Customer segment history (SCD Type 2), with one row per continuous period in a segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.jobs.layout import OutputFolder
from tillwise.operators.movement import merge_segment_history, quarterly_segments
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.batches import AppendTable

HISTORY_SCHEMA = {
    "customer_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "segment": "string",
}


class SegmentHistory:
    """The ``segment_history`` table. Each update writes a new version, so an interrupted one cannot corrupt it."""

    def __init__(
        self,
        spark: SparkSession,
        outputs: OutputFolder,
        policy: Policy = DEFAULT_POLICY,
    ) -> None:
        self.policy = policy
        self._versions = AppendTable(
            spark,
            outputs.table("segment_history"),
            {**HISTORY_SCHEMA, "latest_run": "date"},
        )

    def _current(self) -> DataFrame:
        return self._versions.read_batches(self._versions.batches()[-1:])

    def read(self) -> DataFrame:
        """Return the latest version of the history."""
        return self._current().select(*HISTORY_SCHEMA)

    def latest_run(self) -> date | None:
        """Return the cutoff date of the latest merged run, or None if the history is empty."""
        row = self._current().select("latest_run").first()
        return row.latest_run if row else None

    def update(self, sales: DataFrame) -> DataFrame:
        """Merge new quarterly runs, computed from all sales to date, into the history and return it.

        An empty history is fully backfilled. The latest stored run is recomputed because its quarter
        may have been incomplete; earlier runs are left unchanged. Updates are idempotent.
        """
        previous_cutoff = self.latest_run()
        snapshots = quarterly_segments(sales, previous_cutoff, self.policy)
        new_cutoff = snapshots.selectExpr("max(cutoff)").collect()[0][0]
        if new_cutoff is not None:
            merged_df = merge_segment_history(
                self.read().filter(col("valid_from") < lit(previous_cutoff)), snapshots
            )
            version = max(self._versions.batches(), default=-1) + 1
            self._versions.write(
                merged_df.withColumn("latest_run", lit(new_cutoff)), version
            )
        return self.read()
