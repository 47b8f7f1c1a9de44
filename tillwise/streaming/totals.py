"""Running totals per customer, updated incrementally as invoice lines arrive. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators import ledger
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.totals import buyers, return_rate
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources.state import UpsertTable
from tillwise.streaming.runner import start_query


class RunningTotals:
    """Maintains the ``<folder>/totals`` table. Its rows are valid input for ``score_activity``."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.folder = folder
        self.policy = policy
        self.totals = UpsertTable(
            spark, f"{folder}/totals", ledger.TOTALS_SCHEMA, ["customer_id"]
        )
        self._ledger = ledger.Ledger(spark, folder, policy)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of raw invoice lines. Each micro-batch upserts only changed customers."""
        return start_query(
            clean_lines(lines, self.policy), self.folder, self._apply, every
        )

    def _apply(self, cleaned_df: DataFrame, batch_id: int) -> None:
        customers_df, entries_df = self._ledger.enter(cleaned_df, batch_id)
        self.totals.write(
            ledger.add_up(
                self.totals.lookup(customers_df, before=batch_id).unionByName(
                    entries_df
                )
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return the current totals for each customer with at least one sale."""
        return return_rate(buyers(self.totals.read())).select(
            "customer_id",
            "first_purchase",
            "last_purchase",
            "frequency",
            "n_items",
            "total_qty",
            "monetary",
            "promo_orders",
            "return_qty",
        )
