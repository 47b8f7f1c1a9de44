"""Incremental aggregation of customer totals across batches.

Sums and min/max timestamps can be merged directly. Distinct counts cannot, so the counted values are
tracked per customer as *keys*: an order, an order in a promotion month, or a product.
A key is counted only the first time it is seen.

There are about as many keys as invoice lines, so a regular customer's new keys are *packed* into one row
of arrays per batch. Large accounts store one row per key, distributed across all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, collect_list, expr, struct, when

from tillwise.functions.exact import money_sum
from tillwise.functions.literals import create_empty_df
from tillwise.operators.cleaning import IS_RETURN, IS_SALE
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.totals import is_promo_month
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources import files
from tillwise.sources.scratch import materialize
from tillwise.sources.state import KeySet, CompactedTable

# A customer whose sale count across all batches exceeds this is permanently treated as a large account.
MAX_PACKED_SALES = 100_000

KEYS_SCHEMA = {"customer_id": "bigint", "counter": "int", "key": "string"}

# The ``customer_activity`` columns, plus the distinct product count and the latest load date.
TOTALS_SCHEMA = {
    "customer_id": "bigint",
    "first_purchase": "timestamp_ntz",
    "last_purchase": "timestamp_ntz",
    "last_loaded_on": "date",
    "sale_rows": "bigint",
    "return_rows": "bigint",
    "total_qty": "bigint",
    "signed_return_qty": "bigint",
    "frequency": "bigint",
    "promo_orders": "bigint",
    "n_items": "bigint",
    "monetary": "decimal(38,4)",
    "invoiced_revenue": "decimal(38,4)",
}
# Maps each distinct count to its source column. Append only: persisted keys reference entries by position.
_DISTINCT_COUNT_COLUMNS = {
    "frequency": "invoice_no",
    "promo_orders": "promo_invoice",
    "n_items": "stock_code",
}
_PACKED_KEYS_SCHEMA = {
    "customer_id": "bigint",
    "sale_rows": "bigint",
    "is_large": "boolean",
    **dict.fromkeys(_DISTINCT_COUNT_COLUMNS.values(), "array<string>"),
}


def _get_sales_with_keys(cleaned_lines: DataFrame, policy: Policy) -> DataFrame:
    return cleaned_lines.filter(IS_SALE).withColumn(
        "promo_invoice", when(is_promo_month(policy), col("invoice_no"))
    )


def extract_ledger_keys(
    cleaned_lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each sale's keys, without deduplicating. ``counter`` is the index of the key's distinct count."""
    return (
        _get_sales_with_keys(cleaned_lines, policy)
        .selectExpr(
            "customer_id",
            f"posexplode(array({', '.join(_DISTINCT_COUNT_COLUMNS.values())})) AS (counter, key)",
        )
        .filter("key IS NOT NULL")
    )


def _explode_packed_keys(packed_keys: DataFrame) -> DataFrame:
    key_arrays = packed_keys.selectExpr(
        "customer_id",
        f"posexplode(array({', '.join(_DISTINCT_COUNT_COLUMNS.values())})) AS (counter, keys)",
    )
    return key_arrays.selectExpr("customer_id", "counter", "explode(keys) AS key")


def _compute_line_deltas(cleaned_lines: DataFrame) -> DataFrame:
    """Compute each line's contribution to its customer's totals, leaving the distinct counts at 0."""
    return cleaned_lines.selectExpr(
        "customer_id",
        f"if({IS_SALE}, invoice_date, NULL) AS first_purchase",
        f"if({IS_SALE}, invoice_date, NULL) AS last_purchase",
        "loaded_on AS last_loaded_on",
        f"int({IS_SALE}) AS sale_rows",
        f"int({IS_RETURN}) AS return_rows",
        f"if({IS_SALE}, quantity, NULL) AS total_qty",
        f"if({IS_RETURN}, quantity, NULL) AS signed_return_qty",
        f"if({IS_SALE}, revenue, NULL) AS monetary",
        f"if({IS_SALE} AND invoice_no IS NOT NULL, revenue, NULL) AS invoiced_revenue",
        *[f"0 AS {name}" for name in _DISTINCT_COUNT_COLUMNS],
    )


def add_up(entries: DataFrame) -> DataFrame:
    """Aggregate entries into one ``TOTALS_SCHEMA`` row per customer. Previous totals are also valid input."""
    count_columns = (
        "sale_rows",
        "return_rows",
        "total_qty",
        "signed_return_qty",
        *_DISTINCT_COUNT_COLUMNS,
    )
    return entries.groupBy("customer_id").agg(
        expr("min(first_purchase) AS first_purchase"),
        expr("max(last_purchase) AS last_purchase"),
        expr("max(last_loaded_on) AS last_loaded_on"),
        *[expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_columns],
        *[money_sum(name).alias(name) for name in ("monetary", "invoiced_revenue")],
    )


class Ledger:
    """State store for seen keys under ``folder``: packed keys in ``keys``, large-account keys in ``spread_keys``."""

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self.spark = spark
        self.policy = policy
        self._packs = CompactedTable(
            spark, f"{folder}/keys", _PACKED_KEYS_SCHEMA, combine=lambda df: df
        )
        self._spread = KeySet(
            spark, f"{folder}/spread_keys", KEYS_SCHEMA, list(KEYS_SCHEMA)
        )

    def enter(
        self, cleaned_lines: DataFrame, batch: int
    ) -> tuple[DataFrame, DataFrame]:
        """Persist the keys first seen in this batch, and return its customer IDs and its entries for ``add_up``."""
        if files.exists(self.spark, f"{self._packs.path}/_layout.json"):
            raise ValueError(
                f"{self._packs.path} holds keys in an older layout; apply the lines to a new folder"
            )
        sums = materialize(add_up(_compute_line_deltas(cleaned_lines)), "batch-sums")
        packed_keys = self._packs.write(
            self._new_packs(cleaned_lines, sums, batch), batch
        )
        large_account_keys = self._new_spread_keys(
            cleaned_lines, packed_keys.filter("is_large").select("customer_id"), batch
        )
        size_exprs = [
            f"size({key_column}) AS {name}"
            for name, key_column in _DISTINCT_COUNT_COLUMNS.items()
        ]
        indicator_exprs = [
            f"int(counter = {index}) AS {name}"
            for index, name in enumerate(_DISTINCT_COUNT_COLUMNS)
        ]
        counts = packed_keys.selectExpr("customer_id", *size_exprs).union(
            large_account_keys.selectExpr("customer_id", *indicator_exprs)
        )
        return sums.select("customer_id"), sums.unionByName(
            counts, allowMissingColumns=True
        )

    def _new_packs(
        self, cleaned_lines: DataFrame, sums: DataFrame, batch: int
    ) -> DataFrame:
        """Return one packed row of previously unseen keys per buyer in the batch. Large accounts get empty arrays."""
        oversized = sums.filter(f"sale_rows > {MAX_PACKED_SALES}").selectExpr(
            "customer_id", "true AS oversized"
        )
        key_set_exprs = [
            f"collect_set(if(oversized, NULL, {key_column})) AS {key_column}"
            for key_column in _DISTINCT_COUNT_COLUMNS.values()
        ]
        incoming_keys = (
            _get_sales_with_keys(cleaned_lines, self.policy)
            .join(broadcast(oversized), "customer_id", "left")
            .groupBy("customer_id")
            .agg(expr("count(*) AS sale_rows"), *map(expr, key_set_exprs))
        )
        existing_keys = (
            self._packs.read(before=batch)
            .join(
                broadcast_if_small(sums.select("customer_id")),
                "customer_id",
                "left_semi",
            )
            .groupBy("customer_id")
            .agg(
                expr("sum(sale_rows) AS earlier_rows"),
                collect_list(struct(*_DISTINCT_COUNT_COLUMNS.values())).alias("packs"),
            )
        )
        new_key_exprs = [
            f"if(is_large, array(), array_except({key_column}, coalesce(flatten(packs.{key_column}), array()))) AS {key_column}"
            for key_column in _DISTINCT_COUNT_COLUMNS.values()
        ]
        return (
            incoming_keys.join(existing_keys, "customer_id", "left")
            .withColumn(
                "is_large",
                expr(f"sale_rows + coalesce(earlier_rows, 0) > {MAX_PACKED_SALES}"),
            )
            .selectExpr("customer_id", "sale_rows", "is_large", *new_key_exprs)
        )

    def _new_spread_keys(
        self, cleaned_lines: DataFrame, large: DataFrame, batch: int
    ) -> DataFrame:
        """Persist the keys of the ``large`` accounts, and return those not previously stored in either table."""
        if large.isEmpty():
            return self._spread.write(create_empty_df(self.spark, KEYS_SCHEMA), batch)
        lines, packed_keys = (
            df.join(broadcast(large), "customer_id", "left_semi")
            for df in (cleaned_lines, self._packs.read(batch))
        )
        return self._spread.add(extract_ledger_keys(lines, self.policy), batch).join(
            _explode_packed_keys(packed_keys), list(KEYS_SCHEMA), "left_anti"
        )
