"""Join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwise.session import get_shuffle_partitions
from tillwise.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SALTS = 1024
_HASH_ROW_BYTES = 16


def _is_small(df: DataFrame) -> bool:
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").collect()[0][0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's JSON-serialized size is within ``MAX_BROADCAST_BYTES``.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _is_small(df) else df


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a semi join on ``keys``: broadcast if the distinct keys fit, otherwise shuffled.

    Keys are compared by hash, so callers must tolerate false positives from collisions. Rows that
    share a key are always kept or dropped together.
    """
    key_hash = xxhash64(*keys.columns)
    hashes = materialize(
        keys.select(key_hash.alias("_wanted")).distinct(), "wanted-keys"
    )
    can_broadcast = hashes.count() * _HASH_ROW_BYTES <= MAX_BROADCAST_BYTES
    return rows.join(
        broadcast(hashes) if can_broadcast else hashes,
        key_hash == col("_wanted"),
        "left_semi",
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join materialized ``rows`` to a lookup table with few rows per key, salting hot keys.

    A single shuffle-free pass detects every key that would fill half a shuffle partition on its own.
    Only the lookup rows for those keys are replicated, once per salt. The salt is a hash of all columns
    in ``rows``, so rows that share a key should differ in other columns. If ``rows`` is expensive to
    recompute, pass a materialized DataFrame with the same hot keys as ``skewed_like``.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    key_hash = f"xxhash64({', '.join(keys)})"
    hashes = (rows if skewed_like is None else skewed_like).selectExpr(
        f"{key_hash} AS key"
    )
    hot_keys = hashes.stat.freqItems(["key"], support=0.5 / num_salts).collect()[0][0]
    is_hot = expr(
        f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )
    salted = rows.withColumn(
        "_salt", when(is_hot, pmod(F.hash(*rows.columns), lit(num_salts))).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup table, using a broadcast join if it is small and a salted join otherwise."""
    if _is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, *keys, how=how)


def lookup_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe ``lookup_join``: null keys match each other and can be salted like any hot key."""
    rows, lookup = (df.withColumn("_keys", struct(*keys)) for df in (rows, lookup))
    return lookup_join(rows, lookup.drop(*keys), "_keys", how=how).drop("_keys")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
