"""Exact product co-occurrence counts for baskets of any size.

A basket is the set of stock codes on one customer's invoice. Only baskets with at most
``MAX_SMALL_BASKET_LINES`` lines are exploded into pairs, which bounds the fan-out per line. Larger
baskets are kept as one row per code and are still counted exactly:

* Identical large baskets are deduplicated, with the number of copies stored as ``weight``.
* Each query sets a minimum support count per code (``bar``) that its pairs must reach.
* A code in fewer large baskets than its minimum support cannot form a qualifying pair from those
  alone, so only its few candidate pairs from small baskets are looked up in the large ones.
* The remaining codes are mostly rare. Codes that occur in exactly the same large baskets have the
  same co-occurrence counts there, so one representative (``stand_in``) replaces the whole group on
  both sides of a pair.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.sources.scratch import keeps_only_result, materialize

MAX_SMALL_BASKET_LINES = 200
# The self-join on large baskets is salted into chunks of about this many codes.
CODES_PER_CHUNK = 200

PAIR_COLUMNS = ["stock_code", "other_code"]


@dataclass(frozen=True)
class Baskets:
    """Materialized baskets, split by size.

    Attributes:
        small: One row per small basket, with its sorted ``codes``.
        large: One row per distinct large ``basket`` and ``stock_code``, with the basket's ``weight``.
        codes: One row per ``stock_code``, with its ``baskets`` and ``large_baskets`` counts.
        places: One row per ``stock_code``, with a fingerprint of the baskets containing it. Not materialized.
        total: The total number of baskets.
        any_large: Whether ``large`` has rows.
    """

    small: DataFrame
    large: DataFrame
    codes: DataFrame
    places: DataFrame
    total: int
    any_large: bool


def _set_fingerprint_sql(column: str) -> str:
    """Return SQL that fingerprints a group's set of values as two sums of 64-bit hashes, without collecting them."""
    hash_sums = [
        f"sum(CAST(xxhash64({seed}, {column}) AS DECIMAL(19))) AS sum{seed}"
        for seed in range(2)
    ]
    return f"struct({', '.join(hash_sums)})"


def _deduplicate_baskets(large_df: DataFrame) -> DataFrame:
    fingerprints_df = large_df.groupBy("basket").agg(
        expr(f"{_set_fingerprint_sql('stock_code')} AS content")
    )
    distinct_baskets_df = fingerprints_df.groupBy("content").agg(
        expr("min(basket) AS basket"), expr("count(*) AS weight")
    )
    return large_df.join(distinct_baskets_df.drop("content"), "basket")


def collect_baskets(sales: DataFrame) -> Baskets:
    """Group sales into baskets. Sizes are computed first so that only small baskets are collected into arrays."""
    basket_key = ["customer_id", "invoice_no"]
    lines_df = sales.filter("invoice_no IS NOT NULL AND stock_code IS NOT NULL").select(
        *basket_key, "stock_code"
    )
    large_keys_df = (
        lines_df.groupBy(*basket_key)
        .agg(expr(f"count(*) > {MAX_SMALL_BASKET_LINES} AS is_large"))
        .filter("is_large")
    )
    large_keys_df = materialize(large_keys_df, "large-baskets")
    baskets_df = materialize(
        lookup_join(lines_df, large_keys_df, *basket_key, how="left")
        .groupBy(*basket_key, expr("if(is_large, stock_code, NULL) AS member"))
        .agg(expr("sort_array(collect_set(stock_code)) AS codes"))
        .selectExpr(
            "concat(customer_id, ' ', invoice_no) AS basket",
            "member IS NOT NULL AS is_large",
            "codes",
        ),
        "baskets",
    )
    grouped_by_code = baskets_df.selectExpr(
        "basket", "is_large", "explode(codes) AS stock_code"
    ).groupBy("stock_code")
    codes_df = grouped_by_code.agg(
        expr("count(*) AS baskets"), expr("count_if(is_large) AS large_baskets")
    )
    fingerprints_df = grouped_by_code.agg(
        expr(f"{_set_fingerprint_sql('basket')} AS places")
    )
    small_df = baskets_df.filter("NOT is_large").select("codes")
    large_count = large_keys_df.count()
    large_df = _deduplicate_baskets(
        baskets_df.filter("is_large").selectExpr("basket", "codes[0] AS stock_code")
    )
    large_df = materialize(large_df, "weighted-baskets") if large_count else large_df
    total_count = small_df.count() + large_count
    return Baskets(
        small_df,
        large_df,
        materialize(codes_df, "basket-codes"),
        fingerprints_df,
        total_count,
        large_count > 0,
    )


def _count_small_basket_pairs(baskets: Baskets) -> DataFrame:
    """Count the small baskets containing each pair, emitting the pair in both directions."""
    return (
        baskets.small.selectExpr("codes", "posexplode(codes) AS (place, first)")
        .selectExpr("first", "explode(slice(codes, place + 2, size(codes))) AS second")
        .groupBy("first", "second")
        .agg(expr("count(*) AS together"))
        .selectExpr(
            "stack(2, first, second, second, first) AS (stock_code, other_code)",
            "together",
        )
    )


def _top_n_per_code(pairs_df: DataFrame, partition_col: str, n: int) -> DataFrame:
    rank_sql = f"row_number() OVER (PARTITION BY {partition_col} ORDER BY together DESC, other_code) AS pick_no"
    return pairs_df.selectExpr("*", rank_sql).filter(col("pick_no") <= n)


def _assign_representatives(large_df: DataFrame) -> DataFrame:
    """Map each code to its representative (``stand_in``): the lowest code with exactly the same large baskets."""
    fingerprints_df = large_df.groupBy("stock_code").agg(
        expr(f"{_set_fingerprint_sql('basket')} AS places")
    )
    representatives_df = fingerprints_df.groupBy("places").agg(
        expr("min(stock_code) AS stand_in")
    )
    return fingerprints_df.join(representatives_df, "places").drop("places")


def _count_representative_pairs(
    large_df: DataFrame, representatives_df: DataFrame, query_df: DataFrame
) -> DataFrame:
    """Count the large baskets each representative in ``query_df`` shares with every representative, including itself."""
    items_df = large_df.join(
        representatives_df.filter("stock_code = stand_in"), "stock_code"
    ).drop("stock_code")
    items_df = items_df.join(
        items_df.groupBy("basket").agg(expr(f"count(*) DIV {CODES_PER_CHUNK} AS last")),
        "basket",
    )
    replicated_df = items_df.join(query_df, "stand_in", "left_semi").selectExpr(
        "*", "explode(sequence(0, last)) AS part"
    )
    salted_df = items_df.selectExpr(
        "basket", "pmod(hash(stand_in), last + 1) AS part", "stand_in AS other_code"
    )
    pairs_df = replicated_df.join(salted_df, ["basket", "part"])
    return pairs_df.groupBy("stand_in", "other_code").agg(
        expr("sum(weight) AS together")
    )


def _count_large_basket_pairs(
    large_df: DataFrame, codes_df: DataFrame, candidates_df: DataFrame, best: int | None
) -> DataFrame:
    """Count large-basket co-occurrences for ``codes_df``, covering candidate pairs and pairs found only in large baskets."""
    representatives_df = materialize(_assign_representatives(large_df), "stand-ins")
    query_df = representatives_df.join(
        codes_df.select("stock_code", "bar"), "stock_code"
    )
    pair_counts_df = materialize(
        _count_representative_pairs(large_df, representatives_df, query_df),
        "large-partners",
    )
    top_pairs_df = pair_counts_df
    members_df = representatives_df.selectExpr(
        "stock_code AS other_code", "stand_in AS other_stand_in"
    )
    known_pairs_df = (
        candidates_df.select(PAIR_COLUMNS)
        .join(query_df, "stock_code")
        .join(members_df, "other_code")
    )
    known_pairs_df = known_pairs_df.join(
        pair_counts_df.withColumnRenamed("other_code", "other_stand_in"),
        ["stand_in", "other_stand_in"],
    )
    if best is not None:
        # Keep one extra row, because a representative's pairs include the code's self-pair.
        top_pairs_df = _top_n_per_code(pair_counts_df, "stand_in", best + 1)
        members_df = _top_n_per_code(
            members_df.withColumn("together", lit(0)), "other_stand_in", best + 1
        ).select(members_df.columns)
    expanded_pairs_df = top_pairs_df.withColumnRenamed(
        "other_code", "other_stand_in"
    ).join(members_df, "other_stand_in")
    new_pairs_df = query_df.join(expanded_pairs_df, "stand_in").filter(
        "together >= bar AND stock_code != other_code"
    )
    return (
        new_pairs_df.select(*PAIR_COLUMNS, "together")
        .union(known_pairs_df.select(*PAIR_COLUMNS, "together"))
        .distinct()
    )


def _find_co_occurring_pairs(
    baskets: Baskets,
    small_pairs_df: DataFrame,
    codes_df: DataFrame,
    best: int | None = None,
) -> DataFrame:
    """Return the pairs whose total count reaches the minimum support (``bar``) in ``codes_df``.

    If ``best`` is set, only the top ``best`` qualifying pairs per code are guaranteed to be included.
    """
    candidates_df = small_pairs_df.join(
        broadcast_if_small(codes_df), "stock_code"
    ).filter("together + large_baskets >= bar")
    if not baskets.any_large:
        return candidates_df.select(*PAIR_COLUMNS, "together")
    candidates_df = materialize(candidates_df, "contenders")
    large_matches_df = (
        candidates_df.filter("large_baskets < bar")
        .join(baskets.large, "stock_code")
        .join(
            baskets.large.selectExpr("basket", "stock_code AS other_code"),
            ["basket", "other_code"],
        )
        .selectExpr(*PAIR_COLUMNS, "weight AS together")
    )
    return (
        candidates_df.select(*PAIR_COLUMNS, "together")
        .union(large_matches_df)
        .union(
            _count_large_basket_pairs(
                baskets.large,
                codes_df.filter("large_baskets >= bar"),
                candidates_df,
                best,
            )
        )
        .groupBy(PAIR_COLUMNS)
        .agg(expr("sum(together) AS together"))
        .join(codes_df, "stock_code")
        .filter("together >= bar")
        .select(*PAIR_COLUMNS, "together")
    )


def _with_basket_counts(pairs_df: DataFrame, baskets: Baskets) -> DataFrame:
    counts_df = broadcast_if_small(baskets.codes.select("stock_code", "baskets"))
    return pairs_df.join(counts_df, "stock_code").join(
        counts_df.toDF("other_code", "other_baskets"), "other_code"
    )


def find_frequent_pairs(baskets: Baskets, min_support: Column) -> DataFrame:
    """Return the pairs that co-occur in at least ``min_support`` baskets, with the lower code first.

    ``min_support`` may reference ``baskets``, the first code's basket count. The result includes that
    column, the second code's count as ``other_baskets`` and the pair's count as ``together``.
    """
    is_ordered_sql = "stock_code < other_code"
    pairs_df = _find_co_occurring_pairs(
        baskets,
        _count_small_basket_pairs(baskets).filter(is_ordered_sql),
        baskets.codes.withColumn("bar", min_support),
    )
    return _with_basket_counts(pairs_df.filter(is_ordered_sql), baskets)


@keeps_only_result
def complementary_products(sales: DataFrame, picks: int = 3) -> DataFrame:
    """Return the top ``picks`` products most often bought with each product, with confidence and lift."""
    baskets = collect_baskets(sales)
    pairs_df = _count_small_basket_pairs(baskets)
    if baskets.any_large:
        # Large baskets only increase counts, so the Nth-highest small-basket count is a lower bound on the true one.
        small_pairs_df = materialize(pairs_df, "small-pairs")
        nth_pairs_df = _top_n_per_code(small_pairs_df, "stock_code", picks).filter(
            col("pick_no") == picks
        )
        lower_bounds_df = nth_pairs_df.selectExpr("stock_code", "together AS bar")
        codes_df = materialize(
            baskets.codes.join(lower_bounds_df, "stock_code", "left").fillna(
                {"bar": 1}
            ),
            "bars",
        )
        pairs_df = _find_co_occurring_pairs(
            baskets, small_pairs_df, codes_df, best=picks
        )
    return _with_basket_counts(
        _top_n_per_code(pairs_df, "stock_code", picks), baskets
    ).selectExpr(
        "stock_code",
        "pick_no",
        "other_code",
        "together",
        "together / baskets AS confidence",
        f"together / baskets * {baskets.total} / other_baskets AS lift",
    )
