"""Frequent itemset mining for product bundles, using level-wise (Apriori) support counting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from tillwise.operators.baskets import (
    PAIR_COLUMNS,
    Baskets,
    collect_baskets,
    find_frequent_pairs,
)
from tillwise.operators.joins import broadcast_if_small
from tillwise.sources.scratch import keeps_only_result, materialize


def _generate_candidates(itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend the frequent k-itemsets by one stock code, keeping candidates whose k-subsets are all frequent."""
    extended = (
        itemsets.withColumn("stock_code", expr("element_at(stock_codes, -1)"))
        .join(pairs, "stock_code")
        .selectExpr("array_append(stock_codes, other_code) AS stock_codes")
    )
    subsets = extended.selectExpr(
        "*",
        "explode(transform(stock_codes, code -> array_remove(stock_codes, code))) AS part",
    )
    subset_counts = (
        subsets.join(itemsets.selectExpr("stock_codes AS part"), "part")
        .groupBy("stock_codes")
        .count()
    )
    return subset_counts.filter("count = size(stock_codes)").selectExpr(
        "stock_codes", "stock_codes[0] AS stock_code", "stock_codes[1] AS other_code"
    )


def _match_small_baskets(
    candidates: DataFrame, distinct_baskets: DataFrame
) -> DataFrame:
    """Return each candidate with the ``weight`` of every small basket that contains it.

    Only baskets that contain the candidate's first two stock codes get the full containment check.
    """
    return (
        distinct_baskets.withColumn("stock_code", explode("codes"))
        .join(
            broadcast_if_small(candidates.select(PAIR_COLUMNS).distinct()), "stock_code"
        )
        .filter("array_contains(codes, other_code)")
        .join(broadcast_if_small(candidates), PAIR_COLUMNS)
        .filter("size(array_except(stock_codes, codes)) = 0")
        .select("stock_codes", "weight")
    )


def _match_large_baskets(candidates: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Return each candidate with the ``weight`` of every large basket that contains it.

    Joins on individual stock codes to avoid collecting a large basket into a single row.
    """
    return (
        candidates.join(large_baskets, "stock_code")
        .selectExpr("stock_codes", "basket", "explode(stock_codes) AS stock_code")
        .join(large_baskets, ["basket", "stock_code"])
        .groupBy("stock_codes", "basket", "weight")
        .count()
        .filter("count = size(stock_codes)")
        .select("stock_codes", "weight")
    )


def frequent_sets(baskets: Baskets, pairs: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more stock codes that occur in at least ``min_baskets`` baskets.

    The search starts from the frequent ``pairs``. Identical baskets are deduplicated into one weighted
    row, and each level materializes only itemsets and their support counts.
    """
    pairs = materialize(pairs.select(*PAIR_COLUMNS, "together"), "frequent-pairs")
    distinct_baskets = (
        baskets.small.filter("size(codes) >= 3")
        .groupBy("codes")
        .agg(expr("count(*) AS weight"))
    )
    distinct_baskets = materialize(distinct_baskets, "distinct-baskets")
    levels = [
        pairs.selectExpr(
            "array(stock_code, other_code) AS stock_codes", "together AS baskets"
        )
    ]
    while not (
        candidates := materialize(_generate_candidates(levels[-1], pairs), "candidates")
    ).isEmpty():
        matches = _match_small_baskets(candidates, distinct_baskets)
        if baskets.any_large:
            matches = matches.union(_match_large_baskets(candidates, baskets.large))
        support_counts = matches.groupBy("stock_codes").agg(
            expr("sum(weight) AS baskets")
        )
        levels.append(
            materialize(
                support_counts.filter(col("baskets") >= min_baskets), "frequent-sets"
            )
        )
    return reduce(DataFrame.union, levels)


def _prune_pairs_by_categories(
    pairs: DataFrame, products: DataFrame, min_categories: int
) -> DataFrame:
    """Keep the pairs in which both products are eligible for a bundle.

    A product is eligible if it is in the catalogue and, together with the products it is frequently
    paired with, spans at least ``min_categories`` categories.
    """
    stack_sql = "stack(4, stock_code, stock_code, stock_code, other_code, other_code, other_code, other_code, stock_code)"
    eligible_codes = (
        pairs.selectExpr(f"{stack_sql} AS (code, stock_code)")
        .join(products, "stock_code")
        .groupBy("code")
        .agg(
            expr(
                f"bool_or(code = stock_code) AND count(DISTINCT category) >= {min_categories} AS promising"
            )
        )
        .filter("promising")
    )
    for join_key in PAIR_COLUMNS:
        pairs = pairs.join(
            eligible_codes.selectExpr(f"code AS {join_key}"), join_key, "left_semi"
        )
    return pairs


@keeps_only_result
def starter_bundles(
    sales: DataFrame,
    products: DataFrame,
    min_baskets: int = 5,
    one_in: int = 1000,
    min_categories: int = 2,
) -> DataFrame:
    """Find frequent itemsets of catalogue products, of any size, that span at least ``min_categories`` categories.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and its support is at least
    ``1 / one_in``.
    """
    baskets = collect_baskets(sales)
    min_count = max(min_baskets, (baskets.total + one_in - 1) // one_in)
    pairs = _prune_pairs_by_categories(
        materialize(find_frequent_pairs(baskets, lit(min_count)), "pairs"),
        products,
        min_categories,
    )
    return (
        frequent_sets(baskets, pairs, min_count)
        .withColumn("stock_code", explode("stock_codes"))
        .join(products, "stock_code")
        .groupBy("stock_codes", "baskets")
        .agg(expr("int(count(DISTINCT category)) AS categories"))
        .filter(col("categories") >= min_categories)
        .selectExpr(
            "stock_codes",
            "size(stock_codes) AS bundle_size",
            "categories",
            "baskets",
            f"try_divide(baskets, {baskets.total}) AS support",
        )
    )
