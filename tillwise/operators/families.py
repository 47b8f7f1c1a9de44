"""Product families: connected components of the co-purchase graph."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.operators.baskets import (
    PAIR_COLUMNS,
    collect_baskets,
    find_frequent_pairs,
)
from tillwise.operators.components import connected_components
from tillwise.sources.scratch import keeps_only_result, materialize


@keeps_only_result
def product_families(
    sales: DataFrame, min_together: int = 3, one_in: int = 20
) -> DataFrame:
    """Return each product's family, identified by its smallest stock code, and the family's size.

    Two products share an edge if they co-occur in at least ``min_together`` baskets and their Jaccard
    similarity is at least ``1 / one_in``. Products that occur in exactly the same baskets have the same
    edges, so they are deduplicated to one representative (``first_twin``) before pairs are generated.
    """
    baskets = collect_baskets(sales)
    representatives = baskets.places.groupBy("places").agg(
        expr("min(stock_code) AS first_twin")
    )
    codes = materialize(
        baskets.places.join(representatives, "places")
        .join(baskets.codes, "stock_code")
        .drop("places"),
        "twins",
    )
    deduped_codes = codes.filter("stock_code = first_twin")
    deduped_baskets = replace(
        baskets,
        codes=deduped_codes,
        large=baskets.large.join(deduped_codes, "stock_code", "left_semi"),
    )

    min_count = expr(f"greatest({min_together}, (baskets + {one_in - 1}) DIV {one_in})")
    edges = find_frequent_pairs(deduped_baskets, min_count).filter(
        f"{one_in} * together >= baskets + other_baskets - together"
    )
    representative_edges = codes.filter(col("baskets") >= min_together).select(
        "stock_code", "first_twin"
    )
    components = connected_components(
        edges.select(PAIR_COLUMNS).union(representative_edges)
    ).toDF("stock_code", "family")
    family_sizes = components.groupBy("family").agg(expr("count(*) + 1 AS family_size"))
    return (
        codes.join(components, "stock_code", "left")
        .selectExpr("stock_code", "coalesce(family, stock_code) AS family")
        .join(family_sizes, "family", "left")
        .selectExpr("stock_code", "family", "coalesce(family_size, 1) AS family_size")
    )
