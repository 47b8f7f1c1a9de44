"""Tests that market basket analysis is exact regardless of which baskets are classified as large."""

from __future__ import annotations

import random

import pytest

from tests.support.compare import collect_column_by_key
from tests.support.tables import make_df
from tillwise.operators import baskets, bundles, components, families
from tillwise.sources import files, scratch


def test_counts_basket_with_billions_of_pairs_without_enumerating_them(spark):
    sales_df = spark.range(100_000).selectExpr(
        "1 AS customer_id", "'1' AS invoice_no", "lpad(id, 6, '0') AS stock_code"
    )
    counts_df = (
        baskets.complementary_products(sales_df).groupBy("other_code").sum("together")
    )
    assert dict(counts_df.collect()) == {
        "000000": 99_999,
        "000001": 99_999,
        "000002": 99_999,
        "000003": 3,
    }


@pytest.fixture
def stored(monkeypatch):
    """Record the row count of each materialised intermediate table, keyed by path."""
    row_counts, original_store = {}, scratch._store

    def store_and_count(df, path):
        stored_df = original_store(df, path)
        row_counts[path] = stored_df.count()
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count)
    return row_counts


def make_identical_baskets(spark, num_baskets, basket_size):
    lines_df = spark.range(num_baskets * basket_size)
    return lines_df.selectExpr(
        f"id DIV {basket_size} AS customer_id",
        "'1' AS invoice_no",
        f"lpad(id % {basket_size}, 4) AS stock_code",
    )


def test_identical_large_baskets_are_not_expanded_into_pairs(spark, stored):
    sales_df = make_identical_baskets(spark, 40, 5_000)
    assert baskets.complementary_products(sales_df).groupBy(
        "together"
    ).count().collect() == [(40, 15_000)]
    assert families.product_families(sales_df).groupBy(
        "family_size"
    ).count().collect() == [(5_000, 5_000)]
    assert max(stored.values()) == sales_df.count()
    assert [
        row_count for path, row_count in stored.items() if "large-partners" in path
    ] == [1, 1]
    assert sum(files.exists(spark, path) for path in stored) == 2


def test_bundles_materialize_counts_instead_of_individual_occurrences(spark, stored):
    def count_bundles_and_stored_rows(num_baskets, basket_size, num_categories):
        stored.clear()
        products_df = spark.range(basket_size).selectExpr(
            "lpad(id, 4) AS stock_code", f"id % {num_categories} AS category"
        )
        bundles_df = bundles.starter_bundles(
            make_identical_baskets(spark, num_baskets, basket_size), products_df
        )
        return (
            bundles_df.filter(f"baskets = {num_baskets}").count(),
            sum(stored.values()) - num_baskets,
        )

    small_run = count_bundles_and_stored_rows(100, 4, num_categories=2)
    large_run = count_bundles_and_stored_rows(10_000, 4, num_categories=2)
    assert small_run == large_run and small_run[0] == 9
    assert count_bundles_and_stored_rows(100, 40, num_categories=1)[0] == 0


def test_connected_components_handles_long_chains_and_stars(spark):
    nodes = [f"{i:03}" for i in range(300)]
    random.Random(2).shuffle(nodes)
    chain, star = nodes[:250], nodes[250:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], leaf) for leaf in star],
    ] * 2
    edges_df = make_df(
        spark,
        [{"one": src, "other": dst} for src, dst in edges],
        {"one": "string", "other": "string"},
    )
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert (
        collect_column_by_key(components.connected_components(edges_df), "node", "root")
        == expected
    )
