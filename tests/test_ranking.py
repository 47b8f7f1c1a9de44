"""Tests comparing distributed ranks, running sums and quantile cut points with sort-based references."""

from __future__ import annotations

import random
from decimal import Decimal
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.compare import assert_same_rows, collect_column_by_key
from tests.support.tables import make_df
from tillwise.operators import cuts, ranking, selection

SCHEMA = {"id": "bigint", "team": "string", "amount": "decimal(38,4)", "rate": "double"}


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about half in one team, with many tied amounts and IDs that exceed double precision."""
    rng = random.Random(3)
    return [
        {
            "id": i + rng.choice([0, 2**62, -(2**63)]),
            "team": rng.choice(["hot", "hot", "hot", None, "é", f"small {i % 90}"]),
            "amount": rng.choice(
                [Decimal(5), Decimal(5), Decimal(i - 50), 10**20 + Decimal(i) / 10000]
            ),
            "rate": rng.choice([None, 0.0, rng.random(), rng.random() * 1e-200]),
        }
        for i in range(1003)
    ]


@pytest.mark.parametrize(
    ("partitions", "rows_per_slice"), [(1, 10**6), (4, 40), (17, 3)]
)
def test_running_aggregates_are_independent_of_partitioning(
    spark, rows, monkeypatch, partitions, rows_per_slice
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", rows_per_slice)
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row["team"]), -row["amount"], row["id"])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row["team"]):
        team_rows = list(group)
        running_sum = 0
        previous_rates = []
        for rank, row in enumerate(team_rows, start=1):
            running_sum += row["amount"]
            aggregates = {
                "place": rank,
                "so_far": running_sum,
                "size": len(team_rows),
                "record": max(previous_rates, default=None),
            }
            expected.append(row | aggregates)
            previous_rates += [] if row["rate"] is None else [row["rate"]]

    result_df = ranking.with_running_aggregates(
        make_df(spark, rows, SCHEMA).repartition(partitions, "id"),
        by=["team"],
        order=["-amount", "id"],
        sums={"place": "1", "so_far": "amount"},
        totals={"size": "1"},
        highest_before={"record": "rate"},
    )
    assert_same_rows(result_df, expected)


def test_large_group_is_ranked_across_multiple_partitions(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 10_000)
    single_group_df = spark.range(1_500_000).selectExpr(
        "'hot' AS team", "xxhash64(id) AS id"
    )
    ranked_df = ranking.with_running_aggregates(
        single_group_df, ["id"], {"place": "1"}, by=["team"]
    )
    partition_stats = (
        ranked_df.groupBy(spark_partition_id())
        .agg(expr("count(*) AS n"), expr("sum(place) AS sum"))
        .collect()
    )
    assert sum(row.sum for row in partition_stats) == 1_500_000 * 1_500_001 // 2
    assert max(row.n for row in partition_stats) < 500_000


@pytest.mark.parametrize("max_sorted_rows", [1, 30, 10**6])
def test_select_keys_is_exact_for_any_sort_threshold(
    spark, rows, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", max_sorted_rows)
    orderings = [("amount", "id"), ("rate", "id")]

    def get_target_ranks(_, n):
        return [1, n // 7, n // 3, n // 2, n - 9, n]

    counts, keys = selection.select_keys(
        make_df(spark, rows, SCHEMA), orderings, get_target_ranks
    )
    for ordering in orderings:
        sorted_keys = sorted(
            (row[ordering[0]], row["id"])
            for row in rows
            if row[ordering[0]] is not None
        )
        assert counts[ordering] == len(sorted_keys)
        for rank in get_target_ranks(ordering, len(sorted_keys)):
            assert keys[ordering, rank] == sorted_keys[rank - 1]


@pytest.fixture(scope="module")
def teams_of_every_size():
    return [
        {"id": i, "team": f"{size:02}", "rate": 1.0}
        for size in range(1, 30)
        for i in range(size)
    ]


def test_quintiles_match_pandas_qcut(spark, teams_of_every_size):
    cut_spec = cuts.quintile_cuts("_cuts", ("rate", "id"))
    with_cuts_df = cuts.with_cuts(
        make_df(spark, teams_of_every_size, SCHEMA), [cut_spec], by=["team"]
    )
    result_pdf = (
        with_cuts_df.select("team", "id", cut_spec.band().alias("band"))
        .toPandas()
        .sort_values("id")
    )
    for _, team_pdf in result_pdf.groupby("team"):
        expected = (
            pd.qcut(team_pdf["id"], 5, labels=False) + 1 if len(team_pdf) > 1 else [1]
        )
        assert list(team_pdf["band"]) == list(expected)


def test_tiles_match_sql_ntile(spark, teams_of_every_size):
    cut_spec = cuts.tile_cuts("_cuts", ("rate", "id"), 10)
    with_cuts_df = cuts.with_cuts(
        make_df(spark, teams_of_every_size, SCHEMA), [cut_spec], by=["team"]
    )
    tile_pairs = with_cuts_df.select(
        cut_spec.band(), expr("ntile(10) OVER (PARTITION BY team ORDER BY id)")
    ).collect()
    assert all(actual == expected for actual, expected in tile_pairs)


@pytest.mark.parametrize(
    "point", [cuts.Percentile(33), cuts.Percentile(66, above=True), cuts.TileEnd(2, 5)]
)
def test_cut_point_rank_matches_between_python_and_sql(spark, point):
    sql_ranks = (
        spark.range(1, 300).toDF("n").selectExpr("n", point.rank_sql()).collect()
    )
    assert all(point.rank(n) == rank for n, rank in sql_ranks)


def test_group_percentiles_match_pandas_interpolation(spark, rows):
    result_df = cuts.group_percentiles(
        make_df(spark, rows, SCHEMA), ("rate", "id"), {"p": 75}, by=["team"]
    )
    rates_by_team = (
        pd.DataFrame(rows)
        .fillna({"team": "none"})
        .dropna(subset="rate")
        .groupby("team")["rate"]
    )
    assert collect_column_by_key(
        result_df.fillna("none"), "team", "p"
    ) == pytest.approx(rates_by_team.quantile(0.75).to_dict())
