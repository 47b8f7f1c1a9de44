"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id
from tillwise import customer_features
from tillwise.operators import cuts, joins, orders, ranking, selection
from tillwise.plans import customers, dashboards, inputs, lifecycle, retention
from tillwise.sources import files, scratch


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_avoids_shuffle_and_prunes_unused_product_count(
    spark, sample_dir, plan_of
):
    features_df = customer_features(inputs.lines(spark, sample_dir))
    assert not re.search(
        "Exchange|Window|Join|Python|invoice_lines",
        plan_of(features_df.drop("n_items")),
    )
    assert "invoice_lines" in plan_of(features_df)


def test_cleaning_pushes_down_filters_and_prunes_columns(spark, sample_dir, plan_of):
    plan = plan_of(customers.promo_dependency(spark, sample_dir))
    assert "IsNotNull(customer_id)" in re.search("PushedFilters: .*", plan).group()
    assert not re.search(
        "description|country|loaded_on", re.search("ReadSchema: .*", plan).group()
    )


@pytest.mark.parametrize(
    "query",
    [dashboards.pareto_curve, dashboards.pareto_with_ties, lifecycle.customer_orders],
)
def test_all_windows_partition_or_order_by_slice(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs
    assert all("_slice" in spec for spec in window_specs)
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


def test_first_orders_apply_window_group_limit_before_shuffle(spark, plan_of):
    orders_df = spark.range(100).selectExpr("id % 3 AS customer_id", "id AS order_time")
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(orders.get_first_order_times(orders_df, 10)),
    )


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Disable broadcast joins in a new session and lower size thresholds to force the large-data code paths."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 5)
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_oversized_lookup_table_is_not_broadcast(as_if_huge, awkward_dir, plan_of):
    assert "Broadcast" not in plan_of(
        retention.priority_assignments(as_if_huge, awkward_dir)
    )


def test_salted_join_distributes_skewed_key_and_preserves_rows(as_if_huge):
    as_if_huge.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = as_if_huge.range(30_000).selectExpr(
        "id", "if(id < 10000, 0, id DIV 4) AS key"
    )
    joined_df = joins.salted_join(
        skewed_df, as_if_huge.range(7500).selectExpr("id AS key", "-id AS value"), "key"
    )
    partition_counts = (
        joined_df.filter("value = -key").groupBy(spark_partition_id()).count().collect()
    )
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert max(row["count"] for row in partition_counts) < 10_000


def test_with_cuts_distributes_skewed_null_group_across_partitions(
    as_if_huge, monkeypatch
):
    as_if_huge.conf.set("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    skewed_df = as_if_huge.range(30_000).selectExpr(
        "id", "id AS value", "if(id < 10000, NULL, id DIV 4) AS team"
    )
    median = cuts.Cuts("median", ("value", "id"), (cuts.Percentile(50),))
    matching_df = cuts.with_cuts(skewed_df, [median], by=["team"]).filter(
        f"{median.value(0)} <=> coalesce(4 * team + 1, 4999)"
    )
    partition_sizes = [
        row["count"]
        for row in matching_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 10_000


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_tables_on_exit(spark):
    retained_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.materialize(retained_df, "copy").inputFiles()
    assert not any(files.exists(spark, path) for path in temp_files)
    assert retained_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_error():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_shared_dir(cluster_session)
