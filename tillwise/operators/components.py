"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.operators.joins import salted_join
from tillwise.sources.scratch import materialize, replace_materialized


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        expr("min(root) AS smallest")
    )
    return salted_join(edges, min_neighbours, "root", how="left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS smallest"))
    new_edges = edges.join(min_neighbours, "node").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, hangs)")
    return (
        endpoints.groupBy("end")
        .agg(expr("bool_or(hangs) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no output row. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), so a long chain converges in a
    logarithmic number of iterations.
    """
    oriented = edge_list.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = materialize(oriented.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)), "links")
    return edges
