"""Correlations between behavioural features and customer spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwise.functions.literals import create_literal_df
from tillwise.operators.joins import salted_join
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import materialize

BEHAVIOUR_COLUMNS = (
    "recency",
    "frequency",
    "tenure_days",
    "n_items",
    "dependency_score",
    "return_rate",
)


def _centred_rank_sql(tie_count: str, cumulative_count: str, total_count: str) -> str:
    """Return SQL for the average rank of ``tie_count`` tied values, centred on the overall mean rank."""
    return f"{cumulative_count} - ({tie_count} + {total_count}) / 2"


def _correlation_sql(covariance: str, variance_x: str, variance_y: str) -> str:
    coefficient = f"{covariance} / sqrt({variance_x} * {variance_y})"
    return f"if({variance_x} * {variance_y} > 0, greatest(-1D, least(1D, {coefficient})), NULL)"


def _with_spend_ranks(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_spend_rank``: the centred spend rank among customers for whom that column is not null."""
    spend_counts = features.groupBy("monetary").agg(
        *[expr(f"count({name}) AS {name}") for name in columns]
    )
    ranks = with_running_aggregates(
        materialize(spend_counts, "spend-tally"),
        order=["monetary"],
        sums={f"{name}_so_far": name for name in columns},
        totals={f"{name}_total": name for name in columns},
    ).selectExpr(
        "monetary",
        *[
            f"{_centred_rank_sql(name, f'{name}_so_far', f'{name}_total')} AS {name}_spend_rank"
            for name in columns
        ],
    )
    return salted_join(features, ranks, "monetary")


def _spearman(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman rank correlations. Equal values are aggregated before ranking, so ties cause no skew."""
    stack_args = ", ".join(
        f"'{name}', double({name}), {name}_spend_rank" for name in columns
    )
    value_counts = (
        _with_spend_ranks(features, columns)
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (feature, value, spend_rank)"
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(
            expr("count(*) AS tied"),
            expr("sum(spend_rank) AS spend_ranks"),
            expr("sum(spend_rank * spend_rank) AS spend_squares"),
        )
    )
    ranked = with_running_aggregates(
        materialize(value_counts, "feature-tally"),
        ["value"],
        {"so_far": "tied"},
        by=["feature"],
        totals={"total": "tied"},
    ).selectExpr("*", f"{_centred_rank_sql('tied', 'so_far', 'total')} AS rank")
    spearman_sql = _correlation_sql(
        "sum(rank * spend_ranks)", "sum(tied * rank * rank)", "sum(spend_squares)"
    )
    return ranked.groupBy("feature").agg(expr(f"{spearman_sql} AS spearman"))


def _pearson(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    pearson_sql = _correlation_sql(
        "covar_pop(value, spend)", "var_pop(value)", "var_pop(spend)"
    )
    return (
        features.selectExpr(
            "double(monetary) AS spend",
            *[f"double({name}) AS {name}" for name in columns],
        )
        .unpivot("spend", list(columns), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(expr("count(*) AS customers"), expr(f"{pearson_sql} AS pearson"))
    )


def spend_correlations(
    features: DataFrame, columns: Sequence[str] = BEHAVIOUR_COLUMNS
) -> DataFrame:
    """Compute the Pearson and exact Spearman correlation of each column with ``monetary``.

    Both coefficients are null if either variable is constant.
    """
    materialized = materialize(
        features.select("customer_id", "monetary", *columns), "behaviour"
    )
    return (
        create_literal_df(
            features.sparkSession, [(name,) for name in columns], {"feature": "string"}
        )
        .join(_pearson(materialized, columns), "feature", "left")
        .join(_spearman(materialized, columns), "feature", "left")
        .fillna({"customers": 0})
    )
