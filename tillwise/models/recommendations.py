"""Personalised product recommendations from a Dirichlet-multinomial model of category preference.

A customer chooses a category according to their preferences, then a product according to its
popularity within that category. Preferences are the customer's historical category distribution,
shrunk towards the global distribution. The prior strength is estimated from how much customers differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, expr

from tillwise.models.forecasts import HORIZON_DAYS, holdout_cutoff
from tillwise.models.regression import ModelRun
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.offers import (
    rank_products_by_category,
    pick_unowned_products,
    summarize_category_ownership,
)
from tillwise.sizing import bounded_tasks, estimate_task_count
from tillwise.sources.scratch import materialize

# Real categories are prefixed, so these two sentinel values cannot collide with them.
_BEST_SELLERS = "best sellers"
_UNCATEGORISED = "uncategorised"
_PRIOR_STRENGTH_RANGE = (0.1, 1000.0)


def prior_strength(ownership_df: DataFrame) -> float:
    """Estimate the Dirichlet prior strength, as a pseudo-count of purchases, by the method of moments.

    Two products bought by the same customer share a category more often than two bought by different
    customers. The excess is ``1 / (strength + 1)`` of its maximum possible value.
    """
    within_match_rate = (
        ownership_df.groupBy("customer_id")
        .agg(
            expr(
                "try_divide(sum(owned * (owned - 1)), sum(owned) * (sum(owned) - 1)) AS matches"
            )
        )
        .selectExpr("avg(matches)")
        .collect()[0][0]
    )
    category_totals_df = ownership_df.groupBy("category").agg(
        expr("double(sum(owned)) AS owned")
    )
    random_match_rate = category_totals_df.selectExpr(
        "sum(owned * owned) / pow(sum(owned), 2)"
    ).collect()[0][0]
    min_strength, max_strength = _PRIOR_STRENGTH_RANGE
    if within_match_rate is None or within_match_rate <= random_match_rate:
        return max_strength
    return min(
        max(
            (1 - within_match_rate) / (within_match_rate - random_match_rate),
            min_strength,
        ),
        max_strength,
    )


def _rank_by_popularity(history_df: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within their own category (``home``) and overall."""
    popularity_df = (
        history_df.groupBy(col("category").alias("home"), "stock_code")
        .agg(expr("count(*) AS buyers"))
        .selectExpr(
            "*",
            "buyers / sum(buyers) OVER (PARTITION BY home) AS share_of_home",
            "buyers / sum(buyers) OVER () AS share_of_all",
        )
    )
    exploded_df = popularity_df.selectExpr(
        "*", f"explode(array(home, '{_BEST_SELLERS}')) AS category"
    )
    return rank_products_by_category(exploded_df, [desc("buyers")])


def _repartition_by_customer(df: DataFrame, growth: int) -> DataFrame:
    """Repartition a materialized DataFrame by customer, sized for each row to expand into ``growth`` rows."""
    return df.repartition(
        estimate_task_count(df.sparkSession, df.count() * growth), "customer_id"
    )


def _score_candidates(history_df: DataFrame, top_n: int) -> tuple[DataFrame, float]:
    """Return scored candidates guaranteed to include each customer's top products, and the prior strength.

    The score increases with popularity within a category, and likewise across all categories the
    customer has never bought from. It is therefore enough to score the top unowned products from each
    of the customer's categories and from the overall ranking.
    """
    rankings_df = _rank_by_popularity(history_df)
    # Rows per customer are bounded by the catalogue size, so one shuffle by customer can serve all later steps.
    ownership_df = materialize(
        summarize_category_ownership(
            _repartition_by_customer(history_df, growth=2), rankings_df, top_n
        ),
        "holdings",
    )
    strength = prior_strength(ownership_df.filter(f"category != '{_BEST_SELLERS}'"))
    all_owned_sql = "max(owned) OVER (PARTITION BY customer_id) AS all_owned"
    preference_sql = "if(category = home, owned, 0) * share_of_home"
    probability_sql = f"({preference_sql} + {strength!r}D * share_of_all) / (all_owned + {strength!r}D)"
    candidates_df = (
        pick_unowned_products(
            _repartition_by_customer(ownership_df, growth=top_n).selectExpr(
                "*", all_owned_sql
            ),
            rankings_df,
            top_n,
        )
        .filter("stock_code IS NOT NULL")
        .groupBy("customer_id", "stock_code")
        .agg(
            expr(f"max({probability_sql}) AS score"),
            expr(f"bool_or(category = '{_BEST_SELLERS}') AS best_seller"),
        )
    )
    return candidates_df, strength


def _recommend_and_evaluate(
    sales_df: DataFrame, products_df: DataFrame, top_n: int, horizon: int
) -> ModelRun:
    categories_df = products_df.selectExpr(
        "stock_code",
        f"coalesce(concat('in ', category), '{_UNCATEGORISED}') AS category",
    )
    is_holdout = col("invoice_date") >= holdout_cutoff(sales_df, horizon)
    purchases_df = materialize(
        sales_df.filter("invoice_date IS NOT NULL")
        .groupBy("customer_id", "stock_code")
        .agg(
            bool_or(~is_holdout).alias("bought_before"),
            bool_or(is_holdout).alias("bought_later"),
        )
        .join(broadcast_if_small(categories_df), "stock_code"),
        "purchases",
    )
    candidates_df, strength = _score_candidates(
        purchases_df.filter("bought_before"), top_n
    )
    rank_sql = "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, stock_code) AS pick_no"
    offers_df = materialize(
        candidates_df.selectExpr("*", rank_sql)
        .filter(f"pick_no <= {top_n} OR best_seller")
        .join(
            purchases_df.filter("bought_later"), ["customer_id", "stock_code"], "left"
        )
        .select(
            "customer_id",
            "pick_no",
            "stock_code",
            "score",
            "bought_later",
            "best_seller",
        )
        .fillna({"bought_later": False}),
        "offers",
    )
    hits_df = offers_df.filter("bought_later").selectExpr(
        f"count_if(pick_no <= {top_n}) AS model_hits",
        "count_if(best_seller) AS baseline_hits",
    )
    report = {**hits_df.collect()[0].asDict(), "prior_strength": strength}
    return ModelRun(offers_df.filter(f"pick_no <= {top_n}").drop("best_seller"), report)


def recommend_products(
    sales_df: DataFrame,
    products_df: DataFrame,
    top_n: int = 5,
    horizon: int = HORIZON_DAYS,
) -> ModelRun:
    """Recommend each customer's ``top_n`` most likely next products, excluding those already bought.

    The model is trained only on sales before the holdout cutoff. The report counts the recommendations
    bought in the holdout period, compared with a baseline of each customer's unowned best sellers.
    """
    with bounded_tasks(sales_df.sparkSession, sales_df.count()):
        return _recommend_and_evaluate(sales_df, products_df, top_n, horizon)
