"""Uplift modelling: estimate the incremental effect of campaign messages on conversion.

A single logistic regression predicts conversion from purchase history, the treatment indicator
(message sent or held out as a control) and their interactions. A customer's *uplift* is their
conversion probability under treatment minus their conversion probability under control.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwise.functions.literals import collect_as_literals, create_empty_df
from tillwise.functions.times import elapsed_days
from tillwise.models.regression import (
    WEIGHT_DECIMALS,
    LinearModel,
    ModelRun,
    fit_logistic,
)
from tillwise.operators.campaigns import (
    CONVERSION_DAYS,
    get_campaign_messages,
    aggregate_purchases,
    with_converted,
)
from tillwise.operators.joins import lookup_join
from tillwise.operators.ranking import with_running_aggregates
from tillwise.operators.totals import snapshot_date
from tillwise.sources.scratch import materialize, replace_materialized

ARMS = ("sent", "held_out")
FEATURES = {
    "is_buyer": "int(purchases > 0)",
    "log_purchases": "log1p(purchases)",
    "log_spend": "log1p(spend)",
    "log_days_quiet": "log1p(coalesce(days_quiet, 0))",
    "years_quiet": "least(coalesce(days_quiet, 0) / 365, 5)",
}
# Control groups are small. Scaling down the interaction terms makes the ridge penalty shrink them
# towards zero unless the evidence for them is strong.
INTERACTION_SCALE = 0.1
# One in this many customers is assigned to the test set.
TEST_SPLIT_MODULUS = 4
# Ridge penalties on each campaign's log-odds offsets from the pooled model: the level (both arms) and
# the effect (sent arm only). They correspond to between-campaign standard deviations of 0.5 and 0.2.
LEVEL_PENALTY, EFFECT_PENALTY = 4, 25
NEWTON_STEPS = 3


def _with_features(df: DataFrame) -> DataFrame:
    """Add the features derived from ``purchases``, ``spend`` and ``last_purchase`` as of the timestamp ``at``."""
    recency_df = df.withColumn("days_quiet", elapsed_days("last_purchase", "at"))
    return recency_df.withColumns(
        {name: expr(feature_sql) for name, feature_sql in FEATURES.items()}
    )


def _build_examples(messages_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
    """Build one labelled example per message, with point-in-time features from the customer's purchase history."""
    message_events_df = messages_df.withColumnRenamed("message_time", "at").drop(
        "opened"
    )
    timeline_df = message_events_df.unionByName(
        purchases_df.withColumnRenamed("invoice_date", "at"), allowMissingColumns=True
    )
    history_df = with_running_aggregates(
        materialize(timeline_df, "uplift-timeline"),
        by=["customer_id"],
        order=["at", "message_id"],
        sums={"purchases": "int(arm IS NULL)", "spend": "coalesce(revenue, 0)"},
        highest_before={"last_purchase": "if(arm IS NULL, at, NULL)"},
    )
    examples_df = _with_features(history_df.filter("arm IS NOT NULL")).selectExpr(
        "campaign",
        "arm",
        "int(converted) AS converted",
        *FEATURES,
        f"pmod(xxhash64(customer_id), {TEST_SPLIT_MODULUS}) = 0 AS for_testing",
    )
    return materialize(examples_df, "uplift-examples")


def _fit_conversion_models(train_df: DataFrame) -> dict[str, Column]:
    """Fit the conversion model and return probability columns for treatment and control.

    Both fall back to the overall conversion rate unless the data contains both arms and both outcomes.
    """
    num_arms, base_rate = train_df.selectExpr(
        "count(DISTINCT arm)", "coalesce(avg(converted), 0)"
    ).collect()[0]
    interactions = {
        f"sent_{name}": expr(f"sent * {INTERACTION_SCALE}D * {name}")
        for name in FEATURES
    }
    design_df = train_df.selectExpr("*", "int(arm = 'sent') AS sent").withColumns(
        interactions
    )
    model = (
        fit_logistic(design_df, [*FEATURES, "sent", *interactions], "converted")
        if num_arms == len(ARMS)
        else None
    )
    if model is None:
        return {"p_if_sent": lit(base_rate), "p_if_held_out": lit(base_rate)}
    control_weights = {name: model.weights[name] for name in FEATURES}
    treatment_weights = {
        name: weight + INTERACTION_SCALE * model.weights[f"sent_{name}"]
        for name, weight in control_weights.items()
    }
    return {
        "p_if_sent": LinearModel(
            model.intercept + model.weights["sent"], treatment_weights
        ).probability(),
        "p_if_held_out": LinearModel(model.intercept, control_weights).probability(),
    }


def _compute_observed_lifts(scored_examples_df: DataFrame) -> dict[str, float | None]:
    """Compute the treatment conversion rate minus the control rate, overall and by ``advice``."""

    def build_lift_sql(condition: str) -> str:
        return " - ".join(
            f"avg(converted) FILTER (WHERE arm = '{arm}' AND {condition})"
            for arm in ARMS
        )

    lifts_df = scored_examples_df.selectExpr(
        build_lift_sql("true") + " AS lift_of_all",
        build_lift_sql("advice = 'keep_offers'") + " AS lift_if_kept",
        build_lift_sql("advice = 'stop_offers'") + " AS lift_if_stopped",
    )
    return lifts_df.collect()[0].asDict()


def _build_examples_and_customers(
    events_df: DataFrame, sales_df: DataFrame, window_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return the labelled examples and the customer features as of the snapshot.

    Only messages whose conversion window has closed and customers with a dated purchase are included.
    """
    purchases_df = materialize(aggregate_purchases(sales_df), "purchases")
    snapshot = collect_as_literals(snapshot_date(purchases_df))["snapshot"]
    matured_messages_df = get_campaign_messages(events_df).filter(
        expr(f"message_time + INTERVAL '{window_days}' DAY") <= snapshot
    )
    customers_df = purchases_df.groupBy("customer_id").agg(
        expr("count(*) AS purchases"),
        expr("sum(revenue) AS spend"),
        expr("max(invoice_date) AS last_purchase"),
    )
    examples_df = _build_examples(
        with_converted(matured_messages_df, events_df, purchases_df, window_days),
        purchases_df,
    )
    return examples_df, _with_features(customers_df.withColumn("at", snapshot))


def _with_recommendation(df: DataFrame, min_uplift: float) -> DataFrame:
    uplift_df = df.selectExpr("*", "p_if_sent - p_if_held_out AS uplift")
    return uplift_df.selectExpr(
        "*", f"if(uplift >= {min_uplift}, 'keep_offers', 'stop_offers') AS advice"
    )


def campaign_uplift(
    events_df: DataFrame,
    sales_df: DataFrame,
    min_uplift: float = 0.01,
    window_days: int = CONVERSION_DAYS,
) -> ModelRun:
    """Score each buyer's conversion probability with and without a message at the snapshot, and recommend an action.

    ``advice`` is ``keep_offers`` if the uplift is at least ``min_uplift``, otherwise ``stop_offers``.
    Training uses only messages at least ``window_days`` days old. The report gives the observed lift on
    the test set, both overall (the baseline) and for each ``advice`` value.
    """
    examples_df, customers_df = _build_examples_and_customers(
        events_df, sales_df, window_days
    )
    probability_cols = _fit_conversion_models(examples_df.filter("NOT for_testing"))
    scores_df = _with_recommendation(
        customers_df.withColumns(probability_cols), min_uplift
    )
    report = _compute_observed_lifts(
        _with_recommendation(
            examples_df.filter("for_testing").withColumns(probability_cols), min_uplift
        )
    )
    return ModelRun(
        scores_df.select("customer_id", *probability_cols, "uplift", "advice"), report
    )


def _apply_campaign_offsets(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Adjust the pooled conversion probabilities by the log-odds offsets of each row's ``campaign``."""

    def shift_log_odds(probability_col: str, offset_sql: str) -> Column:
        return expr(
            f"{probability_col} / ({probability_col} + (1 - {probability_col}) * exp(-({offset_sql})))"
        )

    joined_df = lookup_join(df, offsets_df, "campaign", how="left").fillna(
        {"level": 0.0, "effect": 0.0, "tested": False}
    )
    return joined_df.withColumns(
        {
            "p_if_sent": shift_log_odds("p_if_sent", "level + effect"),
            "p_if_held_out": shift_log_odds("p_if_held_out", "level"),
        }
    )


def _fit_campaign_offsets(train_df: DataFrame) -> DataFrame:
    """Fit each campaign's ``level`` and ``effect`` log-odds offsets, and flag it as ``tested`` if it has both arms.

    Each campaign is a small penalised logistic regression. All are fitted together, with one grouped
    aggregation per Newton step.
    """
    schema = {
        "campaign": "string",
        "level": "double",
        "effect": "double",
        "tested": "boolean",
    }
    offsets_df = create_empty_df(train_df.sparkSession, schema)
    for _ in range(NEWTON_STEPS):
        derivatives_df = (
            _apply_campaign_offsets(train_df, offsets_df)
            .selectExpr(
                "*",
                "int(arm = 'sent') AS sent",
                "if(arm = 'sent', p_if_sent, p_if_held_out) AS p",
            )
            .groupBy("campaign", "level", "effect")
            .agg(
                expr(f"sum(converted - p) - {LEVEL_PENALTY} * level AS level_slope"),
                expr(
                    f"sum(sent * (converted - p)) - {EFFECT_PENALTY} * effect AS effect_slope"
                ),
                expr(f"sum(p * (1 - p)) + {LEVEL_PENALTY} AS level_bend"),
                expr("sum(sent * p * (1 - p)) AS shared_bend"),
                expr("min(sent) < max(sent) AS tested"),
            )
            .withColumn("effect_bend", col("shared_bend") + EFFECT_PENALTY)
        )
        update_exprs = [
            f"""round({param} + ({other_param}_bend * {param}_slope - shared_bend * {other_param}_slope)
                / (level_bend * effect_bend - shared_bend * shared_bend), {WEIGHT_DECIMALS}) AS {param}"""
            for param, other_param in (("level", "effect"), ("effect", "level"))
        ]
        offsets_df = replace_materialized(
            offsets_df,
            derivatives_df.selectExpr("campaign", *update_exprs, "tested"),
            "campaign-offsets",
        )
    return offsets_df


def campaign_stop_list(
    assignments_df: DataFrame,
    events_df: DataFrame,
    sales_df: DataFrame,
    min_uplift: float = 0.01,
    window_days: int = CONVERSION_DAYS,
) -> ModelRun:
    """Estimate the campaign-specific uplift for each customer assignment and recommend whether to stop it.

    Campaigns share a pooled response model, with regularised offsets fitted to their own messages.
    ``advice`` is as in ``campaign_uplift``, or ``untested`` if the campaign is missing an arm or the
    customer has no dated purchase. The report is computed on the test customers' messages.
    """
    examples_df, customers_df = _build_examples_and_customers(
        events_df, sales_df, window_days
    )
    train_df = examples_df.filter("NOT for_testing")
    probability_cols = _fit_conversion_models(train_df)
    offsets_df = _fit_campaign_offsets(train_df.withColumns(probability_cols))

    def with_campaign_recommendation(df: DataFrame) -> DataFrame:
        advice = expr("if(tested AND uplift IS NOT NULL, advice, 'untested')")
        return _with_recommendation(
            _apply_campaign_offsets(df, offsets_df), min_uplift
        ).withColumn("advice", advice)

    scored_assignments_df = assignments_df.join(
        customers_df.withColumns(probability_cols), "customer_id", "left"
    )
    scores_df = with_campaign_recommendation(
        scored_assignments_df.withColumn("campaign", col("title"))
    )
    report = _compute_observed_lifts(
        with_campaign_recommendation(
            examples_df.filter("for_testing").withColumns(probability_cols)
        )
    )
    output_columns = [
        "customer_id",
        "campaign_no",
        "segment",
        "title",
        *probability_cols,
        "uplift",
        "advice",
    ]
    return ModelRun(scores_df.select(output_columns), report)
