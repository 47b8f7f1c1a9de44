"""Conversion attribution, lift measurement and targeting for retention campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.functions.exact import money_sum
from tillwise.functions.times import MICROSECOND, to_micros, period_index
from tillwise.operators.joins import prefilter_by_keys, salted_join
from tillwise.operators.playbook import campaign_assignments
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import materialize

CONVERSION_DAYS = 30
IS_MESSAGE_START = "event_type IN ('sent', 'held_out') AND event_time IS NOT NULL"
IS_ATTRIBUTABLE = "customer_id IS NOT NULL AND campaign IS NOT NULL"


def get_all_messages(events: DataFrame) -> DataFrame:
    """Return one row per message, based on its earliest ``sent`` or ``held_out`` event.

    Duplicate events do not affect the result.
    """
    start_sql = f"min(struct(event_time, event_id, customer_id, campaign, event_type)) FILTER (WHERE {IS_MESSAGE_START})"
    return (
        events.groupBy("message_id")
        .agg(
            expr(f"{start_sql} AS start"),
            expr("bool_or(event_type = 'opened') AS opened"),
        )
        .filter("start IS NOT NULL")
        .selectExpr(
            "message_id",
            "start.customer_id",
            "start.campaign",
            "start.event_type AS arm",
            "start.event_time AS message_time",
            "opened",
        )
    )


def get_campaign_messages(events: DataFrame) -> DataFrame:
    """Return the messages that have both a customer and a campaign."""
    return get_all_messages(events).filter(IS_ATTRIBUTABLE)


def with_converted(
    messages: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    days: int = CONVERSION_DAYS,
) -> DataFrame:
    """Add ``converted``: whether the customer made a purchase after ``message_time`` and within ``days``.

    Time is bucketed into periods of ``days``, so only two sales need checking: the last in the message's
    period and the first in the next. Each message therefore joins to at most one row, regardless of the
    customer's sales volume. The source ``events`` are used to detect skewed join keys that need salting.
    """
    boundary_sales = (
        sales.filter("invoice_date IS NOT NULL")
        .selectExpr("customer_id", "invoice_date", "explode(array(0, 1)) AS ahead")
        .groupBy(
            "customer_id",
            (period_index("invoice_date", days) - col("ahead")).alias("period"),
        )
        .agg(
            expr("max(if(ahead = 0, invoice_date, NULL)) AS last_of_period"),
            expr("min(if(ahead = 1, invoice_date, NULL)) AS first_of_next"),
        )
    )
    converted_sql = f"last_of_period > message_time OR first_of_next <= message_time + INTERVAL '{days}' DAY"
    bucketed = messages.withColumn("period", period_index("message_time", days))
    start_events = events.filter(IS_MESSAGE_START).withColumn(
        "period", period_index("event_time", days)
    )
    joined = salted_join(
        bucketed,
        boundary_sales,
        "customer_id",
        "period",
        how="left",
        skewed_like=start_events,
    )
    return joined.selectExpr(
        *messages.columns, f"coalesce({converted_sql}, false) AS converted"
    )


def aggregate_purchases(sales: DataFrame) -> DataFrame:
    """Sum revenue per customer and invoice timestamp, excluding sales with a null ``invoice_date``."""
    dated_sales = sales.filter("invoice_date IS NOT NULL")
    return dated_sales.groupBy("customer_id", "invoice_date").agg(
        money_sum("revenue").alias("revenue")
    )


def with_attributed_sales(
    messages: DataFrame, purchases: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Add ``first_sale_time`` and ``revenue`` for the sales within ``days`` after each message.

    Purchases and the bounds of each attribution window are unioned into one timeline per customer and
    scanned in reverse chronological order. A window's revenue is the difference between the running
    sums at its bounds, which avoids a range join between messages and sales.
    """
    interval = f"INTERVAL '{days}' DAY"
    bounds = messages.selectExpr(
        "*", f"stack(2, 1, message_time, -1, message_time + {interval}) AS (sign, at)"
    )
    timeline = bounds.unionByName(
        purchases.selectExpr("customer_id", "invoice_date AS at", "revenue"),
        allowMissingColumns=True,
    )
    running_totals = with_running_aggregates(
        materialize(
            timeline.withColumn("countdown", -to_micros("at")).drop("at"),
            "conversion-timeline",
        ),
        by=["customer_id"],
        order=["countdown", "sign IS NULL", "message_id"],
        sums={"later_revenue": "coalesce(revenue, 0)"},
        highest_before={"next_sale": "if(sign IS NULL, countdown, NULL)"},
    )
    return (
        running_totals.filter("sign IS NOT NULL")
        .groupBy(*messages.columns)
        .agg(
            expr(
                f"max(if(sign = 1, countdown - next_sale, NULL)) * {MICROSECOND} AS wait"
            ),
            money_sum("sign * later_revenue").alias("revenue"),
        )
        .selectExpr(
            *messages.columns,
            f"if(wait <= {interval}, message_time + wait, NULL) AS first_sale_time",
            "revenue",
        )
    )


def campaign_outcomes(
    events: DataFrame, sales: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Compute open rate, conversion rate and cost per campaign and arm (``sent`` or ``held_out``)."""
    costs = (
        events.filter("send_cost IS NOT NULL")
        .select("message_id", "event_id", "send_cost")
        .distinct()
        .groupBy("message_id")
        .agg(expr("sum(send_cost) AS cost"))
    )
    return (
        with_converted(
            get_campaign_messages(events).join(costs, "message_id", "left"),
            events,
            sales,
            days,
        )
        .groupBy("campaign", "arm")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(opened) AS opened"),
            expr("count_if(converted) AS converted"),
            expr("avg(int(opened)) AS open_rate"),
            expr("avg(int(converted)) AS conversion_rate"),
            money_sum("cost").alias("total_cost"),
        )
        .withColumn(
            "cost_per_conversion", expr("try_divide(double(total_cost), converted)")
        )
    )


def campaign_lift(outcomes: DataFrame, z_score: float = 1.96) -> DataFrame:
    """Compute conversion lift from ``campaign_outcomes`` for each campaign that has a control group.

    ``margin`` is ``z_score`` standard errors of the lift, a 95% confidence interval by default.
    ``cost_per_extra_conversion`` counts only incremental conversions and is null if there were none.
    """
    sent_filter, control_filter = (
        f"FILTER (WHERE arm = '{arm}')" for arm in ("sent", "held_out")
    )
    return (
        outcomes.groupBy("campaign")
        .agg(
            expr(f"sum(messages) {sent_filter} AS sent"),
            expr(f"sum(messages) {control_filter} AS held_out"),
            expr(
                f"sum(conversion_rate) {sent_filter} - sum(conversion_rate) {control_filter} AS lift"
            ),
            expr(
                f"{z_score} * sqrt(sum(conversion_rate * (1 - conversion_rate) / messages)) AS margin"
            ),
            expr(f"sum(total_cost) {sent_filter} AS total_cost"),
        )
        .filter("lift IS NOT NULL")
        .selectExpr(
            "*",
            "try_divide(double(total_cost), greatest(lift, 0) * sent) AS cost_per_extra_conversion",
        )
    )


def suppression_list(
    customers: DataFrame,
    events: DataFrame,
    sales: DataFrame,
    days: int = CONVERSION_DAYS,
) -> DataFrame:
    """Return customers who unsubscribed, or are in the Lost segment and did not convert after their last message.

    ``customers`` must have ``segment`` and ``snapshot`` columns. A message counts as a non-response
    only once its conversion window of ``days`` has elapsed.
    """
    last_messages = (
        get_campaign_messages(events)
        .filter("arm = 'sent'")
        .groupBy("customer_id")
        .agg(expr("max(message_time) AS message_time"))
    )
    opt_outs = (
        events.filter("event_type = 'unsubscribed' AND customer_id IS NOT NULL")
        .selectExpr("customer_id", "true AS opted_out")
        .distinct()
    )
    lost_customers = customers.filter("segment = 'Lost'").selectExpr(
        "customer_id", "snapshot AS lost_as_of"
    )
    contacts = last_messages.join(lost_customers, "customer_id", "left").join(
        opt_outs, "customer_id", "full"
    )
    return (
        with_converted(
            contacts,
            events,
            prefilter_by_keys(sales, lost_customers.select("customer_id")),
            days,
        )
        .filter(
            f"opted_out OR (NOT converted AND message_time + INTERVAL '{days}' DAY <= lost_as_of)"
        )
        .withColumn("reason", expr("if(opted_out, 'unsubscribed', 'no_response')"))
        .selectExpr("customer_id", "reason", "message_time AS last_sent")
    )


def select_next_campaigns(
    customers: DataFrame, playbook: DataFrame, events: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each customer's ``status``: ``suppressed``, ``nothing_left``, or ``send`` with the next campaign.

    The next campaign is the first one for the customer's segment for which they have no message.
    Held-out messages also count, so a control group is never sent its campaign. ``customers`` must have
    ``segment`` and ``snapshot`` columns.
    """
    past_campaigns = (
        get_campaign_messages(events)
        .selectExpr("customer_id", "campaign AS title")
        .distinct()
    )
    next_campaigns = (
        campaign_assignments(customers, playbook)
        .filter("title IS NOT NULL")
        .join(past_campaigns, ["customer_id", "title"], "left_anti")
        .groupBy("customer_id")
        .agg(expr("min(struct(campaign_no, title)) AS next"))
    )
    status_sql = "CASE WHEN reason IS NOT NULL THEN 'suppressed' WHEN next IS NULL THEN 'nothing_left' ELSE 'send' END"
    return (
        customers.join(next_campaigns, "customer_id", "left")
        .join(suppression_list(customers, events, sales), "customer_id", "left")
        .withColumn("chosen", expr("if(reason IS NULL, next, NULL)"))
        .selectExpr(
            "customer_id",
            "segment",
            f"{status_sql} AS status",
            "chosen.campaign_no",
            "chosen.title",
        )
    )
