"""Backfills that run the streaming jobs by replaying a data directory's tables in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.plans import inputs
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_table
from tillwise.streaming.conversions import CampaignConversions
from tillwise.streaming.daily_revenue import DailyRevenue
from tillwise.streaming.replay import ReplaySource, replay
from tillwise.streaming.routing import LineRouter
from tillwise.streaming.silence import InactivityAlerts
from tillwise.streaming.totals import RunningTotals


def _invoice_line_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    """Build a replay source of invoice lines, dropping the columns that no customer metric needs."""
    return ReplaySource(
        inputs.lines(spark, data_dir).drop("description", "country"),
        arrival="loaded_on",
    )


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming lines to the sales, returns and quarantine tables, and return their counts."""
    job = LineRouter(spark, new_scratch_path(spark, "routed-lines"))
    replay(
        [ReplaySource(inputs.lines(spark, data_dir), arrival="loaded_on")], job.start
    )
    return job.result()


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's running totals after replaying all invoice lines."""
    job = RunningTotals(spark, new_scratch_path(spark, "running-totals"))
    replay([_invoice_line_source(spark, data_dir)], job.start)
    return job.result()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by day and country, excluding lines that arrived over a week late."""
    job = DailyRevenue(spark, new_scratch_path(spark, "daily-revenue"))
    replay(
        [ReplaySource(inputs.lines(spark, data_dir), arrival="loaded_on")], job.start
    )
    return job.result()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inactivity alert for each time a customer went 30 days without a purchase."""
    job = InactivityAlerts(spark, new_scratch_path(spark, "silence-alerts"))
    replay([_invoice_line_source(spark, data_dir)], job.start)
    return job.result()


def stream_campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign messages that were followed by a sale within 30 days."""
    event_source = ReplaySource(
        read_table(spark, data_dir, "campaign_events"), arrival="logged_on"
    )
    job = CampaignConversions(spark, new_scratch_path(spark, "conversions"))
    replay([event_source, _invoice_line_source(spark, data_dir)], job.start)
    return job.result()
