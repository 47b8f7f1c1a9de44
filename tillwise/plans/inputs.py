"""Input DataFrames shared by most queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.cleaning import clean_lines, extract_sales
from tillwise.operators.features import build_scored_customers
from tillwise.operators.scoring import segment_customers
from tillwise.operators.totals import (
    customer_activity,
    customer_measures,
    customer_spend,
    with_item_counts,
)
from tillwise.sources.saved import load_features
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table

_saved_features: ContextVar[str | None] = ContextVar("saved_features", default=None)


@contextmanager
def saved_features(path: str | None) -> Iterator[None]:
    """Within this context, read spend, segments and features from ``path`` instead of recomputing them."""
    token = _saved_features.set(path)
    try:
        yield
    finally:
        _saved_features.reset(token)


def _prefer_saved_features(
    build: Callable[[SparkSession, str], DataFrame],
) -> Callable[[SparkSession, str], DataFrame]:
    """Decorate an input loader to return the saved feature table when one is configured."""

    @wraps(build)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        path = _saved_features.get()
        return load_features(spark, path) if path else build(spark, data_dir)

    return wrapper


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def load_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sale and return lines."""
    return clean_lines(lines(spark, data_dir))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sale lines."""
    return extract_sales(lines(spark, data_dir))


@_prefer_saved_features
def spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a materialized table of each buyer's spend."""
    return materialize(customer_spend(sales(spark, data_dir)), "spend")


@_prefer_saved_features
def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each buyer's order count (``frequency``)."""
    return customer_activity(sales(spark, data_dir))


def load_segments_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``segments`` with the columns that saved tables lack: ``snapshot``, ``last_purchase`` and ``rule_no``."""
    return segment_customers(sales(spark, data_dir))


@_prefer_saved_features
def segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each buyer's recency, frequency, spend, RFM scores and segment."""
    return load_segments_with_snapshot(spark, data_dir)


def load_customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each buyer's totals and measures, excluding those that require ranking customers."""
    cleaned_lines = load_cleaned_lines(spark, data_dir)
    return with_item_counts(
        customer_measures(materialize(customer_activity(cleaned_lines), "activity")),
        cleaned_lines,
    )


@_prefer_saved_features
def behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load behavioural measures. Only columns shared by ``load_customer_measures`` and the feature table are guaranteed."""
    return load_customer_measures(spark, data_dir)


@_prefer_saved_features
def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each buyer's features."""
    return build_scored_customers(lines(spark, data_dir))
