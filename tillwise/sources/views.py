"""Temporary views for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Intermediate feature columns excluded from the analyst-facing view.
VIEW_EXCLUDED_COLUMNS = ("n_items", "promo_orders", "n_orders", "rfm_score")


def register_views(features: DataFrame, lines: DataFrame | None = None) -> None:
    """Create or replace the ``rfm_features`` and ``v_rfm`` views, plus ``invoice_lines`` if ``lines`` is given."""
    features.createOrReplaceTempView("rfm_features")
    features.drop(*VIEW_EXCLUDED_COLUMNS).createOrReplaceTempView("v_rfm")
    if lines is not None:
        lines.createOrReplaceTempView("invoice_lines")
