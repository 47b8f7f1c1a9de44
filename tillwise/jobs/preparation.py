"""Load source files, then build and save the feature table."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise import schemas
from tillwise.jobs.layout import OutputFolder
from tillwise.operators.cleaning import clean_lines
from tillwise.operators.features import score_activity
from tillwise.operators.totals import customer_activity, with_item_counts
from tillwise.policy import DEFAULT_POLICY, Policy
from tillwise.sources import files
from tillwise.sources.saved import read_features, write_features
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import save_table
from tillwise.sources.workbooks import DEFAULT_SHEET, read_workbooks

log = logging.getLogger(__name__)


def _build_features_with_counts(
    lines: DataFrame, outputs: OutputFolder, policy: Policy
) -> DataFrame:
    """Build the feature table. Also logs and saves the raw, sale and return row counts."""
    cleaned_df = clean_lines(lines, policy)
    activity = materialize(customer_activity(cleaned_df, policy), "activity")
    sale_rows, return_rows = activity.selectExpr(
        "sum(sale_rows)", "sum(return_rows)"
    ).collect()[0]
    counts = {
        "raw_rows": lines.count(),
        "sale_rows": sale_rows or 0,
        "return_rows": return_rows or 0,
    }
    log.info(
        "Read %(raw_rows)d lines: %(sale_rows)d sales and %(return_rows)d returns",
        counts,
    )
    files.write_json(lines.sparkSession, outputs.report("line_counts"), counts)
    return with_item_counts(score_activity(activity, policy), cleaned_df).selectExpr(
        *schemas.FEATURES_SCHEMA
    )


def save_feature_table(
    lines: DataFrame, outputs: OutputFolder, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute features from raw invoice lines and overwrite the ``customer_features`` Parquet table."""
    return save_table(
        _build_features_with_counts(lines, outputs, policy),
        outputs.table("customer_features"),
    )


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a workbook run: the sheets to read and the business rules to apply."""

    sheets: Collection[str] = (DEFAULT_SHEET,)
    policy: Policy = DEFAULT_POLICY


def workbooks_to_features(
    workbooks: DataFrame, outputs: OutputFolder, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Compute features across all workbooks as one customer population and overwrite the ``features`` CSV."""
    lines = read_workbooks(
        workbooks, outputs.table("workbook_lines"), settings.sheets
    ).lines
    write_features(
        _build_features_with_counts(lines, outputs, settings.policy),
        outputs.table("features"),
    )
    return read_features(workbooks.sparkSession, outputs.table("features"))


def compare_settings(
    workbooks: DataFrame,
    outputs: OutputFolder,
    new: RunSettings,
    old: RunSettings = RunSettings(),
) -> DataFrame:
    """Compare each customer's features under two settings, flagging tier, loyalty or segment changes in ``changed``.

    Both runs are saved under ``comparison``, so the live features are not overwritten.
    """
    metric_cols = ["monetary", "dependency_score"]
    label_cols = ["value_tier", "loyal_defa", "loyal_defb", "segment"]
    old_df, new_df = (
        workbooks_to_features(
            workbooks, OutputFolder(outputs.table(f"comparison/{run}")), settings
        ).alias(run)
        for run, settings in (("old", old), ("new", new))
    )
    unchanged_expr = " AND ".join(
        f"old.{label} <=> new.{label}" for label in label_cols
    )
    comparison_cols = [
        f"{run}.{name} AS {run}_{name}"
        for name in metric_cols + label_cols
        for run in ("old", "new")
    ]
    joined_df = old_df.join(new_df, "customer_id", "full")
    return joined_df.selectExpr(
        "customer_id", *comparison_cols, f"NOT ({unchanged_expr}) AS changed"
    )
