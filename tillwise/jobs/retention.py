"""Generate the Markdown reports: the retention playbook and the executive summary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillwise.jobs.layout import OutputFolder
from tillwise.operators.playbook import executive_kpis, retention_playbook
from tillwise.sources import files
from tillwise.sources.saved import read_features, read_profile
from tillwise.sources.tables import save_table

MISSING_PLACEHOLDER = "n/a"


def _format_cell(value: object, style: str = "") -> str:
    """Format a value as a single line, escaped for use in a Markdown table."""
    return (
        MISSING_PLACEHOLDER
        if value is None
        else " ".join(format(value, style).split()).replace("|", r"\|")
    )


def _render_table(
    headers: Sequence[str], rows: Iterable[Sequence[str]]
) -> Iterator[str]:
    return (
        f"| {' | '.join(cells)} |\n"
        for cells in chain([headers, ["---"] * len(headers)], rows)
    )


def _render_segment_section(row: Row) -> str:
    metrics = {
        "Priority": _format_cell(row.priority),
        "Customers": _format_cell(row.customers, ","),
        "Revenue per customer": _format_cell(row.avg_revenue, ",.2f"),
        "Promotion dependency": _format_cell(row.avg_dependency, ".2f"),
    }
    campaigns = [
        f"{number}. **{_format_cell(campaign.title)}**: {_format_cell(campaign.description)}"
        for number, campaign in enumerate(filter(None, row.campaigns or []), start=1)
    ]
    return "\n\n".join(
        [
            f"## {_format_cell(row.segment)}",
            "".join(_render_table(list(metrics), [list(metrics.values())])).rstrip(),
            "\n".join(campaigns) or "No campaigns are planned.",
            f"Promotion policy: {_format_cell(row.promo_action)}",
            f"Measure to watch: {_format_cell(row.kpi)}",
            f"Expected lift: {_format_cell(row.expected_lift)}",
        ]
    )


def save_playbook_report(playbook: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Join the playbook to the ``profile`` CSV and overwrite the ``playbook`` table and ``playbook.md``."""
    spark = playbook.sparkSession
    report = retention_playbook(read_profile(spark, outputs.table("profile")), playbook)
    saved_df = save_table(report.drop("campaigns"), outputs.table("playbook"))
    sections = (
        f"\n{_render_segment_section(row)}\n" for row in report.toLocalIterator()
    )
    files.write_text(
        spark, outputs.document("playbook"), chain(["# Retention playbook\n"], sections)
    )
    return saved_df


def _render_executive_summary(
    summary: Row, recommendations: Iterable[Row]
) -> Iterator[str]:
    metrics = [
        ("Customers", _format_cell(summary.total_customers, ",")),
        ("Revenue", _format_cell(summary.total_revenue, ",.2f")),
        (
            "Promotion dependency, mean of segments",
            _format_cell(summary.avg_dependency, ".3f"),
        ),
        (
            "Satisfied customers in %, mean of segments",
            _format_cell(summary.pct_satisfied, ".1f"),
        ),
    ]
    yield "# Executive summary\n\n"
    yield from _render_table(["Figure", "Value"], metrics)
    yield "\n## Recommendations\n\n"
    yield from _render_table(
        ["Step", "When", "What", "For whom"],
        ([*map(_format_cell, step)] for step in recommendations),
    )


def save_executive_summary(plan_steps: DataFrame, outputs: OutputFolder) -> DataFrame:
    """Aggregate the ``features`` and ``profile`` CSVs and overwrite the ``summary`` table and ``summary.md``."""
    spark = plan_steps.sparkSession
    recommendations = plan_steps.filter("plan_name = 'recommendation'").selectExpr(
        "step_no", "timing", "action_text", "array_join(segments, ', ') AS audience"
    )
    features = read_features(spark, outputs.table("features"))
    kpis = executive_kpis(features, read_profile(spark, outputs.table("profile")))
    kpis_with_count = kpis.withColumn(
        "recommendations", lit(recommendations.count()).cast("bigint")
    )
    summary = save_table(kpis_with_count, outputs.table("summary"))
    sorted_steps = recommendations.orderBy("step_no").toLocalIterator()
    files.write_text(
        spark,
        outputs.document("summary"),
        _render_executive_summary(summary.first(), sorted_steps),
    )
    return summary
