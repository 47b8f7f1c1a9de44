"""Entry point for the end-to-end pipeline, from uploaded workbooks to all deliverables.

Stages share data only through saved outputs, and each stage overwrites its own. After an interruption,
running the remaining stages therefore gives the same result as an uninterrupted run.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.literals import create_literal_df
from tillwise.jobs.layout import OutputFolder
from tillwise.jobs.preparation import RunSettings, workbooks_to_features
from tillwise.jobs.publishing import save_profile
from tillwise.jobs.retention import save_executive_summary, save_playbook_report
from tillwise.sources import files
from tillwise.sources.saved import read_features, read_profile
from tillwise.sources.tables import read_table
from tillwise.sources.workbooks import find_workbooks

log = logging.getLogger(__name__)

OUTPUT_LISTING_SCHEMA = {
    "output_name": "string",
    "stage": "int",
    "record_count": "bigint",
    "customers": "bigint",
    "size_bytes": "bigint",
}
STAGE_BY_OUTPUT = {"features": 1, "profile": 2, "playbook": 3, "summary": 3}


class StageFailedError(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: int, name: str) -> None:
        super().__init__(f"Stage {stage} ({name}) failed")
        self.stage = stage


def _run_preparation(
    spark: SparkSession, input_dir: str, outputs: OutputFolder, settings: RunSettings
) -> None:
    workbooks_to_features(find_workbooks(spark, input_dir), outputs, settings)


def _run_segmentation(
    spark: SparkSession, _input_dir: str, outputs: OutputFolder, _settings: RunSettings
) -> None:
    save_profile(spark, outputs)


def _run_retention(
    spark: SparkSession, input_dir: str, outputs: OutputFolder, _settings: RunSettings
) -> None:
    save_playbook_report(read_table(spark, input_dir, "playbook"), outputs)
    save_executive_summary(read_table(spark, input_dir, "plan_steps"), outputs)


STAGES = {
    1: ("preparation", _run_preparation),
    2: ("segmentation", _run_segmentation),
    3: ("retention", _run_retention),
}


def _list_completed_outputs(spark: SparkSession, outputs: OutputFolder) -> list[str]:
    return [
        name
        for name in STAGE_BY_OUTPUT
        if files.has_success_marker(spark, outputs.table(name))
    ]


def _validate_upstream_outputs(
    spark: SparkSession, outputs: OutputFolder, stage: int
) -> None:
    completed = _list_completed_outputs(spark, outputs)
    missing = [
        name
        for name, output_stage in STAGE_BY_OUTPUT.items()
        if output_stage < stage and name not in completed
    ]
    if missing:
        raise FileNotFoundError(
            f"Earlier stages have not finished: {', '.join(missing)}"
        )
    upstream = [
        name for name, output_stage in STAGE_BY_OUTPUT.items() if output_stage < stage
    ]
    for source, derived in pairwise(upstream):
        if files.get_completion_time_ms(
            spark, outputs.table(derived)
        ) < files.get_completion_time_ms(spark, outputs.table(source)):
            raise ValueError(
                f"The {derived} is older than the {source}; run stage {STAGE_BY_OUTPUT[derived]} again"
            )


def list_outputs(spark: SparkSession, outputs: OutputFolder) -> DataFrame:
    """List each completed output with its stage, row count, customer count and size, including its Markdown file."""
    readers = {"features": read_features, "profile": read_profile}
    customer_count_exprs = {
        "features": "1",
        "profile": "customers",
        "playbook": "customers",
        "summary": "total_customers",
    }
    output_stats = []
    for name in _list_completed_outputs(spark, outputs):
        path = outputs.table(name)
        df = readers[name](spark, path) if name in readers else spark.read.parquet(path)
        counts = df.selectExpr(
            "count(*)", f"coalesce(sum({customer_count_exprs[name]}), 0)"
        ).collect()[0]
        output_paths = [
            p for p in (path, outputs.document(name)) if files.exists(spark, p)
        ]
        output_stats.append(
            (
                name,
                STAGE_BY_OUTPUT[name],
                *counts,
                sum(files.get_size_in_bytes(spark, p) for p in output_paths),
            )
        )
    return create_literal_df(spark, output_stats, OUTPUT_LISTING_SCHEMA)


def run_stages(
    spark: SparkSession,
    input_dir: str,
    outputs: OutputFolder,
    stages: Collection[int] = tuple(STAGES),
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the selected stages in order, stopping at the first failure, and return the output listing.

    ``input_dir`` contains the workbooks (as files or as a table) and the ``playbook`` and
    ``plan_steps`` tables.
    """
    for stage in sorted(stages):
        name, run_stage = STAGES[stage]
        log.info("Starting stage %d (%s)", stage, name)
        try:
            _validate_upstream_outputs(spark, outputs, stage)
            run_stage(spark, input_dir, outputs, settings)
        except Exception as error:
            raise StageFailedError(stage, name) from error
    return list_outputs(spark, outputs)
