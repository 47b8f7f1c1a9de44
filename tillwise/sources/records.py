"""Parse raw text rows with per-file headers into typed invoice lines.

Workbooks and CSV exports share these steps: normalize the header names, find the index of each
standard column, extract those fields from every row and cast them to the schema types.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, transform

from tillwise import schemas
from tillwise.functions import text
from tillwise.functions.labels import first_match
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import save_table

OPTIONAL_COLUMNS = ("country",)


@dataclass(frozen=True)
class LoadResult:
    """The valid and quarantined records from a file load.

    Attributes:
        lines: Valid invoice lines, with their source file name and position.
        quarantine: Rejected records, with their ``reason`` and raw ``content``.
    """

    lines: DataFrame
    quarantine: DataFrame


def normalize_headers(headers_df: DataFrame) -> DataFrame:
    """Add the normalized column ``names`` for each ``header`` array, and a ``usable`` flag for valid headers."""
    column_checks = [
        f"size(names) - size(array_remove(names, '{name}')) {'<=' if name in OPTIONAL_COLUMNS else '='} 1"
        for name in schemas.BASE_LINE_SCHEMA
    ]
    normalized_df = headers_df.withColumn(
        "names", transform("header", lambda field: text.normalize_column_name(field))
    )
    return normalized_df.withColumn("usable", expr(" AND ".join(column_checks)))


def build_column_indexes() -> list[Column]:
    """Build ``<column>_at`` expressions for each standard column's index in a normalized header, or -1 if absent."""
    return [
        expr(f"int(array_position(names, '{name}')) - 1 AS {name}_at")
        for name in schemas.BASE_LINE_SCHEMA
    ]


def parse_and_validate_fields(
    df: DataFrame,
    faults: Mapping[str, Column],
    parsers: Mapping[str, Callable[[Column], Column]] = text.PARSERS,
) -> DataFrame:
    """Parse the ``<column>_text`` fields into typed standard columns, and add a ``reason`` to invalid rows.

    The reason is the first matching condition in ``faults``, or else names the first column that failed to parse.
    """
    cleaned_df = df.withColumns(
        {
            f"{name}_text": text.nullify_missing(name, col(f"{name}_text"))
            for name in schemas.BASE_LINE_SCHEMA
        }
    )
    text_cols = {name: col(f"{name}_text") for name in schemas.BASE_LINE_SCHEMA}
    typed_df = cleaned_df.withColumns(
        {
            **text_cols,
            **{name: parse(text_cols[name]) for name, parse in parsers.items()},
        }
    )
    parse_errors = {
        f"bad_{name}": expr(f"{name}_text IS NOT NULL AND {name} IS NULL")
        for name in parsers
    }
    return typed_df.withColumn("reason", first_match({**faults, **parse_errors}))


def save_load_result(validated_df: DataFrame, path: str | None) -> LoadResult:
    """Save checked rows in one pass, as the partitions ``outcome=loaded`` and ``outcome=quarantined``.

    Without a ``path``, they are kept only as long as the application runs.
    """
    routed_df = validated_df.withColumn(
        "outcome", expr("if(reason IS NULL, 'loaded', 'quarantined')")
    )
    stored_df = save_table(
        routed_df,
        path or new_scratch_path(validated_df.sparkSession, "load"),
        partition_by="outcome",
    )
    return LoadResult(
        lines=stored_df.filter("outcome = 'loaded'").drop(
            "outcome", "reason", "content"
        ),
        quarantine=stored_df.filter("outcome = 'quarantined'").drop(
            "outcome", *schemas.BASE_LINE_SCHEMA
        ),
    )
