"""Load invoice lines from CSV exports, each of which has its own header.

The input has one row per text line: ``file_name``, ``line_no`` and ``line_text``. Lines are parsed
within their input partitions, so one very large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, transform

from tillwise import schemas
from tillwise.functions import text
from tillwise.operators.joins import broadcast_if_small
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources import files
from tillwise.sources.records import (
    LoadResult,
    build_column_indexes,
    normalize_headers,
    save_load_result,
    parse_and_validate_fields,
)
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import read_table, get_table_path


def find_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``export_rows`` table in ``folder``, falling back to the numbered text lines of its CSV files."""
    if files.exists(spark, get_table_path(folder, "export_rows")):
        return read_table(spark, folder, "export_rows")
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No export folder at {folder}")
    lines_df = spark.read.text(folder, pathGlobFilter="*.{csv,CSV}").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_order",
        "value AS line_text",
    )
    numbered_df = with_running_aggregates(
        materialize(lines_df, "text-lines"),
        ["block", "read_order"],
        {"line_no": "1"},
        ["file_name"],
    )
    return numbered_df.select(*schemas.EXPORT_ROWS_SCHEMA)


def _tokenize_lines(export_rows_df: DataFrame) -> DataFrame:
    line_col = col("line_text")
    tokenized_df = export_rows_df.withColumn("tokens", text.tokenize_csv(line_col))
    return tokenized_df.withColumn(
        "well_formed", text.is_well_formed_record(line_col, col("tokens"))
    )


def _parse_headers(export_rows_df: DataFrame) -> DataFrame:
    """Return the normalized header of each file whose first line is a well-formed, non-empty record."""
    header_lines_df = _tokenize_lines(
        export_rows_df.filter("line_no = 1 AND line_text != ''")
    ).filter("well_formed")
    return normalize_headers(
        header_lines_df.select(
            "file_name", transform("tokens", text.unquoted).alias("header")
        )
    )


def build_header_report(export_rows_df: DataFrame) -> DataFrame:
    """Return each header field with its normalized column name and whether its file can be loaded."""
    return (
        _parse_headers(export_rows_df)
        .selectExpr("*", "posexplode(header) AS (place, raw_header)")
        .selectExpr(
            "file_name",
            "place + 1 AS field_no",
            "raw_header",
            "names[place] AS column_name",
            "usable",
        )
    )


def _validate_lines(export_rows_df: DataFrame) -> DataFrame:
    """Parse the data lines into raw and typed fields, with a rejection ``reason`` for invalid lines."""
    layouts_df = _parse_headers(export_rows_df).select(
        "file_name", "usable", expr("size(header) AS width"), *build_column_indexes()
    )
    layouts_df = materialize(layouts_df, "export-layouts").filter("usable")
    fields_df = (
        _tokenize_lines(export_rows_df.filter("line_no > 1"))
        .join(broadcast_if_small(layouts_df), "file_name", "left")
        .withColumns(
            {
                f"{name}_text": text.unquoted(expr(f"get(tokens, {name}_at)"))
                for name in schemas.BASE_LINE_SCHEMA
            }
        )
    )
    error_conditions = {
        "bad_header": expr("width IS NULL"),
        "malformed": expr("NOT well_formed"),
        "wrong_field_count": expr("size(tokens) != width"),
    }
    return parse_and_validate_fields(fields_df, error_conditions)


def read_csv_exports(export_rows_df: DataFrame, path: str | None = None) -> LoadResult:
    """Parse all exports into a typed table. Every non-header line is either loaded or quarantined."""
    validated_df = _validate_lines(export_rows_df).selectExpr(
        "file_name",
        "line_no",
        *schemas.BASE_LINE_SCHEMA,
        "reason",
        "if(reason IS NULL, NULL, line_text) AS content",
    )
    return save_load_result(validated_df, path)
