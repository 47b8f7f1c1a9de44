"""Load invoice lines from XLSX workbooks with varying sheets and headers."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise import schemas
from tillwise.functions import text
from tillwise.functions.labels import first_match
from tillwise.operators.joins import broadcast_if_small
from tillwise.session import get_shuffle_partitions
from tillwise.sources import files, xlsx
from tillwise.sources.records import (
    LoadResult,
    build_column_indexes,
    normalize_headers,
    save_load_result,
    parse_and_validate_fields,
)
from tillwise.sources.scratch import drop_materialized, materialize
from tillwise.sources.tables import read_table, get_table_path

DEFAULT_SHEET = "Year 2010-2011"
# Each split decompresses the whole sheet, which has at most 2**20 rows, so more splits would gain little.
BYTES_PER_SHARE = 500_000
MAX_SPLITS = 16

_SHEET_KEYS = ["file_name", "sheet_no"]

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


@dataclass(frozen=True)
class WorkbookLoadResult(LoadResult):
    """Workbook load result. ``audit`` has the status and row counts of each selected sheet or unreadable file."""

    audit: DataFrame


def find_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name`` and ``file_bytes`` from a directory's ``workbooks`` table, falling back to its XLSX files."""
    if files.exists(spark, get_table_path(folder, "workbooks")):
        return read_table(spark, folder, "workbooks")
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"No workbook folder at {folder}")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{xlsx,XLSX}")
        .load(folder)
    )
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )


def _decode_workbooks(workbooks: DataFrame, wanted: Collection[str]) -> DataFrame:
    """Decode workbooks in parallel, splitting any file larger than the target size per task.

    Decoding costs far more than shuffling the compressed bytes, so the splits are evenly repartitioned first.
    """
    spark = workbooks.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    target_bytes = workbooks.selectExpr(
        f"greatest(sum(length(file_bytes)) / {num_tasks}, {BYTES_PER_SHARE})"
    ).scalar()
    num_splits = least(
        greatest(ceil(length("file_bytes") / target_bytes), lit(1)), lit(MAX_SPLITS)
    )
    splits_df = (
        workbooks.withColumn("shares", num_splits)
        .selectExpr(
            "file_name",
            "file_bytes",
            "explode(sequence(0, shares - 1)) AS share",
            "shares",
        )
        .repartitionById(
            num_tasks, expr(f"int(pmod(hash(file_name) + share, {num_tasks}))")
        )
    )
    rows = splits_df.mapInArrow(
        partial(xlsx.decode_sheets, wanted=set(wanted)),
        from_arrow_schema(xlsx.SHEET_ROWS_SCHEMA),
    )
    return materialize(rows, "sheet-rows")


def _summarize_sheets(rows: DataFrame) -> DataFrame:
    """Return one row per selected sheet, with its name, ``status`` and the indexes of the standard columns."""
    headers = normalize_headers(
        rows.filter("row_no = 1")
        .groupBy(_SHEET_KEYS)
        .agg(
            expr(
                "if(bool_and(sheet_name IS NOT NULL), max(sheet_name), NULL) AS sheet_name"
            ),
            expr("max(cells) AS header"),
            expr("bool_or(counts_from_1904) AS counts_from_1904"),
        )
    )
    status = first_match(
        {"unreadable": isnull("sheet_name"), "loaded": col("usable")},
        otherwise="bad_header",
    )
    return materialize(
        headers.select("*", status.alias("status"), *build_column_indexes()).drop(
            "names", "usable"
        ),
        "sheets",
    )


def _parse_cell_time(value: Column) -> Column:
    serial_time = text.parse_serial_time(value, col("counts_from_1904"))
    return when(expr("get(numeric, invoice_date_at)"), serial_time).otherwise(
        text.parse_time(value)
    )


def _validate_rows(rows: DataFrame, sheets: DataFrame) -> DataFrame:
    """Parse and validate the data rows of valid sheets, and add one rejected row per invalid sheet."""
    layouts = sheets.filter("status = 'loaded'").drop("sheet_name", "header", "status")
    fields_df = (
        rows.filter("row_no > 1")
        .select(*_SHEET_KEYS, "row_no", "cells", "numeric")
        .join(broadcast_if_small(layouts), _SHEET_KEYS)
        .selectExpr(
            "*",
            *[
                f"get(cells, {name}_at) AS {name}_text"
                for name in schemas.BASE_LINE_SCHEMA
            ],
        )
    )
    parsed_df = parse_and_validate_fields(
        fields_df, faults={}, parsers={**text.PARSERS, "invoice_date": _parse_cell_time}
    ).selectExpr(
        *_SHEET_KEYS,
        "row_no",
        *schemas.BASE_LINE_SCHEMA,
        "reason",
        "if(reason IS NULL, NULL, array_join(cells, '|')) AS content",
    )
    invalid_sheets = sheets.filter("status != 'loaded'").selectExpr(
        *_SHEET_KEYS, "status AS reason", "array_join(header, '|') AS content"
    )
    return parsed_df.unionByName(invalid_sheets, allowMissingColumns=True)


def find_duplicate_files(workbooks: DataFrame) -> DataFrame:
    """Find duplicate files by content hash. The first file by name is the original, reported as ``copy_of``."""
    digests = workbooks.selectExpr("file_name", "sha2(file_bytes, 256) AS digest")
    originals = digests.groupBy("digest").agg(
        expr("min(file_name) AS copy_of"), expr("count(*) AS uploads")
    )
    duplicates = digests.join(originals.filter("uploads > 1"), "digest").filter(
        "file_name != copy_of"
    )
    return duplicates.select("file_name", "copy_of")


def _build_audit(
    workbooks: DataFrame, sheets: DataFrame, load_result: LoadResult
) -> DataFrame:
    accepted_counts = load_result.lines.groupBy(_SHEET_KEYS).agg(
        expr("count(*) AS accepted_rows")
    )
    rejected_counts = load_result.quarantine.groupBy(_SHEET_KEYS).agg(
        expr("count(row_no) AS rejected_rows")
    )
    return (
        sheets.join(accepted_counts, _SHEET_KEYS, "left")
        .join(rejected_counts, _SHEET_KEYS, "left")
        .join(find_duplicate_files(workbooks), "file_name", "left")
        .selectExpr(
            "file_name",
            "status",
            "sheet_name",
            "coalesce(accepted_rows, 0) AS accepted_rows",
            "coalesce(rejected_rows, 0) AS rejected_rows",
            "copy_of",
        )
    )


def read_workbooks(
    workbooks: DataFrame,
    path: str | None = None,
    sheets: Collection[str] = (DEFAULT_SHEET,),
) -> WorkbookLoadResult:
    """Load the named sheets of each workbook into a table, falling back to its first sheet if none match.

    Each sheet has its own header. Bad files, sheets and rows never fail the load: an invalid sheet is
    quarantined as one record with a null ``row_no``. In the saved table, ``sheet_no`` identifies the
    sheet within its file.
    """
    rows = _decode_workbooks(workbooks, sheets)
    sheet_summary = _summarize_sheets(rows)
    result = save_load_result(_validate_rows(rows, sheet_summary), path)
    drop_materialized(rows)
    return WorkbookLoadResult(
        result.lines.drop("sheet_no"),
        result.quarantine,
        audit=_build_audit(workbooks, sheet_summary, result),
    )
