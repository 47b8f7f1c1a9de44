"""Ingestion, cleaning and data quality queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.jobs.layout import OutputFolder
from tillwise.operators import cleaning, quality
from tillwise.plans import inputs
from tillwise.sources import csv_exports, workbooks
from tillwise.sources.tables import read_table


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load XLSX workbooks into one typed table, and quarantine invalid files and rows."""
    path = OutputFolder.at(spark, output_dir).table("workbook_lines")
    return workbooks.read_workbooks(
        workbooks.find_workbooks(spark, data_dir), path
    ).lines


def workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's selected sheet, load status, row counts and whether it is a duplicate."""
    return workbooks.read_workbooks(workbooks.find_workbooks(spark, data_dir)).audit


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV export header field to its canonical column name."""
    return csv_exports.build_header_report(csv_exports.find_exports(spark, data_dir))


def read_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports into one typed table, and quarantine lines that cannot be loaded."""
    path = OutputFolder.at(spark, output_dir).table("export_lines")
    return csv_exports.read_csv_exports(
        csv_exports.find_exports(spark, data_dir), path
    ).lines


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned sale and return lines with their revenue."""
    return inputs.load_cleaned_lines(spark, data_dir).select(
        *schemas.BASE_LINE_SCHEMA, "kind", "revenue"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines kept as sales or returns, and those dropped by each cleaning rule."""
    return cleaning.cleaning_audit(inputs.lines(spark, data_dir))


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incomplete, late-arriving, unknown-product and duplicate lines per day."""
    return quality.load_quality_report(
        inputs.lines(spark, data_dir), read_table(spark, data_dir, "products")
    )
