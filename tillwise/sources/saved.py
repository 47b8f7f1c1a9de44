"""CSV readers and writers for sharing the feature table and segment profile with other jobs and tools.

Like any Spark output, a CSV path is a directory of part files, each with a header. The readers also
accept a single CSV file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from tillwise import schemas
from tillwise.functions.labels import label_position
from tillwise.functions.text import parse_whole
from tillwise.policy import SEGMENTS
from tillwise.sources import files
from tillwise.sources.tables import read_parquet, create_table_writer

# The only profile column whose CSV header differs from its column name.
PROFILE_HEADER_ALIASES = {"revenue_share_pct": "revenue_share_%"}


def _parse_integer_column(name: str, data_type: str) -> Column:
    value = col(name)
    parse_error = raise_error(concat(lit(f"Not a valid {name}: "), value))
    return (
        when(value.isNotNull(), coalesce(parse_whole(value), parse_error))
        .cast(data_type)
        .alias(name)
    )


def _read_csv(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read columns by header name, ignoring order and case. Fail on missing columns or malformed values.

    Integers may be formatted as ``1.0``, which is how tools without a nullable integer type write them.
    """
    headers = [header.lower() for header in spark.read.csv(path, header=True).columns]
    schemas.require_columns(headers, schema, path)
    read_types = {
        name: "string" if dtype in ("int", "bigint") else dtype
        for name, dtype in schema.items()
    }
    file_ddl = schemas.to_ddl(
        {header: read_types.get(header, "string") for header in headers}
    )
    df = spark.read.csv(
        path,
        schema=file_ddl,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
    )
    return df.select(
        [
            name if dtype == read_types[name] else _parse_integer_column(name, dtype)
            for name, dtype in schema.items()
        ]
    )


def write_features(features: DataFrame, path: str) -> None:
    """Overwrite the feature CSV in parallel, with the 21 columns in schema order."""
    create_table_writer(features.selectExpr(*schemas.FEATURES_SCHEMA), path).csv(
        path, header=True, escape='"'
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature CSV with its declared schema; ``rfm_score`` remains a string."""
    return _read_csv(spark, path, schemas.FEATURES_SCHEMA)


def load_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved feature table, detecting whether it is Parquet or CSV."""
    if any(name.endswith(".parquet") for name in files.list_directory(spark, path)):
        return read_parquet(spark, path, schemas.FEATURES_SCHEMA)
    return read_features(spark, path)


def write_profile(
    profile: DataFrame, path: str, segments: Sequence[str] = SEGMENTS
) -> None:
    """Overwrite the profile CSV as a single part file, with one row per segment in segment order."""
    sorted_df = (
        profile.select(*schemas.PROFILE_SCHEMA)
        .coalesce(1)
        .sortWithinPartitions(label_position("segment", segments))
    )
    create_table_writer(sorted_df.withColumnsRenamed(PROFILE_HEADER_ALIASES), path).csv(
        path, header=True, escape='"'
    )


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the profile CSV with its declared schema."""
    file_schema = {
        PROFILE_HEADER_ALIASES.get(name, name): data_type
        for name, data_type in schemas.PROFILE_SCHEMA.items()
    }
    return _read_csv(spark, path, file_schema).toDF(*schemas.PROFILE_SCHEMA)
