"""Helpers for embedding constants and small tables in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, to_json

from tillwise.schemas import Schema, to_ddl

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_literal(value: Column) -> Column:
    """Serialize a struct or array to JSON that ``typed_literal`` can parse back losslessly."""
    return to_json(value, _JSON_OPTIONS)


def typed_literal(json_str: str | None, data_type: str) -> Column:
    """Build a complex-typed literal from JSON, which ``lit`` cannot do. Catalyst constant-folds it during planning."""
    return from_json(lit(json_str), data_type, _JSON_OPTIONS)


def collect_as_literals(single_row_df: DataFrame) -> dict[str, Column]:
    """Eagerly evaluate a global aggregate and return its columns as literals of the same types.

    This makes global statistics available to every row without a join.
    """
    json_str = single_row_df.select(encode_literal(expr("struct(*)"))).collect()[0][0]
    row = typed_literal(json_str, single_row_df.schema.simpleString())
    return {name: row[name] for name in single_row_df.columns}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows without starting a Python worker."""
    json_str = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(json_str, f"array<struct<{to_ddl(schema)}>>"))
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that Catalyst can prune from any plan."""
    return create_literal_df(spark, [], schema).limit(0)
