"""Helpers for comparing Spark results with DuckDB results or expected rows computed in Python."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillwise.plans import sql
from tillwise.sources.tables import INPUT_TABLES, get_table_path


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {
        row[key_col]: row[value_col]
        for row in collect_rows(df.select(key_col, value_col))
    }


def run_reference_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(get_table_path(data_dir, table)).create_view(table)
        result = connection.sql(sql.statement(query_name))
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def compute_reference_features(data_dir: str) -> pd.DataFrame:
    """Compute the feature table with the reference SQL, indexed by customer ID."""
    return (
        pd.DataFrame(run_reference_sql(data_dir, "customer_features"))
        .set_index("customer_id")
        .sort_index()
    )


def _sort_key(row: dict) -> tuple[list[str], list[float]]:
    """Build a sort key with non-float values first, so floating-point error cannot reorder rows."""
    values = [
        value.normalize() if isinstance(value, Decimal) else value
        for value in row.values()
    ]
    doubles = [value for value in values if isinstance(value, float)]
    return [repr(value) for value in values if not isinstance(value, float)], doubles


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual_df: DataFrame, expected: list[dict]) -> None:
    """Assert that columns, value types and rows match, ignoring row order. Only doubles use a tolerance."""
    actual = collect_rows(actual_df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
