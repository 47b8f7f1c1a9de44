"""Clean raw invoice lines into priced sales and returns.

Values are not trimmed and lines are not deduplicated. Lines with a null stock code, price, date or
invoice number are kept; lines with a null customer are dropped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnan,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import FractionalType

from tillwise import schemas
from tillwise.functions import text
from tillwise.functions.labels import first_match
from tillwise.policy import DEFAULT_POLICY, Policy

IS_SALE = "kind = 'sale'"
IS_RETURN = "kind = 'return'"


def normalize_columns(
    raw_df: DataFrame, aliases: Mapping[str, str] = text.HEADER_ALIASES
) -> DataFrame:
    """Normalize column names and map known aliases to their standard names. Unknown columns are kept."""
    names = [
        header.strip().lower().replace(" ", "_").replace("-", "_")
        for header in raw_df.columns
    ]
    return raw_df.toDF(*[aliases.get(name, name) for name in names])


def coerce_types(lines: DataFrame) -> DataFrame:
    """Cast the standard columns to their schema types, converting NaN to null.

    Whole numbers cast to string have no decimal part. Timestamps may use either export format or any
    format Spark can cast. Unparseable strings fail the job; the file loaders quarantine such lines
    instead.
    """
    source_types = dict(lines.dtypes)
    parsers = {
        **text.PARSERS,
        "invoice_date": lambda value: coalesce(
            text.parse_time(value), value.try_cast("timestamp_ntz")
        ),
    }

    def cast_column(name: str) -> Column:
        value = col(name)
        if isinstance(lines.schema[name].dataType, FractionalType):
            value = when(~isnan(value), value)
            if schemas.BASE_LINE_SCHEMA[name] == "string":
                integral = value.try_cast("decimal(38,0)")
                value = when(integral == value, integral.cast("string")).otherwise(
                    value.cast("string")
                )
        elif source_types[name] == "string" and name in parsers:
            parse_error = raise_error(concat(lit(f"Not a valid {name}: "), value))
            value = when(
                text.nullify_missing(name, value).isNotNull(),
                coalesce(parsers[name](value), parse_error),
            )
        return value.cast(schemas.BASE_LINE_SCHEMA[name])

    return lines.withColumns(
        {
            name: cast_column(name)
            for name in schemas.BASE_LINE_SCHEMA
            if name in source_types
        }
    )


def is_service(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a null-safe predicate that matches service lines, such as postage and fees."""
    return expr("upper(stock_code)").isin(*policy.service_codes).eqNullSafe(True)


def is_credit_note(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return a null-safe predicate that matches lines whose invoice number has the return prefix."""
    return expr("invoice_no").startswith(policy.return_prefix).eqNullSafe(True)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Drop guest lines, which have a null ``customer_id``."""
    return lines.filter("customer_id IS NOT NULL")


def drop_admin_codes(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drop service lines from both sales and returns."""
    return lines.filter(~is_service(policy))


def flag_returns(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add a boolean ``is_return`` column."""
    return lines.withColumn("is_return", is_credit_note(policy))


def line_revenue(lines: DataFrame) -> DataFrame:
    """Add ``revenue``: quantity times unit price, as a signed decimal."""
    return lines.withColumn(
        "revenue", expr("CAST(quantity * unit_price AS DECIMAL(38, 4))")
    )


def drop_unpriced(flagged_lines: DataFrame) -> DataFrame:
    """Drop lines priced at 0 or less, unless ``flag_returns`` marked them as returns."""
    return flagged_lines.filter("is_return OR unit_price IS NULL OR unit_price > 0")


def clean_lines(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Filter to valid sales and returns, and add ``kind`` and ``revenue``."""
    product_lines = drop_admin_codes(drop_anonymous(lines), policy)
    valid_lines = drop_unpriced(flag_returns(product_lines, policy)).filter(
        "is_return OR quantity > 0"
    )
    return line_revenue(
        valid_lines.withColumn("kind", expr("if(is_return, 'return', 'sale')")).drop(
            "is_return"
        )
    )


def split_sales_returns(
    lines: DataFrame, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, DataFrame]:
    """Clean raw lines and split them into ``(sales, returns)``."""
    cleaned = clean_lines(lines, policy)
    return cleaned.filter(IS_SALE), cleaned.filter(IS_RETURN)


def extract_sales(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean raw lines and keep only the sales."""
    return clean_lines(lines, policy).filter(IS_SALE)


def classify_line(policy: Policy = DEFAULT_POLICY) -> Column:
    """Label a raw line as ``sale``, ``return``, or the name of the first cleaning rule that drops it."""
    return first_match(
        {
            "anonymous": expr("customer_id IS NULL"),
            "service_code": is_service(policy),
            "return": is_credit_note(policy),
            "unpriced": expr("unit_price <= 0"),
            "no_quantity": expr("quantity IS NULL OR quantity <= 0"),
        },
        otherwise="sale",
    )


def cleaning_audit(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return a single row with the total raw line count and the count for each cleaning outcome."""
    return lines.select(classify_line(policy).alias("outcome")).selectExpr(
        "count(*) AS raw_rows",
        "count_if(outcome = 'anonymous') AS anonymous",
        "count_if(outcome = 'service_code') AS service_code",
        "count_if(outcome = 'return') AS return_rows",
        "count_if(outcome = 'unpriced') AS unpriced",
        "count_if(outcome = 'no_quantity') AS no_quantity",
        "count_if(outcome = 'sale') AS sale_rows",
    )
