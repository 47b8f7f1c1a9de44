"""Parsing of header names, CSV records and typed values, all as native expressions.

A parser returns null for text that it cannot read; it never fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    expr,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    translate,
    try_element_at,
    when,
)

# Header spellings in use, once lower-cased, and the standard column name of each.
HEADER_ALIASES = {
    "invoice": "invoice_no",
    "invoiceno": "invoice_no",
    "stockcode": "stock_code",
    "customerid": "customer_id",
    "unitprice": "unit_price",
    "price": "unit_price",
    "invoicedate": "invoice_date",
}

# One RFC 4180 field and its comma. Possessive repeats keep very long fields off the regex stack.
_CSV_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_INTEGER_PATTERN = r"\A(-?[0-9]++)(?:\.0++)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
)
_US_TIMESTAMP_PATTERN = (
    r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2})\z"
)

# Spreadsheets count days from here. The bounds are the first and last second of years 1 to 9999.
_EXCEL_EPOCH = "TIMESTAMP_NTZ '1899-12-30 00:00:00'"
_SERIAL_SECONDS_RANGE = (-693_593 * 86_400, 2_958_466 * 86_400 - 1)
_EXCEL_1904_OFFSET_DAYS = 1462


def normalize_column_name(
    header: Column, aliases: Mapping[str, str] = HEADER_ALIASES
) -> Column:
    """A header trimmed, in lower case, with underscores for spaces and hyphens, and de-aliased."""
    name = translate(lower(regexp_replace(header, r"(?U)\A\s+|\s+\z", "")), " -", "__")
    renames = map_from_arrays(lit(list(aliases)), lit(list(aliases.values()))).cast(
        "map<string,string>"
    )
    return coalesce(try_element_at(renames, name), name)


def tokenize_csv(line: Column) -> Column:
    """The fields of a CSV record with their quotes still on, up to the first malformed one."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)


def is_well_formed_record(line: Column, tokens: Column) -> Column:
    """Whether ``csv_tokens`` accounted for the entire line, which is then well-formed."""
    return array_join(tokens, ",") == line


def unquoted(token: Column) -> Column:
    """The text of one of the ``csv_tokens``."""
    inner = substr(token, lit(2), length(token) - 2)
    return when(token.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        token
    )


def parse_whole(text: Column) -> Column:
    """``123`` or ``123.0`` as a bigint."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_price(text: Column) -> Column:
    """A plain decimal number, rounded to four places with halves away from zero."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(18,4)"))


def parse_time(text: Column) -> Column:
    """A real time written ``2011-03-04 09:05:00`` or, month first, ``3/4/2011 9:05``."""
    reordered = regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00")
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), text).when(
        text.rlike(_US_TIMESTAMP_PATTERN), reordered
    )
    return iso.try_cast("timestamp_ntz")


def parse_serial_time(text: Column, counts_from_1904: Column) -> Column:
    """A spreadsheet's count of days as a time, to the nearest second, in either of its date systems."""
    days = text.try_cast("decimal(28,20)") + when(
        counts_from_1904, _EXCEL_1904_OFFSET_DAYS
    ).otherwise(0)
    seconds = F.round(days * 86_400).cast("bigint")
    return when(
        seconds.between(*_SERIAL_SECONDS_RANGE),
        expr(_EXCEL_EPOCH) + seconds * expr("INTERVAL '1' SECOND"),
    )


# The parser for each standard column that is not text.
PARSERS = {
    "quantity": parse_whole,
    "invoice_date": parse_time,
    "unit_price": parse_price,
    "customer_id": parse_whole,
}


def nullify_missing(name: str, text: Column) -> Column:
    """The text of a standard column, or null if it is empty or, in place of a number, ``NaN``."""
    blanks = ["", "NaN"] if name in ("quantity", "unit_price", "customer_id") else [""]
    return when(~text.isin(blanks), text)
