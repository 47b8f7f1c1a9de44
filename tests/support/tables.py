"""Builders for small test tables. Rows are dicts, and omitted columns are null."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.sources.tables import INPUT_TABLES, get_table_path

BASE_TIMESTAMP = datetime(2011, 1, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(38,4)": pa.decimal128(38, 4),
    "array<string>": pa.list_(pa.string()),
    schemas.PLAYBOOK_SCHEMA["campaigns"]: pa.list_(
        pa.struct({"title": pa.string(), "description": pa.string()})
    ),
}


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after ``BASE_TIMESTAMP``."""
    return BASE_TIMESTAMP + timedelta(days=offset)


def make_line(
    customer_id=1,
    invoice_no="1",
    stock_code="A",
    quantity=1,
    unit_price="10",
    invoice_date=BASE_TIMESTAMP,
    **overrides,
):
    """Build an invoice line row, defaulting to a valid sale."""
    return {
        "customer_id": customer_id,
        "invoice_no": invoice_no,
        "stock_code": stock_code,
        "quantity": quantity,
        "unit_price": None if unit_price is None else Decimal(unit_price),
        "invoice_date": invoice_date,
        "country": "Norvale",
        "loaded_on": invoice_date.date() if invoice_date else date(2011, 6, 1),
        **overrides,
    }


def make_event(
    event_id,
    message_id,
    event_type="sent",
    event_time=BASE_TIMESTAMP,
    customer_id=1,
    campaign="Hello",
    **overrides,
):
    """Build a campaign event row."""
    return {
        "event_id": event_id,
        "message_id": message_id,
        "event_type": event_type,
        "event_time": event_time,
        "customer_id": customer_id,
        "campaign": campaign,
        "logged_on": (event_time or BASE_TIMESTAMP).date(),
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(
    spark: SparkSession,
    rows: list[dict],
    schema: schemas.Schema = schemas.INVOICE_LINES_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def write_input_tables(
    folder: Path, table_names: Iterable[str] = tuple(INPUT_TABLES), **tables: list[dict]
) -> str:
    """Write the named input tables to ``folder`` as Parquet and return its path. Tables default to empty."""
    folder.mkdir(exist_ok=True)
    for name in table_names:
        pq.write_table(
            make_arrow_table(tables.get(name, []), INPUT_TABLES[name]),
            get_table_path(str(folder), name),
        )
    return str(folder)


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()
