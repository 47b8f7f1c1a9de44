"""Table schemas, declared as ordered mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

Schema = Mapping[str, str]

# The standard invoice line columns, shared by all source formats.
BASE_LINE_SCHEMA = {
    "invoice_no": "string",
    "stock_code": "string",
    "quantity": "bigint",
    "invoice_date": "timestamp_ntz",
    "unit_price": "decimal(18,4)",
    "customer_id": "bigint",
    "country": "string",
}

INVOICE_LINES_SCHEMA = {
    **BASE_LINE_SCHEMA,
    "description": "string",
    "loaded_on": "date",
}

WORKBOOKS_SCHEMA = {"file_name": "string", "file_bytes": "binary"}

EXPORT_ROWS_SCHEMA = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

CAMPAIGN_EVENTS_SCHEMA = {
    "event_id": "bigint",
    "message_id": "bigint",
    "customer_id": "bigint",
    "campaign": "string",
    "event_type": "string",
    "event_time": "timestamp_ntz",
    "send_cost": "decimal(18,4)",
    "logged_on": "date",
}

PRODUCTS_SCHEMA = {
    "stock_code": "string",
    "product_name": "string",
    "category": "string",
    "price_tier": "string",
    "list_price": "decimal(18,4)",
    "launched_on": "date",
}

PLAYBOOK_SCHEMA = {
    "segment": "string",
    "playbook_order": "int",
    "retention_priority": "int",
    "priority": "string",
    "action_group": "string",
    "urgency": "string",
    "campaigns": "array<struct<title:string,description:string>>",
    "promo_action": "string",
    "kpi": "string",
    "expected_lift": "string",
}

PLAN_STEPS_SCHEMA = {
    "plan_name": "string",
    "step_no": "int",
    "timing": "string",
    "action_text": "string",
    "segments": "array<string>",
}

SEGMENT_RULES_SCHEMA = {
    "rule_set": "string",
    "rule_no": "int",
    "segment": "string",
    "r_min": "int",
    "r_max": "int",
    "f_min": "int",
    "f_max": "int",
    "m_min": "int",
    "m_max": "int",
}

FEATURES_SCHEMA = {
    "customer_id": "bigint",
    "recency": "bigint",
    "frequency": "bigint",
    "monetary": "decimal(38,4)",
    "avg_order_val": "double",
    "n_items": "bigint",
    "tenure_days": "bigint",
    "return_rate": "double",
    "satisfaction_flag": "int",
    "dependency_score": "double",
    "promo_orders": "bigint",
    "n_orders": "bigint",
    "value_tier": "string",
    "loyal_defa": "int",
    "loyal_defb": "int",
    "r_score": "int",
    "f_score": "int",
    "m_score": "int",
    "rfm_score": "string",
    "rfm_total": "int",
    "segment": "string",
}

PROFILE_SCHEMA = {
    "segment": "string",
    "customers": "bigint",
    "avg_recency": "double",
    "avg_frequency": "double",
    "avg_monetary": "double",
    "total_revenue": "double",
    "avg_dependency": "double",
    "pct_satisfied": "double",
    "loyal_defa_pct": "double",
    "loyal_defb_pct": "double",
    "revenue_share_pct": "double",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns that its schema declares."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` if a required name is not in ``columns``. Case-insensitive, like Spark."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} is missing the columns: {', '.join(missing)}"
        )
