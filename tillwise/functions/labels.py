"""Column expressions for assigning and ordering labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true. Null conditions are treated as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def label_position(column: str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of the column's value in ``labels``. Unlisted values sort last."""
    position = array_position(lit(list(labels)), col(column))
    return when(position > 0, position).otherwise(len(labels) + 1).cast("int")
