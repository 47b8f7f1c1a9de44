"""LIFO matching of returned units to their original sales.

Returns are matched to the most recently sold units first. This is sequential, but a long history
can be split into slices of bounded size, and most returns match a sale in their own slice. What
remains of a slice is unmatched returns followed by unmatched sales, which can be aggregated into
one return and one sale. Matching these aggregates determines how many units are allocated between
each pair of slices, and each allocation is then resolved to individual lots as a bounded unit of work.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillwise.functions.exact import money_sum
from tillwise.operators import lots as lot_stack
from tillwise.operators.cleaning import IS_RETURN, IS_SALE
from tillwise.operators.joins import prefilter_by_keys, salted_join
from tillwise.operators.ranking import with_running_aggregates
from tillwise.sources.scratch import keeps_only_result, materialize

LOTS_PER_SLICE = 100_000

_KEY_COLUMNS = ["customer_id", "stock_code"]
_MATCH_COLUMNS = [*_KEY_COLUMNS, "return_no", "sale_no", "units"]

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(lot_stack)


def _build_numbered_lots(cleaned: DataFrame) -> DataFrame:
    """Build chronologically numbered lots per customer and returned product. ``change`` is negative for returns."""
    valid_df = cleaned.filter(
        "invoice_date IS NOT NULL AND stock_code IS NOT NULL AND quantity != 0"
    )
    lots_df = (
        prefilter_by_keys(valid_df, valid_df.filter(IS_RETURN).select(_KEY_COLUMNS))
        .groupBy(*_KEY_COLUMNS, "invoice_date", "kind")
        .agg(
            expr(f"if({IS_SALE}, 1, -1) * sum(abs(quantity)) AS change"),
            money_sum("revenue").alias("revenue"),
        )
    )
    order = ["invoice_date", "change < 0"]
    return with_running_aggregates(
        materialize(lots_df, "lots"),
        order,
        {"lot_no": "1"},
        by=_KEY_COLUMNS,
        totals={"lots": "1"},
    )


def _match_lots(lots_df: DataFrame) -> DataFrame:
    """Run LIFO matching within each customer, stock code and ``piece``."""
    partitioned_df = lots_df.select(
        *_KEY_COLUMNS, "piece", "lot_no", "change"
    ).repartition(*_KEY_COLUMNS, "piece")
    sorted_df = partitioned_df.sortWithinPartitions(*_KEY_COLUMNS, "piece", "lot_no")
    return sorted_df.mapInArrow(
        lot_stack.take_latest_first, from_arrow_schema(lot_stack.ALLOCATION_SCHEMA)
    )


def _match_across_slices(unmatched_df: DataFrame) -> DataFrame:
    """Match returns left unmatched in their own slice to sales in earlier slices."""
    window_spec = (
        f"PARTITION BY {', '.join(_KEY_COLUMNS)}, side ORDER BY return_no, sale_no DESC"
    )
    unmatched_df = unmatched_df.selectExpr(
        "*", "2 * piece + int(return_no IS NULL) AS side"
    ).selectExpr(
        *_KEY_COLUMNS,
        "side",
        "coalesce(return_no, sale_no) AS lot_no",
        "units",
        f"sum(units) OVER ({window_spec}) AS so_far",
    )
    sign = "if(side % 2 = 0, -1, 1)"
    slice_totals_df = unmatched_df.groupBy(*_KEY_COLUMNS, "side").agg(
        expr(f"{sign} * sum(units) AS change")
    )
    allocations_df = _match_lots(
        slice_totals_df.selectExpr("*", "0L AS piece", "side AS lot_no")
    ).filter("return_no IS NOT NULL")
    unit_ranges_df = materialize(
        allocations_df.withColumn("piece", monotonically_increasing_id()), "trades"
    ).selectExpr(
        *_KEY_COLUMNS,
        "piece",
        "units AS traded",
        "stack(2, return_no, return_skip, sale_no, sale_skip) AS (side, skip)",
    )
    overlap = "least(so_far, skip + traded) - greatest(so_far - units, skip)"
    allocated_lots_df = unmatched_df.join(
        unit_ranges_df, [*_KEY_COLUMNS, "side"]
    ).filter(f"{overlap} > 0")
    return _match_lots(
        allocated_lots_df.withColumn("change", expr(f"{sign} * ({overlap})"))
    )


@keeps_only_result
def return_matching(cleaned: DataFrame) -> DataFrame:
    """Match returns to earlier or simultaneous sales in LIFO order, giving the matched ``units`` and their value.

    A lot aggregates the lines with the same kind, customer, stock code and non-null timestamp. Each
    sold unit is matched at most once. Unmatched returned units get a row with a null ``sale_time``.
    """
    lots_df = materialize(_build_numbered_lots(cleaned), "numbered-lots")
    is_sliced = f"lots > {LOTS_PER_SLICE}"
    sliced_df = lots_df.selectExpr(
        "*", f"if({is_sliced}, 1 + lot_no DIV {LOTS_PER_SLICE}, 0) AS piece"
    )
    local_matches_df = materialize(_match_lots(sliced_df), "local-matches")
    is_unmatched_in_slice = "piece > 0 AND (return_no IS NULL OR sale_no IS NULL)"
    matches_df = local_matches_df.filter(
        f"return_no IS NOT NULL AND NOT ({is_unmatched_in_slice})"
    ).select(_MATCH_COLUMNS)
    if not lots_df.filter(is_sliced).isEmpty():
        matches_df = materialize(
            matches_df.union(
                _match_across_slices(
                    local_matches_df.filter(is_unmatched_in_slice)
                ).select(_MATCH_COLUMNS)
            ),
            "matches",
        )

    returns_df = lots_df.filter("change < 0").selectExpr(
        *_KEY_COLUMNS, "lot_no AS return_no", "invoice_date AS return_time"
    )
    sales_df = lots_df.filter("change > 0").selectExpr(
        *_KEY_COLUMNS, "lot_no AS sale_no", "invoice_date", "revenue", "change"
    )
    dated_matches_df = materialize(
        salted_join(matches_df, returns_df, *_KEY_COLUMNS, "return_no"), "dated-matches"
    )
    return salted_join(
        dated_matches_df, sales_df, *_KEY_COLUMNS, "sale_no", how="left"
    ).selectExpr(
        *_KEY_COLUMNS,
        "return_time",
        "invoice_date AS sale_time",
        "units",
        "units * double(revenue) / change AS sale_value",
    )
