"""Exact order statistics: select the keys at a few ranks of a large table without a global sort.

A histogram identifies the *cell* (a non-empty bin of adjacent keys) that contains each target rank.
A cell that is too large for one task is refined with a finer histogram over its values or, if these
are all equal, over the tie-breaker. Only the final cells are shuffled and sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SORTED_ROWS = 500_000
BINS_PER_DOUBLING = 16
BINS_PER_CELL = 1024

Number = int | float | Decimal
Key = tuple[Number, Number]
# A numeric value and a numeric, non-null tie-breaker, as column names or SQL expressions.
Order = tuple[str, str]


def to_sql_literal(number: Number) -> str:
    """Format a number as a typed SQL literal without losing precision."""
    if isinstance(number, Decimal):
        return f"({number:f}BD)"
    return f"({number!r}D)" if isinstance(number, float) else f"({number}L)"


def log_bin_sql(value: str) -> str:
    """Build SQL for a monotonically non-decreasing logarithmic bin index. Requires no prior scan of the data."""
    return (
        f"floor(signum({value}) * log2(1 + abs(double({value}))) * {BINS_PER_DOUBLING})"
    )


@dataclass(frozen=True)
class _Scope:
    """A histogram specification: sort order, rank offset (``before``), row filter and bin expression."""

    order: Order
    before: int
    condition: str
    bin: str


@dataclass(frozen=True)
class _Cell:
    """A histogram bin of ``size`` consecutive rows at rank offset ``before``, with bounds on both key components."""

    order: Order
    before: int
    size: int
    low: Key
    high: Key

    def holds(self, rank: int) -> bool:
        return self.before < rank <= self.before + self.size

    def condition(self) -> str:
        bounds = zip(self.order, self.low, self.high, strict=True)
        return " AND ".join(
            f"({expr}) BETWEEN {to_sql_literal(low)} AND {to_sql_literal(high)}"
            for expr, low, high in bounds
        )

    def refined(self) -> _Scope:
        """Return a scope with equal-width bins over the first varying key component. Its min and max never share a bin."""
        key_index = 0 if self.low[0] != self.high[0] else 1
        low = self.low[key_index]
        high = self.high[key_index]
        origin = Decimal(low) if isinstance(low, int) else low
        normalized_sql = f"double(({self.order[key_index]}) - {to_sql_literal(origin)}) / {to_sql_literal(float(high - low))}"
        return _Scope(
            self.order,
            self.before,
            self.condition(),
            f"floor({normalized_sql} * {BINS_PER_CELL})",
        )


def _explode_by_scope(rows: DataFrame, conditions: Sequence[str]) -> DataFrame:
    """Emit each row once per matching condition, with the condition's index as ``_scope``."""
    scope_exprs = ", ".join(
        f"if({condition}, {scope_id}, NULL)"
        for scope_id, condition in enumerate(conditions)
    )
    return rows.selectExpr("*", f"explode(array({scope_exprs})) AS _scope").filter(
        "_scope IS NOT NULL"
    )


def _compute_histograms(rows: DataFrame, scopes: Sequence[_Scope]) -> list[_Cell]:
    """Compute the cells of all scopes in one pass. The result size depends on the bin count, not the row count."""
    sort_exprs = list(dict.fromkeys(expr for scope in scopes for expr in scope.order))
    bin_cases = " ".join(
        f"WHEN {scope_id} THEN {scope.bin}" for scope_id, scope in enumerate(scopes)
    )
    histogram_df = (
        _explode_by_scope(rows, [scope.condition for scope in scopes])
        .groupBy("_scope", F.expr(f"CASE _scope {bin_cases} END"))
        .agg(
            F.expr("count(*)"),
            *[F.expr(f"array(min({expr}), max({expr}))") for expr in sort_exprs],
        )
    )
    offsets = [scope.before for scope in scopes]
    cells = []
    for scope_id, _, size, *bounds in sorted(
        histogram_df.collect(), key=lambda row: row[:2]
    ):
        order = scopes[scope_id].order
        low, high = zip(
            *[bounds[sort_exprs.index(expr)] for expr in order], strict=True
        )
        cells.append(_Cell(order, offsets[scope_id], size, low, high))
        offsets[scope_id] += size
    return cells


def _select_keys_in_cells(
    rows: DataFrame, wanted: Mapping[_Cell, list[int]]
) -> dict[tuple[Order, int], Key]:
    """Sort each cell in its own window partition and collect the keys at its target ranks."""
    cells = list(wanted)
    scope_ids_by_order = defaultdict(list)
    for scope_id, cell in enumerate(cells):
        scope_ids_by_order[cell.order].append(str(scope_id))
    sort_exprs = [
        f"if(_scope IN ({', '.join(scope_ids)}), {expr}, NULL)"
        for order, scope_ids in scope_ids_by_order.items()
        for expr in order
    ]
    target_positions = [
        f"({scope_id}, {rank - cell.before})"
        for scope_id, cell in enumerate(cells)
        for rank in wanted[cell]
    ]
    selected_df = (
        _explode_by_scope(rows, [cell.condition() for cell in cells])
        .selectExpr(
            "_scope",
            f"row_number() OVER (PARTITION BY _scope ORDER BY {', '.join(sort_exprs)}) AS _place",
            *sort_exprs,
        )
        .filter(f"(_scope, _place) IN ({', '.join(target_positions)})")
    )
    return {
        (cells[scope_id].order, cells[scope_id].before + position): tuple(
            component for component in key if component is not None
        )
        for scope_id, position, *key in selected_df.collect()
    }


def select_keys(
    rows: DataFrame,
    orders: Sequence[Order],
    get_ranks: Callable[[Order, int], Iterable[int]],
) -> tuple[dict[Order, int], dict[tuple[Order, int], Key]]:
    """Count the non-null values for each sort order and select the keys at ``get_ranks(order, count)``.

    Ranks are 1-based. Returns the counts by order and the keys by ``(order, rank)``.
    """
    cells = _compute_histograms(
        rows,
        [
            _Scope(order, 0, f"({order[0]}) IS NOT NULL", log_bin_sql(order[0]))
            for order in orders
        ],
    )
    counts = {
        order: sum(cell.size for cell in cells if cell.order == order)
        for order in orders
    }
    ranks = {
        order: sorted(set(get_ranks(order, count)))
        for order, count in counts.items()
        if count
    }

    keys, cells_to_sort = {}, {}
    while cells:
        refined_scopes = []
        for cell in cells:
            cell_ranks = [rank for rank in ranks[cell.order] if cell.holds(rank)]
            if cell.low == cell.high:
                keys.update({(cell.order, rank): cell.low for rank in cell_ranks})
            elif cell_ranks and cell.size <= MAX_SORTED_ROWS:
                cells_to_sort[cell] = cell_ranks
            elif cell_ranks:
                refined_scopes.append(cell.refined())
        cells = _compute_histograms(rows, refined_scopes) if refined_scopes else []
    if cells_to_sort:
        keys.update(_select_keys_in_cells(rows, cells_to_sort))
    return counts, keys
