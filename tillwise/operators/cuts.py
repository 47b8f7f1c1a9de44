"""Exact cut points for quintiles, ``NTILE`` buckets and percentiles.

Scoring needs only the sort keys at the band boundaries, not a rank for every customer. Once these are
known, each score takes a few comparisons and the customer table does not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from tillwise.operators import selection
from tillwise.operators.joins import lookup_null_safe
from tillwise.operators.ranking import sort_key, with_running_aggregates
from tillwise.operators.selection import (
    Key,
    Order,
    log_bin_sql,
    select_keys,
    to_sql_literal,
)
from tillwise.sources.scratch import materialize


@dataclass(frozen=True)
class Percentile:
    """The rank of a linearly interpolated percentile, rounded down, or up if ``above`` is set."""

    percent: int
    above: bool = False

    def rank(self, row_count: int) -> int:
        """Return the 1-based rank among ``row_count`` rows."""
        return ((row_count - 1) * self.percent + 99 * self.above) // 100 + 1

    def rank_sql(self) -> str:
        """Return SQL for the 1-based rank, reading the row count from column ``n``."""
        return f"((n - 1) * {self.percent} + {99 * self.above}) DIV 100 + 1"


@dataclass(frozen=True)
class TileEnd:
    """The last rank in a SQL ``NTILE`` bucket. Bucket sizes differ by at most one, with larger buckets first."""

    tile: int
    tiles: int

    def rank(self, row_count: int) -> int:
        """Return the 1-based rank among ``row_count`` rows."""
        return self.tile * (row_count // self.tiles) + min(
            self.tile, row_count % self.tiles
        )

    def rank_sql(self) -> str:
        """Return SQL for the 1-based rank, reading the row count from column ``n``."""
        return (
            f"{self.tile} * (n DIV {self.tiles}) + least({self.tile}, n % {self.tiles})"
        )


@dataclass(frozen=True)
class Cuts:
    """A specification of cut points in a sort order, with helpers for building expressions from them.

    Attributes:
        name: The struct column added by ``with_cuts``, holding the row count ``n`` and the cut ``keys``.
        order: The sort value and its tie-breaker. Rows with a null value are not ranked.
        points: The cut points to compute.
    """

    name: str
    order: Order
    points: tuple[Percentile | TileEnd, ...]

    def value(self, index: int) -> str:
        """Return SQL for the value of the cut point at ``index``, which is null if no rows are ranked."""
        return f"{self.name}.keys[{index}].k0"

    def band(self) -> Column:
        """Return 1 plus the number of cuts the row sorts after. Tied values may fall in different bands."""
        value, tie_breaker = self.order
        return self._one_plus_count(
            lambda cut: f"{value} > {cut}.k0 OR ({value} = {cut}.k0 AND {tie_breaker} > {cut}.k1)"
        )

    def value_band(self) -> Column:
        """Return 1 plus the number of cuts below the row's value. Tied values share a band."""
        return self._one_plus_count(lambda cut: f"{self.order[0]} > {cut}.k0")

    def literal(self, row_count: int, keys: Sequence[Key]) -> Column:
        """Build the cuts struct as a literal column. ``keys`` has one key per point, or none if no rows are ranked."""
        key_literals = [
            sort_key([to_sql_literal(part) for part in key]) for key in keys
        ]
        null_keys = [sort_key(["bigint(NULL)", "bigint(NULL)"])] * len(self.points)
        return expr(
            f"struct({row_count}L AS n, array({', '.join(key_literals or null_keys)}) AS keys)"
        )

    def _one_plus_count(self, predicate: Callable[[str], str]) -> Column:
        conditions = [
            predicate(f"{self.name}.keys[{index}]") for index in range(len(self.points))
        ]
        return expr(
            " + ".join(["1", *[f"int({condition})" for condition in conditions]])
        )


def quintile_cuts(name: str, order: Order) -> Cuts:
    """Define cuts for five bands, split at the 20th, 40th, 60th and 80th percentiles."""
    return Cuts(name, order, tuple(Percentile(percent) for percent in (20, 40, 60, 80)))


def tile_cuts(name: str, order: Order, num_tiles: int) -> Cuts:
    """Define cuts whose bands match SQL ``NTILE`` buckets."""
    return Cuts(
        name, order, tuple(TileEnd(tile, num_tiles) for tile in range(1, num_tiles))
    )


def percentile_cuts(name: str, order: Order, percent: int) -> tuple[Cuts, Column]:
    """Return the cuts on both sides of a percentile and an expression that interpolates between them."""
    cuts = Cuts(name, order, (Percentile(percent), Percentile(percent, above=True)))
    low, high = cuts.value(0), cuts.value(1)
    return cuts, expr(
        f"{low} + (({name}.n - 1) * {percent} % 100) / 100 * ({high} - {low})"
    )


def _overall_cuts(df: DataFrame, specs: Sequence[Cuts]) -> dict[str, Column]:
    """Compute cuts over all rows and return them as literal columns, keyed by name."""

    def get_ranks(order: Order, row_count: int) -> list[int]:
        return [
            point.rank(row_count)
            for spec in specs
            if spec.order == order
            for point in spec.points
        ]

    counts, keys = select_keys(
        df, list(dict.fromkeys(spec.order for spec in specs)), get_ranks
    )
    columns = {}
    for spec in specs:
        row_count = counts[spec.order]
        cut_keys = (
            [keys[spec.order, point.rank(row_count)] for point in spec.points]
            if row_count
            else []
        )
        columns[spec.name] = spec.literal(row_count, cut_keys)
    return columns


def _stack_orderings(
    df: DataFrame, orders: Sequence[Order], by: Sequence[str]
) -> DataFrame:
    """Explode each row once per ``_order`` in which its value is not null, with its ``_bin`` and sort key."""
    bins_sql = ", ".join(log_bin_sql(value) for value, _ in orders)
    key_exprs = [
        f"if(_order = {index}, {sort_key(order)}, NULL) AS _key{index}"
        for index, order in enumerate(orders)
    ]
    binned = df.selectExpr(
        "*", f"posexplode(array({bins_sql})) AS (_order, _bin)"
    ).filter("_bin IS NOT NULL")
    return binned.selectExpr(*by, "_order", "_bin", *key_exprs)


def _find_bins_for_ranks(
    stacked: DataFrame, by: Sequence[str], ranks: Iterable[str]
) -> DataFrame:
    """Return the bins containing any of ``ranks``, with their ``_size``, offset ``_before`` and group size ``n``."""
    partition_sql = f"PARTITION BY {', '.join([*by, '_order'])}"
    return (
        stacked.groupBy(*by, "_order", "_bin")
        .agg(expr("count(*) AS _size"))
        .selectExpr(
            "*",
            f"sum(_size) OVER ({partition_sql} ORDER BY _bin) - _size AS _before",
            f"sum(_size) OVER ({partition_sql}) AS n",
        )
        .filter(" OR ".join(f"{rank} - _before BETWEEN 1 AND _size" for rank in ranks))
    )


def _group_cuts(df: DataFrame, specs: Sequence[Cuts], by: Sequence[str]) -> DataFrame:
    """Compute a DataFrame of cuts for any number of groups. Only bins that contain a cut point are ranked."""
    orders = list(dict.fromkeys(spec.order for spec in specs))
    ranks = dict.fromkeys(point.rank_sql() for spec in specs for point in spec.points)
    bin_cols = [*by, "_order", "_bin"]
    key_cols = [f"_key{index}" for index in range(len(orders))]
    stacked = _stack_orderings(df, orders, by)
    target_bins = materialize(_find_bins_for_ranks(stacked, by, ranks), "cut-cells")
    bin_rows = lookup_null_safe(stacked, target_bins, bin_cols)
    if target_bins.filter(f"_size > {selection.MAX_SORTED_ROWS}").isEmpty():
        numbered = bin_rows.withColumn(
            "row_no", row_number().over(Window.partitionBy(bin_cols).orderBy(key_cols))
        )
    else:
        numbered = with_running_aggregates(
            materialize(bin_rows, "cut-members"), key_cols, {"row_no": "1"}, by=bin_cols
        )
    ranked = numbered.selectExpr("*", "_before + row_no AS place")

    def build_cuts_struct(spec: Cuts) -> Column:
        index = orders.index(spec.order)
        keys_sql = ", ".join(
            f"max(if(place = {point.rank_sql()}, _key{index}, NULL))"
            for point in spec.points
        )
        return expr(
            f"struct(max(if(_order = {index}, n, NULL)) AS n, array({keys_sql}) AS keys) AS {spec.name}"
        )

    return (
        ranked.filter(f"place IN ({', '.join(ranks)})")
        .groupBy(*by)
        .agg(*map(build_cuts_struct, specs))
    )


def with_cuts(
    df: DataFrame, specs: Sequence[Cuts], by: Sequence[str] = ()
) -> DataFrame:
    """Add cuts columns to a materialized DataFrame, computed per ``by`` group or, by default, over all rows.

    Existing cuts columns are reused, so a caller can compute the cuts for several steps in one batch.
    """
    missing_specs = [spec for spec in specs if spec.name not in df.columns]
    if not missing_specs:
        return df
    if by:
        return lookup_null_safe(
            df, materialize(_group_cuts(df, missing_specs, by), "cuts"), by, "left"
        )
    return df.withColumns(_overall_cuts(df, missing_specs))


def group_percentiles(
    df: DataFrame, order: Order, percents: Mapping[str, int], by: Sequence[str]
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of the sort value per group.

    ``percents`` maps each output column name to its percentile.
    """
    percentiles = {
        name: percentile_cuts(f"_{name}_cuts", order, percent)
        for name, percent in percents.items()
    }
    cuts_df = _group_cuts(df, [cuts for cuts, _ in percentiles.values()], by)
    return cuts_df.select(
        *by, *[value.alias(name) for name, (_, value) in percentiles.items()]
    )
