"""LIFO allocation of returned units to sales, over a sorted stream of lots. Runs on the executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa

ALLOCATION_SCHEMA = pa.schema(
    {
        "customer_id": pa.int64(),
        "stock_code": pa.string(),
        **dict.fromkeys(
            ["piece", "return_no", "sale_no", "units", "return_skip", "sale_skip"],
            pa.int64(),
        ),
    }
)
_ROWS_PER_BATCH = 10_000


def _allocate_returns(lots: Iterable[tuple[int, int]]) -> Iterator[tuple]:
    """Match returns to earlier sales in LIFO order.

    Yields ``(return_no, sale_no, units, return_skip, sale_skip)``, where the skips are unit offsets into
    each lot. Unmatched units are yielded with ``None`` for the other side's number and offset.
    """
    open_sales = []
    for lot_no, signed_qty in lots:
        if signed_qty > 0:
            open_sales.append((lot_no, signed_qty, 0))
        return_qty, return_offset = max(-signed_qty, 0), 0
        while return_offset < return_qty and open_sales:
            sale_no, sale_qty, sale_offset = open_sales.pop()
            units = min(return_qty - return_offset, sale_qty - sale_offset)
            yield lot_no, sale_no, units, return_offset, sale_offset
            return_offset += units
            if sale_offset + units < sale_qty:
                open_sales.append((sale_no, sale_qty, sale_offset + units))
        if return_offset < return_qty:
            yield lot_no, None, return_qty - return_offset, return_offset, None
    for sale_no, sale_qty, sale_offset in open_sales:
        yield None, sale_no, sale_qty - sale_offset, None, sale_offset


def take_latest_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Allocate returns within each customer, stock code and ``piece``, yielding ``ALLOCATION_SCHEMA`` batches.

    Input rows must be sorted, with columns in this order: customer ID, stock code, piece, lot number
    and signed quantity.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    groups = groupby(rows, lambda row: row[:3])
    allocations = (
        (*key, *allocation)
        for key, group in groups
        for allocation in _allocate_returns(row[3:] for row in group)
    )
    for chunk in batched(allocations, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=ALLOCATION_SCHEMA)
