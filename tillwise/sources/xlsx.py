"""Stream the cell values of XLSX sheets as Arrow batches.

This is the only loading step that cannot be expressed in Spark. It has no invoice-specific logic:
header matching, type conversion and validation all happen downstream in native expressions.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from decimal import Decimal
from functools import cache
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

BLOCK_BYTES = 16_384
ROWS_PER_BATCH = 10_000
SHEET_ROWS_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "sheet_name": pa.string(),
        "counts_from_1904": pa.bool_(),
    }
)
# Exceptions raised by a truncated, encrypted or corrupt archive or XML part.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)
_MAX_COLUMNS = 16_384
_EMPTY_CELL = ("", False)
_SCIENTIFIC_NOTATION_PATTERN = re.compile(r"-?[0-9]+(\.[0-9]*)?[eE][-+]?[0-9]{1,3}")
_ROW_TAG_PATTERN = re.compile(rb"(<(?:\w+:)?row(?:\s[^>]*?)?)/?>")
_LAST_ROW_TAG_PATTERN = re.compile(rb".*" + _ROW_TAG_PATTERN.pattern, re.DOTALL)
_UP_TO_LAST_ROW_END_PATTERN = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)


def _iter_blocks(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as xml:
        while block := xml.read(BLOCK_BYTES):
            yield block


def _strip_cells(rows: bytes) -> bytes:
    """Strip the cells from complete rows, keeping only the row tags needed to number later rows correctly."""
    last_tag = _LAST_ROW_TAG_PATTERN.match(rows)[1]
    tags = [last_tag] if b" r=" in last_tag else _ROW_TAG_PATTERN.findall(rows)
    return rows[: _ROW_TAG_PATTERN.search(rows).start()] + b"".join(
        tag + b"/>" for tag in tags
    )


def _filter_to_split(
    blocks: Iterable[bytes], split_index: int, num_splits: int
) -> Iterator[bytes]:
    """Yield a sheet's XML with the cells of other splits stripped, which is far cheaper than parsing them."""
    buffer = []
    for block_index, block in enumerate(blocks):
        if complete_rows := _UP_TO_LAST_ROW_END_PATTERN.match(block):
            rows = b"".join([*buffer, complete_rows[0]])
            buffer = [block[complete_rows.end() :]]
            yield (
                _strip_cells(rows)
                if block_index % num_splits != split_index
                and _ROW_TAG_PATTERN.search(rows)
                else rows
            )
        else:
            buffer.append(block)
    yield from buffer


def _iter_elements(blocks: Iterable[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Yield the elements matching ``tag`` in any namespace, clearing each one after it is consumed."""
    parser = ElementTree.XMLPullParser()
    tag_suffix = "}" + tag
    for block in blocks:
        parser.feed(block)
        parser.flush()
        for _, element in parser.read_events():
            if element.tag.endswith(tag_suffix) or element.tag == tag:
                yield element
                element.clear()
    parser.close()


def _parse_string(item: ElementTree.Element, namespace: str) -> str:
    """Parse a shared or inline string, concatenating rich text runs and ignoring phonetic annotations."""
    return "".join(
        [
            element.findtext(namespace + "t", "")
            for element in [item, *item.findall(namespace + "r")]
        ]
    )


def _normalize_number(number: str) -> str:
    """Expand scientific notation and drop the fractional part if it is zero."""
    if number.isdigit():
        return number
    if _SCIENTIFIC_NOTATION_PATTERN.fullmatch(number):
        number = f"{Decimal(number):f}"
    integer_part, _, fraction = number.partition(".")
    return number if fraction.strip("0") else integer_part


def _parse_cell(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> tuple[str, bool]:
    """Return a cell's text (empty if it has no value) and whether it is stored as a number."""
    cell_type = cell.get("t", "n")
    value = cell.findtext(namespace + "v")
    if not value:
        inline_string = cell.find(namespace + "is")
        return (
            _EMPTY_CELL
            if inline_string is None
            else (_parse_string(inline_string, namespace), False)
        )
    if cell_type == "n":
        return _normalize_number(value), True
    if cell_type == "s":
        return shared[int(value)], False
    if cell_type == "b":
        return ("TRUE" if value == "1" else "FALSE"), False
    return (value.replace("T", " ") if cell_type == "d" else value), False


def _parse_column_index(letters: str) -> int:
    """Convert column letters such as ``AB`` to a zero-based index."""
    column_no = 0
    for letter in letters:
        column_no = 26 * column_no + ord(letter) - ord("A") + 1
    if not 0 < column_no <= _MAX_COLUMNS:
        raise ValueError(f"No such column: {letters}")
    return column_no - 1


def _iter_rows(
    blocks: Iterable[bytes], shared: list[str]
) -> Iterator[tuple[int, tuple, tuple]]:
    """Yield the row number, cell texts and numeric flags of each non-empty row."""
    row_no = 0
    get_column_index = cache(_parse_column_index)
    for row in _iter_elements(blocks, "row"):
        row_no = int(row.get("r", row_no + 1))
        namespace = row.tag.removesuffix("row")
        if not 0 < row_no < 2**63:
            raise ValueError(f"No such row: {row_no}")
        values, column_index = {}, -1
        for cell in row:
            address = cell.get("r")
            value = _parse_cell(cell, namespace, shared)
            column_index = (
                get_column_index(address.rstrip("0123456789"))
                if address
                else column_index + 1
            )
            if value[0]:
                values[column_index] = value
        if values:
            texts, numeric_flags = zip(
                *[values.get(i, _EMPTY_CELL) for i in range(max(values) + 1)],
                strict=True,
            )
            yield row_no, texts, numeric_flags


def _open_sheets(
    archive: zipfile.ZipFile, wanted: Collection[str]
) -> tuple[dict[str, str], list[str]]:
    """Return the archive parts of the ``wanted`` sheets by name (or the first sheet's), and the shared strings."""
    parts_by_id, shared = {}, []
    for rel in _iter_elements(
        _iter_blocks(archive, "xl/_rels/workbook.xml.rels"), "Relationship"
    ):
        part = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        parts_by_id[rel.attrib["Id"]] = part
        if rel.attrib["Type"].endswith("/sharedStrings") and part in archive.namelist():
            shared = [
                _parse_string(item, item.tag.removesuffix("si"))
                for item in _iter_elements(_iter_blocks(archive, part), "si")
            ]
    sheet_rel_ids = {}
    for sheet in _iter_elements(_iter_blocks(archive, "xl/workbook.xml"), "sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        sheet_rel_ids[attributes["name"]] = attributes["id"]
    selected_names = [name for name in sheet_rel_ids if name in wanted] or [
        list(sheet_rel_ids)[0]
    ]
    return {name: parts_by_id[sheet_rel_ids[name]] for name in selected_names}, shared


def _uses_1904_date_system(archive: zipfile.ZipFile) -> bool:
    properties = _iter_elements(_iter_blocks(archive, "xl/workbook.xml"), "workbookPr")
    return any(element.get("date1904") in ("1", "true") for element in properties)


def _iter_workbook_rows(
    file_name: str,
    content: bytes,
    split_index: int,
    num_splits: int,
    wanted: Collection[str],
) -> Iterator[dict]:
    """Yield this split's data rows for each selected sheet, followed by one header record per sheet.

    Header records (row 1) are always emitted, but include ``sheet_name`` only if no read error occurred.
    """
    sheet_parts, headers = {}, {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_parts, shared = _open_sheets(archive, wanted)
            for sheet_no, part in enumerate(sheet_parts.values()):
                sheet = {"file_name": file_name, "sheet_no": sheet_no}
                for row_no, cells, numeric_flags in _iter_rows(
                    _filter_to_split(
                        _iter_blocks(archive, part), split_index, num_splits
                    ),
                    shared,
                ):
                    if row_no == 1:
                        headers[sheet_no] = cells
                    else:
                        yield {
                            **sheet,
                            "row_no": row_no,
                            "cells": cells,
                            "numeric": numeric_flags,
                        }
            sheets = [
                {
                    "sheet_name": name,
                    "counts_from_1904": _uses_1904_date_system(archive),
                }
                for name in sheet_parts
            ]
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS:
        sheets, headers = [{}] * max(len(sheet_parts), 1), {}
    for sheet_no, sheet in enumerate(sheets):
        yield {
            "file_name": file_name,
            "sheet_no": sheet_no,
            "row_no": 1,
            "cells": headers.get(sheet_no, []),
            **sheet,
        }


def decode_sheets(
    batches: Iterable[pa.RecordBatch], wanted: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file name, file bytes, split index, split count) into ``SHEET_ROWS_SCHEMA`` batches."""
    rows = (
        row
        for batch in batches
        for file_split in zip(*batch.columns, strict=True)
        for row in _iter_workbook_rows(*[field.as_py() for field in file_split], wanted)
    )
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, SHEET_ROWS_SCHEMA)
