"""XLSX builders for tests, plus simple, unoptimised reference parsers for XLSX and CSV."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Callable
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from tillwise import schemas
from tillwise.functions.text import HEADER_ALIASES
from tillwise.sources.workbooks import DEFAULT_SHEET

HEADER = [
    "Invoice",
    "StockCode",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CSV_FIELD_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'


class RawCell(str):
    """Raw XML for a cell's attributes and content, inserted between its address and its closing tag."""


def build_workbook(
    sheets: dict[str, list[list]],
    shared: bool = True,
    restyle: Callable[[str], str] = str,
) -> bytes:
    """Build an XLSX file. ``None`` cells are omitted, and ``restyle`` transforms the workbook and worksheet XML."""
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(f"<si><t>{escape(value)}</t></si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    buffer = io.BytesIO()
    sheets_xml = ""
    rels_xml = ""
    with zipfile.ZipFile(buffer, "w") as archive:
        for sheet_index, (name, rows) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
            rows_xml = "".join(
                render_row(row_number, values)
                for row_number, values in enumerate(rows, start=1)
            )
            worksheet_xml = f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData><rowBreaks/></worksheet>'
            archive.writestr(f"xl/{part}", restyle(worksheet_xml))
            sheets_xml += f'<sheet name="{name}" sheetId="{sheet_index + 1}" r:id="rId{sheet_index}"/>'
            rels_xml += f'<Relationship Id="rId{sheet_index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        if shared:
            rels_xml += f'<Relationship Id="text" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{_SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
            )
        workbook_xml = f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", restyle(workbook_xml))
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def normalize_header(header: list[str]) -> tuple[list[str], bool]:
    """Return the normalised column names and whether the header is valid."""
    columns = [
        field.strip().lower().replace(" ", "_").replace("-", "_") for field in header
    ]
    columns = [HEADER_ALIASES.get(name, name) for name in columns]
    return columns, all(
        columns.count(name) in ((0, 1) if name == "country" else (1,))
        for name in schemas.BASE_LINE_SCHEMA
    )


def _parse_value(column: str, value: str | Decimal) -> object:
    dtype = schemas.BASE_LINE_SCHEMA[column]
    if isinstance(value, Decimal):
        if dtype == "timestamp_ntz":
            return datetime(1899, 12, 30) + timedelta(
                seconds=int((value * 86400).to_integral(ROUND_HALF_UP))
            )
        value = str(int(value)) if value == int(value) else f"{value:f}"
    if value == "" or dtype == "string":
        return value or None
    if dtype == "timestamp_ntz":
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d\d?/\d\d?/\d{4} \d\d?:\d\d",
            value,
            re.ASCII,
        ):
            raise ValueError(value)
        return datetime.strptime(
            value, "%m/%d/%Y %H:%M" if "/" in value else "%Y-%m-%d %H:%M:%S"
        )
    if value == "NaN":
        return None
    if re.fullmatch(r"-?\d+(\.\d+)?", value, re.ASCII):
        number = Decimal(value)
        if dtype == "bigint" and number == int(number) and -(2**63) <= number < 2**63:
            return int(number)
        if (
            dtype != "bigint"
            and abs(price := number.quantize(Decimal("0.0001"), ROUND_HALF_UP)) < 10**14
        ):
            return price
    raise ValueError(value)


def parse_row(columns: list[str], values: list) -> dict | None:
    """Parse a row into the base line schema, or return ``None`` if any value cannot be cast."""
    fields = dict(zip(columns, values, strict=False))
    try:
        return {
            name: _parse_value(name, fields.get(name, ""))
            for name in schemas.BASE_LINE_SCHEMA
        }
    except (ValueError, ArithmeticError):
        return None


def parse_csv_line(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return ``None`` if it is empty or malformed."""
    csv.field_size_limit(max(len(line), csv.field_size_limit()))
    return (
        next(csv.reader([line]))
        if line and re.fullmatch(f"{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*", line)
        else None
    )


def read_data_sheet(content: bytes) -> tuple[str, dict[int, list]]:
    """Return the data sheet's name and its rows keyed by row number. Numeric cells are parsed as decimals."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list[ElementTree.Element]:
        if part not in archive.namelist():
            return []
        return ElementTree.fromstring(archive.read(part)).findall(f".//{{*}}{tag}")

    sheet_rel_ids = {
        sheet.get("name"): sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
    }
    sheet_name = (
        DEFAULT_SHEET if DEFAULT_SHEET in sheet_rel_ids else next(iter(sheet_rel_ids))
    )
    rel_targets = {
        rel.get("Id"): rel.get("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        "".join(item.itertext()) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cell_parsers = {
        None: Decimal,
        "s": lambda index: shared_strings[int(index)],
        "inlineStr": str,
    }
    rows = {}
    for row in find_elements(f"xl/{rel_targets[sheet_rel_ids[sheet_name]]}", "row"):
        values = rows[int(row.get("r"))] = [""] * 26
        for cell in row:
            values[ord(cell.get("r")[0]) - ord("A")] = cell_parsers[cell.get("t")](
                "".join(cell.itertext())
            )
    return sheet_name, rows
