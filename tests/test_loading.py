"""Tests for workbook and CSV ingestion, using pure-Python reference readers and deliberately corrupt files.

All corrupt files and invalid values here are synthetic.
"""

from __future__ import annotations

import re
import zipfile
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, collect_column_by_key, collect_rows
from tests.support.tables import make_df, stored_rows
from tests.support.workbooks import (
    HEADER,
    RawCell,
    parse_csv_line,
    read_data_sheet,
    normalize_header,
    parse_row,
    build_workbook,
)
from tillwise import schemas
from tillwise.operators import cleaning
from tillwise.plans import loading
from tillwise.sources import csv_exports, workbooks
from tillwise.sources.workbooks import DEFAULT_SHEET

VALID_ROW = [536365, "85123A", 6, 40544.5, 2.55, 17850, "Norvale"]
VALID_PARSED_LINE = (
    "536365",
    "85123A",
    6,
    datetime(2011, 1, 1, 12),
    Decimal("2.55"),
    17850,
    "Norvale",
)


def reference_load_exports(export_rows):
    headers = {
        row["file_name"]: parse_csv_line(row["line_text"])
        for row in export_rows
        if row["line_no"] == 1
    }
    accepted = []
    for row in export_rows:
        columns, is_valid_header = normalize_header(headers.get(row["file_name"]) or [])
        fields = parse_csv_line(row["line_text"]) or []
        if (
            is_valid_header
            and row["line_no"] > 1
            and len(fields) == len(columns)
            and (parsed := parse_row(columns, fields))
        ):
            accepted.append(
                {"file_name": row["file_name"], "line_no": row["line_no"], **parsed}
            )
    return accepted


def reference_load_workbooks(uploads):
    accepted, audit = [], []
    for upload in uploads:
        file_name, content = upload["file_name"], upload["file_bytes"]
        try:
            sheet_name, rows = read_data_sheet(content)
        except zipfile.BadZipFile:
            sheet_name, rows = None, {}
        columns, is_valid_header = normalize_header(
            [str(cell) for cell in rows.pop(1, [])]
        )
        parsed_rows = {
            row_no: parse_row(columns, cells)
            for row_no, cells in rows.items()
            if is_valid_header and set(cells) != {""}
        }
        lines = [
            {"file_name": file_name, "row_no": row_no, **row}
            for row_no, row in parsed_rows.items()
            if row
        ]
        canonical_name = min(
            other["file_name"] for other in uploads if other["file_bytes"] == content
        )
        accepted += lines
        audit.append(
            {
                "file_name": file_name,
                "status": (
                    "loaded"
                    if is_valid_header
                    else "bad_header" if sheet_name else "unreadable"
                ),
                "sheet_name": sheet_name,
                "accepted_rows": len(lines),
                "rejected_rows": len(parsed_rows) - len(lines),
                "copy_of": None if canonical_name == file_name else canonical_name,
            }
        )
    return accepted, audit


def make_export_rows(file_name, *lines):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def load_workbooks(spark, **contents):
    uploads = [
        {"file_name": name, "file_bytes": content} for name, content in contents.items()
    ]
    return workbooks.read_workbooks(make_df(spark, uploads, schemas.WORKBOOKS_SCHEMA))


def test_sample_exports_match_reference(spark, data_folder):
    input_dir = data_folder("sf0.1")
    expected = reference_load_exports(stored_rows(input_dir, "export_rows"))
    assert_same_rows(loading.read_csv_exports(spark, input_dir), expected)


def test_sample_headers_match_reference(spark, data_folder):
    input_dir = data_folder("sf0.1")
    expected = []
    for row in stored_rows(input_dir, "export_rows"):
        if row["line_no"] == 1 and (header := parse_csv_line(row["line_text"])):
            columns, is_valid_header = normalize_header(header)
            expected += [
                {
                    "file_name": row["file_name"],
                    "field_no": n,
                    "raw_header": raw,
                    "column_name": name,
                    "usable": is_valid_header,
                }
                for n, (raw, name) in enumerate(
                    zip(header, columns, strict=True), start=1
                )
            ]
    assert_same_rows(loading.normalize_columns(spark, input_dir), expected)


def test_sample_workbooks_match_reference(spark, data_folder):
    input_dir = data_folder("sf0.1")
    expected_lines, expected_audit = reference_load_workbooks(
        stored_rows(input_dir, "workbooks")
    )
    assert_same_rows(loading.read_workbooks(spark, input_dir), expected_lines)
    assert_same_rows(loading.workbook_audit(spark, input_dir), expected_audit)


def test_edge_case_export_values_match_reference(spark):
    numbers = [
        "",
        '""',
        "NaN",
        "nan",
        "-0",
        "007",
        "1.0",
        "1.5",
        "1.",
        ".5",
        "+1",
        " 1",
        "1e3",
        "١",
        '"1\n"',
        "1d",
    ]
    numbers += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "1.00005",
        "-1.00005",
        "9" * 14 + ".99995",
        "0." + "4" * 60,
    ]
    numbers += ["0" * 50 + "3", "9" * 50]
    timestamps = [
        "2011-02-29 10:00:00",
        "2012-02-29 23:59:59",
        "2011-03-13 02:30:00",
        "2011-01-01 24:00:00",
        "NaN",
    ]
    timestamps += [
        "2011-01-01 10:00:60",
        "2011-1-1 10:00:00",
        "2011-01-01",
        "0000-01-01 00:00:00",
        "1582-10-10 00:00:00",
    ]
    timestamps += [
        "3/4/2011 9:05",
        "03/04/2011 09:05",
        "13/4/2011 9:05",
        "3/4/11 9:05",
        "3/4/2011 9:5",
        "3/4/2011 9:05:00",
    ]
    strings = [
        '"a,b"',
        '"say ""hi"""',
        '""""',
        '"open',
        'in"side',
        '"a"b',
        " x ",
        "NaN",
        "\\",
    ]
    strings += ['"' + 'é"",' * 50_000 + '"']
    rows = make_export_rows(
        "odd.csv",
        ",".join(HEADER),
        *[f"1,A,{number},,,," for number in numbers],
        *[f"1,A,,,{number},," for number in numbers],
        *[f"1,A,,{timestamp},,," for timestamp in timestamps],
        *[f"1,{text},,,,,{text}" for text in strings],
    )
    result = csv_exports.read_csv_exports(
        make_df(spark, rows, schemas.EXPORT_ROWS_SCHEMA)
    )
    assert_same_rows(result.lines, reference_load_exports(rows))
    assert result.lines.count() + result.quarantine.count() == len(rows) - 1


def test_rejected_export_lines_are_quarantined_with_reason(spark):
    header = ",".join(HEADER)
    rows = [
        *make_export_rows(
            "good",
            header,
            "1,A,1,,,,",
            "",
            "1,A,1,,,,,",
            '1,"A,1,,,,',
            header,
            "1,A,1,,,guest,",
        ),
        *make_export_rows("doubled", header + ",UnitPrice", "1,A,1,,,,,"),
        *make_export_rows("headless", header, "1,A,1,,,,")[1:],
    ]
    quarantine_df = csv_exports.read_csv_exports(
        make_df(spark, rows, schemas.EXPORT_ROWS_SCHEMA)
    ).quarantine
    assert sorted(quarantine_df.select("file_name", "line_no", "reason").collect()) == [
        ("doubled", 2, "bad_header"),
        ("good", 3, "wrong_field_count"),
        ("good", 4, "wrong_field_count"),
        ("good", 5, "malformed"),
        ("good", 6, "bad_quantity"),
        ("good", 7, "bad_customer_id"),
        ("headless", 2, "bad_header"),
    ]


def test_csv_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [
        ",".join(HEADER),
        *[f"{i},A,1,,,," if i % 50 else "" for i in range(1, 400)],
    ]
    (tmp_path / "a+b c.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "notes.txt").write_text("not an export")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert_same_rows(
        csv_exports.find_exports(session, str(tmp_path)),
        make_export_rows("a+b c.csv", *lines),
    )


def test_reads_named_sheet_or_falls_back_to_first(spark):
    data_rows = [HEADER, VALID_ROW]
    note_rows = [["just notes"]]
    result = load_workbooks(
        spark,
        named=build_workbook({"Notes": note_rows, DEFAULT_SHEET: data_rows}),
        first=build_workbook({"Till": data_rows, "Notes": note_rows}, shared=False),
        mirrored=build_workbook({"Till": [row[::-1] for row in data_rows]}),
    )
    assert (
        result.lines.select(*schemas.BASE_LINE_SCHEMA).collect()
        == [VALID_PARSED_LINE] * 3
    )
    sheet_by_file = collect_column_by_key(result.audit, "file_name", "sheet_name")
    assert sheet_by_file == {
        "named": DEFAULT_SHEET,
        "first": "Till",
        "mirrored": "Till",
    }


def test_invalid_workbooks_are_quarantined_at_file_level(spark):
    valid_workbook = build_workbook({"Till": [HEADER, VALID_ROW]})
    result = load_workbooks(
        spark,
        cut_off=valid_workbook[:-30],
        empty=b"",
        empty_too=b"",
        broken_midway=build_workbook(
            {"Till": [HEADER, *[VALID_ROW] * 500, [RawCell("><v>1</oops>")]]}
        ),
        header_too_low=build_workbook({"Till": [[], HEADER, VALID_ROW]}),
        no_price=build_workbook({"Till": [HEADER[:4], VALID_ROW]}),
        header_only=build_workbook({"Till": [HEADER]}),
    )
    expected_reasons = dict.fromkeys(
        ["cut_off", "empty", "empty_too", "broken_midway"], "unreadable"
    )
    expected_reasons |= dict.fromkeys(["header_too_low", "no_price"], "bad_header")
    audit_by_file = {row["file_name"]: row for row in collect_rows(result.audit)}
    assert result.lines.isEmpty()
    assert (
        collect_column_by_key(result.quarantine, "file_name", "reason")
        == expected_reasons
    )
    assert {
        name: row["status"] for name, row in audit_by_file.items()
    } == expected_reasons | {"header_only": "loaded"}
    assert {
        name: row["copy_of"] for name, row in audit_by_file.items() if row["copy_of"]
    } == {"empty_too": "empty"}


@pytest.mark.parametrize(
    "restyle",
    [
        lambda xml: xml,
        lambda xml: re.sub(r' r="\w+"', "", xml).replace("<row></row>", "<row/>"),
        lambda xml: re.sub("<(/?)", r"<\1x:", xml).replace("xmlns=", "xmlns:x="),
    ],
    ids=["usual", "without addresses", "prefixed"],
)
def test_large_workbook_is_decoded_in_chunks(spark, monkeypatch, restyle):
    monkeypatch.setattr(workbooks, "BYTES_PER_SHARE", 20_000)
    rows = [
        HEADER,
        *[[row_no, "narrow>", 1] if row_no % 7 else [] for row_no in range(2, 3000)],
    ]
    corrupt_rows = [*rows[:2000], [RawCell("><v>1</oops>")], *rows[2000:]]
    result = load_workbooks(
        spark,
        large=build_workbook({"Till": rows}, restyle=restyle),
        damaged=build_workbook({"Till": corrupt_rows}),
    )
    expected = [(row_no, str(row_no)) for row_no in range(2, 3000) if row_no % 7]
    assert sorted(result.lines.select("row_no", "invoice_no").collect()) == expected
    assert collect_column_by_key(result.quarantine, "file_name", "reason") == {
        "damaged": "unreadable"
    }


def test_supports_1904_date_system(spark):
    def convert_to_1904_dates(xml):
        return xml.replace("<sheets>", '<workbookPr date1904="1"/><sheets>').replace(
            "40544.5", "39082.5"
        )

    result = load_workbooks(
        spark,
        old=build_workbook(
            {"Till": [HEADER, VALID_ROW]}, restyle=convert_to_1904_dates
        ),
    )
    assert result.lines.select(*schemas.BASE_LINE_SCHEMA).collect() == [
        VALID_PARSED_LINE
    ]


def test_parses_cell_types_and_quarantines_invalid_values(spark):
    rich_text_cell = RawCell(
        't="inlineStr"><is><r><t>85</t></r><r><t>123A</t></r><rPh><t>ignored</t></rPh></is>'
    )
    formula_cell = RawCell('t="str"><f>A1</f><v>Norvale</v>')
    rows = [
        [
            536365.0,
            rich_text_cell,
            RawCell("><v>0.6E1</v>"),
            40544.4999999,
            RawCell("><v>2.55E0</v>"),
            "17850.0",
            formula_cell,
        ],
        [],
        [None] * 7 + ["a note beside the table"],
        [1, "A", 1.5],
        [1, "A", 1, "40544.5"],
        [1, "A", 1, 1e12],
        [1, "A", 1, None, RawCell('t="e"><v>#N/A</v>')],
    ]
    result = load_workbooks(spark, odd=build_workbook({"Till": [HEADER, *rows]}))
    assert sorted(result.lines.drop("file_name").collect()) == [
        (2, *VALID_PARSED_LINE),
        (4, *[None] * 7),
    ]
    reasons = collect_column_by_key(result.quarantine, "row_no", "reason")
    assert reasons == {
        5: "bad_quantity",
        6: "bad_invoice_date",
        7: "bad_invoice_date",
        8: "bad_unit_price",
    }


@pytest.mark.parametrize("find", [workbooks.find_workbooks, csv_exports.find_exports])
def test_missing_directory_raises_error(spark, tmp_path, find):
    with pytest.raises(FileNotFoundError):
        find(spark, str(tmp_path / "nowhere"))


def test_coerce_types_preserves_digits_of_numeric_codes(spark):
    raw_df = spark.createDataFrame(
        [(536365.0, 85123000.0), (float("nan"), 1.5)],
        "invoice_no double, stock_code double",
    )
    assert cleaning.coerce_types(raw_df).collect() == [
        ("536365", "85123000"),
        (None, "1.5"),
    ]


def test_coerce_types_parses_common_timestamp_formats(spark):
    timestamps = [
        "2010-12-01T08:26:00",
        "2010-12-01 08:26",
        "12/1/2010 8:26",
        "2010-12-01",
    ]
    typed_df = cleaning.coerce_types(
        spark.createDataFrame(
            [[timestamp] for timestamp in timestamps], "invoice_date string"
        )
    )
    assert [row.invoice_date for row in typed_df.collect()] == [
        datetime(2010, 12, 1, 8, 26)
    ] * 3 + [datetime(2010, 12, 1)]
