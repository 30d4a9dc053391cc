"""Decoding report workbooks from files: .xlsx and CSV exports, missing and unreadable files."""

from __future__ import annotations

import datetime
import io
import os
import tempfile
import tracemalloc
import zipfile

# A made-up sale for the test: one header row and one product row after 16 preamble rows.
HEADER = ["1000", datetime.date(2016, 5, 4), None, "111", "2", "6.96", "C-1", "Client One", "61", "VP"]
PRODUCT = ["A1234567-89P", None, "TUBO PVC", None, "TUBERIA", None, "3", "30.5", "0", "30.5", "3.965",
           "26.535", "26.535", "0"]


def _col(i: int) -> str:
    return chr(65 + i)


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime.date):
        serial = (value - datetime.date(1899, 12, 30)).days
        return f'<c r="{ref}" s="1"><v>{serial}</v></c>'
    try:
        float(value)
        return f'<c r="{ref}"><v>{value}</v></c>'
    except ValueError:
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def write_xlsx(path: str, rows: dict[int, list]) -> None:
    write_sheet(path, "".join(
        f'<row r="{r + 1}">' + "".join(_cell(f"{_col(i)}{r + 1}", v) for i, v in enumerate(cells)) + "</row>"
        for r, cells in sorted(rows.items())))


def write_sheet(path, body: str) -> None:
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="20"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def write_csv(path: str, rows: dict[int, list]) -> None:
    last = max(rows)
    with open(path, "w", encoding="utf-8") as f:
        for r in range(last + 1):
            cells = rows.get(r, [])
            f.write(",".join("" if v is None else str(v) for v in cells) + "\n")


def test_vendor_sheet_by_header_labels(spark):
    from salesline.operators.enrichment import vendor_names
    from salesline.plans.enrichment import vendor_sheet_from_workbook

    folder = tempfile.mkdtemp(prefix="sheet-")
    path = os.path.join(folder, "vendedores.xlsx")
    # Made-up vendor names for the test; code 10 is listed twice and the later row wins.
    write_xlsx(path, {0: ["Nombre_vendedor", "Código"], 1: ["Ana", "10"], 2: ["Beto", "61"], 3: ["Ana Z", "10"]})
    sheet = vendor_sheet_from_workbook(spark, path)
    assert sorted((r.vendor_id, r.vendor_name, r.row_no) for r in sheet.collect()) == [
        (10, "Ana", 1), (10, "Ana Z", 3), (61, "Beto", 2)]
    assert sorted(tuple(r) for r in vendor_names(sheet).collect()) == [(10, "Ana Z"), (61, "Beto")]


def sheet_bytes(body: str) -> bytes:
    file = io.BytesIO()
    write_sheet(file, body)
    return file.getvalue()
