"""Stored files from their bytes; the files are made up here."""

import io
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape

import pytest
from vellum.sources import workbooks

OBJECTS = "object_id long, bucket string, object_name string, landed_at timestamp, content binary"
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NOON = datetime(2025, 3, 1, 12)


def workbook(rows: list[list], shared: bool = False) -> bytes:
    """A workbook whose first sheet is the second part: texts, numbers, and datetimes as day numbers; None is left out."""
    strings: list[str] = []

    def cell(value, at: str) -> str:
        if value is None:
            return ""
        if isinstance(value, datetime):
            days = (value - datetime(1899, 12, 30)).total_seconds() / 86400
            return f'<c r="{at}" s="{1 if value.hour or value.minute else 2}"><v>{days:.8f}</v></c>'
        if isinstance(value, int | float):
            return f'<c r="{at}" s="3"><v>{value}</v></c>'
        if shared:
            strings.append(value)
            return f'<c r="{at}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    sheet = "".join(f'<row r="{r}">{"".join(cell(v, f"{chr(65 + c)}{r}") for c, v in enumerate(row))}</row>' for r, row in enumerate(rows, 1) if row)
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{relation}"><sheets><sheet name="a" r:id="x2"/><sheet name="b" r:id="x1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="x1" Target="worksheets/sheet1.xml"/><Relationship Id="x2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="170" formatCode="[$-409]d/mmm&quot;x&quot;"/><numFmt numFmtId="171" formatCode="0.0&quot; days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>',
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{MAIN}">{"".join(f"<si><r><t>{escape(s[:2])}</t></r><r><t>{escape(s[2:])}</t></r><rPh><t>no</t></rPh></si>" for s in strings)}</sst>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return out.getvalue()


def test_a_column_name_is_read_once_for_a_sheet(monkeypatch):
    rows = [[f"a{k}", "", "<b> & c"] for k in range(200)]
    read, column = [], workbooks._col_index
    monkeypatch.setattr(workbooks, "_col_index", lambda letters: read.append(letters) or column(letters))
    assert workbooks.read_first_sheet(workbooks._workbook_bytes(rows)) == rows
    assert read == ["A", "B", "C"]
