"""First-sheet reader for .xlsx workbooks, producing the positional Bronze frame.

Spark has no workbook source, so the bytes come from the ``binaryFile``
source (``path``, ``content``) and a ``mapInArrow`` task unpacks each
workbook with ``zipfile`` and ``xml.etree``: it follows the workbook's first
sheet relation, resolves shared and inline strings, and places sparse cells
by their column letters.  The first row is the header; the others become
``(file_id, row_idx, cells)`` rows.  A workbook that cannot be read yields a
single row with ``error`` set, so the caller can quarantine it.

``write_workbooks`` builds minimal workbooks (inline strings) from landed
rows, one per object, and stores them as ``(path, content)`` rows in the
same shape the ``binaryFile`` source gives.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The executor-side functions below travel with the task (pickled by value),
# so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"^([A-Z]+)(\d+)$")
_CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{tag}" for tag in ("c", "v", "is", "t"))

OUT_SCHEMA = "file_id long, row_idx long, cells array<string>, header array<string>, error string"


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(_TEXT))


def read_first_sheet(content: bytes) -> list[list[str]]:
    """All rows of the first sheet as lists of cell texts ('' for gaps)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        wb = ET.fromstring(z.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ET.fromstring(z.read(sheet_path))
    rows: list[list[str]] = []
    places: dict[str, int] = {}
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        r_idx = int(row.get("r")) - 1 if row.get("r") else len(rows)
        while len(rows) < r_idx:
            rows.append([])
        cells: list[str] = []
        for c in row.findall(_CELL):
            ref = c.get("r")
            if ref:
                letters = ref.rstrip("0123456789")
                if letters not in places or letters == ref:
                    places[letters] = _col_index(_REF.match(ref).group(1))
                pos = places[letters]
            else:
                pos = len(cells)
            while len(cells) < pos:
                cells.append("")
            kind = c.get("t")
            if kind == "inlineStr":
                cells.append(_text(c.find(_INLINE)))
                continue
            v = c.find(_VALUE)
            if kind == "s":
                val = shared[int(v.text)] if v is not None else ""
            elif kind == "b":
                val = "TRUE" if v is not None and v.text == "1" else "FALSE"
            else:
                val = v.text if v is not None and v.text is not None else ""
            cells.append(val)
        rows.append(cells)
    return rows


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = pa.list_(pa.string())
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            m = re.search(r"file_id=(\d+)", path) or re.search(r"(\d+)\.xlsx$", path)
            error = None
            try:
                rows = read_first_sheet(content)
                if not rows:
                    error = "empty workbook"
            except Exception as e:  # an unreadable workbook becomes one error row
                rows, error = [], f"{type(e).__name__}: {e}"
            n = 1 if error else len(rows) - 1
            yield pa.record_batch({
                "file_id": pa.array([int(m.group(1)) if m else None] * n, pa.int64()),
                "row_idx": pa.array([None] if error else range(n), pa.int64()),
                "cells": pa.array([None] if error else rows[1:], texts),
                "header": pa.array([rows[0] if rows else None], texts).take(pa.array([0] * n, pa.int32())),
                "error": pa.array([error] * n, pa.string())})


def parse_workbooks(binary: DataFrame) -> DataFrame:
    """Rows of every workbook in a ``binaryFile``-shaped frame (path, content)."""
    return binary.select("path", "content").mapInArrow(_parse_batches, OUT_SCHEMA)


def scan_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Positional Bronze frame of the workbooks stored under ``path``."""
    parsed = parse_workbooks(spark.read.parquet(path))
    return parsed.where(F.col("error").isNull()).select("file_id", "row_idx", "cells")


def _workbook_bytes(rows: list[list[str]]) -> bytes:
    columns = [_col_letters(j) for j in range(max(map(len, rows), default=0))]

    def row_xml(i: int, cells: list[str]) -> str:
        cs = "".join([
            f'<c r="{column}{i + 1}" t="inlineStr"><is><t xml:space="preserve">{escape(v) if v else ""}</t></is></c>'
            for column, v in zip(columns, cells)])
        return f'<row r="{i + 1}">{cs}</row>'
    sheet = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             f'<worksheet xmlns="{_NS["m"]}"><sheetData>'
             + "".join(row_xml(i, r) for i, r in enumerate(rows)) + "</sheetData></worksheet>")
    workbook = (f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{_NS["m"]}" xmlns:r="{_NS["r"]}">'
                '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = (f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_NS["pr"]}">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    types = ('<?xml version="1.0" encoding="UTF-8"?>'
             '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
             '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
             '<Default Extension="xml" ContentType="application/xml"/>'
             '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.'
             'spreadsheetml.sheet.main+xml"/>'
             '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-'
             'officedocument.spreadsheetml.worksheet+xml"/></Types>')
    root_rels = (f'<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="{_NS["pr"]}">'
                 '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                 'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", types)
        z.writestr("_rels/.rels", root_rels)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    return buf.getvalue()


def _build(lines: pa.Table) -> pa.Table:
    lines = lines.sort_by("row_idx")
    fid = lines.column("file_id")[0].as_py()
    rows = [cells or [] for cells in lines.column("cells").to_pylist()]
    return pa.table({"path": [f"workbooks/file_id={fid}/{fid}.xlsx"], "content": pa.array([_workbook_bytes(rows)], pa.binary())})


def write_workbooks(files: DataFrame, rows: DataFrame, path: str) -> None:
    """One workbook per object (header row first), stored as (path, content).

    Each object is built by one task (``applyInArrow`` grouped by file).
    """
    heads = files.select("file_id", F.lit(-1).cast("long").alias("row_idx"), F.col("header").alias("cells"))
    lines = heads.unionByName(rows.select("file_id", "row_idx", "cells"))
    (lines.groupBy("file_id").applyInArrow(_build, "path string, content binary")
     .write.mode("errorifexists").parquet(path))
