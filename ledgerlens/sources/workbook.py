"""Decode spreadsheet workbooks (Office Open XML, ``.xlsx``) into worksheet rows on executors.

Input is any DataFrame with ``path`` and ``content`` (binary) columns, such as
``spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)``. Each file is
decoded inside ``mapInPandas`` with the standard library (``zipfile`` and an incremental XML
parser), so files decode in parallel and none passes through the driver. The output has one row
per worksheet row, in the shape of the landed worksheet-row table:
``path, sheet_name, sheet_index, is_active, row_idx, cells, error``.

Cells hold the stored text of each cell (shared and inline strings, or the cached value of a
number or formula) by 0-based column; missing cells inside a row are NULL. A file that cannot be
decoded to its end yields one row with its ``error`` message and no others.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import read_table

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

GRID_SCHEMA = (
    "path string, sheet_name string, sheet_index int, is_active boolean, row_idx int, "
    "cells array<string>, error string"
)

_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _tag(local: str) -> str:
    return f"{{{MAIN_NS}}}{local}"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'C7' (column letters only)."""
    letters = _REF.match(ref).group(1) if _REF.match(ref) else ref
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    out = []
    for _, el in ET.iterparse(io.BytesIO(data), events=("end",)):
        if el.tag == _tag("si"):
            out.append("".join(t.text or "" for t in el.iter(_tag("t"))))
            el.clear()
    return out


def _sheets(zf: zipfile.ZipFile) -> tuple[list[tuple[str, str]], int]:
    """[(sheet name, part name)] in workbook order, and the active tab's index."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    sheets = []
    for s in wb.iter(_tag("sheet")):
        target = targets.get(s.get(f"{{{REL_NS}}}id"), "")
        part = target.lstrip("/") if target.startswith("/") else "xl/" + target
        sheets.append((s.get("name"), part))
    view = wb.find(f"{_tag('bookViews')}/{_tag('workbookView')}")
    active = int(view.get("activeTab", "0")) if view is not None else 0
    return sheets, active


def _cell_text(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        node = c.find(_tag("is"))
        return None if node is None else "".join(t.text or "" for t in node.iter(_tag("t")))
    v = c.find(_tag("v"))
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def decode_workbook(content: bytes, max_row: int | None = None) -> Iterator[tuple]:
    """Yield (sheet_name, sheet_index, is_active, row_idx, cells) for every stored row.

    With ``max_row`` set, each sheet stops after that row, so large sheets are not read in full
    when only their top is searched. A sheet with rows only further down gives its first one, without cells.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        sheets, active = _sheets(zf)
        for index, (name, part) in enumerate(sheets):
            data = zf.read(part)
            next_row, empty = 1, True
            for _, el in ET.iterparse(io.BytesIO(data), events=("end",)):
                if el.tag != _tag("row"):
                    continue
                r = int(el.get("r", next_row))
                next_row = r + 1
                if max_row is not None and r > max_row:
                    if empty:
                        yield name, index, index == active, r, []
                    break
                empty = False
                values: dict[int, str | None] = {}
                pos = 0
                for c in el.iter(_tag("c")):
                    ref = c.get("r")
                    col = column_index(ref) if ref else pos
                    pos = col + 1
                    values[col] = _cell_text(c, shared)
                width = max(values) + 1 if values else 0
                yield name, index, index == active, r, [values.get(i) for i in range(width)]
                el.clear()


def grid_mapper(max_row: int | None = None):
    """A ``mapInPandas`` function: (path, content) rows to worksheet rows, errors kept per file."""
    cols = ["path", "sheet_name", "sheet_index", "is_active", "row_idx", "cells", "error"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    rows += [(path, *row, None) for row in list(decode_workbook(bytes(content), max_row))]
                except Exception as exc:  # the failure stays with its file
                    rows.append((path, None, None, None, None, None, f"{type(exc).__name__}: {exc}"))
            out = pd.DataFrame(rows, columns=cols)
            yield out.astype({"sheet_index": "Int32", "row_idx": "Int32", "is_active": "boolean"})

    return run


def decode_workbooks(files: DataFrame, max_row: int | None = None) -> DataFrame:
    """Worksheet rows of every workbook in ``files`` (columns ``path`` and ``content``)."""
    return files.select("path", "content").mapInPandas(grid_mapper(max_row), GRID_SCHEMA)


def workbook_grid_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worksheet rows of the archived workbooks; a file that cannot be decoded has a row with its error."""
    return decode_workbooks(read_table(spark, tables_dir, "workbook_files"))


def read_workbooks(spark, folder: str, glob: str = "*.xlsx", max_row: int | None = None) -> DataFrame:
    """Decode the workbooks under a folder (recursively) with the binary file source."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    )
    return decode_workbooks(files, max_row)
