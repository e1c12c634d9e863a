"""Decoding spreadsheet workbooks (XLSX) in parallel on the executors.

Spark has no reader for workbooks, so the files are loaded as binary rows
(``binaryFile``) and each one is decoded inside a ``mapInPandas`` task with
the standard library's zip and XML modules: the first sheet is found from
the workbook's sheet list, its rows are streamed (never built as one tree),
and each row becomes one output row of text cells named by the header row.
Parallelism is one task per group of files; a single workbook must fit in an
executor's memory.

Cell text follows what a spreadsheet shows: shared and inline strings as
written, numbers in their shortest decimal form (whole numbers without a
fraction), cells with a date format as ``yyyy-MM-dd HH:mm:ss`` (1900 or 1904
date system), booleans as TRUE/FALSE. Empty cells are null. The sheet row
number travels along as ``row_no``.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from .tables import SourceError

NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
NS_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"

# Built-in number format ids that display a date or time (ECMA-376, 18.8.30).
BUILTIN_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

# Rows per output batch handed back to Spark.
BATCH_ROWS = 10_000

_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")


def _q(tag: str) -> str:
    return f"{{{NS_MAIN}}}{tag}"


def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index


def _is_date_format(code: str) -> bool:
    """A custom number format shows a date when it has date/time letters outside quotes."""
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return any(ch in stripped for ch in "dmyhs") and stripped != "general"


def serial_to_datetime(serial: float, date1904: bool) -> dt.datetime:
    """Calendar time of a spreadsheet date serial.

    The 1900 system counts 1900-01-01 as day 1 and includes the nonexistent
    1900-02-29 as day 60, so later serials are one day ahead.
    """
    if date1904:
        base = dt.datetime(1904, 1, 1)
    else:
        base = dt.datetime(1899, 12, 31)
        if serial >= 60:
            serial -= 1
    days = math.floor(serial)
    seconds = round((serial - days) * 86400)
    return base + dt.timedelta(days=days, seconds=seconds)


def number_text(value: float) -> str:
    """Shortest decimal text of a numeric cell; whole numbers without a fraction."""
    if math.isfinite(value) and value == int(value) and abs(value) < 2 ** 53:
        return str(int(value))
    return repr(value)


class _Workbook:
    """The parts of one workbook needed to read its first sheet."""

    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        names = set(self.zip.namelist())
        book = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = book.find(_q("workbookPr"))
        self.date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
        sheets = book.find(_q("sheets"))
        if sheets is None or len(sheets) == 0:
            raise ValueError("workbook has no sheets")
        first = sheets[0]
        self.sheet_name = first.get("name")
        rid = first.get(f"{{{NS_DOC_REL}}}id")
        rels = ET.fromstring(self.zip.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{NS_PKG_REL}}}Relationship")
                      if r.get("Id") == rid)
        self.sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        self.strings = self._shared_strings() if "xl/sharedStrings.xml" in names else []
        self.date_styles = self._date_styles() if "xl/styles.xml" in names else set()

    def _shared_strings(self) -> list[str]:
        root = ET.fromstring(self.zip.read("xl/sharedStrings.xml"))
        out = []
        for si in root.iter(_q("si")):
            # Plain text or rich-text runs; phonetic hints are not part of the text.
            parts = []
            for child in si:
                if child.tag == _q("t"):
                    parts.append(child.text or "")
                elif child.tag == _q("r"):
                    t = child.find(_q("t"))
                    parts.append((t.text or "") if t is not None else "")
            out.append("".join(parts))
        return out

    def _date_styles(self) -> set[int]:
        root = ET.fromstring(self.zip.read("xl/styles.xml"))
        custom = {}
        fmts = root.find(_q("numFmts"))
        if fmts is not None:
            for f in fmts.iter(_q("numFmt")):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        styles = set()
        xfs = root.find(_q("cellXfs"))
        if xfs is not None:
            for i, xf in enumerate(xfs.iter(_q("xf"))):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMAT_IDS or (fid in custom and
                                                     _is_date_format(custom[fid])):
                    styles.add(i)
        return styles

    def cell_text(self, cell: ET.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(_q("is"))
            return None if node is None else "".join(t.text or "" for t in node.iter(_q("t")))
        v = cell.find(_q("v"))
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.strings[int(raw)]
        if kind in ("str", "e", "d"):
            return raw
        if kind == "b":
            return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        number = float(raw)
        if int(cell.get("s", "0")) in self.date_styles:
            return serial_to_datetime(number, self.date1904).strftime("%Y-%m-%d %H:%M:%S")
        return number_text(number)

    def rows(self) -> Iterator[tuple[int, dict[int, str]]]:
        """(sheet row number, {column index: text}) for every non-empty row."""
        next_row = 1
        with self.zip.open(self.sheet_path) as stream:
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != _q("row"):
                    continue
                number = int(elem.get("r", next_row))
                next_row = number + 1
                cells: dict[int, str] = {}
                next_col = 1
                for cell in elem.iter(_q("c")):
                    ref = cell.get("r")
                    match = _CELL_REF.match(ref) if ref else None
                    col = _column_index(match.group(1)) if match else next_col
                    next_col = col + 1
                    text = self.cell_text(cell)
                    if text is not None:
                        cells[col] = text
                elem.clear()
                if cells:
                    yield number, cells


def decode_workbook(path: str, data: bytes, columns: Sequence[str]) -> Iterator[dict]:
    """Rows of a workbook's first sheet as dicts of text keyed by header name.

    The first non-empty row is the header; ``columns`` must all appear in it.
    """
    book = _Workbook(data)
    header: dict[int, str] | None = None
    wanted: dict[str, int] = {}
    for number, cells in book.rows():
        if header is None:
            header = cells
            by_name = {name.strip(): col for col, name in cells.items()}
            missing = [c for c in columns if c not in by_name]
            if missing:
                raise ValueError(f"{path}: sheet {book.sheet_name!r} lacks columns {missing}")
            wanted = {c: by_name[c] for c in columns}
            continue
        row = {"path": path, "sheet_name": book.sheet_name, "row_no": number}
        for name, col in wanted.items():
            row[name] = cells.get(col)
        yield row


def decode_workbooks(spark: SparkSession, path: str | Sequence[str],
                     columns: Sequence[str], glob: str = "*.xlsx") -> DataFrame:
    """Decode every workbook under ``path`` into rows of its first sheet.

    Output columns: ``path``, ``sheet_name``, ``row_no`` and one text column
    per requested header name. A missing file or column fails the job.
    """
    paths = [path] if isinstance(path, str) else list(path)
    try:
        files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                 .load(paths).select("path", "content"))
    except Exception as exc:
        raise SourceError(f"cannot list workbooks {paths}: {exc}") from exc
    names = list(columns)
    schema = "path string, sheet_name string, row_no bigint, " + ", ".join(
        f"`{c}` string" for c in names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                buffer = []
                for row in decode_workbook(file_path, bytes(content), names):
                    buffer.append(row)
                    if len(buffer) >= BATCH_ROWS:
                        yield pd.DataFrame(buffer, columns=["path", "sheet_name", "row_no",
                                                            *names])
                        buffer = []
                if buffer:
                    yield pd.DataFrame(buffer, columns=["path", "sheet_name", "row_no", *names])

    return files.mapInPandas(decode, schema)
