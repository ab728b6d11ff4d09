"""Landed files (CSV, JSON, XLSX) held as binary content, parsed into one typed table.

Files arrive as rows ``(file_id, path, content)``. The reader is chosen by
the path's extension, case ignored. Files are parsed one at a time on the
executors; a file with another extension or malformed content is rejected with
a reason and never stops the others.

Header names match the wanted columns case-insensitively; other columns are
dropped and missing ones are null. Every cell is first text and then takes
its column type; a value that does not convert is null.
"""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavtide.workspace import staged

# Cell texts read as missing in CSV files.
CSV_NULL_TOKENS = ("NA", "N/A", "n/a", "#N/A", "null", "NaN", "None", "")

# Cell texts that other programs write for missing values in CSV files and workbooks.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Wanted columns of landed site readings and their types.
SITE_READING_COLUMNS = (
    ("site_name", "string"),
    ("reading_date", "string"),
    ("level_m", "double"),
    ("visitor_count", "bigint"),
    ("status", "string"),
    ("is_online", "boolean"),
)


def csv_records(content: bytes) -> list[dict[str, str | None]]:
    """Data rows by lower-cased header name; quoted fields may hold commas and line breaks."""
    csv.field_size_limit(1 << 30)
    rows = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if row]
    header = [name.lower() for name in rows[0]] if rows else []
    missing = frozenset(CSV_NULL_TOKENS)
    return [{n: v if v not in missing else None for n, v in reversed(list(zip(header, row)))} for row in rows[1:]]


def json_records(content: bytes) -> dict[int, dict[str, str | None]]:
    """Data rows by index, from an array of row objects or from ``{column: {index: value}}``."""
    doc = json.loads(content.decode("utf-8-sig"), parse_int=str, parse_float=str)

    def text(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    if isinstance(doc, list):
        return {i: {k.lower(): text(v) for k, v in reversed(row.items())} for i, row in enumerate(doc)}
    rows: dict[int, dict[str, str | None]] = {}
    for column, values in reversed(doc.items()):
        for index, value in values.items():
            rows.setdefault(int(index), {})[column.lower()] = text(value)
    return rows


def xlsx_records(content: bytes) -> list[dict[str, str | None]]:
    """Data rows of the first sheet by lower-cased name in its first row."""
    rows = xlsx_cells(content)
    header = [(name or "").lower() for name in rows[0]] if rows else []
    return [dict(reversed(list(zip(header, row)))) for row in rows[1:]]


_READERS = {"csv": csv_records, "json": json_records, "xlsx": xlsx_records}
_MALFORMED = (ValueError, LookupError, AttributeError, TypeError, OverflowError, csv.Error, zipfile.BadZipFile, ElementTree.ParseError)


# ---- XLSX -----------------------------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    names = set(z.namelist())
    try:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheet = book.find("m:sheets/m:sheet", _NS)
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == sheet.get(_REL_NS))
        path = target.lstrip("/") if target.startswith("/") else "xl/" + target
        if path in names:
            return path
    except (KeyError, StopIteration, AttributeError, ElementTree.ParseError):
        pass
    return sorted(n for n in names if n.startswith("xl/worksheets/sheet"))[0]


# Numbers of the built-in cell formats that show a day, a time of day, or both.
_DAY_FORMATS, _TIME_FORMATS, _MOMENT_FORMATS = range(14, 18), (18, 19, 20, 21, 45, 46, 47), (22,)


def _shown_parts(number: int, code: str | None) -> str:
    """Which of ``d`` (day) and ``t`` (time) a cell format shows; quoted text, colours and escaped characters do not count."""
    if code is None:
        return "d" * (number in (*_DAY_FORMATS, *_MOMENT_FORMATS)) + "t" * (number in (*_TIME_FORMATS, *_MOMENT_FORMATS))
    elapsed = bool(re.search(r"\[(h+|m+|s+)\]", code, re.IGNORECASE))
    letters = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.|general', "", code.partition(";")[0], flags=re.IGNORECASE).lower()
    return "d" * bool(re.search("[yd]|^m+$", letters)) + "t" * (elapsed or bool(re.search("[hs]", letters)))


def _date_styles(z: zipfile.ZipFile) -> dict[int, str]:
    """The parts of a date shown by each cell style that shows any."""
    if "xl/styles.xml" not in z.namelist():
        return {}
    book = ElementTree.fromstring(z.read("xl/styles.xml"))
    codes = {int(f.get("numFmtId")): f.get("formatCode") for f in book.findall("m:numFmts/m:numFmt", _NS)}
    numbers = [int(style.get("numFmtId") or 0) for style in book.findall("m:cellXfs/m:xf", _NS)]
    return {i: parts for i, n in enumerate(numbers) if (parts := _shown_parts(n, codes.get(n)))}


def _serial_text(serial: str, parts: str, from_1904: bool) -> str:
    """A date cell's number of days as text: a day, a moment to the second, or a time of day."""
    days = float(serial)
    # Workbooks count a 29 February 1900 that never was.
    first = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 if days >= 60 else 31)
    moment = first + timedelta(seconds=round(days * 86_400))
    return moment.strftime({"d": "%Y-%m-%d", "t": "%H:%M:%S"}.get(parts, "%Y-%m-%d %H:%M:%S"))


def _counts_from_1904(z: zipfile.ZipFile) -> bool:
    if "xl/workbook.xml" not in z.namelist():
        return False
    settings = ElementTree.fromstring(z.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return settings is not None and settings.get("date1904") in ("1", "true")


def xlsx_cells(content: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as text cells, in sheet order: booleans as true/false, dates as their format shows them."""
    z = zipfile.ZipFile(io.BytesIO(content))
    date_styles, from_1904 = _date_styles(z), _counts_from_1904(z)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
            shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif v is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind == "b":
                text = "true" if v.text == "1" else "false"
            elif kind in (None, "n") and v.text and (parts := date_styles.get(int(c.get("s") or 0))):
                text = _serial_text(v.text, parts, from_1904)
            else:
                text = v.text
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def _parsed(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each file's data rows as text, or one row with the reason why it cannot be read."""
    schema = "file_id long, path string, reason string, row_index long, " + ", ".join(f"{c} string" for c in columns)

    def records(path: str | None, content: bytes | None) -> Iterator[tuple]:
        reader = _READERS.get((path or "").rpartition(".")[2].lower())
        if reader is None:
            yield ("unsupported extension", None, {})
            return
        try:
            found = reader(bytes(content or b""))
            rows = found.items() if isinstance(found, dict) else enumerate(found)
        except _MALFORMED as error:
            yield (f"malformed: {error}", None, {})
            return
        for index, row in rows:
            yield (None, index, row)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, path, content in batch.itertuples(index=False):
                rows = [
                    [None if pd.isna(file_id) else int(file_id), path, reason, index, *map(row.get, columns)]
                    for reason, index, row in records(path, content)
                ]
                yield pd.DataFrame(rows, columns=["file_id", "path", "reason", "row_index", *columns], dtype=object)

    return files.select("file_id", "path", "content").mapInPandas(parse, schema)


def as_number(text: Column) -> Column:
    """A double where the text is written as a decimal number, else null; codes such as ``1D`` or ``2f`` are no numbers."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def as_whole_number(text: Column) -> Column:
    """A bigint where the text is a whole number; digits alone are read exactly."""
    number = as_number(text)
    whole = F.when(number == F.floor(number), number.try_cast("bigint"))
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), text.try_cast("bigint")).otherwise(whole)


def _typed(c: str, dtype: str) -> Column:
    v = F.col(c)
    if dtype == "string":
        return v.alias(c)
    if dtype == "double":
        return as_number(v).alias(c)
    if dtype == "bigint":
        return as_whole_number(v).alias(c)
    if dtype == "boolean":
        low = F.lower(v)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).alias(c)
    return v.try_cast(dtype).alias(c)


def scan_landed_files(
    files: DataFrame, columns: Sequence[tuple[str, str]] = SITE_READING_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Parse landed files into one typed table, and list the rejected files.

    Returns ``(rows, rejected)``: rows are ``file_id, row_index`` and the
    wanted columns; rejected are ``file_id, path, reason``.
    """
    parsed = _parsed(files, [c for c, _ in columns])
    typed = parsed.where(F.col("reason").isNull()).select("file_id", "row_index", *[_typed(c, t) for c, t in columns])
    return typed, parsed.where(F.col("reason").isNotNull()).select("file_id", "path", "reason")


# ---- profiles -------------------------------------------------------------------------------

_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def file_columns(extension: str, content: bytes) -> dict[str, list[str | None]]:
    """All columns of a file by lower-cased header, the first of equal ones, with their cells as text; null where missing."""
    if extension == "json":
        found = json_records(content)
        names = dict.fromkeys(name for row in found.values() for name in row)
        doc = json.loads(content.decode("utf-8-sig"))
        names |= dict.fromkeys(name.lower() for name in doc) if isinstance(doc, dict) else {}
        return {name: [row.get(name) for row in found.values()] for name in names}
    if extension == "csv":
        csv.field_size_limit(1 << 30)
        table = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if row]
    else:
        table = xlsx_cells(content)
    header = [(name or "").lower() for name in table[0]] if table else []
    cells = [[None if cell in NULL_TEXTS else cell for cell in row] for row in table[1:]]
    return {name: [row[i] if i < len(row) else None for row in cells] for i, name in reversed(list(enumerate(header)))}


def cell_kind(cells: Sequence[str | None]) -> str | None:
    """``bool``, ``number`` or ``text``, whichever fits all cells that have a value; null without one."""
    held = [cell for cell in cells if cell is not None]
    if not held:
        return None
    if all(cell.lower() in ("true", "false") for cell in held):
        return "bool"
    return "number" if all(map(_NUMBER.fullmatch, held)) else "text"


def profile_landed_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The columns of every landed file with their kinds, and the files that cannot be read.

    Columns are not fixed beforehand. Returns ``file_id, column_name, rows,
    nulls, kind, drifted`` and ``file_id, path, reason``. A column has drifted
    if another file holds another kind under its name.
    """

    def columns(path: str | None, content: bytes | None) -> list[tuple]:
        extension = (path or "").rpartition(".")[2].lower()
        if extension not in _READERS:
            return [("unsupported extension", None, None, None, None)]
        try:
            found = file_columns(extension, bytes(content or b""))
        except _MALFORMED as error:
            return [(f"malformed: {error}", None, None, None, None)]
        return [(None, name, len(cells), cells.count(None), cell_kind(cells)) for name, cells in found.items()]

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, path, content in batch.itertuples(index=False):
                rows = [(None if pd.isna(file_id) else int(file_id), path, *column) for column in columns(path, content)]
                yield pd.DataFrame(rows, columns=["file_id", "path", "reason", "column_name", "rows", "nulls", "kind"], dtype=object)

    schema = "file_id long, path string, reason string, column_name string, rows long, nulls long, kind string"
    found = staged(files.select("file_id", "path", "content").mapInPandas(profile, schema), "file-profiles")
    readable = found.where(F.col("reason").isNull()).drop("path", "reason")
    kinds = readable.groupBy("column_name").agg(F.min("kind").alias("_least"), F.max("kind").alias("_greatest"))
    drifted = F.coalesce((F.col("kind") != F.col("_least")) | (F.col("kind") != F.col("_greatest")), F.lit(False))
    profiles = readable.join(kinds, "column_name").withColumn("drifted", drifted)
    return (
        profiles.select("file_id", "column_name", "rows", "nulls", "kind", "drifted"),
        found.where(F.col("reason").isNotNull()).select("file_id", "path", "reason"),
    )
