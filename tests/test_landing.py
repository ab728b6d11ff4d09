"""Landed files: the Spark scan agrees with a plain-Python reading of the same files."""

import csv
import io
import json
import zipfile

import duckdb
import pytest

from eavtide.plans import files, streams
from eavtide.sources.landing import CSV_NULL_TOKENS, SITE_READING_COLUMNS, scan_landed_files, xlsx_cells

COLUMNS = [c for c, _ in SITE_READING_COLUMNS]


def _typed(name, text):
    if text is None:
        return None
    kind = dict(SITE_READING_COLUMNS)[name]
    if kind == "string":
        return text
    if kind == "double":
        try:
            v = float(text)
        except ValueError:
            return None
        return None if v != v else v
    if kind == "bigint":
        try:
            v = float(text)
        except ValueError:
            return None
        return int(v) if v == int(v) else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    raise AssertionError(kind)


def _plain_rows(path, content):
    ext = path.rsplit(".", 1)[-1].lower()
    if ext == "csv":
        lines = [line for line in content.decode("utf-8").splitlines() if line != ""]
        table = list(csv.reader(lines))
        if not table:
            return []
        header = [h.lower() for h in table[0]]
        out = []
        for i, cells in enumerate(table[1:]):
            rec = {}
            for c in COLUMNS:
                v = cells[header.index(c)] if c in header and header.index(c) < len(cells) else None
                rec[c] = None if v in CSV_NULL_TOKENS else v
            out.append((i, rec))
        return out
    if ext == "json":
        doc = json.loads(content)

        def text(v):
            if v is None:
                return None
            return json.dumps(v) if isinstance(v, bool) else str(v)

        if isinstance(doc, list):
            return [(i, {c: next((text(v) for k, v in row.items() if k.lower() == c), None) for c in COLUMNS})
                    for i, row in enumerate(doc)]
        by_col = {k.lower(): v for k, v in doc.items()}
        idx = sorted({int(i) for col in doc.values() for i in col})
        return [(i, {c: text(by_col.get(c, {}).get(str(i))) for c in COLUMNS}) for i in idx]
    if ext == "xlsx":
        rows = xlsx_cells(content)
        header = [(h or "").lower() for h in rows[0]]
        return [(i, {c: (cells[header.index(c)] if c in header and header.index(c) < len(cells) else None) for c in COLUMNS})
                for i, cells in enumerate(rows[1:])]
    return None


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_scan_matches_plain_python(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r["file_id"], r["row_index"]): tuple(r[c] for c in COLUMNS) for r in files.scan_landing_files(spark, data_dir).collect()}
    want = {}
    rejected = set()
    con = duckdb.connect()
    for fid, path, content in con.execute(f"SELECT file_id, path, content FROM '{data_dir}/source_files.parquet'").fetchall():
        rows = _plain_rows(path, content)
        if rows is None:
            rejected.add(fid)
            continue
        for i, rec in rows:
            want[(fid, i)] = tuple(_typed(c, rec[c]) for c in COLUMNS)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])
    assert not {fid for fid, _ in got} & rejected


def test_rejected_and_header_only(spark):
    # Made-up files for the test.
    rows = [
        (1, "inbound/x/a.CSV", b"Site_Name,LEVEL_M,extra\n\"Weir, North\",1.5,z\nB,NA,y\n"),
        (2, "inbound/x/b.txt", b"site_name\nA\n"),
        (3, "inbound/x/c.csv", b"site_name,level_m\n"),
        (4, "inbound/x/d.json", b'{"site_name": {"0": "A", "2": "C"}, "IS_ONLINE": {"0": true, "2": "FALSE"}}'),
    ]
    df = spark.createDataFrame(rows, "file_id long, path string, content binary")
    parsed, rejected = scan_landed_files(df)
    got = sorted((r["file_id"], r["row_index"], r["site_name"], r["level_m"], r["is_online"]) for r in parsed.collect())
    assert got == [(1, 0, "Weir, North", 1.5, None), (1, 1, "B", None, None), (4, 0, "A", None, True), (4, 2, "C", None, False)]
    assert [(r["file_id"], r["reason"]) for r in rejected.collect()] == [(2, "unsupported extension")]


def _workbook(rows):
    def cell(ref, v):
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'

    strings = sorted({v for row in rows for v in row if isinstance(v, str)})
    sheet_rows = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(row) if v is not None) + "</row>"
        for i, row in enumerate(rows)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
    return buf.getvalue()


def test_xlsx_shared_strings_and_gaps(spark):
    # A made-up workbook with shared strings, a boolean and an empty cell.
    book = _workbook([["Site_Name", "level_m", "is_online"], ["A", 1.25, True], ["B", None, False]])
    df = spark.createDataFrame([(9, "in/w.xlsx", book)], "file_id long, path string, content binary")
    parsed, _ = scan_landed_files(df)
    got = sorted((r["row_index"], r["site_name"], r["level_m"], r["is_online"]) for r in parsed.collect())
    assert got == [(0, "A", 1.25, True), (1, "B", None, False)]


def test_stream_landing_equals_batch_scan(spark, sf_small):
    scanned = files.scan_landing_files(spark, sf_small)
    batch = sorted(map(tuple, scanned.collect()))
    streamed = streams.stream_ingest_landing_files(spark, sf_small).select(*scanned.columns)
    assert sorted(map(tuple, streamed.collect())) == batch


def test_odd_content_is_read_exactly_or_rejected(spark):
    # Made-up files: a quoted line break, number-like codes, a large integer, an absent key and broken content.
    rows = [
        (1 << 40, "a.csv", b'site_name,level_m,visitor_count\n"two\nlines",1.5f,9007199254740993\nplain,2D,3.0\n'),
        (2, "b.json", b'[{"site_name": "A"}, {"site_name": "B", "visitor_count": 9007199254740993}]'),
        (3, "c.json", b'[{"site_name": '),
        (4, "d.xlsx", b"no workbook"),
        (5, "e.csv", b'site_name\n"open'),
    ]
    parsed, rejected = scan_landed_files(spark.createDataFrame(rows, "file_id long, path string, content binary"))
    got = sorted((r["file_id"], r["row_index"], r["site_name"], r["level_m"], r["visitor_count"]) for r in parsed.collect())
    assert got == [
        (2, 0, "A", None, None),
        (2, 1, "B", None, 9007199254740993),
        (1 << 40, 0, "two\nlines", None, 9007199254740993),
        (1 << 40, 1, "plain", None, 3),
    ]
    assert sorted(r["file_id"] for r in rejected.where("reason like 'malformed%'").collect()) == [3, 4, 5]
