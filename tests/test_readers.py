"""Files as other programs write them: dates in workbooks, null texts, quoted line breaks and odd headers."""

import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from eavtide.functions.datetimes import has_datetime_shape
from eavtide.operators.reshape import datetime_text
from eavtide.sources.files import read_csv, read_file, read_json
from eavtide.sources.landing import profile_landed_files, xlsx_cells
from eavtide.streaming.jobs import earliest_deliveries, ingest_feed
from eavtide.transform import judge_records

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


def workbook(cells, date1904=False):
    """A made-up workbook of one row under a header; a cell is (text of its number, format code or built-in number)."""
    codes = [code for _, code in cells]
    own = "".join(f'<numFmt numFmtId="{200 + i}" formatCode="{code}"/>' for i, code in enumerate(codes) if isinstance(code, str))
    styles = "".join(f'<xf numFmtId="{200 + i if isinstance(code, str) else code}"/>' for i, code in enumerate(codes))
    letters = "ABCDEFGHIJ"
    head = "".join(f'<c r="{x}1" t="inlineStr"><is><t>c{x}</t></is></c>' for x, _ in zip(letters, cells))
    row = "".join(f'<c r="{x}2" s="{i}"><v>{number}</v></c>' for i, (x, (number, _)) in enumerate(zip(letters, cells)))
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}"><workbookPr date1904="{int(date1904)}"/></workbook>',
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts>{own}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{MAIN}"><sheetData><row r="1">{head}</row><row r="2">{row}</row></sheetData></worksheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    return out.getvalue()


def test_date_cells_read_as_their_format_shows_them(spark, tmp_path):
    cells = [(45292, 14), (45292.5, 22), (45292, "yyyy\\-mm\\-dd hh:mm"), (0.25, 20), (45292, 0), (45292, '0.0 &quot;days&quot;'), (45292, "[Red]0"), (59, 14), (61, 14)]
    want = ["2024-01-01", "2024-01-01 12:00:00", "2024-01-01 00:00:00", "06:00:00", "45292", "45292", "45292", "1900-02-28", "1900-03-01"]
    assert xlsx_cells(workbook(cells))[1] == want
    assert xlsx_cells(workbook([(0, 14)], date1904=True))[1] == ["1904-01-01"]
    (tmp_path / "a.xlsx").write_bytes(workbook(cells[:2] + cells[4:5]))
    assert tuple(read_file(spark, str(tmp_path / "a.xlsx")).head()) == ("2024-01-01", "2024-01-01 12:00:00", 45292)


def test_csv_headers_nulls_and_line_breaks(spark, tmp_path):
    (tmp_path / "a.csv").write_text('temp.c,no`te,n\n1.5,"two\nlines",NULL\nnan,"a ""b""",7\n<NA>,-nan,8\n')
    found = read_csv(spark, str(tmp_path / "a.csv"))
    assert found.dtypes == [("temp.c", "double"), ("no`te", "string"), ("n", "bigint")]
    assert [tuple(r) for r in found.collect()] == [(1.5, "two\nlines", None), (None, 'a "b"', 7), (None, None, 8)]


def test_json_dates_stay_text_unless_all_are_dates(spark, tmp_path):
    rows = [{"sent_at": "2024-01-01 10:00:00", "read_at": "2024-01-01", "x.y": 1}, {"sent_at": "2024-01-02", "read_at": "unknown", "x.y": 2}]
    (tmp_path / "a.json").write_text(json.dumps(rows))
    assert dict(read_json(spark, str(tmp_path / "a.json")).dtypes) == {"sent_at": "timestamp", "read_at": "string", "x.y": "bigint"}


@pytest.mark.parametrize(
    ("value", "text", "good"),
    [("date'2024-01-02'", "2024-01-02", True), ("timestamp_ntz'2024-01-02 00:00:00'", "2024-01-02 00:00:00", True), ("timestamp_ntz'2024-01-02 00:00:00.250'", "2024-01-02 00:00:00.25", False), ("2024", "2024", True)],
)
def test_datetimes_keep_their_precision(spark, value, text, good):
    df = spark.range(1).select(F.expr(value).alias("at"))
    assert tuple(df.select(datetime_text(df, "at").alias("t")).select("t", has_datetime_shape("t")).head()) == (text, good)


def test_profiles_show_drift_and_unreadable_files(spark):
    files = [
        (1, "a.csv", b"Level,ok,level,note\n1.5,TRUE,x,NA\n 2e3 ,false,x,\n"), (2, "b.JSON", json.dumps([{"level": "high", "ok": True}, {"level": None}]).encode()),
        (3, "c.csv", b"level,ok\n"), (4, "d.json", b"{"), (5, "e.txt", b""), (6, "f.xlsx", workbook([(1, 0), (45292, 14)])),
    ]
    found, rejected = profile_landed_files(spark.createDataFrame(files, "file_id long, path string, content binary"))
    assert {tuple(r) for r in found.collect()} == {
        (1, "level", 2, 0, "number", True), (1, "ok", 2, 0, "bool", False), (1, "note", 2, 2, None, False),
        (2, "level", 2, 1, "text", True), (2, "ok", 2, 1, "bool", False), (3, "level", 0, 0, None, False), (3, "ok", 0, 0, None, False),
        (6, "ca", 1, 0, "number", False), (6, "cb", 1, 0, "text", False),
    }
    assert {(r.file_id, r.reason.partition(":")[0]) for r in rejected.collect()} == {(4, "malformed"), (5, "unsupported extension")}


def test_earliest_delivery_with_a_value_counts(spark, tmp_path):
    schema = "event_id long, device string, metric string, ts timestamp_ntz, value double, unit string, received_at timestamp_ntz"
    event = "{} as event_id, 'd' as device, 'm' as metric, timestamp_ntz'2024-01-01' as ts, {} as value, 'u' as unit, timestamp_ntz'2024-01-01 0{}:00:00' as received_at"

    def deliver(*rows):
        for row in rows:
            spark.sql("select " + event.format(*row)).selectExpr(*[f"cast({c.split()[0]} as {c.split()[1]}) {c.split()[0]}" for c in schema.split(", ")]).write.mode("append").parquet(str(tmp_path / "feed"))

    deliver((1, 9.0, 9), (1, 1.0, 1), (1, 5.0, 5), (2, "null", 1), (2, 3.0, 4), (2, 2.0, 4))
    assert {(r.event_id, r.value) for r in earliest_deliveries(spark.read.parquet(str(tmp_path / "feed"))).collect()} == {(1, 1.0), (2, 2.0)}
    ingest_feed(spark, str(tmp_path / "feed"), str(tmp_path / "work"))
    deliver((1, 0.0, 0), (3, 7.0, 2))
    found = ingest_feed(spark, str(tmp_path / "feed"), str(tmp_path / "work"))
    assert {(r.event_id, r.value_num) for r in found.collect()} == {(1, 1.0), (2, 2.0), (3, 7.0)}


def test_typed_records_get_their_errors(spark, tmp_path):
    rows = "(1, timestamp_ntz'2024-01-01 10:00:00', 'e', 'a', 1.5d), (2, timestamp_ntz'2024-01-01 10:00:00', 'e', 'a', 2d), (3, null, 'e', 'a', 1d), (4, timestamp_ntz'2024-01-02', 'e', 'a', 1d), (5, timestamp_ntz'2024-01-02', 'e', 'a', double('nan'))"
    table = spark.sql(f"select * from values {rows} as t(id, datetime, entity_uuid, attribute_uuid, record_value)")
    found = {r.id: (r.datetime, r.value_num, r.error) for r in judge_records(table, str(tmp_path / "all")).collect()}
    again = "record_key_repeat"
    assert found == {1: ("2024-01-01 10:00:00", 1.5, again), 2: ("2024-01-01 10:00:00", 2.0, again), 3: (None, 1.0, "record_key_null"), 4: ("2024-01-02 00:00:00", 1.0, None)}
    judge_records(table.where("id > 3"), str(tmp_path / "good"))
    judge_records(table.where("id = 5").withColumn("entity_uuid", F.lit(None).cast("string")), str(tmp_path / "null"))
    assert [spark.read.parquet(str(tmp_path / run / "status")).head().status for run in ("all", "good", "null")] == ["failed", "passed", "failed"]
