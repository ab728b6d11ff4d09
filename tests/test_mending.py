"""Salvaged jobs, the mended dataset and the dataset built from sources: their written tables, and what must change nothing."""

import pytest
from pyspark.sql import functions as F

from eavtide.functions.values import VALUE_TYPE
from eavtide.operators import checks, merging, reshape
from eavtide.plans import mending
from eavtide.sources.export import read_published
from eavtide.sources.tables import StoredTables

POSITION = "source_index int, chunk_no int, row_no long"


def rows_of(df):
    return sorted(map(str, df.collect()))


def value(number=None, text=None, kind=None):
    cells = dict.fromkeys(VALUE_TYPE.names)
    return cells | {"kind": kind or ("float" if text is None else "str"), "f": number, "s": text}


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def job(spark, tmp_path):
    """A made-up job in which one site has two ids and one attribute two spellings, with records of every fault."""
    a, b, c, t, u = (f"{x * 8}-{x * 4}-{x * 4}-{x * 4}-{x * 12}" for x in "abcde")
    ids = {"a": a, "b": b, "c": c, "t": t, "u": u}
    entities = [(a, None, None), (b, "Weir", "first"), (a.upper(), "Weir", "second"), (c, None, None), ("no id", "Weir", None)]
    attributes = [(t, "Level", None), ("{" + u + "}", "LEVEL", None)]
    records = [
        ("2024-01-01", a, t, value(1.0)),
        ("2024-01-01", f"urn:uuid:{b}", u, value(1.0)),
        ("2024-01-02", a, t, value(1.0)),
        ("2024-01-02", b, t, value(2.0)),
        ("2024-01-03", a, t, value(float("nan"))),
        ("2024-01-03", a, t, value(3.0)),
        ("2024-01-04T10", a, t, value(1.0)),
        (None, a, t, value(1.0)),
        ("2024-01-05", c, t, value(1.0)),
        ("2024-01-05", "no id", t, value(1.0)),
        ("2024-01-05", a, None, value(1.0)),
        ("2024-01-05", a, t, value(text="decimal", kind="unsupported")),
    ]

    def deliver():
        for name, rows, columns in (
            ("entity_out", entities, "entity_uuid string, entity_name string, entity_description string"),
            ("attribute_out", attributes, "attribute_uuid string, attribute_name string, attribute_description string"),
            ("record_out", records, f"datetime string, entity_uuid string, attribute_uuid string, record_value {VALUE_TYPE.simpleString()}"),
        ):
            write(spark, tmp_path, name, [(7, *row, 0, 0, i) for i, row in enumerate(rows)], f"job_id long, {columns}, {POSITION}")

    deliver()
    return str(tmp_path), deliver, ids


def test_salvaged_tables_of_a_job(spark, job, tmp_path):
    data, deliver, ids = job
    found = mending.salvage_jobs(spark, data, str(tmp_path / "one"))
    assert {(r.datetime, r.entity_uuid, r.attribute_uuid, r.value_num) for r in found.collect()} == {
        ("2024-01-01", ids["b"], ids["t"], 1.0), ("2024-01-03", ids["b"], ids["t"], 3.0),
    }
    tables = read_published(spark, str(tmp_path / "one"))
    assert [tuple(r) for r in tables["entity"].collect()] == [(7, ids["b"], "Weir", "first")]
    assert [tuple(r) for r in tables["attribute"].collect()] == [(7, ids["t"], "level", "")]
    assert {(r.table_name, r.id, r.kept_id) for r in tables["merged"].collect()} == {("entity", ids["a"], ids["b"]), ("attribute", ids["u"], ids["t"])}
    reasons = sorted((r.reason, r.row_no) for r in tables["set_aside"].collect())
    assert reasons == [
        ("attribute_unknown", 10), ("datetime_format", 6), ("datetime_null", 7), ("entity_unknown", 8), ("entity_unknown", 9),
        ("value_type", 11), ("values_differ", 2), ("values_differ", 3),
    ]
    deliver()
    again = mending.salvage_jobs(spark, data, str(tmp_path / "two"))
    assert rows_of(again) == rows_of(found)


def test_salvaged_jobs_pass_every_error_check(spark, odd_dir, tmp_path):
    mending.salvage_jobs(spark, odd_dir, str(tmp_path / "out"))
    tables = read_published(spark, str(tmp_path / "out"))
    place = {"source_index": F.lit(0), "chunk_no": F.lit(0), "row_no": F.lit(0)}
    result = checks.check_jobs(*(tables[name].withColumns(place) for name in ("entity", "attribute", "record")))
    assert result.counts.where("severity = 'error' and violations > 0").collect() == []


def test_mending_twice_changes_nothing(spark, odd_dir, tmp_path):
    first = mending.mend_stored_dataset(spark, odd_dir, str(tmp_path / "first"))
    tables = read_published(spark, str(tmp_path / "first"))
    stored = StoredTables(tables["entity"], tables["attribute"], tables["record"])
    second = mending.mend_dataset(stored, str(tmp_path / "second"))
    assert rows_of(second) == rows_of(first)
    again = read_published(spark, str(tmp_path / "second"))
    assert again["merged"].count() == again["set_aside"].count() == 0
    assert all(rows_of(again[name]) == rows_of(tables[name]) for name in ("entity", "attribute"))


def test_mended_records_prefer_the_id_stored_first(spark, tmp_path):
    # Made-up dataset: "old" and "new" are one gauge; "gone" has no dimension row and "idle" no records.
    entity = spark.createDataFrame([("new", "Gauge", "", 5), ("old", "Gauge", "", 2), ("old", "Other", "", 9), ("idle", "Idle", "", 1)], "entity_uuid string, entity_name string, entity_description string, seq long")
    attribute = spark.createDataFrame([("l", "level", "", 1), ("m", "Level", "", 0)], "attribute_uuid string, attribute_name string, attribute_description string, seq long")
    records = [("2024", "new", "l", value(1.0)), ("2024", "old", "l", value(2.0)), ("2024", "old", "m", value(3.0)), ("2025", "new", "l", value(4.0)), ("2025", "gone", "l", value(5.0))]
    record = spark.createDataFrame(records, f"datetime string, entity_uuid string, attribute_uuid string, record_value {VALUE_TYPE.simpleString()}")
    found = mending.mend_dataset(StoredTables(entity, attribute, record), str(tmp_path / "out"))
    assert sorted(tuple(r)[:5] for r in found.collect()) == [("2024", "old", "m", "float", 3.0), ("2025", "old", "m", "float", 4.0)]
    tables = read_published(spark, str(tmp_path / "out"))
    assert [r.entity_uuid for r in tables["entity"].collect()] == ["old"]
    assert sorted((r.reason, r.record_value.f) for r in tables["set_aside"].collect()) == [
        ("earlier_id_preferred", 1.0), ("earlier_id_preferred", 2.0), ("entity_unknown", 5.0),
    ]


def test_built_dataset_is_valid_whatever_the_order_and_repeats(spark, sf_tiny, tmp_path):
    first = mending.build_dataset_from_sources(spark, sf_tiny, str(tmp_path / "first"))
    for name in ("site_readings", "sensor_feed"):
        rows = spark.read.parquet(f"{sf_tiny}/{name}.parquet")
        if name == "sensor_feed":
            rows = rows.union(rows.where("event_id % 3 = 0"))
        rows.orderBy(F.xxhash64(*rows.columns[:3])).write.parquet(str(tmp_path / f"{name}.parquet"))
    second = mending.build_dataset_from_sources(spark, str(tmp_path), str(tmp_path / "second"))
    assert rows_of(second) == rows_of(first)
    tables = read_published(spark, str(tmp_path / "first"))
    assert rows_of(tables["record"].drop("record_value")) == rows_of(first.select("datetime", "entity_uuid", "attribute_uuid"))
    errors = spark.read.parquet(str(tmp_path / "first/report")).where("severity = 'error' and violations > 0")
    assert errors.count() == 0
    aside = [spark.read.parquet(str(tmp_path / run / "set_aside")) for run in ("first", "second")]
    assert rows_of(aside[0]) == rows_of(aside[1])
    assert {"later_row_preferred", "datetime_null"} == {r.reason for r in aside[0].select("reason").distinct().collect()}


def test_large_tables_are_not_sorted_before_they_are_dealt_out_by_key(spark, capsys):
    # Made-up rows: a task that sorts what it reads holds all of it, however large its part of the input.
    rows = spark.range(9).selectExpr(
        "'2024' AS datetime", "concat('e', id % 2) AS entity_uuid", "'a' AS attribute_uuid", "id AS age", "struct(id) AS record_value",
        "concat('e', id % 2) AS entity_name", "'a' AS attribute_name", "0 AS _source", "0L AS _part", "id AS _row",
    )
    ranked = merging.preferred_records(rows.unionByName(rows), ["age"])
    assert sorted((r.age, r.preferred) for r in ranked.collect()) == [(n, n > 6) for n in range(9)]
    descriptions = rows.select("_source", "_part", "_row", "entity_name", F.lit("").alias("entity_description"))
    for table in (ranked, reshape.build_tables(rows, descriptions).attribute):
        capsys.readouterr()
        table.explain()
        below_last_shuffle = capsys.readouterr().out.rsplit("Exchange", 1)[1]
        assert "Sort" not in below_last_shuffle


def test_values_of_a_key_are_compared_in_one_shuffle(spark, capsys):
    # Made-up records: key "a" repeats one value, "b" holds two, and one record of "a" is set aside already.
    rows = [("a", 1, None), ("a", 1, None), ("a", 2, "value_type"), ("b", 1, None), ("b", 2, None)]
    records = spark.createDataFrame([("2024", key, "t", *rest) for key, *rest in rows], "datetime string, entity_uuid string, attribute_uuid string, record_value int, reason string")
    compared = merging.compared_records(records)
    capsys.readouterr()
    compared.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    found = sorted((r.entity_uuid, r.record_value, r.reason or "", r.first) for r in compared.collect())
    assert found == [("a", 1, "", False), ("a", 1, "", True), ("a", 2, "value_type", True), ("b", 1, "values_differ", True), ("b", 2, "values_differ", False)]
