"""Hand-built rows for the behaviours that decide results: order, nulls, spellings and bounds."""

import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eavtide import Dataset, NameNotFoundError
from eavtide.functions.datetimes import has_datetime_shape, is_calendar_valid
from eavtide.functions.uuids import canonical_uuid, canonical_uuid_text
from eavtide.functions.values import VALUE_TYPE, flatten_value, value_is_present
from eavtide.operators import checks, dedup
from eavtide.operators.chunks import assign_chunks

U1 = "a1b2c3d4-0000-4000-8000-00000000000a"
U2 = "b1b2c3d4-0000-4000-8000-00000000000b"
U3 = "c1b2c3d4-0000-4000-8000-00000000000c"

ENTITY_SCHEMA = "entity_uuid string, entity_name string, entity_description string, job_id long, source_index int, chunk_no int, row_no long"


def _entities(spark):
    rows = [
        (U1, "Alpha", None, 1, 0, 0, 0),
        (U1, "Beta", "b", 1, 0, 0, 1),
        (U2, "Beta", "c", 1, 0, 0, 2),
        (U3, "Alpha", "d", 1, 0, 0, 3),
        (U2.upper(), "Gamma", "e", 1, 0, 0, 4),
    ]
    return spark.createDataFrame(rows, ENTITY_SCHEMA)


def test_sequential_dedup_keeps_a_name_whose_first_row_lost(spark):
    kept = dedup.sequential_dedup(_entities(spark), "entity_uuid", "entity_name").collect()
    assert sorted((r["row_no"], r["entity_name"]) for r in kept) == [(0, "Alpha"), (2, "Beta"), (4, "Gamma")]
    dropped = dedup.dropped_by_sequential_dedup(_entities(spark), "entity_uuid", "entity_name").collect()
    assert sorted((r["row_no"], r["reason"]) for r in dropped) == [(1, "uuid"), (3, "name")]


def test_identical_rows_at_one_position_tie_harmlessly(spark):
    rows = [(U1, "A", "x", 1, 0, 0, 0), (U1, "A", "x", 1, 0, 0, 0), (U1, "A", "x", 1, 0, 1, 0)]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)
    assert dedup.sequential_dedup(df, "entity_uuid", "entity_name").count() == 1
    assert dedup.dropped_by_sequential_dedup(df, "entity_uuid", "entity_name").count() == 2


def test_entity_validation_canonicalises_and_fills(spark):
    e = _entities(spark)
    counts, survivors = checks.dimension_checks(e, "entity")
    got = {r["check"]: r["violations"] for r in counts.collect()}
    assert got == {
        "entity_uuid_null": 0,
        "entity_name_null": 0,
        "entity_uuid_repeat": 1,
        "entity_name_repeat": 1,
        "entity_uuid_invalid": 0,
    }
    canon = sorted(r["_cuuid"] for r in survivors.collect())
    assert canon == sorted([U1, U2, U2])


@pytest.mark.parametrize(
    "text",
    [
        "ABCDEF01-2345-6789-ABCD-EF0123456789",
        "{abcdef01-2345-6789-abcd-ef0123456789}",
        "urn:uuid:abcdef01-2345-6789-abcd-ef0123456789",
        "abcdef0123456789abcdef0123456789",
    ],
)
def test_uuid_spellings(spark, text):
    got = spark.range(1).select(canonical_uuid(F.lit(text)).alias("c")).first()["c"]
    assert got == "abcdef01-2345-6789-abcd-ef0123456789" == canonical_uuid_text(text)


@pytest.mark.parametrize("text", ["abc", "", "g" * 32])
def test_invalid_uuids(spark, text):
    assert spark.range(1).select(canonical_uuid(F.lit(text)).alias("c")).first()["c"] is None
    with pytest.raises(ValueError):
        canonical_uuid_text(text)


@settings(max_examples=40, deadline=None)
@given(st.uuids(), st.sampled_from(["plain", "upper", "braced", "urn", "hex"]))
def test_canonical_uuid_agrees_with_python(spark, value, spelling):
    text = {
        "plain": str(value),
        "upper": str(value).upper(),
        "braced": "{" + str(value) + "}",
        "urn": value.urn,
        "hex": value.hex,
    }[spelling]
    got = spark.range(1).select(canonical_uuid(F.lit(text)).alias("c")).first()["c"]
    assert got == str(uuid.UUID(text))


SHAPES_OK = ["2024", "2024-03", "2024-03-18", "2024-03-18 09:30", "2024-03-18 09:30:15", "2024-13-45"]
SHAPES_BAD = [
    "2024-3-8",
    "2024/03/18",
    "2024-03-18 09",
    "2024-03-18T09:30:15",
    "2024-03-18 09:30:15.5",
    "2024-03-18 09:30:15+00:00",
    "2024\n",
    " 2024",
]


def test_datetime_shapes(spark):
    df = spark.createDataFrame([(s,) for s in SHAPES_OK + SHAPES_BAD], "d string")
    got = {r["d"]: r["ok"] for r in df.select("d", has_datetime_shape("d").alias("ok")).collect()}
    assert all(got[s] for s in SHAPES_OK)
    assert not any(got[s] for s in SHAPES_BAD)


def test_calendar_validity(spark):
    cases = {
        "2024-02-29": True,
        "2023-02-29": False,
        "1900-02-29": False,
        "2000-02-29": True,
        "2024-13": False,
        "2024-00-10": False,
        "2024-04-31": False,
        "2024-12-31 23:59:59": True,
        "2024-12-31 24:00": False,
        "2024-12-31 23:60": False,
        "2024": True,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["ok"] for r in df.select("d", is_calendar_valid("d").alias("ok")).collect()}
    assert got == cases


def _dataset(spark):
    e = spark.createDataFrame([(U1, "Gauge", "", 0), (U2, "Gauge", "", 1), (U3, "Pump", "", 2)],
                              "entity_uuid string, entity_name string, entity_description string, seq long")
    a = spark.createDataFrame([(U1, "price", "", 0), (U2, "price", "", 1)],
                              "attribute_uuid string, attribute_name string, attribute_description string, seq long")
    value = F.struct(*[(F.lit("float") if f.name == "kind" else F.lit(1.0) if f.name == "f" else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in VALUE_TYPE.fields])
    r = spark.createDataFrame(
        [("2024", U1, U1), ("2024-03", U1, U1), ("2024-03-18", U3, U1), ("2024-03-18 00:00", U1, U2)],
        "datetime string, entity_uuid string, attribute_uuid string",
    ).withColumn("record_value", value)
    return Dataset(e, a, r)


def test_text_bounds(spark):
    ds = _dataset(spark)
    after = sorted(r["datetime"] for r in ds.query(after_date="2024").collect())
    assert after == ["2024-03", "2024-03-18", "2024-03-18 00:00"]
    assert [r["datetime"] for r in ds.query(after_date="2024-03-18").collect()] == ["2024-03-18 00:00"]
    assert sorted(r["datetime"] for r in ds.query(before_date="2024-03-18").collect()) == ["2024", "2024-03"]


def test_name_lookup_takes_first_row_and_is_exact(spark):
    ds = _dataset(spark)
    assert ds.entity_id("Gauge") == U1
    assert ds.attribute_id("price") == U1
    with pytest.raises(NameNotFoundError):
        ds.attribute_id("Price")
    with pytest.raises(NameNotFoundError):
        ds.query(entity=["Gauge", "Nope"])
    assert ds.query(entity=[]).count() == 0
    assert ds.query(entity=["Gauge", "Gauge"]).count() == ds.query(entity="Gauge").count() == 3


def test_uuid_filters_compare_canonical_text(spark):
    ds = _dataset(spark)
    assert ds.query(entity=uuid.UUID(U1)).count() == 3
    assert ds.query(entity_id="{" + U1.upper() + "}").count() == 3
    assert ds.describe_attribute(U1.replace("-", "")).count() == 3
    assert ds.describe_entity("9" * 32).count() == 0
    with pytest.raises(ValueError):
        ds.describe_entity("not-a-uuid")
    with pytest.raises(TypeError):
        ds.query(entity=42)


def test_values_kept_and_dropped(spark):
    rows = [("float", 1.5, None), ("int", None, 0), ("str", None, None), ("float", float("nan"), None), ("float", None, None)]
    df = spark.createDataFrame(rows, "kind string, f double, i long")
    value = F.struct(*[
        (F.col("kind") if f.name == "kind" else F.col("f") if f.name == "f" else F.col("i") if f.name == "i"
         else F.lit("") if f.name == "s" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in VALUE_TYPE.fields
    ])
    got = df.select(value.alias("v")).where(value_is_present("v")).select(*flatten_value("v")).collect()
    assert sorted((r["value_kind"], r["value_num"], r["value_text"]) for r in got) == [
        ("float", 1.5, None), ("int", 0.0, None), ("str", None, "")
    ]


@pytest.mark.parametrize("rows,sizes", [(0, []), (5, [3, 2]), (6, [3, 3]), (7, [3, 3, 1])])
def test_chunk_sizes(spark, rows, sizes):
    df = spark.range(rows).withColumnRenamed("id", "k")
    got = assign_chunks(df, ["k"], chunk_rows=3).groupBy("chunk_no").count().orderBy("chunk_no").collect()
    assert [r["count"] for r in got] == sizes
