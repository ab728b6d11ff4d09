"""Sources to a validated dataset: file readers, multi-source transform and whole-table validation."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eavtide.operators.reshape import SourceMapping
from eavtide.sources.files import Source, read_file
from eavtide.sources.tables import read_table
from eavtide.transform import ChunkFunction, ValidationFailed, transform, validate_tables
from tests.oracle import assert_same_rows

ORDERS_PRELUDE = """WITH wide AS (
  SELECT o_orderkey AS ord, c_name AS entity_name, c_mktsegment AS entity_description,
         strftime(o_orderdate, '%Y-%m-%d') AS datetime,
         o_totalprice, o_orderstatus, o_orderpriority = '1-URGENT' AS is_urgent
  FROM orders JOIN customer ON o_custkey = c_custkey
  QUALIFY row_number() OVER (PARTITION BY o_custkey, o_orderdate ORDER BY o_orderkey) = 1)"""

FLAGSHIP_SQL = ORDERS_PRELUDE + """
SELECT datetime, entity_name, 'total_price' AS attribute_name, 'float' AS value_kind, o_totalprice AS value_num,
       CAST(NULL AS VARCHAR) AS value_text
FROM wide WHERE entity_name IN ('Customer#000000001', 'Customer#000000002', 'Customer#000000003')
  AND datetime > '1996' AND datetime < '1999'"""

ORDERS = SourceMapping(
    entity="c_name", datetime="o_orderdate", order="o_orderkey", description="c_mktsegment",
    values={"total_price": "float", "order_key": "int", "status": "str", "is_urgent": "bool"},
    datetime_pattern="yyyy-MM-dd",
)
EVENTS = SourceMapping(entity="user", datetime="ts", order="event_id", attribute="event_type", value="value")


def _orders_wide(spark, data_dir):
    o = read_table(spark, data_dir, "orders")
    c = read_table(spark, data_dir, "customer")
    first = o.groupBy("o_custkey", "o_orderdate").agg(F.min("o_orderkey").alias("o_orderkey"))
    return (
        o.join(first.select("o_orderkey"), "o_orderkey", "left_semi")
        .join(c, F.col("o_custkey") == F.col("c_custkey"))
        .select("o_orderkey", "c_name", "c_mktsegment", "o_orderdate",
                F.col("o_totalprice").alias("total_price"), F.col("o_orderkey").alias("order_key"),
                F.col("o_orderstatus").alias("status"), (F.col("o_orderpriority") == "1-URGENT").alias("is_urgent"))
    )


def test_orders_flagship_end_to_end(spark, sf_tiny):
    result = transform(spark, [Source("orders-wide-v1", _orders_wide(spark, sf_tiny))], {"orders-wide-v1": ORDERS})
    assert result.report.where("violations > 0").count() == 0
    ds = result.dataset
    assert ds.entity.count() == 150 and ds.attribute.count() == 4 and ds.record.count() == 5996
    names = ["Customer#000000001", "Customer#000000002", "Customer#000000003"]
    got = ds.query(entity=names, attribute="total_price", after_date="1996", before_date="1999")
    flat = got.select("datetime", "entity_name", "attribute_name", "record_value.kind", "record_value.f",
                      F.lit(None).cast("string").alias("value_text")).toDF(
        "datetime", "entity_name", "attribute_name", "value_kind", "value_num", "value_text")
    assert_same_rows(flat, FLAGSHIP_SQL, sf_tiny)


def test_orders_and_events_union_mixes_precision(spark, sf_tiny):
    events = read_table(spark, sf_tiny, "events").withColumn("user", F.concat(F.lit("user:"), F.col("user_id").cast("string")))
    events = events.withColumn("ts", F.date_trunc("second", "ts"))
    sources = [Source("orders-wide-v1", _orders_wide(spark, sf_tiny)), Source("events-long-v1", events)]
    result = transform(spark, sources, {"orders-wide-v1": ORDERS, "events-long-v1": EVENTS})
    assert result.report.where("severity = 'error' AND violations > 0").count() == 0
    lengths = {r[0] for r in result.dataset.record.select(F.length("datetime")).distinct().collect()}
    assert lengths == {10, 19}
    assert result.dataset.attribute.count() == 9


def test_first_error_raises_with_report(spark, sf_tiny):
    o = _orders_wide(spark, sf_tiny)
    repeated = o.unionByName(o.limit(3))
    with pytest.raises(ValidationFailed) as err:
        transform(spark, [Source("k", repeated)], {"k": ORDERS})
    assert "record_key_repeat" in str(err.value)
    assert err.value.report.where("check = 'record_key_repeat'").first()["violations"] > 0


def test_bad_inputs(spark):
    with pytest.raises(ValueError):
        transform(spark, [], {})
    with pytest.raises(ValueError):
        transform(spark, ["not a source"], {})
    with pytest.raises(FileNotFoundError):
        Source("k", "/no/such/file.csv").load(spark)
    with pytest.raises(TypeError):
        Source("k", 42).load(spark)
    folder = tempfile.mkdtemp(prefix="src-")
    odd = os.path.join(folder, "x.dat")
    open(odd, "w").write("a\n")
    with pytest.raises(ValueError):
        read_file(spark, odd)


def test_validate_tables_checks_columns_case_insensitively(spark):
    e = spark.createDataFrame([("A1B2C3D4-0000-4000-8000-00000000000A", "W", None)], "ENTITY_UUID string, Entity_Name string, entity_description string")
    a = spark.createDataFrame([("b1b2c3d4-0000-4000-8000-00000000000b", "Level", "")], "attribute_uuid string, attribute_name string, attribute_description string")
    r = spark.createDataFrame([("2024", "a1b2c3d4-0000-4000-8000-00000000000a", "b1b2c3d4-0000-4000-8000-00000000000b", 1.0)],
                              "datetime string, entity_uuid string, attribute_uuid string, v double")
    r = r.withColumn("record_value", F.struct(F.lit("float").alias("kind"), F.col("v").alias("f"))).drop("v")
    with pytest.raises(KeyError):
        validate_tables(e, a, r.drop("record_value"))
    out = validate_tables(e, a, r)
    assert out.dataset.entity.first()["entity_uuid"] == "a1b2c3d4-0000-4000-8000-00000000000a"
    assert out.dataset.attribute.first()["attribute_name"] == "level"
    assert out.dataset.entity.first()["entity_description"] == ""


def test_file_readers(spark):
    # Made-up files in each format.
    folder = tempfile.mkdtemp(prefix="readers-")
    csv_path = os.path.join(folder, "a.CSV")
    open(csv_path, "w").write('name,level,ok,day\n"Weir, A",1.5,True,2024-01-01\nB,NA,false,2024-01-02\n')
    df = read_file(spark, csv_path)
    assert dict(df.dtypes) == {"name": "string", "level": "double", "ok": "boolean", "day": "string"}
    assert sorted(map(tuple, df.collect())) == [("B", None, False, "2024-01-02"), ("Weir, A", 1.5, True, "2024-01-01")]
    json_rows = os.path.join(folder, "r.json")
    pd.DataFrame({"name": ["A", "B"], "reading_date": ["2024-01-01", "2024-01-02"], "received_at": ["2024-01-01 10:00:00"] * 2}).to_json(
        json_rows, orient="records")
    rows = read_file(spark, json_rows)
    assert dict(rows.dtypes)["reading_date"] == "string"
    assert dict(rows.dtypes)["received_at"] == "timestamp"
    json_cols = os.path.join(folder, "c.json")
    pd.DataFrame({"name": ["A", "B"], "n": [1, 2]}).to_json(json_cols)
    cols = read_file(spark, json_cols)
    assert sorted(map(tuple, cols.select("name", "n").collect())) == [("A", 1), ("B", 2)]
    pq = os.path.join(folder, "t.parquet")
    pd.DataFrame({"x": [1, 2]}).to_parquet(pq)
    assert read_file(spark, pq).count() == 2


def test_chunk_function_source(spark, sf_tiny):
    from eavtide.operators.reshape import melt_site_readings

    sites = read_table(spark, sf_tiny, "site_readings")
    result = transform(spark, [Source("melt", sites)], {"melt": ChunkFunction(melt_site_readings, "reading_id", 500)},
                       raise_on_error=False)
    assert result.report.count() == 19
    assert result.dataset.record.count() > 0
