"""Connected components of long chains, and readers over folders of several files."""

from eavtide.operators.components import connected_components
from eavtide.operators.links import name_components
from eavtide.sources.files import read_file
from tests.test_landing import _workbook


def test_long_chain_is_one_component(spark):
    edges = spark.range(3000).selectExpr("id AS a", "id + 1 AS b").unionByName(spark.sql("SELECT 9000L a, 9001L b UNION SELECT 5L, NULL"))
    found = {r["node"]: r["component"] for r in connected_components(edges, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(3001), 0), 9000: 9000, 9001: 9000}


def test_ids_without_names_stand_alone(spark):
    edges = spark.createDataFrame([("x", "n"), ("b", "n"), ("b", "m"), ("c", None)], "id string, name string")
    assert {tuple(r) for r in name_components(edges, "id", "name").collect()} == {("x", "b"), ("b", "b"), ("c", "c")}


def test_json_folder_keeps_all_rows(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.json").write_text('{"code": {"0": "%s1D", "1": "2F"}}' % ("" if name == "a" else "1"))
    assert sorted(r["code"] for r in read_file(spark, str(tmp_path)).collect()) == ["11D", "1D", "2F", "2F"]


def test_workbooks_are_read_by_their_own_header(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(_workbook([["name", "city"], ["Ann", "Oslo"]]))
    (tmp_path / "b.xlsx").write_bytes(_workbook([["city", "name"], ["Rome", "Bo"]]))
    assert {(r["name"], r["city"]) for r in read_file(spark, str(tmp_path)).collect()} == {("Ann", "Oslo"), ("Bo", "Rome")}
