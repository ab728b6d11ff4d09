"""The corpus pipeline on small made-up tables with odd rows, and the operators' handling of odd columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eavtide.llm.decontamination import without_benchmark_passages
from eavtide.llm.kd_shards import with_shards
from eavtide.llm.mixing import mixed_documents, with_copies
from eavtide.llm.near_dedup import without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, words):
    return " ".join("".join(draw.choices("aeioubcdfgst", k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean prose, shouted junk, copies, a benchmark passage, nulls and repeated rows."""
    draw, folder = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, prose(draw, 120) + ".", "en", f"s{i % 3}", 1) for i in range(120)]
    rows += [(i, "CLICK HERE $$$ " * 30, "en", "s1", 1) for i in range(200, 280)]
    rows += [(300 + i, rows[7][1], None, "s2", 1) for i in range(5)] + [(310, None, None, None, None), (311, "", "en", "s0", 0), rows[9], rows[9]]
    passage = " ".join(rows[11][1].split()[20:40])
    labels = [(r[0], int(r[0] < 200), 0) for r in rows[:200]]
    for name, data, schema in (
        ("documents", rows, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", [("b", passage), (None, None)], "item_id string, text string"),
    ):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stages_take_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).persist()
        kept.append([r.doc_id for r in docs.select("doc_id").collect()])
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ") + ["shard"] * (name == "shards")
    good, single, clean, mixed, placed = kept
    assert len(set(range(120)) - set(good)) <= 6 and not {i for i in good if 200 <= i < 280}
    assert len(single) == len(set(single)) and not set(single) & set(range(300, 305))
    assert set(single) - set(clean) == {11} & set(single)
    assert set(mixed) <= set(clean) and sorted(placed) == sorted(mixed)


def test_empty_documents_pass_all_stages(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
    assert docs.count() == 0


def test_columns_with_odd_names_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", "en", 5, 6), (2, None, None, None, 7, 8)], "doc_id long, text string, source string, lang string, `a.b` int, mix int")
    items = spark.createDataFrame([("x", "q")], "item_id string, text string")
    for result in (mixed_documents(docs), with_shards(docs, 2).drop("shard"), without_near_duplicates(docs), without_benchmark_passages(docs, items)):
        assert result.columns == docs.columns
        assert set(map(tuple, result.collect())) <= set(map(tuple, docs.collect()))


def test_sources_come_within_a_hundredth_of_their_targets(spark):
    draw = random.Random(8)
    rows = [(i, "w " * draw.choice([3, 20, 90, 700]), f"s{i % 4}") for i in range(400)] + [(900 + i, text, "empty") for i, text in enumerate([None, ""])]
    mixed = with_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sums = mixed.groupBy("source").agg(F.sum(F.col("mix.size") * F.col("mix.copies")).alias("taken"), F.max("mix.target").alias("target"))
    found = {r.source: (r.taken, r.target) for r in sums.collect()}
    assert found.pop("empty") == (0, 0) and len(found) == 4
    assert all(taken == pytest.approx(target, rel=0.01) for taken, target in found.values())
