"""Estimates and samples are checked against exact answers and their stated error bounds."""

import math

from pyspark.sql import functions as F

from eavtide.functions.values import value_number
from eavtide.plans import analytics
from eavtide.sources.tables import read_stored


def test_distinct_entities_within_five_percent(spark, sf_small):
    est = {r["attribute_uuid"]: r["entities_approx"] for r in analytics.approx_distinct_entities_per_attribute(spark, sf_small).collect()}
    rec = read_stored(spark, sf_small).record
    exact = {r[0]: r[1] for r in rec.groupBy("attribute_uuid").agg(F.countDistinct("entity_uuid")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


def test_quantiles_within_rank_bound(spark, sf_small):
    rec = read_stored(spark, sf_small).record
    numeric = rec.where(F.col("record_value.kind").isin("float", "int")).select(
        "attribute_uuid", value_number("record_value").alias("v")
    )
    values: dict[str, list[float]] = {}
    for r in numeric.collect():
        values.setdefault(r["attribute_uuid"], []).append(r["v"])
    got = analytics.approx_numeric_quantiles(spark, sf_small).collect()
    assert {r["attribute_uuid"] for r in got} == set(values)
    for r in got:
        vs = sorted(values[r["attribute_uuid"]])
        n = len(vs)
        assert r["records"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == r[name]]
            assert ranks, (name, r[name])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_sample_size_and_repeatability(spark, sf_small):
    n = read_stored(spark, sf_small).record.count()
    a = analytics.sample_records(spark, sf_small)
    rows = a.collect()
    bound = 4 * math.sqrt(0.0099 * n)
    assert abs(len(rows) - 0.01 * n) <= bound
    keys = [(r["datetime"], r["entity_uuid"], r["attribute_uuid"]) for r in rows]
    assert len(set(keys)) == len(keys)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = analytics.sample_records(spark, sf_small).repartition(5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    other_seed = analytics.sample_records(spark, sf_small, seed=7).collect()
    assert sorted(map(tuple, other_seed)) != sorted(map(tuple, rows))
