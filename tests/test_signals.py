"""Jumps, correlations, chunk deliveries and run status on small made-up rows, against plain Python."""

import random
from statistics import correlation, fmean, pstdev

import pytest
from pyspark.sql import functions as F

from eavtide.functions.uuids import canonical_uuid, canonical_uuid_text
from eavtide.operators.chunks import audit_deliveries, run_status
from eavtide.operators.signals import attribute_correlations, value_jumps
from eavtide.plans import jobs

VALUE = "struct<kind:string, f:double, i:bigint>"
RECORD = f"entity_uuid string, attribute_uuid string, datetime string, record_value {VALUE}"


def records(spark, rows):
    return spark.createDataFrame([(e, a, d, {"kind": "float", "f": v, "i": None}) for e, a, d, v in rows], RECORD).repartition(4)


@pytest.fixture(scope="module")
def readings():
    """Made-up levels over fourteen months of mixed precision; one jump lies on the border between two months."""
    draw = random.Random(1)
    rows = {("g", "level", f"2024-{m:02}-{d:02}"): draw.gauss(5, 0.1) for m in range(1, 13) for d in range(1, 29)}
    rows |= {("g", "level", "2023"): 5.0, ("g", "level", "2024-06"): 5.1, ("g", "level", "2024-07-01"): 9.0, ("g", "level", "2024-09-09 10:30"): 1.0}
    rows |= {("h", "level", f"2024-01-{d:02}"): 0.1 for d in range(1, 20)} | {("h", "flow", "2024-01-01"): 3.0}
    return [(*key, value) for key, value in rows.items()]


@pytest.mark.parametrize("offset", [0.0, 1e7])
def test_jumps_are_found_across_months_and_offsets(spark, readings, offset):
    series = sorted((d, v + offset) for e, _, d, v in readings if e == "g")
    limit = 3 * pstdev(v for _, v in series)
    want = [(b[0], a[0]) for a, b in zip(series, series[1:]) if abs(b[1] - a[1]) > limit]
    assert ("2024-07-01", "2024-06-28") in want
    odd = [("g", "level", "2025", float("nan")), ("g", "level", "2025", float("inf")), ("g", "level", "2025", None)]
    found = value_jumps(records(spark, [(e, a, d, v + offset) for e, a, d, v in readings] + odd)).collect()
    assert sorted((r.datetime, r.previous_datetime) for r in found) == want
    assert all(r.spread == pytest.approx(limit / 3, rel=1e-6) and r.change == r.value - r.previous_value for r in found)


def test_correlations_do_not_depend_on_units(spark):
    draw = random.Random(2)
    days = [(e, f"2024-01-{d:02}") for e in "xyz" for d in range(1, 29)]
    level = {day: draw.gauss(2, 1) for day in days}
    flow = {day: 3 * level[day] + draw.gauss(0, 1) for day in days[5:]}
    want = correlation([level[d] for d in flow], list(flow.values()))
    for factor, offset in ((1, 0), (1000, 1e6)):
        rows = [(e, "level", f"{d} 10:00", factor * v + offset) for (e, d), v in level.items()]
        rows += [(e, "flow", d, v + 1) for (e, d), v in flow.items()] + [(e, "flow", f"{d} 12:00", v - 1) for (e, d), v in flow.items()]
        rows += [(e, "still", d, 0.1) for e, d in days] + [("x", "rare", "2024-01-01", 1.0), ("x", "level", "2024-01", 99.0)]
        found = {(r.attribute_a, r.attribute_b): (r.shared_days, r.correlation) for r in attribute_correlations(records(spark, rows)).collect()}
        assert found.keys() == {("flow", "level"), ("flow", "still"), ("level", "still")}
        assert found["flow", "level"] == (len(flow), pytest.approx(want, abs=1e-9))
        assert found["level", "still"] == (len(days), None) == (84, None)
    assert fmean(level.values()) > 0


def test_every_state_of_a_delivery(spark):
    log = [(1, 0, chunk, status) for chunk, status in ((0, "succeeded"), (1, "failed"), (1, "succeeded"), (2, "failed"), (3, "succeeded"), (4, "failed"))]
    sent = [(1, 0, chunk) for chunk in (0, 1, 4, 5)]
    record = [(1, 0, 0, 1.0, None), (1, 0, 0, 2.0, None), (1, 0, 1, float("nan"), None), (1, 0, 1, float("nan"), None), (1, 0, 3, 1.0, "x"), (1, 0, 4, 1.0, "x")]
    key = "job_id long, source_index int, chunk_no int"
    part = spark.createDataFrame(sent, key)
    found = audit_deliveries(spark.createDataFrame(log + log[:1], f"{key}, status string"), part, part, spark.createDataFrame(record, f"{key}, v double, s string"))
    assert {r.chunk_no: (r.record_rows, r.repeated_records, r.state) for r in found.collect()} == {
        0: (2, 0, "delivered"), 1: (2, 1, "repeated"), 2: (0, 0, "failed"), 3: (1, 0, "lost"), 4: (1, 0, "unlogged"), 5: (0, 0, "unlogged"),
    }


def test_the_greatest_total_of_a_source_counts(spark):
    rows = [(1, "u", "k", 0, chunk, total, 1, "succeeded", 200, None) for chunk, total in ((0, 1), (1, 2), (2, 3))]
    rows += [(2, "u", "k", 0, 0, total, 1, "succeeded", 200, None) for total in (1, 2)]
    schema = "job_id long, job_uuid string, transformation_key string, source_index int, chunk_no int, chunks_total int, attempt int, status string, http_status int, process_uuid string"
    log = spark.createDataFrame(rows, schema).withColumn("logged_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    assert {r.job_id: r.state for r in run_status(log).collect()} == {1: "complete", 2: "incomplete"}


@pytest.mark.parametrize(
    "spelling", ["{urn:uuid:%s}", "uuid:urn:%s", "urn:uuid:{%s}", "{{%s}}", "%surn:", "{%s"]
)
def test_uuid_prefixes_go_wherever_they_stand(spark, spelling):
    plain = "0a1b2c3d-0000-4000-8000-00000000000f"
    text = spelling % plain.upper()
    assert spark.range(1).select(canonical_uuid(F.lit(text))).head()[0] == plain == canonical_uuid_text(text)


def test_reference_errors_fail_their_job(spark, sf_tiny, tmp_path):
    errors = jobs.validate_references(spark, sf_tiny, str(tmp_path / "out")).where("severity = 'error'").select("job_id").distinct()
    status = spark.read.parquet(str(tmp_path / "out/job_status"))
    assert {r.job_id for r in errors.collect()} == {r.job_id for r in status.where("status = 'failed'").collect()}
    assert status.where("status = 'passed'").count() > 0
