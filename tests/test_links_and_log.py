"""Entity spelling groups through chains of shared names, and upload-log status and resume lists."""

import datetime as dt

from eavtide.operators.chunks import chunks_to_resume, run_status
from eavtide.operators.links import group_summary, name_components

A = "a0000000-0000-4000-8000-000000000001"
B = "b0000000-0000-4000-8000-000000000002"
C = "c0000000-0000-4000-8000-000000000003"
D = "d0000000-0000-4000-8000-000000000004"
E = "e0000000-0000-4000-8000-000000000005"


def test_chains_of_shared_names_form_one_group(spark):
    edges = spark.createDataFrame(
        [(A, "x"), (B, "x"), (B, "y"), (C, "y"), (C, "w"), (E, "w"), (D, "z")], "entity_uuid string, entity_name string"
    )
    comps = name_components(edges, "entity_uuid", "entity_name")
    got = {r["entity_uuid"]: (r["group_uuid"], r["group_size"], list(r["names"]))
           for r in group_summary(edges, comps, "entity_uuid", "entity_name").collect()}
    assert got[A] == got[B] == got[C] == got[E] == (A, 4, ["w", "x", "y"])
    assert got[D] == (D, 1, ["z"])


LOG_SCHEMA = (
    "job_id long, job_uuid string, transformation_key string, source_index int, chunk_no int, chunks_total int, "
    "attempt int, status string, http_status int, process_uuid string, logged_at timestamp_ntz"
)


def _log(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(j, f"job-{j}", key, s, c, total, a, st, 200 if st == "succeeded" else 500,
             "p" if st == "succeeded" else None, t + dt.timedelta(minutes=i))
            for i, (j, key, s, c, total, a, st) in enumerate(rows)]
    return spark.createDataFrame(full, LOG_SCHEMA)


def test_status_and_resume(spark):
    rows = [
        (1, "k0", 0, 0, 2, 1, "succeeded"),
        (1, "k0", 0, 1, 2, 1, "succeeded"),
        (1, "k0", 0, 1, 2, 1, "succeeded"),  # a line written twice
        (2, "k0", 0, 0, 3, 1, "succeeded"),
        (2, "k0", 0, 1, 3, 1, "failed"),
        (2, "k0", 0, 1, 3, 2, "failed"),
        (3, "k1", 1, 0, 1, 1, "succeeded"),  # source 0 never logged
    ]
    log = _log(spark, rows)
    status = {r["job_id"]: r for r in run_status(log).collect()}
    assert status[1]["state"] == "complete" and status[1]["chunks_succeeded"] == 2
    assert status[2]["state"] == "incomplete" and status[2]["failed_attempts"] == 2
    assert status[3]["state"] == "incomplete" and status[3]["sources"] == 1
    resume = sorted((r["job_id"], r["source_index"], r["chunk_no"], r["attempts"]) for r in chunks_to_resume(log).collect())
    assert resume == [(2, 0, 1, 2), (2, 0, 2, 0)]
