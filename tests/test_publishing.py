"""Outcomes of validation runs, and tables that become visible together or not at all."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eavtide.operators import checks, publish
from eavtide.plans import ingest, jobs
from eavtide.sources.export import NotPublishedError, publish_tables, read_published
from eavtide.transform import validate_tables


def folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="outcomes-"), "run")


def test_a_run_that_stops_publishes_nothing(spark):
    good = spark.range(3)
    broken = good.select(F.raise_error(F.lit("lost")).cast("long").alias("id"))
    dest = folder()
    with pytest.raises(Exception, match="lost"):
        publish_tables({"entity": good, "record": broken}, dest)
    assert os.path.exists(os.path.join(dest, "entity"))
    with pytest.raises(NotPublishedError):
        read_published(spark, dest)
    assert publish_tables({"entity": good, "record": good}, folder())["record"].count() == 3


@pytest.mark.parametrize("table", ["entity", "attribute", "record"])
def test_validators_report_failed_jobs(spark, sf_small, odd_dir, table):
    reported = []
    for data in (sf_small, odd_dir):
        dest = folder()
        kept = getattr(jobs, f"validate_{table}_table")(spark, data, dest)
        failed = {r["job_id"]: r["first_check"] for r in spark.read.parquet(f"{dest}/failed_jobs").collect()}
        every, passed = (
            {r[0] for r in rows.where("job_id IS NOT NULL").select("job_id").distinct().collect()}
            for rows in (spark.read.parquet(f"{data}/{table}_out.parquet"), kept)
        )
        assert passed == every - set(failed)
        reported += failed.values()
    assert reported and set(reported) <= set(getattr(checks, f"{table.upper()}_CHECKS"))


def test_validators_warn_of_repeats_and_colliding_names(spark):
    # Made-up job output: one id delivered twice, and two ids whose names differ in case only.
    ids = [f"{n:032x}" for n in range(2)]
    rows = [(1, 0, 0, 0, ids[0], "Level", None), (1, 0, 0, 1, ids[0], "Level", None), (1, 0, 0, 2, ids[1], "level", None)]
    columns = "job_id long, source_index int, chunk_no int, row_no long, attribute_uuid string, attribute_name string, attribute_description string"
    data, dest = tempfile.mkdtemp(prefix="jobs-"), folder()
    spark.createDataFrame(rows, columns).write.parquet(f"{data}/attribute_out.parquet")
    assert jobs.validate_attribute_table(spark, data, dest).count() == 2
    assert [(r["row_no"], r["reason"]) for r in spark.read.parquet(f"{dest}/repeats").collect()] == [(1, "uuid")]
    assert spark.read.parquet(f"{dest}/name_collisions").collect() == [(1, "level", ["Level", "level"])]


def test_job_status_follows_the_counts(spark, sf_small):
    dest = folder()
    counts = jobs.validate_job_outputs(spark, sf_small, dest).collect()
    failing = {r["job_id"] for r in counts if r["severity"] == "error" and r["violations"]}
    status = {r["job_id"]: r["status"] for r in spark.read.parquet(f"{dest}/job_status").collect()}
    assert status == {r["job_id"]: "failed" if r["job_id"] in failing else "passed" for r in counts}


def test_stored_dataset_with_errors_fails_the_run(spark, sf_tiny):
    dest = folder()
    with pytest.raises(ingest.DatasetValidationError, match="orphan_attribute"):
        ingest.validate_stored_dataset(spark, sf_tiny, dest, raise_on_error=True)
    assert spark.read.parquet(f"{dest}/status").head()["status"] == "failed"
    assert spark.read.parquet(f"{dest}/report").count() == len(checks.CHECKS)


def test_merging_the_same_jobs_again_changes_nothing(spark, sf_tiny):
    first, second = folder(), folder()
    jobs.upsert_jobs_into_dataset(spark, sf_tiny, first)
    jobs.upsert_jobs_into_dataset(spark, sf_tiny, second)
    once, again = read_published(spark, first), read_published(spark, second)
    for name in ("entity", "attribute", "record"):
        assert once[name].exceptAll(again[name]).count() == again[name].exceptAll(once[name]).count() == 0


def test_plain_columns_are_tagged_and_datetimes_become_text(spark):
    ids = ["00000000-0000-4000-8000-00000000000a", "00000000-0000-4000-8000-00000000000b"]
    entity = spark.createDataFrame([(ids[0], "Weir A", None)], "entity_uuid string, entity_name string, entity_description string")
    attribute = entity.toDF("attribute_uuid", "attribute_name", "attribute_description").withColumn("attribute_uuid", F.lit(ids[1]))
    record = spark.createDataFrame([(2023, *ids, 1.5), (2024, *ids, None)], "datetime int, entity_uuid string, attribute_uuid string, record_value double")
    years = validate_tables(entity, attribute, record).dataset.query(after_date="2022")
    assert [(r["datetime"], r["record_value"]["f"]) for r in years.collect()] == [("2023", 1.5)]
    moments = record.withColumn("datetime", F.make_timestamp("datetime", *[F.lit(1)] * 5))
    assert validate_tables(entity, attribute, moments).dataset.record.head()["datetime"] == "2023-01-01 01:01:01"


def test_large_merges_shuffle_stored_and_job_records_once(spark, capsys):
    # Made-up records: jobs 1 and 2 both carry key "b"; "a" is stored twice and no job replaces it.
    def records(rows, columns):
        schema = f"datetime string, entity_uuid string, attribute_uuid string, record_value struct<kind: string, s: string>{columns}"
        return spark.createDataFrame([("2024", key, "t", ("str", value), *rest) for key, value, *rest in rows], schema)

    stored = records([("a", "old"), ("a", "old"), ("b", "old")], "")
    jobs = records([("b", "1", 1, 0, 0, 9), ("b", "2", 2, 0, 0, 0), ("b", "3", 2, 0, 0, 1), ("c", "4", 1, 0, 0, 0)], ", job_id long, source_index int, chunk_no int, row_no long")
    large, small = publish.merge_records(stored, jobs, 0), publish.merge_records(stored, jobs)
    capsys.readouterr()
    large.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    expected = [("a", "old", None), ("a", "old", None), ("b", "3", 2), ("c", "4", 1)]
    for merged in (large, small):
        assert sorted(((r.entity_uuid, r.record_value.s, r.source_job) for r in merged.collect()), key=str) == expected
