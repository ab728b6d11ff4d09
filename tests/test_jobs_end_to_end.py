"""Whole jobs: exports round-trip, chunk functions keep every value, results ignore partitioning."""

import math
import os
import tempfile

from pyspark.sql import functions as F

from eavtide.operators import checks, reshape
from eavtide.operators.chunks import consecutive_positions
from eavtide.plans import files, ingest, jobs
from eavtide.sources.export import read_dataset, table_fingerprint
from eavtide.sources.tables import read_stored, read_table


def test_export_round_trip_with_small_files(spark, sf_small):
    dest = tempfile.mkdtemp(prefix="export-")
    summary = {r["table_name"]: r for r in files.export_dataset(spark, sf_small, dest, max_rows=5000).collect()}
    stored = read_stored(spark, sf_small)
    back = read_dataset(spark, dest)
    for name, df in (("entity", stored.entity), ("attribute", stored.attribute), ("record", stored.record)):
        s = summary[name]
        assert s["rows"] == df.count()
        assert s["max_file_rows"] <= 5000
        assert s["files"] >= math.ceil(s["rows"] / 5000)
        assert back[name].schema == df.schema
        assert back[name].exceptAll(df).count() == 0 and df.exceptAll(back[name]).count() == 0
        assert table_fingerprint(back[name]) == table_fingerprint(df)


def test_chunk_function_keeps_every_present_value(spark, sf_small):
    via_chunks = ingest.transform_chunks_with_function(spark, sf_small)
    direct = ingest.reshape_wide_source(spark, sf_small)
    assert via_chunks.count() == direct.count()
    kinds = sorted(map(tuple, via_chunks.groupBy("value_kind").count().collect()))
    assert kinds == sorted(map(tuple, direct.groupBy("value_kind").count().collect()))
    lists = [df.where("value_kind = 'list'").select("datetime", "value_text") for df in (via_chunks, direct)]
    assert lists[0].exceptAll(lists[1]).count() == 0


def test_chunks_number_their_rows(spark):
    readings = spark.range(7).select("id", F.lit("2024").alias("day"))

    def twice(chunk):
        rows = chunk.loc[chunk.index.repeat(2)]
        return rows.assign(datetime=rows["day"], entity_name="Weir A", attribute_name="n", value_kind="int", value_num=rows["id"])

    numbered = reshape.transform_chunks(readings, "id", lambda c: twice(c).drop(columns="row_no"), chunk_rows=3).record
    assert sorted(tuple(r) for r in numbered.select("chunk_no", "row_no", "record_value.i").collect()) == [
        (n // 3, 2 * (n % 3) + copy, n) for n in range(7) for copy in (0, 1)
    ]


def test_positions_are_dense_and_ordered(spark, sf_small):
    src = read_table(spark, sf_small, "site_readings").select("reading_id")
    got = consecutive_positions(src, ["reading_id"], partitions=5).orderBy("reading_id").collect()
    assert [r["position"] for r in got] == list(range(len(got)))


def test_checks_ignore_partition_count(spark, sf_small):
    results = []
    for n in ("1", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, jobs.validate_job_outputs(spark, sf_small).collect())))
            results.append(sorted(map(tuple, jobs.report_duplicate_entities(spark, sf_small).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2] and results[1] == results[3]


def test_ingest_writes_only_valid_datasets(spark, sf_tiny):
    dest = tempfile.mkdtemp(prefix="ingest-")
    report = {r["check"]: r["violations"] for r in ingest.ingest_sources_to_dataset(spark, sf_tiny, dest).collect()}
    assert len(report) == len(checks.CHECKS)
    failed = any(report[name] > 0 for _, name, sev in checks.CHECKS if sev == "error")
    assert os.path.exists(os.path.join(dest, "record")) == (not failed)


def test_ingest_of_clean_source_writes_tables(spark):
    # Made-up readings without repeated keys or missing dates.
    rows = [(1, "Weir A", "note", "2024-01-01", 1.5), (2, "Weir A", None, "2024-01-02", 2.5), (3, "Pump B", None, "2024-01-01", None)]
    df = spark.createDataFrame(rows, "reading_id long, site_name string, site_note string, day string, level_m double")
    df = df.withColumn("reading_date", F.to_timestamp("day"))
    mapping = reshape.SourceMapping(entity="site_name", datetime="reading_date", order="reading_id",
                                    description="site_note", values={"level_m": "float"}, datetime_pattern="yyyy-MM-dd")
    tables = reshape.build_tables(reshape.to_long(df, mapping))
    dest = tempfile.mkdtemp(prefix="ingest-clean-")
    report = ingest.validate_and_write(tables, dest, raise_on_error=True)
    assert report.where("violations > 0").count() == 0
    ent = spark.read.parquet(os.path.join(dest, "entity")).collect()
    assert [(r["entity_name"], r["entity_description"]) for r in ent] == [("Weir A", "note")]
    assert spark.read.parquet(os.path.join(dest, "record")).count() == 2


def test_merge_same_with_and_without_broadcast(spark, sf_small):
    from eavtide.operators import publish
    from eavtide.sources.tables import read_job_outputs

    o = read_job_outputs(spark, sf_small)
    stored = read_stored(spark, sf_small)
    jobs_records = publish.passing_jobs(checks.check_jobs(o.entity, o.attribute, o.record)).records
    small = publish.merge_records(stored.record, jobs_records)
    plan = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    shuffled = publish.merge_records(stored.record, jobs_records, broadcast_keys=0)
    key = ["datetime", "entity_uuid", "attribute_uuid", "source_job"]
    assert sorted(map(tuple, small.select(*key).collect())) == sorted(map(tuple, shuffled.select(*key).collect()))
