"""Physical plans: filters reach the Parquet scan and Python runs only where files or user functions need it."""

import pytest

from eavtide.plans.catalog import JOBS

# Jobs that run Python on executors by design: XLSX workbooks and user chunk functions.
PYTHON_JOBS = {"scan_landing_files", "ingest_landing_files", "transform_chunks_with_function",
               "stream_ingest_landing_files"}
# Jobs that write or stream before returning; their returned DataFrame reads what they wrote.
WRITING_JOBS = {"publish_clean_jobs", "upsert_jobs_into_dataset", "ingest_sources_to_dataset", "ingest_landing_files",
                "export_dataset", "scan_landing_files", "stream_ingest_sensor_feed", "stream_ingest_landing_files",
                "stream_job_check_counts", "stream_latest_feed_values"}


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = df.select("*")
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_flagship_filters_reach_the_scan(spark, sf_tiny):
    plan = _plan(JOBS["query_combined"](spark, sf_tiny))
    record_scan = next(line for line in plan.splitlines() if "ds_record" in line and "FileScan" in line)
    assert "PushedFilters: [IsNotNull(entity_uuid), IsNotNull(attribute_uuid), IsNotNull(datetime), EqualTo(entity_uuid" in record_scan
    assert "GreaterThan(datetime,2024)" in record_scan and "LessThan(datetime,2024-07)" in record_scan
    assert "ReadSchema: struct<datetime:string,entity_uuid:string,attribute_uuid:string,record_value:struct<kind:string,f:double,i:bigint" in record_scan


def test_projection_prunes_columns(spark, sf_tiny):
    plan = _plan(JOBS["monthly_record_counts"](spark, sf_tiny))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<datetime:string,attribute_uuid:string>" in scan


@pytest.mark.parametrize("name", sorted(set(JOBS) - PYTHON_JOBS - WRITING_JOBS))
def test_no_python_in_plan(spark, sf_tiny, name):
    plan = _plan(JOBS[name](spark, sf_tiny))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_rankings_limit_before_the_shuffle(spark, sf_tiny):
    plan = _plan(JOBS["top_entities_per_attribute"](spark, sf_tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan
