"""Jobs that reshape raw sources and ingest them into a validated dataset.

Site readings are a wide source (one row per site and reading); the sensor
feed is a long source (one row per device, metric and event). Both reshape
into entity, attribute and record tables whose ids derive from names, and
the union is validated as one transform job before anything is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.functions.values import flatten_value
from eavtide.operators import checks, reshape
from eavtide.operators.chunks import assign_chunks
from eavtide.operators.reshape import SourceMapping
from eavtide.plans.jobs import _JOB_CTES
from eavtide.sources.export import publish_tables
from eavtide.sources.tables import read_stored, read_table
from eavtide.workspace import run_folder, staged

SITE_READINGS = SourceMapping(
    entity="site_name",
    datetime="reading_date",
    order="reading_id",
    description="site_note",
    values={"level_m": "float", "visitor_count": "int", "status": "str", "is_online": "bool", "tags": "list"},
    datetime_pattern="yyyy-MM-dd",
)

SENSOR_FEED = SourceMapping(
    entity="device",
    datetime="ts",
    order="event_id",
    attribute="metric",
    value="value",
    value_kind="float",
    datetime_pattern="yyyy-MM-dd HH:mm:ss",
)


class DatasetValidationError(RuntimeError):
    """Validation found error violations; the report was written, the dataset was not."""


def _flat_long(long: DataFrame, id_name: str) -> DataFrame:
    return long.select(
        F.col("_row").alias(id_name), "datetime", "entity_name", "attribute_name", *flatten_value("record_value")
    )


_SITE_WIDE_SQL = """SELECT 0 AS src, reading_id AS row_id, strftime(reading_date, '%Y-%m-%d') AS datetime,
    site_name AS entity_name, site_note AS entity_description, attribute_name, value_kind, value_num, value_text, rv
  FROM (
  SELECT *, 'level_m' AS attribute_name, 'float' AS value_kind, level_m AS value_num, NULL::VARCHAR AS value_text,
    struct_pack(kind := 'float', f := level_m) AS rv FROM site_readings WHERE level_m IS NOT NULL AND NOT isnan(level_m)
  UNION ALL SELECT *, 'visitor_count', 'int', CAST(visitor_count AS DOUBLE), NULL,
    struct_pack(kind := 'int', f := NULL::DOUBLE) FROM site_readings WHERE visitor_count IS NOT NULL
  UNION ALL SELECT *, 'status', 'str', NULL, status, struct_pack(kind := 'str', f := NULL::DOUBLE)
    FROM site_readings WHERE status IS NOT NULL
  UNION ALL SELECT *, 'is_online', 'bool', NULL, CASE WHEN is_online THEN 'true' ELSE 'false' END,
    struct_pack(kind := 'bool', f := NULL::DOUBLE) FROM site_readings WHERE is_online IS NOT NULL
  UNION ALL SELECT *, 'tags', 'list', NULL, CAST(to_json(tags) AS VARCHAR), struct_pack(kind := 'list', f := NULL::DOUBLE)
    FROM site_readings WHERE tags IS NOT NULL)"""

_FEED_LONG_SQL = """SELECT 1 AS src, event_id AS row_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS datetime,
    device AS entity_name, NULL AS entity_description, metric AS attribute_name, 'float' AS value_kind,
    value AS value_num, NULL::VARCHAR AS value_text, struct_pack(kind := 'float', f := value) AS rv
  FROM sensor_feed WHERE value IS NOT NULL AND NOT isnan(value)"""

RESHAPE_WIDE_SOURCE_SQL = f"""SELECT row_id AS reading_id, datetime, entity_name, attribute_name, value_kind, value_num,
  value_text FROM ({_SITE_WIDE_SQL})"""


def reshape_wide_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide site readings into one typed value row per reading and mapped column."""
    long = reshape.to_long(read_table(spark, data_dir, "site_readings"), SITE_READINGS)
    return _flat_long(long, "reading_id")


RESHAPE_LONG_SOURCE_SQL = f"""SELECT row_id AS event_id, datetime, entity_name, attribute_name, value_kind, value_num,
  value_text FROM ({_FEED_LONG_SQL})"""


def reshape_long_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long sensor feed to typed value rows keyed by device, metric and second."""
    long = reshape.to_long(read_table(spark, data_dir, "sensor_feed"), SENSOR_FEED, source_index=1)
    return _flat_long(long, "event_id")


SOURCE_KEY_CONFLICTS_SQL = """SELECT site_name, strftime(reading_date, '%Y-%m-%d') AS day, count(*) AS rows,
  list_sort(list(reading_id)) AS reading_ids
FROM site_readings WHERE reading_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""


def source_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site readings sharing a site and day, which would repeat a record key after reshaping."""
    return reshape.source_key_conflicts(
        read_table(spark, data_dir, "site_readings"), "site_name", "reading_date", "reading_id"
    )


ASSIGN_SOURCE_CHUNKS_SQL = """SELECT reading_id, CAST((row_number() OVER (ORDER BY reading_id) - 1) // 30000 AS INTEGER) AS chunk_no
FROM site_readings"""


def assign_source_chunks(spark: SparkSession, data_dir: str, chunk_rows: int = 30_000) -> DataFrame:
    """Cut site readings, in reading_id order, into consecutive chunks of at most 30,000 rows."""
    src = read_table(spark, data_dir, "site_readings").select("reading_id")
    return assign_chunks(src, ["reading_id"], chunk_rows).select("reading_id", "chunk_no")


def transform_chunks_with_function(
    spark: SparkSession, data_dir: str, transformation_key: str = "site-readings-melt-v1"
) -> DataFrame:
    """Apply the chunk function named by the key to each 30,000-row chunk of site readings.

    Returns the record table of the split output, values flattened.
    """
    function = reshape.CHUNK_FUNCTIONS[transformation_key]
    src = read_table(spark, data_dir, "site_readings")
    tables = reshape.transform_chunks(src, "reading_id", function)
    return tables.record.select(
        "datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value"), "chunk_no", "row_no"
    )


def _one_job(tables: reshape.ReshapedTables, entity_order=None, attribute_order=None) -> checks.JobCheckResult:
    job = F.lit(0).cast("long").alias("job_id")
    return checks.check_jobs(
        tables.entity.select(job, *tables.entity.columns),
        tables.attribute.select(job, *tables.attribute.columns),
        tables.record.select(job, *tables.record.columns),
        **({"entity_order": entity_order} if entity_order else {}),
        **({"attribute_order": attribute_order} if attribute_order else {}),
    )


def _reported(counts: DataFrame, dest: str, raise_on_error: bool) -> tuple[DataFrame, bool]:
    """Write a run's report and its status (passed or failed) to ``dest``; returns the report and whether it passed."""
    spark = counts.sparkSession
    report_path = os.path.join(dest, "report")
    counts.select("step", "check", "severity", "violations").coalesce(1).write.mode("errorifexists").parquet(report_path)
    report = spark.read.parquet(report_path)
    status = checks.job_status(report, group=())
    status.write.mode("errorifexists").parquet(os.path.join(dest, "status"))
    outcome = spark.read.schema(status.schema).parquet(os.path.join(dest, "status")).head()
    passed = outcome["status"] == "passed"
    if raise_on_error and not passed:
        raise DatasetValidationError(
            f"check {outcome['first_check']} has {outcome['violations']} violations; report at {report_path}"
        )
    return report, passed


def validate_and_write(
    tables: reshape.ReshapedTables, dest: str, raise_on_error: bool = False
) -> DataFrame:
    """Validate tables as one job, write report and status, and publish the tables only when no error check fails.

    Returns the report (step, check, severity, violations) read back from
    ``dest/report``; ``dest/status`` says whether the run passed. With
    ``raise_on_error`` a failing run raises ``DatasetValidationError`` after
    both are written.
    """
    report, passed = _reported(_one_job(tables).counts, dest, raise_on_error)
    if passed:
        dataset = {
            "entity": tables.entity.select("entity_uuid", "entity_name", "entity_description"),
            "attribute": tables.attribute.select("attribute_uuid", "attribute_name", "attribute_description"),
            "record": tables.record.select("datetime", "entity_uuid", "attribute_uuid", "record_value"),
        }
        publish_tables(dataset, dest)
    return report


def reshape_sources(spark: SparkSession, data_dir: str, long: DataFrame | None = None) -> reshape.ReshapedTables:
    """Site readings (source 0) and the sensor feed (source 1) as one set of reshaped tables."""
    if long is None:
        long = long_rows(spark, data_dir)
    return reshape.build_tables(long, site_descriptions(spark, data_dir))


def site_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notes of all site readings, as descriptions of their entities."""
    return read_table(spark, data_dir, "site_readings").select(
        F.lit(0).cast("int").alias("_source"),
        F.lit(0).cast("long").alias("_part"),
        F.col("reading_id").cast("long").alias("_row"),
        F.col("site_name").alias("entity_name"),
        F.col("site_note").alias("entity_description"),
    )


def long_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed long rows of both sources, before the split into tables."""
    sites = read_table(spark, data_dir, "site_readings")
    feed = read_table(spark, data_dir, "sensor_feed")
    return reshape.union_sources([reshape.to_long(sites, SITE_READINGS, 0), reshape.to_long(feed, SENSOR_FEED, 1)])


def _ingest_sql() -> str:
    uuid_e = "CAST(CAST(md5('entity:' || entity_name) AS UUID) AS VARCHAR)"
    uuid_a = "CAST(CAST(md5('attribute:' || lower(attribute_name)) AS UUID) AS VARCHAR)"
    return f"""WITH long AS ({_SITE_WIDE_SQL} UNION ALL {_FEED_LONG_SQL}),
entity_out AS (SELECT {uuid_e} AS entity_uuid, entity_name,
    coalesce((SELECT arg_min(site_note, reading_id) FROM site_readings s WHERE s.site_name = l.entity_name
              AND site_note IS NOT NULL), '') AS entity_description,
    0 AS job_id, min(src) AS source_index, 0 AS chunk_no, arg_min(row_id, (src, row_id)) AS row_no
  FROM long l GROUP BY entity_name),
attribute_out AS (SELECT {uuid_a} AS attribute_uuid, attribute_name, '' AS attribute_description,
    0 AS job_id, min(src) AS source_index, 0 AS chunk_no, arg_min(row_id, (src, row_id)) AS row_no
  FROM long GROUP BY attribute_name),
record_out AS (SELECT datetime, {uuid_e} AS entity_uuid, {uuid_a} AS attribute_uuid, rv AS record_value,
    0 AS job_id, src AS source_index, 0 AS chunk_no, row_id AS row_no FROM long),
{_JOB_CTES}
SELECT step, chk AS "check", severity, violations FROM report"""


INGEST_SOURCES_TO_DATASET_SQL = _ingest_sql()


def ingest_sources_to_dataset(
    spark: SparkSession, data_dir: str, dest: str | None = None, raise_on_error: bool = False
) -> DataFrame:
    """Reshape site readings and the sensor feed, validate them as one job, and write the dataset when valid.

    Returns the per-check report; see ``validate_and_write`` for failing runs.
    """
    # The long rows feed the entity, attribute and record tables, the checks
    # and the writes; write them once to the shared folder so concurrent
    # stages read one copy instead of each re-reading the sources.
    long = staged(reshape.with_ids(long_rows(spark, data_dir)), "long-rows")
    tables = reshape_sources(spark, data_dir, long)
    return validate_and_write(tables, dest or run_folder(spark, "ingest-sources"), raise_on_error)


def _stored_job_sql() -> str:
    ent = "(SELECT *, 0 AS job_id, seq AS source_index, 0 AS chunk_no, 0 AS row_no FROM ds_entity) AS entity_out"
    att = "(SELECT *, 0 AS job_id, seq AS source_index, 0 AS chunk_no, 0 AS row_no FROM ds_attribute) AS attribute_out"
    rec = "(SELECT *, 0 AS job_id, 0 AS source_index, 0 AS chunk_no, 0 AS row_no FROM ds_record) AS record_out"
    ctes = (
        _JOB_CTES.replace("FROM entity_out", f"FROM {ent}")
        .replace("FROM attribute_out", f"FROM {att}")
        .replace("FROM record_out", f"FROM {rec}")
    )
    return f"WITH {ctes}\nSELECT step, chk AS \"check\", severity, violations FROM report"


VALIDATE_STORED_DATASET_SQL = _stored_job_sql()


def validate_stored_dataset(
    spark: SparkSession, data_dir: str, dest: str | None = None, raise_on_error: bool = False
) -> DataFrame:
    """Re-run every check on the stored dataset as one job, dimension order by ``seq``.

    Writes ``dest/report`` and ``dest/status``, and with ``raise_on_error``
    then raises ``DatasetValidationError`` if an error check has violations.
    """
    t = read_stored(spark, data_dir)
    result = _one_job(reshape.ReshapedTables(t.entity, t.attribute, t.record), ["seq"], ["seq"])
    return _reported(result.counts, dest or run_folder(spark, "validate-stored"), raise_on_error)[0]
