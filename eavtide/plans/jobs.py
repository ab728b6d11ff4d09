"""Jobs over raw reshape output (``entity_out``, ``attribute_out``, ``record_out``) and the upload log.

Each transform job is checked alone; row order within a job is
(source_index, chunk_no, row_no). The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.functions.uuids import canonical_uuid
from eavtide.functions.values import ALLOWED_KINDS, flatten_value, value_is_present
from eavtide.operators import checks, chunks, dedup, publish
from eavtide.operators.dedup import POSITION
from eavtide.operators.links import group_summary, name_components
from eavtide.plans.stored import FLAT_VALUE_SQL
from eavtide.sources.export import publish_tables
from eavtide.sources.tables import read_job_outputs, read_stored, read_table
from eavtide.workspace import run_folder

_POS = ", ".join(POSITION)
_KINDS = ", ".join(f"'{k}'" for k in ALLOWED_KINDS)
_SHAPE = "'[0-9]{4}(-[0-9]{2}(-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?)?)?'"


def _null_value_sql(v: str = "record_value") -> str:
    return f"({v} IS NULL OR ({v}.kind = 'float' AND ({v}.f IS NULL OR isnan({v}.f))))"


def _canon_sql(x: str) -> str:
    bare = f"replace(replace({x}, 'urn:', ''), 'uuid:', '')"
    h = f"replace(regexp_replace({bare}, '^[{{}}]+|[{{}}]+$', '', 'g'), '-', '')"
    return (
        f"CASE WHEN regexp_full_match({h}, '[0-9a-fA-F]{{32}}') THEN lower(substr({h}, 1, 8) || '-' || substr({h}, 9, 4)"
        f" || '-' || substr({h}, 13, 4) || '-' || substr({h}, 17, 4) || '-' || substr({h}, 21, 12)) END"
    )


_PRESENT = f"NOT {_null_value_sql()}"


def _flat(prefix: str = "") -> str:
    return FLAT_VALUE_SQL.replace("record_value", f"{prefix}record_value")


def _previous(flat: str) -> str:
    for part in ("kind", "num", "text"):
        flat = flat.replace(f"AS value_{part}", f"AS previous_{part}")
    return flat


# ---- row-level checks --------------------------------------------------------------

CHECK_ENTITY_NOT_NULL_SQL = f"""SELECT job_id, {_POS}, 'entity_uuid' AS column_name FROM entity_out WHERE entity_uuid IS NULL
UNION ALL SELECT job_id, {_POS}, 'entity_name' FROM entity_out WHERE entity_name IS NULL"""


def check_entity_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entity rows with a null uuid or name, one row per null column."""
    e = read_table(spark, data_dir, "entity_out")
    return checks.null_columns(e, ["entity_uuid", "entity_name"], ["job_id", *POSITION])


CHECK_ATTRIBUTE_NOT_NULL_SQL = f"""SELECT job_id, {_POS}, 'attribute_uuid' AS column_name FROM attribute_out WHERE attribute_uuid IS NULL
UNION ALL SELECT job_id, {_POS}, 'attribute_name' FROM attribute_out WHERE attribute_name IS NULL"""


def check_attribute_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw attribute rows with a null uuid or name, one row per null column."""
    a = read_table(spark, data_dir, "attribute_out")
    return checks.null_columns(a, ["attribute_uuid", "attribute_name"], ["job_id", *POSITION])


CHECK_RECORD_KEYS_NOT_NULL_SQL = f"""SELECT job_id, {_POS}, 'datetime' AS column_name FROM record_out WHERE datetime IS NULL
UNION ALL SELECT job_id, {_POS}, 'entity_uuid' FROM record_out WHERE entity_uuid IS NULL
UNION ALL SELECT job_id, {_POS}, 'attribute_uuid' FROM record_out WHERE attribute_uuid IS NULL"""


def check_record_keys_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with a null key column, whatever the value, one row per null column."""
    r = read_table(spark, data_dir, "record_out")
    return checks.null_columns(r, ["datetime", "entity_uuid", "attribute_uuid"], ["job_id", *POSITION])


CHECK_RECORD_UNIQUE_SQL = f"""SELECT job_id, datetime, entity_uuid, attribute_uuid, count(*) AS copies
FROM record_out WHERE {_PRESENT} GROUP BY job_id, datetime, entity_uuid, attribute_uuid HAVING count(*) > 1"""


def check_record_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys, as spelled, repeated within a job among records with a present value."""
    return checks.repeated_keys(read_table(spark, data_dir, "record_out"))


CHECK_DATETIME_FORMAT_SQL = f"""SELECT job_id, {_POS}, datetime FROM record_out
WHERE {_PRESENT} AND datetime IS NOT NULL AND NOT regexp_full_match(datetime, {_SHAPE})"""


def check_datetime_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose datetime has none of the five allowed shapes."""
    bad = checks.bad_datetimes(read_table(spark, data_dir, "record_out"))
    return bad.select("job_id", *POSITION, "datetime")


CHECK_VALUE_TYPES_SQL = f"""SELECT job_id, {_POS}, record_value.kind AS kind, record_value.s AS type_name FROM record_out
WHERE {_PRESENT} AND record_value.kind NOT IN ({_KINDS})"""


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records whose present value has an unsupported type, with the type name."""
    bad = checks.unsupported_values(read_table(spark, data_dir, "record_out"))
    return bad.select("job_id", *POSITION, F.col("record_value.kind").alias("kind"), F.col("record_value.s").alias("type_name"))


DROP_NULL_VALUES_SQL = f"""SELECT job_id, {_POS}, datetime, entity_uuid, attribute_uuid, {_flat()}
FROM record_out WHERE {_PRESENT}"""


def drop_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with a present value; '', 0, false, empty bytes and [] stay."""
    r = read_table(spark, data_dir, "record_out").where(value_is_present("record_value"))
    return r.select("job_id", *POSITION, "datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value"))


CANONICALIZE_UUIDS_SQL = f"""WITH t AS (
  SELECT entity_uuid AS raw_uuid FROM entity_out UNION SELECT attribute_uuid FROM attribute_out
  UNION SELECT entity_uuid FROM record_out UNION SELECT attribute_uuid FROM record_out)
SELECT raw_uuid, {_canon_sql('raw_uuid')} AS canonical_uuid, ({_canon_sql('raw_uuid')}) IS NOT NULL AS valid
FROM t WHERE raw_uuid IS NOT NULL"""


def canonicalize_uuids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uuid spelling in the raw output mapped to canonical text, invalid ones flagged."""
    o = read_job_outputs(spark, data_dir)
    return checks.uuid_spellings(
        [
            o.entity.select("entity_uuid"),
            o.attribute.select("attribute_uuid"),
            o.record.select("entity_uuid"),
            o.record.select("attribute_uuid"),
        ]
    )


# ---- keep-first dedup ------------------------------------------------------------------


def _first_order(prefix: str, other: str) -> str:
    # Rows tied at one position are ordered by their remaining text, nulls first.
    return f"ORDER BY {_POS}, {prefix}_{other} NULLS FIRST, {prefix}_description NULLS FIRST"


def _dedup_sql(table: str, prefix: str) -> str:
    return f"""WITH a AS (SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY job_id, {prefix}_uuid {_first_order(prefix, 'name')}) = 1)
SELECT job_id, {_POS}, {prefix}_uuid, {prefix}_name, {prefix}_description FROM a
QUALIFY row_number() OVER (PARTITION BY job_id, {prefix}_name {_first_order(prefix, 'uuid')}) = 1"""


def _report_sql(table: str, prefix: str) -> str:
    return f"""WITH n AS (SELECT *, row_number() OVER (PARTITION BY job_id, {prefix}_uuid {_first_order(prefix, 'name')}) AS rn
  FROM {table}),
m AS (SELECT *, row_number() OVER (PARTITION BY job_id, {prefix}_name {_first_order(prefix, 'uuid')}) AS rn2 FROM n WHERE rn = 1)
SELECT job_id, {_POS}, {prefix}_uuid, {prefix}_name, 'uuid' AS reason FROM n WHERE rn > 1
UNION ALL SELECT job_id, {_POS}, {prefix}_uuid, {prefix}_name, 'name' FROM m WHERE rn2 > 1"""


DEDUP_ENTITIES_SQL = _dedup_sql("entity_out", "entity")
DEDUP_ATTRIBUTES_SQL = _dedup_sql("attribute_out", "attribute")
REPORT_DUPLICATE_ENTITIES_SQL = _report_sql("entity_out", "entity")
REPORT_DUPLICATE_ATTRIBUTES_SQL = _report_sql("attribute_out", "attribute")


def _dedup(spark: SparkSession, data_dir: str, table: str, prefix: str) -> DataFrame:
    df = read_table(spark, data_dir, table)
    kept = dedup.sequential_dedup(df, f"{prefix}_uuid", f"{prefix}_name")
    return kept.select("job_id", *POSITION, f"{prefix}_uuid", f"{prefix}_name", f"{prefix}_description")


def _report(spark: SparkSession, data_dir: str, table: str, prefix: str) -> DataFrame:
    df = read_table(spark, data_dir, table)
    dropped = dedup.dropped_by_sequential_dedup(df, f"{prefix}_uuid", f"{prefix}_name")
    return dropped.select("job_id", *POSITION, f"{prefix}_uuid", f"{prefix}_name", "reason")


def dedup_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the first raw entity row per uuid text, then per name."""
    return _dedup(spark, data_dir, "entity_out", "entity")


def dedup_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the first raw attribute row per uuid text, then per name (before lower-casing)."""
    return _dedup(spark, data_dir, "attribute_out", "attribute")


def report_duplicate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw entity rows keep-first deduplication drops, with reason 'uuid' or 'name'."""
    return _report(spark, data_dir, "entity_out", "entity")


def report_duplicate_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw attribute rows keep-first deduplication drops, with reason 'uuid' or 'name'."""
    return _report(spark, data_dir, "attribute_out", "attribute")


# ---- validation ----------------------------------------------------------------------------


def _check_values_sql() -> str:
    return ", ".join(f"({step}, '{name}', '{sev}')" for step, name, sev in checks.CHECKS)


def _dimension_ctes(table: str, prefix: str, tag: str) -> str:
    return f"""{tag}1 AS (SELECT *, row_number() OVER (PARTITION BY job_id, {prefix}_uuid {_first_order(prefix, 'name')}) AS rn
  FROM {table}),
{tag}2 AS (SELECT *, row_number() OVER (PARTITION BY job_id, {prefix}_name {_first_order(prefix, 'uuid')}) AS rn2
  FROM {tag}1 WHERE rn = 1),
{tag}_kept AS (SELECT job_id, {prefix}_uuid, {prefix}_name, {prefix}_description, {_canon_sql(prefix + '_uuid')} AS cu
           FROM {tag}2 WHERE rn2 = 1)"""


_JOB_CTES = f"""jobs AS (SELECT job_id FROM entity_out UNION SELECT job_id FROM attribute_out UNION SELECT job_id FROM record_out),
{_dimension_ctes('entity_out', 'entity', 'e')},
{_dimension_ctes('attribute_out', 'attribute', 'a')},
v AS (SELECT job_id, datetime, entity_uuid, attribute_uuid, record_value, {_POS},
        {_canon_sql('entity_uuid')} AS ce, {_canon_sql('attribute_uuid')} AS ca FROM record_out WHERE {_PRESENT}),
counts AS (
  SELECT job_id, 'entity_uuid_null' AS chk, count(*) FILTER (WHERE entity_uuid IS NULL) AS n FROM entity_out GROUP BY job_id
  UNION ALL SELECT job_id, 'entity_name_null', count(*) FILTER (WHERE entity_name IS NULL) FROM entity_out GROUP BY job_id
  UNION ALL SELECT job_id, 'entity_uuid_repeat', count(*) FILTER (WHERE rn > 1) FROM e1 GROUP BY job_id
  UNION ALL SELECT job_id, 'entity_name_repeat', count(*) FILTER (WHERE rn2 > 1) FROM e2 GROUP BY job_id
  UNION ALL SELECT job_id, 'entity_uuid_invalid', count(*) FILTER (WHERE entity_uuid IS NOT NULL AND cu IS NULL) FROM e_kept GROUP BY job_id
  UNION ALL SELECT job_id, 'attribute_uuid_null', count(*) FILTER (WHERE attribute_uuid IS NULL) FROM attribute_out GROUP BY job_id
  UNION ALL SELECT job_id, 'attribute_name_null', count(*) FILTER (WHERE attribute_name IS NULL) FROM attribute_out GROUP BY job_id
  UNION ALL SELECT job_id, 'attribute_uuid_repeat', count(*) FILTER (WHERE rn > 1) FROM a1 GROUP BY job_id
  UNION ALL SELECT job_id, 'attribute_name_repeat', count(*) FILTER (WHERE rn2 > 1) FROM a2 GROUP BY job_id
  UNION ALL SELECT job_id, 'attribute_uuid_invalid', count(*) FILTER (WHERE attribute_uuid IS NOT NULL AND cu IS NULL) FROM a_kept GROUP BY job_id
  UNION ALL SELECT job_id, 'record_key_null', count(*) FILTER (WHERE datetime IS NULL OR entity_uuid IS NULL OR attribute_uuid IS NULL)
            FROM record_out GROUP BY job_id
  UNION ALL SELECT job_id, 'record_key_repeat', CAST(sum(c - 1) AS BIGINT) FROM
            (SELECT job_id, count(*) AS c FROM v GROUP BY job_id, datetime, entity_uuid, attribute_uuid) GROUP BY job_id
  UNION ALL SELECT job_id, 'datetime_format', count(*) FILTER (WHERE datetime IS NOT NULL AND NOT regexp_full_match(datetime, {_SHAPE}))
            FROM v GROUP BY job_id
  UNION ALL SELECT job_id, 'record_uuid_invalid', count(*) FILTER (WHERE (entity_uuid IS NOT NULL AND ce IS NULL)
            OR (attribute_uuid IS NOT NULL AND ca IS NULL)) FROM v GROUP BY job_id
  UNION ALL SELECT job_id, 'value_type', count(*) FILTER (WHERE record_value.kind NOT IN ({_KINDS})) FROM v GROUP BY job_id
  UNION ALL SELECT job_id, 'orphan_entity', count(*) FROM v
            WHERE NOT EXISTS (SELECT 1 FROM e_kept k WHERE k.job_id = v.job_id AND k.cu = v.ce) GROUP BY job_id
  UNION ALL SELECT job_id, 'orphan_attribute', count(*) FROM v
            WHERE NOT EXISTS (SELECT 1 FROM a_kept k WHERE k.job_id = v.job_id AND k.cu = v.ca) GROUP BY job_id
  UNION ALL SELECT job_id, 'unused_entity', count(*) FROM e_kept k
            WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.job_id = k.job_id AND v.ce = k.cu) GROUP BY job_id
  UNION ALL SELECT job_id, 'unused_attribute', count(*) FROM a_kept k
            WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.job_id = k.job_id AND v.ca = k.cu) GROUP BY job_id),
catalog AS (SELECT * FROM (VALUES {_check_values_sql()}) t(step, chk, severity)),
report AS (SELECT j.job_id, c.step, c.chk, c.severity, coalesce(n.n, 0) AS violations
           FROM jobs j CROSS JOIN catalog c LEFT JOIN counts n ON n.job_id = j.job_id AND n.chk = c.chk),
failed AS (SELECT DISTINCT job_id FROM report WHERE severity = 'error' AND violations > 0)"""

VALIDATE_JOB_OUTPUTS_SQL = f"""WITH {_JOB_CTES}
SELECT job_id, step, chk AS "check", severity, violations FROM report"""


def _written(df: DataFrame, dest: str, name: str) -> DataFrame:
    path = os.path.join(dest, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def validate_job_outputs(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Every check's violation count per job, zeros included.

    Written to ``dest/counts``; ``dest/job_status`` says which jobs passed and
    which failed, with their first failing check.
    """
    dest = dest or run_folder(spark, "validate-jobs")
    o = read_job_outputs(spark, data_dir)
    counts = _written(checks.check_jobs(o.entity, o.attribute, o.record).counts, dest, "counts")
    _written(checks.job_status(counts), dest, "job_status")
    return counts


def _colliding_names(attributes: DataFrame) -> DataFrame:
    """Attribute names of a job that become equal in lower case, with their spellings."""
    folded = attributes.groupBy("job_id", F.lower("attribute_name").alias("attribute_name"))
    spellings = folded.agg(F.sort_array(F.collect_set(attributes["attribute_name"])).alias("spellings"))
    return spellings.where(F.size("spellings") > 1)


def _validated_dimension(rows: DataFrame, prefix: str, dest: str, fold_names: bool) -> DataFrame:
    """Cleaned rows of passing jobs; reports of failed jobs, dropped repeats and colliding names go to ``dest``."""
    uid, given = f"{prefix}_uuid", f"{prefix}_name"
    name = F.lower(given) if fold_names else F.col(given)
    counts, survivors = checks.dimension_checks(rows, prefix)
    failed = _written(checks.failed_jobs(counts), dest, "failed_jobs")
    repeats = dedup.dropped_by_sequential_dedup(rows, uid, given)
    _written(repeats.select("job_id", *POSITION, uid, given, "reason"), dest, "repeats")
    if fold_names:
        _written(_colliding_names(survivors), dest, "name_collisions")
    return checks.passing(survivors, failed).select(
        "job_id",
        F.col("_cuuid").alias(uid),
        name.alias(given),
        F.coalesce(F.col(f"{prefix}_description").cast("string"), F.lit("")).alias(f"{prefix}_description"),
    )


VALIDATE_ENTITY_TABLE_SQL = f"""WITH {_dimension_ctes('entity_out', 'entity', 'e')},
bad AS (SELECT job_id FROM entity_out WHERE entity_uuid IS NULL OR entity_name IS NULL
        UNION SELECT job_id FROM e_kept WHERE cu IS NULL)
SELECT job_id, cu AS entity_uuid, entity_name, coalesce(entity_description, '') AS entity_description
FROM e_kept WHERE job_id NOT IN (SELECT job_id FROM bad)"""


def validate_entity_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Cleaned entity rows of each job passing the entity checks (nulls, then invalid uuids).

    Failed jobs are reported in ``dest/failed_jobs`` with their first error,
    rows dropped as repeats in ``dest/repeats``.
    """
    dest = dest or run_folder(spark, "validate-entity")
    return _validated_dimension(read_table(spark, data_dir, "entity_out"), "entity", dest, fold_names=False)


VALIDATE_ATTRIBUTE_TABLE_SQL = f"""WITH {_dimension_ctes('attribute_out', 'attribute', 'a')},
bad AS (SELECT job_id FROM attribute_out WHERE attribute_uuid IS NULL OR attribute_name IS NULL
        UNION SELECT job_id FROM a_kept WHERE cu IS NULL)
SELECT job_id, cu AS attribute_uuid, lower(attribute_name) AS attribute_name,
  coalesce(attribute_description, '') AS attribute_description
FROM a_kept WHERE job_id NOT IN (SELECT job_id FROM bad)"""


def validate_attribute_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Cleaned attribute rows of each job passing the attribute checks (nulls, then invalid uuids); names lower-cased.

    Reports are written as for entities, and names that collide after
    lower-casing to ``dest/name_collisions``.
    """
    dest = dest or run_folder(spark, "validate-attribute")
    return _validated_dimension(read_table(spark, data_dir, "attribute_out"), "attribute", dest, fold_names=True)


_RECORD_BAD_SQL = f"""SELECT job_id FROM record_out WHERE datetime IS NULL OR entity_uuid IS NULL OR attribute_uuid IS NULL
  UNION SELECT job_id FROM v GROUP BY job_id, datetime, entity_uuid, attribute_uuid HAVING count(*) > 1
  UNION SELECT job_id FROM v WHERE NOT regexp_full_match(datetime, {_SHAPE}) OR ce IS NULL OR ca IS NULL
        OR record_value.kind NOT IN ({_KINDS})"""

VALIDATE_RECORD_TABLE_SQL = f"""WITH v AS (SELECT job_id, datetime, entity_uuid, attribute_uuid, record_value,
    {_canon_sql('entity_uuid')} AS ce, {_canon_sql('attribute_uuid')} AS ca FROM record_out WHERE {_PRESENT}),
bad AS ({_RECORD_BAD_SQL})
SELECT job_id, datetime, ce AS entity_uuid, ca AS attribute_uuid, {_flat()} FROM v
WHERE job_id NOT IN (SELECT job_id FROM bad)"""


def validate_record_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Cleaned records of each job passing the record checks, with canonical uuids.

    Failed jobs are reported in ``dest/failed_jobs`` with their first failing check.
    """
    r = read_table(spark, data_dir, "record_out")
    counts, present = checks.record_checks(r)
    failed = _written(checks.failed_jobs(counts), dest or run_folder(spark, "validate-record"), "failed_jobs")
    ok = checks.passing(present, failed)
    return ok.select(
        "job_id",
        "datetime",
        F.col("_ce").alias("entity_uuid"),
        F.col("_ca").alias("attribute_uuid"),
        *flatten_value("record_value"),
    )


VALIDATE_REFERENCES_SQL = f"""WITH {_dimension_ctes('entity_out', 'entity', 'e')},
{_dimension_ctes('attribute_out', 'attribute', 'a')},
v AS (SELECT job_id, datetime, entity_uuid, attribute_uuid, record_value,
    {_canon_sql('entity_uuid')} AS ce, {_canon_sql('attribute_uuid')} AS ca FROM record_out WHERE {_PRESENT}),
bad AS (SELECT job_id FROM entity_out WHERE entity_uuid IS NULL OR entity_name IS NULL
  UNION SELECT job_id FROM e_kept WHERE cu IS NULL
  UNION SELECT job_id FROM attribute_out WHERE attribute_uuid IS NULL OR attribute_name IS NULL
  UNION SELECT job_id FROM a_kept WHERE cu IS NULL
  UNION {_RECORD_BAD_SQL}),
ge AS (SELECT DISTINCT job_id, cu AS uuid FROM e_kept WHERE job_id NOT IN (SELECT job_id FROM bad)),
ga AS (SELECT DISTINCT job_id, cu AS uuid FROM a_kept WHERE job_id NOT IN (SELECT job_id FROM bad)),
gre AS (SELECT DISTINCT job_id, ce AS uuid FROM v WHERE job_id NOT IN (SELECT job_id FROM bad)),
gra AS (SELECT DISTINCT job_id, ca AS uuid FROM v WHERE job_id NOT IN (SELECT job_id FROM bad))
SELECT job_id, 'orphan_entity' AS "check", uuid, 'error' AS severity FROM (SELECT * FROM gre EXCEPT SELECT * FROM ge)
UNION ALL SELECT job_id, 'orphan_attribute', uuid, 'error' FROM (SELECT * FROM gra EXCEPT SELECT * FROM ga)
UNION ALL SELECT job_id, 'unused_entity', uuid, 'error' FROM (SELECT * FROM ge EXCEPT SELECT * FROM gre)
UNION ALL SELECT job_id, 'unused_attribute', uuid, 'warning' FROM (SELECT * FROM ga EXCEPT SELECT * FROM gra)"""


def validate_references(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Referential-integrity violations per job and distinct canonical uuid, among jobs whose tables validate.

    ``dest/job_status`` says of each of these jobs whether it passed or failed, with its first failing check.
    """
    dest = dest or run_folder(spark, "validate-references")
    o = read_job_outputs(spark, data_dir)
    result = checks.check_jobs(o.entity, o.attribute, o.record)
    table_checks = [*checks.ENTITY_CHECKS, *checks.ATTRIBUTE_CHECKS, *checks.RECORD_CHECKS]
    failed = checks.failed_jobs(result.counts, table_checks)
    ents = checks.passing(result.entities, failed).select("job_id", F.col("_cuuid").alias("entity_uuid"))
    atts = checks.passing(result.attributes, failed).select("job_id", F.col("_cuuid").alias("attribute_uuid"))
    recs = checks.passing(result.records, failed).select(
        "job_id", F.col("_ce").alias("entity_uuid"), F.col("_ca").alias("attribute_uuid")
    )
    counted = checks.passing(result.counts, failed).where(F.col("step") == checks.REFERENCE_STEP)
    _written(checks.job_status(counted), dest, "job_status")
    return checks.reference_violations(ents, atts, recs)


PUBLISH_CLEAN_JOBS_SQL = f"""WITH {_JOB_CTES}
SELECT job_id, datetime, ce AS entity_uuid, ca AS attribute_uuid, {_flat()} FROM v
WHERE job_id NOT IN (SELECT job_id FROM failed)"""


def publish_clean_jobs(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the cleaned tables of passing jobs and a quarantine of failed ones; return the published records."""
    o = read_job_outputs(spark, data_dir)
    result = checks.check_jobs(o.entity, o.attribute, o.record)
    written = publish.write_published(publish.passing_jobs(result), dest or run_folder(spark, "publish"))
    return written.records.select(
        "job_id", "datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value")
    )


UPSERT_JOBS_INTO_DATASET_SQL = f"""WITH {_JOB_CTES},
jr AS (SELECT * FROM v WHERE job_id NOT IN (SELECT job_id FROM failed)),
win AS (SELECT * FROM jr QUALIFY row_number() OVER (PARTITION BY datetime, ce, ca
        ORDER BY job_id DESC, source_index DESC, chunk_no DESC, row_no DESC) = 1)
SELECT datetime, ce AS entity_uuid, ca AS attribute_uuid, {_flat()}, job_id AS source_job FROM win
UNION ALL
SELECT d.datetime, d.entity_uuid, d.attribute_uuid, {_flat('d.')}, CAST(NULL AS BIGINT) FROM ds_record d
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.datetime = d.datetime AND w.ce = d.entity_uuid AND w.ca = d.attribute_uuid)"""


def upsert_jobs_into_dataset(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Merge records of passing jobs into the stored dataset and write the merged tables as a new version."""
    o = read_job_outputs(spark, data_dir)
    stored = read_stored(spark, data_dir)
    published = publish.passing_jobs(checks.check_jobs(o.entity, o.attribute, o.record))
    merged = publish.merge_records(stored.record, published.records)
    new_entities = publish.new_dimension_rows(stored.entity, published.entities, "entity")
    new_attributes = publish.new_dimension_rows(stored.attribute, published.attributes, "attribute")
    version = {
        "entity": stored.entity.unionByName(new_entities),
        "attribute": stored.attribute.unionByName(new_attributes),
        "record": merged,
    }
    written = publish_tables(version, dest or run_folder(spark, "upsert"))
    return written["record"].select(
        "datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value"), "source_job"
    )


AUDIT_VALUE_CHANGES_SQL = f"""WITH {_JOB_CTES},
versions AS (
  SELECT datetime, entity_uuid, attribute_uuid, CAST(NULL AS BIGINT) AS job_id, record_value FROM ds_record
  UNION ALL SELECT datetime, ce, ca, job_id, record_value FROM (SELECT * FROM v WHERE job_id NOT IN (SELECT job_id FROM failed)
    QUALIFY row_number() OVER (PARTITION BY job_id, datetime, ce, ca ORDER BY source_index DESC, chunk_no DESC, row_no DESC) = 1)),
steps AS (SELECT datetime, entity_uuid, attribute_uuid, job_id AS source_job, {_flat()}, lag(job_id) OVER w AS previous_job,
    lag(record_value) OVER w AS p, row_number() OVER w AS place, record_value
  FROM versions WINDOW w AS (PARTITION BY datetime, entity_uuid, attribute_uuid ORDER BY job_id NULLS FIRST))
SELECT datetime, entity_uuid, attribute_uuid, source_job, value_kind, value_num, value_text, previous_job,
  {_previous(_flat().replace('record_value', 'p'))}
FROM steps WHERE place > 1 AND source_job IS NOT NULL AND record_value IS DISTINCT FROM p"""


def audit_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that merging the passing jobs overwrites, with the jobs that wrote the old and the new one."""
    o = read_job_outputs(spark, data_dir)
    published = publish.passing_jobs(checks.check_jobs(o.entity, o.attribute, o.record))
    changes = publish.value_changes(read_stored(spark, data_dir).record, published.records)
    before = [c.alias(f"previous_{part}") for c, part in zip(flatten_value("previous_value"), ("kind", "num", "text"), strict=True)]
    return changes.select(*checks.RECORD_KEY, "source_job", *flatten_value("record_value"), "previous_job", *before)


# ---- upload log ------------------------------------------------------------------------------

_MODE_SQL = """(SELECT {col} FROM log m WHERE {cond} AND {col} IS NOT NULL GROUP BY {col}
    ORDER BY count(*) DESC, {col} LIMIT 1)"""

TRANSFORM_RUN_STATUS_SQL = f"""WITH log AS (SELECT DISTINCT * FROM chunk_log),
lines AS (SELECT * REPLACE (max(chunks_total) OVER (PARTITION BY job_id, source_index) AS chunks_total) FROM log),
src AS (SELECT job_id, source_index, max(chunks_total) AS total,
   count(DISTINCT chunk_no) FILTER (WHERE status = 'succeeded' AND chunk_no BETWEEN 0 AND chunks_total - 1) AS ok_in_range
   FROM lines GROUP BY job_id, source_index),
js AS (SELECT job_id, count(*) AS sources, min(source_index) AS lo, max(source_index) AS hi,
   bool_and(ok_in_range = total) AS all_done FROM src GROUP BY job_id),
agg AS (SELECT job_id,
  CAST(count(DISTINCT (source_index, chunk_no)) FILTER (WHERE status = 'succeeded') AS INTEGER) AS chunks_succeeded,
  CAST(count(DISTINCT (source_index, chunk_no, attempt)) FILTER (WHERE status = 'failed') AS INTEGER) AS failed_attempts,
  max(logged_at) AS last_logged_at FROM log GROUP BY job_id)
SELECT js.job_id, {_MODE_SQL.format(col='job_uuid', cond='m.job_id = js.job_id')} AS job_uuid,
  CAST(js.sources AS INTEGER) AS sources, agg.chunks_succeeded, agg.failed_attempts, agg.last_logged_at,
  CASE WHEN js.lo = 0 AND js.hi = js.sources - 1 AND js.all_done THEN 'complete' ELSE 'incomplete' END AS state
FROM js JOIN agg ON js.job_id = agg.job_id"""


def transform_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transform job: sources, succeeded chunks, failed attempts, last log time and whether it finished."""
    return chunks.run_status(read_table(spark, data_dir, "chunk_log"))


RESUME_INTERRUPTED_TRANSFORMS_SQL = f"""WITH log AS (SELECT DISTINCT * FROM chunk_log),
src AS (SELECT job_id, source_index, max(chunks_total) AS total FROM log GROUP BY job_id, source_index),
want AS (SELECT job_id, source_index, unnest(range(0, total)) AS chunk_no FROM src)
SELECT w.job_id, {_MODE_SQL.format(col='job_uuid', cond='m.job_id = w.job_id')} AS job_uuid,
  {_MODE_SQL.format(col='transformation_key', cond='m.job_id = w.job_id AND m.source_index = w.source_index')}
    AS transformation_key,
  CAST(w.source_index AS INTEGER) AS source_index, CAST(w.chunk_no AS INTEGER) AS chunk_no,
  CAST((SELECT count(DISTINCT attempt) FROM log l WHERE l.job_id = w.job_id AND l.source_index = w.source_index
        AND l.chunk_no = w.chunk_no) AS INTEGER) AS attempts
FROM want w WHERE NOT EXISTS (SELECT 1 FROM log l WHERE l.job_id = w.job_id AND l.source_index = w.source_index
  AND l.chunk_no = w.chunk_no AND l.status = 'succeeded')"""


def resume_interrupted_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunks each transform job must still upload after a stop."""
    return chunks.chunks_to_resume(read_table(spark, data_dir, "chunk_log"))


JOB_OUTCOMES_SQL = f"""WITH {_JOB_CTES}, status AS ({TRANSFORM_RUN_STATUS_SQL}),
found AS (SELECT job_id, count(*) AS tables FROM (SELECT DISTINCT job_id, 'e' FROM entity_out UNION ALL
  SELECT DISTINCT job_id, 'a' FROM attribute_out UNION ALL SELECT DISTINCT job_id, 'r' FROM record_out) GROUP BY job_id),
checked AS (SELECT job_id, arg_min(chk, list_position({[name for _, name, _ in checks.CHECKS]}, chk)) FILTER (severity = 'error' AND violations > 0) AS chk,
  CAST(sum(violations) FILTER (chk IN ('entity_uuid_repeat', 'entity_name_repeat')) AS BIGINT) AS e,
  CAST(sum(violations) FILTER (chk IN ('attribute_uuid_repeat', 'attribute_name_repeat')) AS BIGINT) AS a FROM report GROUP BY job_id),
every AS (SELECT job_id, CASE WHEN coalesce(tables, 0) < 3 THEN 'missing_table' ELSE chk END AS first_error, coalesce(e, 0) AS e, coalesce(a, 0) AS a
  FROM (SELECT job_id FROM jobs UNION SELECT job_id FROM chunk_log) LEFT JOIN found USING (job_id) LEFT JOIN checked USING (job_id))
SELECT job_id, CASE WHEN state IS DISTINCT FROM 'complete' THEN 'incomplete' WHEN first_error IS NULL THEN 'passed' ELSE 'failed' END AS outcome,
  first_error, e AS entities_dropped, a AS attributes_dropped FROM every LEFT JOIN status USING (job_id)"""


def job_outcomes(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Whether every transform job passed, failed or is incomplete, with its first error and the rows dropped as repeats.

    Written to ``dest/outcomes``; ``dest/dropped_entity`` and ``dest/dropped_attribute`` list these rows,
    ``dest/name_collisions`` attribute names that become equal in lower case.
    """
    dest = dest or run_folder(spark, "job-outcomes")
    o = read_job_outputs(spark, data_dir)
    result = checks.check_jobs(o.entity, o.attribute, o.record)
    for prefix, rows in (("entity", o.entity), ("attribute", o.attribute)):
        _written(dedup.dropped_by_sequential_dedup(rows, f"{prefix}_uuid", f"{prefix}_name"), dest, f"dropped_{prefix}")
    _written(_colliding_names(result.attributes), dest, "name_collisions")
    run = chunks.run_status(read_table(spark, data_dir, "chunk_log")).select("job_id", "state")
    present = [rows.select("job_id", F.lit(1).alias("tables")).distinct() for rows in (o.entity, o.attribute, o.record)]
    tables = present[0].union(present[1]).union(present[2]).union(run.select("job_id", F.lit(0))).groupBy("job_id").agg(F.sum("tables").alias("tables"))

    def dropped(prefix: str) -> Column:
        repeats = F.col("check").isin(f"{prefix}_uuid_repeat", f"{prefix}_name_repeat")
        return F.sum(F.when(repeats, F.col("violations")).otherwise(0)).alias(prefix)

    repeats = result.counts.groupBy("job_id").agg(dropped("entity"), dropped("attribute"))
    judged = tables.join(checks.job_status(result.counts), "job_id", "left").join(repeats, "job_id", "left").join(run, "job_id", "left")
    error = F.when(F.col("tables") < 3, "missing_table").otherwise(F.col("first_check"))
    complete = F.coalesce(F.col("state") == "complete", F.lit(False))
    outcomes = judged.select(
        "job_id",
        F.when(~complete, "incomplete").when(error.isNull(), "passed").otherwise("failed").alias("outcome"),
        error.alias("first_error"),
        F.coalesce("entity", F.lit(0)).alias("entities_dropped"),
        F.coalesce("attribute", F.lit(0)).alias("attributes_dropped"),
    )
    return _written(outcomes, dest, "outcomes")


_CHUNK = "job_id, source_index, chunk_no"
AUDIT_CHUNK_DELIVERIES_SQL = f"""WITH e AS (SELECT {_CHUNK}, count(*) AS n FROM entity_out GROUP BY ALL),
a AS (SELECT {_CHUNK}, count(*) AS n FROM attribute_out GROUP BY ALL),
r AS (SELECT {_CHUNK}, CAST(sum(n) AS BIGINT) AS n, CAST(sum(n - 1) AS BIGINT) AS repeats FROM
  (SELECT *, count(*) AS n FROM record_out GROUP BY ALL) GROUP BY {_CHUNK}),
l AS (SELECT {_CHUNK}, bool_or(status = 'succeeded') AS ok FROM chunk_log GROUP BY ALL),
c AS (SELECT {_CHUNK}, coalesce(e.n, 0) AS entity_rows, coalesce(a.n, 0) AS attribute_rows, coalesce(r.n, 0) AS record_rows,
    coalesce(r.repeats, 0) AS repeated_records, coalesce(l.ok, false) AS ok
  FROM l FULL JOIN e USING ({_CHUNK}) FULL JOIN a USING ({_CHUNK}) FULL JOIN r USING ({_CHUNK}))
SELECT * EXCLUDE (ok), CASE WHEN NOT ok AND entity_rows + attribute_rows + record_rows > 0 THEN 'unlogged' WHEN NOT ok THEN 'failed'
  WHEN entity_rows = 0 OR attribute_rows = 0 OR record_rows = 0 THEN 'lost' WHEN repeated_records > 0 THEN 'repeated' ELSE 'delivered' END AS state
FROM c"""


def audit_chunk_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the upload log with the output that arrived, chunk by chunk."""
    o = read_job_outputs(spark, data_dir)
    return chunks.audit_deliveries(read_table(spark, data_dir, "chunk_log"), o.entity, o.attribute, o.record)


# ---- entity spellings ------------------------------------------------------------------------


def link_entity_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group canonical entity ids, across all jobs, that are tied together by sharing an exact name."""
    e = read_table(spark, data_dir, "entity_out")
    edges = (
        e.select(canonical_uuid("entity_uuid").alias("entity_uuid"), "entity_name")
        .where(F.col("entity_uuid").isNotNull() & F.col("entity_name").isNotNull())
        .distinct()
    )
    components = name_components(edges, "entity_uuid", "entity_name")
    return group_summary(edges, components, "entity_uuid", "entity_name")


LINK_ENTITY_SPELLINGS_SQL = f"""WITH RECURSIVE edges AS (
  SELECT DISTINCT {_canon_sql('entity_uuid')} AS u, entity_name AS k FROM entity_out
  WHERE entity_name IS NOT NULL AND {_canon_sql('entity_uuid')} IS NOT NULL),
pairs AS (SELECT DISTINCT a.u AS u, b.u AS v FROM edges a JOIN edges b ON a.k = b.k),
reach(u, v) AS (SELECT u, v FROM pairs UNION SELECT r.u, p.v FROM reach r JOIN pairs p ON r.v = p.u),
grp AS (SELECT u, min(v) AS g FROM reach GROUP BY u),
sizes AS (SELECT g, count(*) AS n FROM grp GROUP BY g),
names AS (SELECT grp.g, list_sort(list(DISTINCT edges.k)) AS names FROM grp JOIN edges ON grp.u = edges.u GROUP BY grp.g)
SELECT grp.u AS entity_uuid, grp.g AS group_uuid, sizes.n AS group_size, names.names
FROM grp JOIN sizes ON grp.g = sizes.g JOIN names ON grp.g = names.g"""
