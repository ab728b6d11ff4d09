"""Publishing validated transform jobs and merging them into a stored dataset.

A job is published whole or not at all: the tables of all passing jobs become
visible together, through the manifest written after them. Failed jobs go to a
quarantine table with their first failing check.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavtide.operators.checks import RECORD_KEY, JobCheckResult, failed_jobs, passing
from eavtide.operators.chunks import consecutive_positions
from eavtide.operators.dedup import POSITION
from eavtide.sources.export import publish_tables
from eavtide.workspace import broadcast_if_bounded, staged


@dataclass(frozen=True)
class PublishedJobs:
    entities: DataFrame  # job_id, entity_uuid, entity_name, entity_description
    attributes: DataFrame  # job_id, attribute_uuid, attribute_name, attribute_description
    records: DataFrame  # job_id, datetime, entity_uuid, attribute_uuid, record_value, position columns
    quarantine: DataFrame  # job_id, step, first_check, violations


def passing_jobs(result: JobCheckResult) -> PublishedJobs:
    """Cleaned tables of jobs without an error violation, and the failed jobs."""
    failed = failed_jobs(result.counts)
    entities = passing(result.entities, failed).select(
        "job_id",
        F.col("_cuuid").alias("entity_uuid"),
        "entity_name",
        F.coalesce(F.col("entity_description").cast("string"), F.lit("")).alias("entity_description"),
        *POSITION,
    )
    attributes = passing(result.attributes, failed).select(
        "job_id",
        F.col("_cuuid").alias("attribute_uuid"),
        F.lower("attribute_name").alias("attribute_name"),
        F.coalesce(F.col("attribute_description").cast("string"), F.lit("")).alias("attribute_description"),
        *POSITION,
    )
    records = passing(result.records, failed).select(
        "job_id",
        "datetime",
        F.col("_ce").alias("entity_uuid"),
        F.col("_ca").alias("attribute_uuid"),
        "record_value",
        *POSITION,
    )
    return PublishedJobs(entities, attributes, records, failed)


def write_published(published: PublishedJobs, dest: str) -> PublishedJobs:
    """Publish the four tables together under ``dest`` and return them read back."""
    return PublishedJobs(**publish_tables({f.name: getattr(published, f.name) for f in fields(published)}, dest))


def merge_records(stored_record: DataFrame, job_records: DataFrame, broadcast_keys: int = 1_000_000) -> DataFrame:
    """Stored records with job records replacing those of the same key.

    Among jobs the greatest job_id wins, within a job the last row in job
    order. Up to ``broadcast_keys`` job records, their keys are broadcast, so the
    stored records stream through an anti join without a shuffle. Above it
    stored and job records are shuffled by key together, once. Stored rows
    without a winner are kept with a null ``source_job``.
    """
    columns = [*RECORD_KEY, "record_value", "source_job"]
    stored = stored_record.select(*RECORD_KEY, "record_value", F.lit(None).cast("long").alias("source_job"))
    jobs = job_records.withColumnRenamed("job_id", "source_job").select(*columns, *POSITION)
    few = job_records.count() <= broadcast_keys
    if few:
        jobs = staged(jobs, "job-records")
    rows = jobs if few else jobs.unionByName(stored, allowMissingColumns=True)
    last_first = Window.partitionBy(*RECORD_KEY).orderBy(*[F.desc(c) for c in ("source_job", *POSITION, "record_value")])
    # Stored rows have no job and come last: they stay where their key has no job record before them.
    places = {"_place": F.row_number().over(last_first), "_winner": F.first("source_job").over(last_first)}
    merged = rows.withColumns(places).where((F.col("_place") == 1) | F.col("_winner").isNull()).select(*columns)
    if few:
        keys = F.broadcast(jobs.select(*RECORD_KEY).distinct())
        merged = merged.unionByName(stored.join(keys, list(RECORD_KEY), "left_anti").select(*columns))
    return merged


def value_changes(stored_record: DataFrame, job_records: DataFrame) -> DataFrame:
    """Every value that differs from the one it replaces when jobs are merged in ascending ``job_id``.

    A key starts with its stored value, if it has one; of a job's rows for a key the last in job order counts.
    Values differ if their kind or content does. ``previous_job`` is null for a stored value.
    """
    versions = (
        job_records.groupBy(*RECORD_KEY, "job_id")
        .agg(F.max(F.struct(*POSITION, "record_value")).alias("w"))
        .select(*RECORD_KEY, "job_id", F.col("w.record_value").alias("record_value"))
    )
    versions = staged(versions, "job-versions")
    keys = broadcast_if_bounded(versions.select(*RECORD_KEY).distinct(), 1_000_000)
    stored = stored_record.select(*RECORD_KEY, F.lit(None).cast("long").alias("job_id"), "record_value").join(keys, list(RECORD_KEY), "left_semi")
    before = F.lag(F.struct("job_id", "record_value")).over(Window.partitionBy(*RECORD_KEY).orderBy("job_id"))
    changed = F.col("before").isNotNull() & ~F.col("record_value").eqNullSafe(F.col("before.record_value"))
    return stored.unionByName(versions).withColumn("before", before).where(changed & F.col("job_id").isNotNull()).select(
        *RECORD_KEY, F.col("job_id").alias("source_job"), "record_value",
        F.col("before.job_id").alias("previous_job"), F.col("before.record_value").alias("previous_value"),
    )


def new_dimension_rows(stored: DataFrame, job_rows: DataFrame, prefix: str, order: str = "seq") -> DataFrame:
    """Job dimension rows whose canonical id is not stored yet (earliest per id), numbered after the stored rows."""
    uid = f"{prefix}_uuid"
    cols = [uid, f"{prefix}_name", f"{prefix}_description"]
    first = (
        job_rows.groupBy(uid)
        .agg(F.min(F.struct("job_id", *POSITION, *cols[1:])).alias("r"))
        .select(uid, "r.*")
        .join(stored.select(uid).distinct(), uid, "left_anti")
    )
    start = stored.agg(F.coalesce(F.max(order), F.lit(-1)).alias("m")).collect()[0]["m"] + 1
    numbered = consecutive_positions(first, ["job_id", *POSITION, uid], "_p")
    return numbered.select(*cols, (F.col("_p") + F.lit(start)).alias(order))
