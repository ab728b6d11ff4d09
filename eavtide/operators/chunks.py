"""Row positions, upload chunks and the transform upload log.

A source is cut, in row order, into consecutive chunks of at most a fixed
number of rows. Positions are computed without a global window: rows are
range-partitioned and sorted on the order columns, numbered within each
partition, and shifted by the row counts of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.workspace import checkpointed

CHUNK_ROWS = 30_000


def consecutive_positions(
    df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Number rows 0, 1, 2, ... in ascending ``order`` (which should be unique).

    The range-partitioned, sorted and locally numbered rows are checkpointed
    before offsets are taken, so the numbering cannot change between the
    count and its use, even when executors are lost and tasks rerun. The
    offset table has one row per partition and is broadcast.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    frozen = checkpointed(ranged)
    sizes = frozen.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_base"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        frozen.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") - F.col("_base"))
        .drop("_part", "_local", "_base", "_offset")
    )


def assign_chunks(df: DataFrame, order: Sequence[str], chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``chunk_no`` = floor(position / chunk_rows) and ``row_no`` within the chunk."""
    positioned = consecutive_positions(df, order, "_pos")
    return (
        positioned.withColumn("chunk_no", F.floor(F.col("_pos") / F.lit(chunk_rows)).cast("int"))
        .withColumn("row_no", (F.col("_pos") % F.lit(chunk_rows)).cast("long"))
        .drop("_pos")
    )


def most_common(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """The most frequent non-null value of ``column`` per key, ties broken by the smallest value."""
    counted = df.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_m"), F.col(column))).alias("_v")).select(
        *keys, F.col(f"_v.{column}").alias(column)
    )


def distinct_log(chunk_log: DataFrame) -> DataFrame:
    """The upload log with lines written twice counted once."""
    return chunk_log.distinct()


def run_status(chunk_log: DataFrame) -> DataFrame:
    """Per transform job: sources, succeeded chunks, failed attempts, last log time and completeness.

    The job uuid is the one most lines of the job carry.

    A job is complete when its logged source indexes are exactly 0..sources-1
    and every chunk 0..chunks_total-1 of each source has a succeeded line.
    """
    log = distinct_log(chunk_log)
    ok = F.col("status") == "succeeded"
    # A source's lines may differ in their total; the greatest counts for all of them.
    greatest = F.max("chunks_total").over(Window.partitionBy("job_id", "source_index"))
    per_source = (
        log.withColumn("_greatest", greatest)
        .groupBy("job_id", "source_index")
        .agg(
            F.max("chunks_total").alias("total"),
            F.count_distinct(F.when(ok, F.col("chunk_no"))).alias("ok_chunks"),
            F.count_distinct(
                F.when(ok & (F.col("chunk_no") >= 0) & (F.col("chunk_no") < F.col("_greatest")), F.col("chunk_no"))
            ).alias("ok_in_range"),
            F.count_distinct(F.when(F.col("status") == "failed", F.struct("chunk_no", "attempt"))).alias("failed"),
            F.max("logged_at").alias("last"),
        )
    )
    per_job = per_source.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("sources"),
        F.sum("ok_chunks").alias("chunks_succeeded"),
        F.sum("failed").alias("failed_attempts"),
        F.max("last").alias("last_logged_at"),
        F.min("source_index").alias("lo"),
        F.max("source_index").alias("hi"),
        F.min(F.col("ok_in_range") == F.col("total")).alias("all_done"),
    )
    complete = (F.col("lo") == 0) & (F.col("hi") == F.col("sources") - 1) & F.col("all_done")
    per_job = per_job.join(most_common(log, ["job_id"], "job_uuid"), "job_id", "left")
    return per_job.select(
        "job_id",
        "job_uuid",
        F.col("sources").cast("int").alias("sources"),
        F.col("chunks_succeeded").cast("int").alias("chunks_succeeded"),
        F.col("failed_attempts").cast("int").alias("failed_attempts"),
        F.col("last_logged_at").cast("timestamp_ntz").alias("last_logged_at"),
        F.when(complete, F.lit("complete")).otherwise(F.lit("incomplete")).alias("state"),
    )


def chunks_to_resume(chunk_log: DataFrame) -> DataFrame:
    """Chunks of every logged source that never succeeded, with the attempts logged for each.

    Expected chunks come from ``sequence(0, chunks_total - 1)`` per logged
    source; a restart uploads only these, under the same job uuid.
    """
    log = distinct_log(chunk_log)
    sources = (
        log.groupBy("job_id", "source_index")
        .agg(F.max("chunks_total").alias("total"))
        .join(most_common(log, ["job_id"], "job_uuid"), "job_id", "left")
        .join(most_common(log, ["job_id", "source_index"], "transformation_key"), ["job_id", "source_index"], "left")
    )
    expected = sources.where(F.col("total") > 0).select(
        "job_id", "job_uuid", "transformation_key", "source_index",
        F.explode(F.sequence(F.lit(0), F.col("total") - 1)).alias("chunk_no"),
    )
    succeeded = log.where(F.col("status") == "succeeded").select("job_id", "source_index", "chunk_no").distinct()
    attempts = log.groupBy("job_id", "source_index", "chunk_no").agg(F.count_distinct("attempt").alias("attempts"))
    missing = expected.join(succeeded, ["job_id", "source_index", "chunk_no"], "left_anti")
    return missing.join(attempts, ["job_id", "source_index", "chunk_no"], "left").select(
        "job_id",
        "job_uuid",
        "transformation_key",
        F.col("source_index").cast("int").alias("source_index"),
        F.col("chunk_no").cast("int").alias("chunk_no"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
    )


CHUNK_KEY = ("job_id", "source_index", "chunk_no")


def audit_deliveries(chunk_log: DataFrame, entity: DataFrame, attribute: DataFrame, record: DataFrame) -> DataFrame:
    """Every chunk that was logged or sent rows, with its rows per table and what became of it.

    The state is the first that applies: ``unlogged`` (rows but no success in
    the log), ``failed`` (neither), ``lost`` (a success, but a table without
    rows), ``repeated`` (records equal in every column, nulls and NaNs included) and
    ``delivered``. Counts of all tables are stacked and added up, so no table
    needs a partner in another.
    """
    counted = ("entity_rows", "attribute_rows", "record_rows", "repeated_records", "successes")

    def counts(rows: DataFrame, **sums: Column) -> DataFrame:
        zero = F.lit(0).cast("long")
        return rows.groupBy(*CHUNK_KEY).agg(*[sums.get(name, F.max(zero)).cast("long").alias(name) for name in counted])

    copies = record.groupBy(*record.columns).agg(F.count(F.lit(1)).alias("_copies"))
    parts = [
        counts(chunk_log, successes=F.count_if(F.col("status") == "succeeded")),
        counts(entity, entity_rows=F.count(F.lit(1))),
        counts(attribute, attribute_rows=F.count(F.lit(1))),
        counts(copies, record_rows=F.sum("_copies"), repeated_records=F.sum(F.col("_copies") - 1)),
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    found = stacked.groupBy(*CHUNK_KEY).agg(*[F.sum(name).alias(name) for name in counted])
    tables = [F.col(name) for name in counted[:3]]
    state = (
        F.when((F.col("successes") == 0) & (F.greatest(*tables) > 0), "unlogged")
        .when(F.col("successes") == 0, "failed")
        .when(F.least(*tables) == 0, "lost")
        .when(F.col("repeated_records") > 0, "repeated")
        .otherwise("delivered")
    )
    return found.withColumn("state", state).drop("successes")
