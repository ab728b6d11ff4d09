"""Structured Streaming jobs: incremental ingest and running per-job and per-series state.

Every query keeps its progress and state in a checkpoint folder, so a
restart resumes where the last committed micro-batch ended. Sinks written
from ``foreachBatch`` get one folder per batch id, written once, so a batch
replayed after a failure neither adds to nor deletes earlier output.

State notes for large inputs: running counts keep a row of state for each
key; run such queries with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state lives on local
disk rather than in executor memory.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eavtide.functions.datetimes import has_datetime_shape
from eavtide.functions.values import ALLOWED_KINDS, flatten_value, value_is_null, value_is_present
from eavtide.operators.reshape import to_long
from eavtide.plans.ingest import SENSOR_FEED
from eavtide.sources.landing import scan_landed_files


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of arriving files, with the schema of what is there now.

    A single-file table is watched through its folder with a file-name filter.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "_SUCCESS"))
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def _batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """Write each micro-batch to its own folder, once.

    A batch replayed after a failure has the same input (the offset log fixes
    it), so a folder already committed is kept as it is; an attempt that
    failed before its commit left no visible files, so the retry appends.
    Nothing is deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = os.path.join(sink, f"batch_id={batch_id}")
        if not _committed(batch.sparkSession, folder):
            batch.write.mode("append").parquet(folder)

    return write


def latest_rows(spark: SparkSession, sink: str, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key among the changed rows that ``_batch_writer`` wrote per batch."""
    changes = spark.read.parquet(sink)
    others = [c for c in changes.columns if c not in (*keys, "batch_id")]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_newest"))
    return newest.select(*keys, "_newest.*")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


# ---- sensor feed ingest ---------------------------------------------------------------------


def feed_records(feed: DataFrame) -> DataFrame:
    """Sensor events as typed records (value kind float), events without a value dropped."""
    long = to_long(feed, SENSOR_FEED, source_index=1)
    return long.select(
        F.col("_row").alias("event_id"), "datetime", "entity_name", "attribute_name", *flatten_value("record_value")
    )


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """Of each event's deliveries with a value the one received first; ties go to the least device, metric, moment and value."""
    rest = ["received_at", "device", "metric", "ts", "value"]
    held = feed.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return held.groupBy("event_id").agg(F.min(F.struct(*rest)).alias("_first")).select("event_id", "_first.*")


def unseen_events(batch: DataFrame, batch_id: int, sink: str) -> DataFrame:
    """The earliest delivery of every event of a batch that no earlier batch wrote to ``sink``."""
    events = earliest_deliveries(batch)
    if batch_id and _committed(batch.sparkSession, os.path.join(sink, f"batch_id={batch_id - 1}")):
        known = batch.sparkSession.read.parquet(sink).where(F.col("batch_id") < batch_id).select("event_id")
        events = events.join(known, "event_id", "left_anti")
    return events


def start_feed_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each event once to a Parquet record table, by its earliest delivery in the batch that first holds a value of it.

    Events of earlier batches are left out by their ids, the only column read of what was written before.
    """
    write = _batch_writer(sink)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write(feed_records(unseen_events(batch, batch_id, sink)), batch_id)

    events = stream_source(spark, source, max_files_per_trigger)
    return events.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def ingest_feed(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = os.path.join(work, "records")
    run_until_caught_up(start_feed_ingest(spark, source, sink, os.path.join(work, "checkpoint"), max_files_per_trigger))
    return spark.read.parquet(sink).drop("batch_id")


# ---- landed files ingest ------------------------------------------------------------------------


def start_landing_ingest(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Parse each newly landed file once; rows go to ``sink/rows``, rejected files to ``sink/rejected``."""
    files = stream_source(spark, source, max_files_per_trigger).dropDuplicates(["file_id"])
    rows_sink = _batch_writer(os.path.join(sink, "rows"))
    rejected_sink = _batch_writer(os.path.join(sink, "rejected"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        rows, rejected = scan_landed_files(kept)
        rows_sink(rows, batch_id)
        rejected_sink(rejected, batch_id)
        kept.unpersist()

    return (
        files.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_landing(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = os.path.join(work, "out")
    run_until_caught_up(start_landing_ingest(spark, source, sink, os.path.join(work, "checkpoint"), max_files_per_trigger))
    return spark.read.parquet(os.path.join(sink, "rows")).drop("batch_id")


# ---- running per-job fault counts ------------------------------------------------------------


def job_fault_counts(records: DataFrame) -> DataFrame:
    """Per job: rows, rows with a null key, null values, bad datetimes and unsupported kinds."""
    present = value_is_present("record_value")
    null_key = F.col("datetime").isNull() | F.col("entity_uuid").isNull() | F.col("attribute_uuid").isNull()
    bad_dt = present & F.col("datetime").isNotNull() & ~has_datetime_shape("datetime")
    unsupported = present & ~F.col("record_value.kind").isin(*ALLOWED_KINDS)

    def count_if(c):
        return F.count(F.when(c, F.lit(1)))

    return records.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(null_key).alias("null_key_rows"),
        count_if(value_is_null("record_value")).alias("null_value_rows"),
        count_if(bad_dt).alias("bad_datetime_rows"),
        count_if(unsupported).alias("unsupported_rows"),
    )


def start_job_check_counts(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep per-job fault counts as raw output arrives; each batch writes the counts of the jobs it touched."""
    counts = job_fault_counts(stream_source(spark, source, max_files_per_trigger))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def job_check_counts(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = os.path.join(work, "counts")
    run_until_caught_up(start_job_check_counts(spark, source, sink, os.path.join(work, "checkpoint"), max_files_per_trigger))
    return latest_rows(spark, sink, ["job_id"])


# ---- latest reading per device and metric ---------------------------------------------------------


def latest_readings(feed: DataFrame) -> DataFrame:
    """Per (device, metric): the reading with the greatest ts, ties by the greatest event_id."""
    readings = feed.where(F.col("value").isNotNull() & ~F.isnan("value"))
    latest = readings.groupBy("device", "metric").agg(F.max(F.struct("ts", "event_id", "value")).alias("r"))
    return latest.select("device", "metric", "r.ts", "r.event_id", "r.value")


def start_latest_readings(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Maintain the latest reading per pair across batches and restarts; late events replace older ones.

    Each batch writes the pairs it touched, so output grows with the feed and not with the pairs per batch.
    """
    latest = latest_readings(stream_source(spark, source, max_files_per_trigger))
    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_feed_values(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = os.path.join(work, "latest")
    run_until_caught_up(start_latest_readings(spark, source, sink, os.path.join(work, "checkpoint"), max_files_per_trigger))
    return latest_rows(spark, sink, ["device", "metric"])


# ---- daily figures per device and attribute ------------------------------------------------------

DAY_KEY = ("device", "attribute_name", "day")


def start_daily_metrics(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add each event to the figures of its day once, however late it arrives.

    A batch writes its new events to ``sink/events`` and their figures by day to
    ``sink/days``. Figures of several batches add up (see ``daily_figures``), so a
    late event costs one small row and no day is ever closed or counted anew.
    """
    events_sink, days_sink = os.path.join(sink, "events"), os.path.join(sink, "days")
    write_events, write_days = _batch_writer(events_sink), _batch_writer(days_sink)

    def count(batch: DataFrame, batch_id: int) -> None:
        day = F.date_format("ts", "yyyy-MM-dd").alias("day")
        events = unseen_events(batch, batch_id, events_sink)
        events = events.select("event_id", "device", F.lower("metric").alias("attribute_name"), day, "ts", "value")
        write_events(events, batch_id)
        written = batch.sparkSession.read.schema(events.schema).parquet(os.path.join(events_sink, f"batch_id={batch_id}"))
        figures = written.groupBy(*DAY_KEY).agg(
            F.count(F.lit(1)).alias("events"), F.sum("value").alias("total"), F.min("value").alias("minimum"),
            F.max("value").alias("maximum"), F.max(F.struct("ts", "event_id", "value")).alias("last"),
        )
        write_days(figures, batch_id)

    feed = stream_source(spark, source, max_files_per_trigger)
    return feed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def daily_figures(spark: SparkSession, sink: str) -> DataFrame:
    """The current figures of every device, attribute and day; readable while the stream runs."""
    merged = spark.read.parquet(os.path.join(sink, "days")).groupBy(*DAY_KEY).agg(
        F.sum("events").alias("events"), F.sum("total").alias("total"), F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"), F.max("last").alias("last"),
    )
    mean = (F.col("total") / F.col("events")).alias("mean")
    return merged.select(*DAY_KEY, "events", mean, "minimum", "maximum", F.col("last.value").alias("last_value"))


def daily_metrics(spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    sink = os.path.join(work, "daily")
    run_until_caught_up(start_daily_metrics(spark, source, sink, os.path.join(work, "checkpoint"), max_files_per_trigger))
    return daily_figures(spark, sink)
