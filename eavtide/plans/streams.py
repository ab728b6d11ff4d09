"""Streaming jobs run over a data folder: each processes all files available now and returns the sink.

A table folder is read as a stream of arriving Parquet files. Work folders
(sink and checkpoint) default to a fresh folder under the session's
checkpoint root; pass the same ``work`` again to resume after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavtide.plans.ingest import _FEED_LONG_SQL
from eavtide.plans.jobs import _KINDS, _PRESENT, _SHAPE, _null_value_sql
from eavtide.sources.tables import table_path
from eavtide.streaming import jobs as streams
from eavtide.workspace import run_folder

STREAM_INGEST_SENSOR_FEED_SQL = f"""WITH sensor_feed AS (SELECT * FROM main.sensor_feed WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, device, metric, ts, value) = 1)
SELECT row_id AS event_id, datetime, entity_name, attribute_name, value_kind, value_num, value_text FROM ({_FEED_LONG_SQL})"""


def stream_ingest_sensor_feed(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Ingest the sensor feed as a stream of typed records, each event once."""
    return streams.ingest_feed(spark, table_path(data_dir, "sensor_feed"), work or run_folder(spark, "feed-stream"))


def stream_ingest_landing_files(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Parse newly landed files as they arrive, each file once; rejected files go to their own sink."""
    return streams.ingest_landing(spark, table_path(data_dir, "source_files"), work or run_folder(spark, "landing-stream"))


STREAM_JOB_CHECK_COUNTS_SQL = f"""SELECT job_id, count(*) AS rows,
  count(*) FILTER (WHERE datetime IS NULL OR entity_uuid IS NULL OR attribute_uuid IS NULL) AS null_key_rows,
  count(*) FILTER (WHERE {_null_value_sql()}) AS null_value_rows,
  count(*) FILTER (WHERE {_PRESENT} AND datetime IS NOT NULL AND NOT regexp_full_match(datetime, {_SHAPE})) AS bad_datetime_rows,
  count(*) FILTER (WHERE {_PRESENT} AND record_value.kind NOT IN ({_KINDS})) AS unsupported_rows
FROM record_out GROUP BY job_id"""


def stream_job_check_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running per-job counts of record faults while raw reshape output arrives."""
    return streams.job_check_counts(spark, table_path(data_dir, "record_out"), work or run_folder(spark, "job-counts"))


STREAM_LATEST_FEED_VALUES_SQL = """SELECT device, metric, arg_max(ts, (ts, event_id)) AS ts,
  arg_max(event_id, (ts, event_id)) AS event_id, arg_max(value, (ts, event_id)) AS value
FROM sensor_feed WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY device, metric"""


def stream_latest_feed_values(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The latest reading per device and metric, maintained as the feed streams in."""
    return streams.latest_feed_values(spark, table_path(data_dir, "sensor_feed"), work or run_folder(spark, "latest"))


STREAM_DAILY_METRICS_SQL = """WITH e AS (SELECT * FROM sensor_feed WHERE value IS NOT NULL AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, device, metric, ts, value) = 1)
SELECT device, lower(metric) AS attribute_name, strftime(ts, '%Y-%m-%d') AS day, count(*) AS events, avg(value) AS mean,
  min(value) AS minimum, max(value) AS maximum, arg_max(value, (ts, event_id)) AS last_value
FROM e GROUP BY ALL"""


def stream_daily_metrics(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily figures per device and attribute, kept current as the feed streams in, each event counted once."""
    return streams.daily_metrics(spark, table_path(data_dir, "sensor_feed"), work or run_folder(spark, "daily"))
