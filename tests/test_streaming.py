"""Streaming jobs resume from their checkpoint without losing or repeating input."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from eavtide.sources.tables import read_table
from eavtide.streaming import jobs as streams


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _parts(spark, sf_tiny):
    feed = read_table(spark, sf_tiny, "sensor_feed")
    cut1, cut2 = feed.selectExpr(
        "percentile_approx(received_at, 0.4)", "percentile_approx(received_at, 0.8)").collect()[0]
    first = feed.where(F.col("received_at") <= cut1)
    second = feed.where((F.col("received_at") > cut1) & (F.col("received_at") <= cut2))
    # The last delivery repeats some events of the first one, as a redelivery would.
    third = feed.where(F.col("received_at") > cut2).unionByName(first.limit(5))
    return feed, first, second, third


def test_feed_ingest_restarts_without_repeats(spark, sf_tiny):
    feed, first, second, third = _parts(spark, sf_tiny)
    work = tempfile.mkdtemp(prefix="feed-stream-")
    landing = os.path.join(work, "landing")
    _land(first, landing, "part=1")
    _land(second, landing, "part=2")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    source = os.path.join(landing, "*")
    streams.run_until_caught_up(streams.start_feed_ingest(spark, source, sink, ck, max_files_per_trigger=1))
    before = spark.read.parquet(sink).count()
    _land(third, landing, "part=3")
    streams.run_until_caught_up(streams.start_feed_ingest(spark, source, sink, ck, max_files_per_trigger=1))
    out = spark.read.parquet(sink)
    want = feed.where(F.col("value").isNotNull() & ~F.isnan("value")).select("event_id").distinct().count()
    assert out.count() == out.select("event_id").distinct().count() == want
    assert before < want


def test_latest_values_keep_state_across_restarts(spark, sf_tiny):
    feed, first, second, third = _parts(spark, sf_tiny)
    work = tempfile.mkdtemp(prefix="latest-stream-")
    landing = os.path.join(work, "landing")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    source = os.path.join(landing, "*")
    _land(third, landing, "part=3")
    streams.run_until_caught_up(streams.start_latest_readings(spark, source, sink, ck))
    _land(first, landing, "part=1")
    _land(second, landing, "part=2")
    streams.run_until_caught_up(streams.start_latest_readings(spark, source, sink, ck))
    got = sorted(map(tuple, streams.latest_rows(spark, sink, ["device", "metric"]).collect()))
    want = sorted(map(tuple, streams.latest_readings(feed).collect()))
    assert got == want


def test_job_counts_do_not_double_count(spark, sf_tiny):
    records = read_table(spark, sf_tiny, "record_out")
    work = tempfile.mkdtemp(prefix="counts-stream-")
    landing = os.path.join(work, "landing")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    source = os.path.join(landing, "*")
    _land(records.where("chunk_no = 0"), landing, "part=1")
    streams.run_until_caught_up(streams.start_job_check_counts(spark, source, sink, ck))
    _land(records.where("chunk_no <> 0"), landing, "part=2")
    streams.run_until_caught_up(streams.start_job_check_counts(spark, source, sink, ck))
    streams.run_until_caught_up(streams.start_job_check_counts(spark, source, sink, ck))
    got = sorted(map(tuple, streams.latest_rows(spark, sink, ["job_id"]).collect()))
    want = sorted(map(tuple, streams.job_fault_counts(records).collect()))
    assert got == want


def test_landing_stream_reads_each_file_once(spark, sf_tiny):
    from eavtide.sources.landing import scan_landed_files

    files = read_table(spark, sf_tiny, "source_files")
    ids = sorted(r["file_id"] for r in files.select("file_id").collect())
    half = ids[len(ids) // 2]
    work = tempfile.mkdtemp(prefix="landing-stream-")
    landing = os.path.join(work, "landing")
    sink, ck = os.path.join(work, "sink"), os.path.join(work, "ck")
    source = os.path.join(landing, "*")
    _land(files.where(F.col("file_id") < half), landing, "part=1")
    streams.run_until_caught_up(streams.start_landing_ingest(spark, source, sink, ck))
    # The second delivery repeats one earlier file, as a re-upload would.
    _land(files.where(F.col("file_id") >= half).unionByName(files.where(F.col("file_id") == ids[0])), landing, "part=2")
    streams.run_until_caught_up(streams.start_landing_ingest(spark, source, sink, ck))
    got = spark.read.parquet(os.path.join(sink, "rows")).drop("batch_id")
    rows, _ = scan_landed_files(files)
    assert got.count() == got.select("file_id", "row_index").distinct().count() == rows.count()
    assert sorted(map(tuple, got.select(*rows.columns).collect())) == sorted(map(tuple, rows.collect()))


def test_a_batch_writes_only_the_jobs_it_touches(spark, sf_tiny):
    records = read_table(spark, sf_tiny, "record_out")
    job = records.agg(F.min("job_id")).head()[0]
    work = tempfile.mkdtemp(prefix="touched-stream-")
    landing, sink, ck = (os.path.join(work, name) for name in ("landing", "sink", "ck"))
    source = os.path.join(landing, "*")
    _land(records.where(F.col("job_id") != job), landing, "part=1")
    streams.run_until_caught_up(streams.start_job_check_counts(spark, source, sink, ck))
    _land(records.where(F.col("job_id") == job), landing, "part=2")
    streams.run_until_caught_up(streams.start_job_check_counts(spark, source, sink, ck))
    assert [r["job_id"] for r in spark.read.parquet(sink).where("batch_id = 1").collect()] == [job]


def test_daily_figures_count_late_and_repeated_deliveries_once(spark, tmp_path):
    schema = "event_id long, device string, metric string, ts timestamp_ntz, value double, unit string, received_at timestamp_ntz"
    source, work = str(tmp_path / "feed"), str(tmp_path / "work")

    def deliver(*rows):
        """Made-up deliveries of event, metric, moment, value and arrival, in a file of their own."""
        data = [(e, "d", m, datetime.fromisoformat(t), v, None, datetime.fromisoformat(r)) for e, m, t, v, r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("append").parquet(source)
        return {(r.attribute_name, r.day): tuple(r)[3:] for r in streams.daily_metrics(spark, source, work).collect()}

    first = deliver((1, "Level", "2024-01-01 10:00", 2.0, "2024-01-01 11:00"), (2, "level", "2024-01-01 12:00", 4.0, "2024-01-01 13:00"),
                    (3, "level", "2024-01-01 13:00", float("nan"), "2024-01-01 13:00"))
    assert first == {("level", "2024-01-01"): (2, 3.0, 2.0, 4.0, 4.0)}
    again = deliver((1, "Level", "2024-01-01 10:00", 9.0, "2024-01-05 11:00"), (4, "LEVEL", "2024-01-01 09:00", 9.0, "2024-02-01 00:00"),
                    (5, "flow", "2024-01-02 00:00", 1.0, "2024-02-01 00:00"))
    assert again == {("level", "2024-01-01"): (3, 5.0, 2.0, 9.0, 4.0), ("flow", "2024-01-02"): (1, 1.0, 1.0, 1.0, 1.0)}
    assert {(r.attribute_name, r.day): tuple(r)[3:] for r in streams.daily_metrics(spark, source, work).collect()} == again
