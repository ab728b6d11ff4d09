"""Analytics jobs over the stored record table: series, profiles, rollups, rankings and samples.

The ``*_SQL`` constants state each exact result in DuckDB SQL over views
named after the tables; estimates and samples have none and are tested
against their error bounds instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.functions.values import flatten_value
from eavtide.operators import retention, series, signals, states
from eavtide.plans.stored import FLAT_VALUE_SQL, load_dataset
from eavtide.sources.export import publish_tables
from eavtide.sources.tables import StoredTables, read_stored, read_table
from eavtide.workspace import run_folder

_R = "ds_record"

LATEST_VALUE_PER_SERIES_SQL = f"""SELECT entity_uuid, attribute_uuid, datetime, {FLAT_VALUE_SQL}
FROM {_R} QUALIFY row_number() OVER (PARTITION BY entity_uuid, attribute_uuid ORDER BY datetime DESC) = 1"""


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored value of every (entity, attribute) series."""
    return series.latest_values(read_stored(spark, data_dir).record)


VALUE_AS_OF_SQL = f"""SELECT entity_uuid, attribute_uuid, datetime, {FLAT_VALUE_SQL}
FROM {_R} WHERE datetime <= '2024-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY entity_uuid, attribute_uuid ORDER BY datetime DESC) = 1"""


def value_as_of(spark: SparkSession, data_dir: str, bound: str = "2024-01-01 00:00:00") -> DataFrame:
    """The value in force at a moment: per series, the latest record not after the bound."""
    return series.latest_values(read_stored(spark, data_dir).record, at_or_before=bound)


_NUM_SQL = "CASE record_value.kind WHEN 'float' THEN record_value.f WHEN 'int' THEN CAST(record_value.i AS DOUBLE) END"

SERIES_SUMMARY_SQL = f"""SELECT entity_uuid, attribute_uuid, count(*) AS records,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime,
  count({_NUM_SQL}) AS numeric_records, min({_NUM_SQL}) AS num_min,
  max({_NUM_SQL}) AS num_max, avg({_NUM_SQL}) AS num_mean
FROM {_R} GROUP BY entity_uuid, attribute_uuid"""


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, first and last date, and numeric range and mean of every series."""
    return series.series_summary(read_stored(spark, data_dir).record)


ATTRIBUTE_PROFILE_SQL = f"""WITH k AS (
  SELECT attribute_uuid, record_value.kind AS kind, count(*) AS n FROM {_R} GROUP BY 1, 2)
SELECT r.attribute_uuid, count(*) AS records, count(DISTINCT entity_uuid) AS entities,
  (SELECT map(list(kind ORDER BY kind), list(n ORDER BY kind)) FROM k WHERE k.attribute_uuid = r.attribute_uuid) AS kinds,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM {_R} r GROUP BY r.attribute_uuid"""


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct entities, records per value kind and datetime range of each recorded attribute."""
    return series.attribute_profile(read_stored(spark, data_dir).record)


VALUE_KIND_CONFLICTS_SQL = f"""SELECT r.attribute_uuid,
  (SELECT arg_min(attribute_name, seq) FROM ds_attribute a WHERE a.attribute_uuid = r.attribute_uuid) AS attribute_name,
  list_sort(list(DISTINCT record_value.kind)) AS kinds, count(*) AS records
FROM {_R} r GROUP BY r.attribute_uuid HAVING count(DISTINCT record_value.kind) >= 2"""


def value_kind_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributes whose stored values carry more than one value kind."""
    t = read_stored(spark, data_dir)
    return series.value_kind_conflicts(t.record, t.attribute)


PIVOT_COLUMNS = ("level_m", "battery_pct", "water_temp_c")

PIVOT_RECORDS_WIDE_SQL = f"""WITH ids AS (
  SELECT attribute_name, arg_min(attribute_uuid, seq) AS attribute_uuid FROM ds_attribute
  WHERE attribute_name IN ('level_m', 'battery_pct', 'water_temp_c') GROUP BY attribute_name),
v AS (SELECT r.entity_uuid, r.datetime, ids.attribute_name, {_NUM_SQL.replace('record_value', 'r.record_value')} AS num
  FROM {_R} r JOIN ids ON r.attribute_uuid = ids.attribute_uuid)
SELECT entity_uuid, datetime,
  max(num) FILTER (WHERE attribute_name = 'level_m') AS level_m,
  max(num) FILTER (WHERE attribute_name = 'battery_pct') AS battery_pct,
  max(num) FILTER (WHERE attribute_name = 'water_temp_c') AS water_temp_c
FROM v GROUP BY entity_uuid, datetime"""


def pivot_records_wide(spark: SparkSession, data_dir: str, names: tuple[str, ...] = PIVOT_COLUMNS) -> DataFrame:
    """Long records back to wide: one row per (entity, datetime), one numeric column per chosen attribute."""
    ds = load_dataset(spark, data_dir)
    ids = ds.resolve_attributes(list(names))
    return series.pivot_wide(ds.record, {n: ids[n] for n in names})


MONTHLY_RECORD_COUNTS_SQL = f"""SELECT attribute_uuid, CASE WHEN length(datetime) >= 7 THEN substr(datetime, 1, 7) END AS month,
  count(*) AS records FROM {_R} GROUP BY 1, 2"""


def monthly_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records per attribute and calendar month as written in the datetime text."""
    return series.monthly_counts(read_stored(spark, data_dir).record)


DAILY_NUMERIC_ROLLUP_SQL = f"""SELECT attribute_uuid, substr(datetime, 1, 10) AS day, count(*) AS records,
  sum({_NUM_SQL}) AS total, min({_NUM_SQL}) AS minimum, max({_NUM_SQL}) AS maximum
FROM {_R} WHERE record_value.kind IN ('float', 'int') AND length(datetime) >= 10 GROUP BY 1, 2"""


def daily_numeric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, minimum and maximum of numeric values per attribute and day."""
    return series.daily_numeric_rollup(read_stored(spark, data_dir).record)


ENTITY_ACTIVITY_SPAN_SQL = f"""SELECT r.entity_uuid, min(datetime) AS first_datetime, max(datetime) AS last_datetime,
  count(*) AS records, count(DISTINCT attribute_uuid) AS attributes,
  coalesce((SELECT list_sort(list(entity_name)) FROM ds_entity e WHERE e.entity_uuid = r.entity_uuid), []) AS names
FROM {_R} r GROUP BY r.entity_uuid"""


def entity_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: first and last record date, record count, attributes reported and stored names."""
    t = read_stored(spark, data_dir)
    return series.entity_activity_span(t.record, t.entity)


TOP_ENTITIES_PER_ATTRIBUTE_SQL = f"""SELECT attribute_uuid, CAST(rank AS INTEGER) AS rank, entity_uuid, records FROM (
  SELECT attribute_uuid, entity_uuid, count(*) AS records,
    row_number() OVER (PARTITION BY attribute_uuid ORDER BY count(*) DESC, entity_uuid) AS rank
  FROM {_R} GROUP BY 1, 2) WHERE rank <= 5"""


def top_entities_per_attribute(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each attribute, the five entities with the most stored records."""
    return series.top_entities(read_stored(spark, data_dir).record, k)


INVALID_CALENDAR_DATES_SQL = f"""WITH p AS (
  SELECT datetime, entity_uuid, attribute_uuid, CAST(substr(datetime, 1, 4) AS INTEGER) AS y,
    CASE WHEN length(datetime) >= 7 THEN CAST(substr(datetime, 6, 2) AS INTEGER) END AS m,
    CASE WHEN length(datetime) >= 10 THEN CAST(substr(datetime, 9, 2) AS INTEGER) END AS d,
    CASE WHEN length(datetime) >= 13 THEN CAST(substr(datetime, 12, 2) AS INTEGER) END AS hh,
    CASE WHEN length(datetime) >= 16 THEN CAST(substr(datetime, 15, 2) AS INTEGER) END AS mi,
    CASE WHEN length(datetime) >= 19 THEN CAST(substr(datetime, 18, 2) AS INTEGER) END AS ss
  FROM {_R}
  WHERE regexp_full_match(datetime, '[0-9]{{4}}(-[0-9]{{2}}(-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?)?)?'))
SELECT datetime, entity_uuid, attribute_uuid FROM p
WHERE m NOT BETWEEN 1 AND 12
   OR d < 1 OR d > day(last_day(make_date(y, least(greatest(m, 1), 12), 1)))
   OR hh > 23 OR mi > 59 OR ss > 59"""


def invalid_calendar_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records whose well-shaped datetime names no real calendar moment."""
    return series.invalid_calendar_dates(read_stored(spark, data_dir).record)


def approx_distinct_entities_per_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick estimate of how many distinct entities report each attribute (within about 1%)."""
    return series.approx_distinct_entities(read_stored(spark, data_dir).record)


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of numeric values per attribute, with exact counts."""
    return series.approx_quantiles(read_stored(spark, data_dir).record)


def sample_records(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of stored records, values flattened."""
    sampled = series.sample_records(read_stored(spark, data_dir).record, fraction, seed)
    return sampled.select("datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value"))


DIMENSION_COLLISIONS_SQL = """
SELECT 'ds_entity' AS table_name, 'entity_uuid' AS column_name, entity_uuid AS value, count(*) AS rows,
  min(seq) AS first_seq, list_sort(list(DISTINCT entity_name)) AS others
FROM ds_entity GROUP BY entity_uuid HAVING count(*) >= 2
UNION ALL
SELECT 'ds_entity', 'entity_name', entity_name, count(*), min(seq), list_sort(list(DISTINCT entity_uuid))
FROM ds_entity GROUP BY entity_name HAVING count(*) >= 2
UNION ALL
SELECT 'ds_attribute', 'attribute_uuid', attribute_uuid, count(*), min(seq), list_sort(list(DISTINCT attribute_name))
FROM ds_attribute GROUP BY attribute_uuid HAVING count(*) >= 2
UNION ALL
SELECT 'ds_attribute', 'attribute_name', attribute_name, count(*), min(seq), list_sort(list(DISTINCT attribute_uuid))
FROM ds_attribute GROUP BY attribute_name HAVING count(*) >= 2"""


def dimension_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and attribute ids and names that occur on more than one stored dimension row."""
    t = read_stored(spark, data_dir)
    return series.dimension_collisions(t.entity, t.attribute)


READING_GAPS_SQL = f"""WITH t AS (
  SELECT entity_uuid, attribute_uuid, datetime,
    try_strptime(datetime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS moment
  FROM {_R} WHERE length(datetime) >= 10
    AND regexp_full_match(datetime, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?')),
n AS (SELECT *, lead(datetime) OVER w AS gap_end, lead(moment) OVER w AS next_moment FROM t WHERE moment IS NOT NULL
  WINDOW w AS (PARTITION BY entity_uuid, attribute_uuid ORDER BY moment, datetime))
SELECT entity_uuid, attribute_uuid, datetime AS gap_start, gap_end,
  date_diff('second', moment, next_moment) / 86400.0 AS gap_days
FROM n WHERE next_moment IS NOT NULL AND date_diff('second', moment, next_moment) / 86400.0 > 90"""


def reading_gaps(spark: SparkSession, data_dir: str, min_gap_days: float = 90.0) -> DataFrame:
    """Silent periods: consecutive records of a series (day precision or finer) more than 90 days apart."""
    return series.series_gaps(read_stored(spark, data_dir).record, min_gap_days)


UNIT_CONFLICTS_SQL = """WITH u AS (SELECT device, metric, unit, count(*) AS n FROM sensor_feed WHERE unit IS NOT NULL
  GROUP BY device, metric, unit)
SELECT device, metric, list_sort(list(unit)) AS units, map(list(unit ORDER BY unit), list(n ORDER BY unit)) AS unit_rows,
  sum(n) AS rows
FROM u GROUP BY device, metric HAVING count(*) >= 2"""


def unit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor metrics that a device reports in two or more units, with the rows per unit."""
    return series.unit_conflicts(read_table(spark, data_dir, "sensor_feed"))


_NUMBERS_SQL = """(SELECT *, CASE record_value.kind WHEN 'float' THEN record_value.f WHEN 'int' THEN CAST(record_value.i AS DOUBLE) END AS value
  FROM ds_record) WHERE isfinite(value)"""

VALUE_JUMPS_SQL = f"""WITH v AS (SELECT * FROM {_NUMBERS_SQL}),
s AS (SELECT entity_uuid, attribute_uuid, datetime, value, lag(datetime) OVER w AS previous_datetime, lag(value) OVER w AS previous_value,
    value - lag(value) OVER w AS change, stddev_pop(value) OVER (PARTITION BY entity_uuid, attribute_uuid) AS spread
  FROM v WINDOW w AS (PARTITION BY entity_uuid, attribute_uuid ORDER BY datetime))
SELECT * FROM s WHERE abs(change) > 3 * spread"""


def value_jumps(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Likely sensor faults: neighbouring values further apart than three standard deviations of their series."""
    return signals.value_jumps(read_stored(spark, data_dir).record, threshold)


ATTRIBUTE_CORRELATIONS_SQL = f"""WITH d AS (SELECT entity_uuid, attribute_uuid, substr(datetime, 1, 10) AS day, avg(value) AS m
  FROM {_NUMBERS_SQL} AND length(datetime) >= 10 GROUP BY ALL)
SELECT a.attribute_uuid AS attribute_a, b.attribute_uuid AS attribute_b, count(*) AS shared_days,
  CASE WHEN max(a.m) - min(a.m) > 1e-12 * max(abs(a.m)) AND max(b.m) - min(b.m) > 1e-12 * max(abs(b.m)) THEN corr(a.m, b.m) END AS correlation
FROM d a JOIN d b ON a.entity_uuid = b.entity_uuid AND a.day = b.day AND a.attribute_uuid < b.attribute_uuid
GROUP BY a.attribute_uuid, b.attribute_uuid HAVING count(*) >= 2"""


def attribute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the daily means of every two numeric attributes move together."""
    return signals.attribute_correlations(read_stored(spark, data_dir).record)


MONTHLY_UPTIME_SQL = """WITH s AS (
  SELECT entity_uuid, datetime, attribute_uuid, record_value.b AS b,
    try_strptime(datetime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) AS moment
  FROM ds_record WHERE record_value.kind = 'bool' AND record_value.b IS NOT NULL AND length(datetime) >= 10
    AND attribute_uuid IN (SELECT attribute_uuid FROM ds_attribute WHERE attribute_name = 'is_online')),
one AS (SELECT * FROM s WHERE moment IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_uuid, moment ORDER BY datetime DESC, attribute_uuid DESC) = 1),
n AS (SELECT *, lead(moment) OVER (PARTITION BY entity_uuid ORDER BY moment) AS until FROM one),
m AS (SELECT *, unnest(generate_series(date_trunc('month', moment)::TIMESTAMP, until, INTERVAL 1 MONTH)) AS start FROM n WHERE until IS NOT NULL),
t AS (SELECT entity_uuid, strftime(start, '%Y-%m') AS month, b,
  date_diff('second', greatest(moment, start), least(until, start + INTERVAL 1 MONTH)) AS seconds FROM m)
SELECT entity_uuid, month, CAST(sum(seconds) AS BIGINT) AS known_seconds,
  CAST(coalesce(sum(seconds) FILTER (WHERE b), 0) AS BIGINT) AS online_seconds, online_seconds / known_seconds AS uptime
FROM t WHERE seconds > 0 GROUP BY entity_uuid, month"""


def _of_attribute(stored: StoredTables, name: str, kind: str) -> DataFrame:
    """Records of one kind whose attribute has the given name."""
    ids = stored.attribute.where(F.col("attribute_name") == name).select("attribute_uuid").distinct()
    return stored.record.where(F.col("record_value.kind") == kind).join(ids, "attribute_uuid", "left_semi")


def monthly_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """For which share of each month every entity was online, as far as its state was known."""
    return states.monthly_uptime(_of_attribute(read_stored(spark, data_dir), "is_online", "bool"))


EXPLAIN_FAULTS_SQL = f"""WITH f AS (SELECT DISTINCT entity_uuid, datetime AS fault_datetime FROM ds_record
  WHERE record_value.kind = 'str' AND lower(trim(record_value.s)) = 'fault'
    AND attribute_uuid IN (SELECT attribute_uuid FROM ds_attribute WHERE attribute_name = 'status')),
v AS (SELECT entity_uuid, attribute_uuid, datetime, value FROM {_NUMBERS_SQL}),
s AS (SELECT entity_uuid, attribute_uuid, avg(value) AS mean, stddev_pop(value) AS spread, min(value) < max(value) AS moves FROM v GROUP BY ALL)
SELECT f.entity_uuid, fault_datetime, v.attribute_uuid, max(v.datetime) AS reading_datetime, arg_max(v.value, v.datetime) AS value,
  CASE WHEN any_value(moves) THEN (arg_max(v.value, v.datetime) - any_value(mean)) / any_value(spread) END AS deviation
FROM f JOIN v ON v.entity_uuid = f.entity_uuid AND v.datetime <= fault_datetime
JOIN s ON s.entity_uuid = v.entity_uuid AND s.attribute_uuid = v.attribute_uuid
GROUP BY f.entity_uuid, fault_datetime, v.attribute_uuid"""


def explain_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each instrument of an entity last read when the entity reported a fault, and how unusual that was."""
    stored = read_stored(spark, data_dir)
    faults = _of_attribute(stored, "status", "str").where(F.lower(F.trim("record_value.s")) == "fault")
    return states.readings_at_events(stored.record, faults).withColumnRenamed("event_datetime", "fault_datetime")


THIN_OLD_RECORDS_SQL = f"""WITH r AS (SELECT *, left(datetime, 7) AS month,
    CASE record_value.kind WHEN 'float' THEN record_value.f WHEN 'int' THEN CAST(record_value.i AS DOUBLE) END AS value FROM ds_record),
j AS (SELECT *, coalesce(isfinite(value), false) AND length(datetime) > 7 AND datetime < '2024-01-01'
    AND NOT EXISTS (SELECT 1 FROM ds_record t WHERE t.entity_uuid = r.entity_uuid AND t.attribute_uuid = r.attribute_uuid
      AND t.datetime = r.month) AS old FROM r)
SELECT datetime, entity_uuid, attribute_uuid, {FLAT_VALUE_SQL}, CAST(1 AS BIGINT) AS readings FROM j WHERE NOT old
UNION ALL SELECT month, entity_uuid, attribute_uuid, 'float', avg(value), NULL, count(*) FROM j WHERE old
GROUP BY month, entity_uuid, attribute_uuid"""


def thin_old_records(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01", dest: str | None = None) -> DataFrame:
    """Write a version of the stored records in which old readings are monthly means; the stored table stays as it is."""
    thinned = retention.thin_readings(read_stored(spark, data_dir).record, cutoff)
    written = publish_tables({"record": thinned}, dest or run_folder(spark, "thin"))["record"]
    return written.select("datetime", "entity_uuid", "attribute_uuid", *flatten_value("record_value"), "readings")
