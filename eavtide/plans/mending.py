"""Jobs that rescue what validation would reject: merged ids, one value per record key, and the rest set aside.

Each job publishes its tables together under ``dest`` and returns the records
it kept, values flattened. ``set_aside`` lists every record that was not used,
with its ``reason``, and ``merged`` every id that gave way to another. Running
a job on its own result, or on input delivered twice, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.functions.uuids import canonical_uuid
from eavtide.functions.values import flatten_value, value_is_present
from eavtide.operators import merging, reshape
from eavtide.operators.checks import RECORD_KEY
from eavtide.operators.dedup import POSITION
from eavtide.plans.ingest import _SITE_WIDE_SQL, SENSOR_FEED, SITE_READINGS, site_descriptions, validate_and_write
from eavtide.plans.jobs import _KINDS, _POS, _PRESENT, _SHAPE, _canon_sql, _flat
from eavtide.plans.stored import FLAT_VALUE_SQL
from eavtide.sources.export import publish_tables
from eavtide.sources.tables import read_job_outputs, read_stored, read_table
from eavtide.workspace import run_folder, staged

RECORD = [*RECORD_KEY, "record_value"]


def _flattened(records: DataFrame, *first: str) -> DataFrame:
    return records.select(*first, *RECORD_KEY, *flatten_value("record_value"))


# ---- transform jobs -------------------------------------------------------------------------


def salvage_jobs(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The usable records of every transform job, failed ones included.

    Ids are canonical, and within a job ids of one name merge. A record is set
    aside for a bad datetime, an unknown id or an unsupported value, and all
    records of a key that holds different values are. Entities without records are left out.
    """
    raw = read_job_outputs(spark, data_dir)
    job = ["job_id"]
    named = {
        prefix: staged(
            merging.merged_ids(
                rows.withColumn(f"{prefix}_uuid", canonical_uuid(f"{prefix}_uuid")), prefix, POSITION, job, prefix == "attribute"
            ),
            f"named-{prefix}",
        )
        for prefix, rows in (("entity", raw.entity), ("attribute", raw.attribute))
    }
    present = raw.record.where(value_is_present("record_value")).withColumns(
        {"entity_uuid": canonical_uuid("entity_uuid"), "attribute_uuid": canonical_uuid("attribute_uuid")}
    )
    source = {"source_entity": F.col("entity_uuid"), "source_attribute": F.col("attribute_uuid")}
    moved = merging.moved_records(present.withColumns(source), named["entity"], named["attribute"], job)
    judged = moved.drop("entity_place", "attribute_place").withColumn("reason", merging.record_fault())
    compared = staged(merging.compared_records(judged, job), "compared-records")
    kept = compared.where(F.col("reason").isNull() & F.col("first")).select(*job, *RECORD)
    aside = compared.where(F.col("reason").isNotNull()).drop("first")
    published = publish_tables(
        {
            "entity": merging.remaining_rows(named["entity"], "entity", kept, job).drop("place"),
            "attribute": merging.remaining_rows(named["attribute"], "attribute", group=job).drop("place"),
            "record": kept,
            "set_aside": aside,
            "merged": merging.merge_list(named["entity"], named["attribute"], job),
        },
        dest or run_folder(spark, "salvage"),
    )
    return _flattened(published["record"], "job_id")


def _merged_sql(table: str, prefix: str, uid: str, name: str, group: str, order: str) -> str:
    """``group, id, kept``, and the place of the row that named the id, for each id that has a name."""
    return f"""SELECT {group}id, place, first_value(id) OVER (PARTITION BY {group}name ORDER BY place, id) AS kept FROM (
    SELECT {group}{uid} AS id, {name} AS name, {order} AS place FROM {table} WHERE {uid} IS NOT NULL AND {prefix}_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {group}{uid} ORDER BY {order}, {name}, coalesce({prefix}_description, '')) = 1)"""


SALVAGE_JOBS_SQL = f"""WITH e AS ({_merged_sql('entity_out', 'entity', _canon_sql('entity_uuid'), 'entity_name', 'job_id, ', f'({_POS})')}),
a AS ({_merged_sql('attribute_out', 'attribute', _canon_sql('attribute_uuid'), 'lower(attribute_name)', 'job_id, ', f'({_POS})')}),
r AS (SELECT DISTINCT r.job_id, r.datetime, e.kept AS entity_uuid, a.kept AS attribute_uuid, {_flat('r.')}
  FROM record_out r JOIN e ON e.job_id = r.job_id AND e.id = {_canon_sql('r.entity_uuid')}
  JOIN a ON a.job_id = r.job_id AND a.id = {_canon_sql('r.attribute_uuid')}
  WHERE {_PRESENT} AND regexp_full_match(datetime, {_SHAPE}) AND record_value.kind IN ({_KINDS}))
SELECT * FROM r QUALIFY count(*) OVER (PARTITION BY job_id, datetime, entity_uuid, attribute_uuid) = 1"""


# ---- stored dataset -------------------------------------------------------------------------


def mend_stored_dataset(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """A new version of the stored dataset in which every name has one id and every id one name.

    Where records of merged ids share a key, the one whose own entity, then
    attribute, is stored first stays. Entities without records are left out.
    """
    return mend_dataset(read_stored(spark, data_dir), dest or run_folder(spark, "mend"))


def mend_dataset(stored, dest: str) -> DataFrame:
    """``mend_stored_dataset`` for tables already read; dimensions are in the order of ``seq``."""
    entities = staged(merging.merged_ids(stored.entity, "entity", ["seq"]), "named-entities")
    attributes = staged(merging.merged_ids(stored.attribute, "attribute", ["seq"], fold_names=True), "named-attributes")
    source = {"source_entity": F.col("entity_uuid"), "source_attribute": F.col("attribute_uuid")}
    moved = merging.moved_records(stored.record.select(*RECORD).withColumns(source), entities, attributes)
    unknown = F.when(F.col("entity_uuid").isNull(), "entity_unknown").when(F.col("attribute_uuid").isNull(), "attribute_unknown")
    judged = staged(moved.withColumn("reason", unknown), "moved-records")
    earlier = [-F.col("entity_place.seq"), -F.col("attribute_place.seq")]
    ranked = staged(merging.preferred_records(judged.where(F.col("reason").isNull()), earlier), "mended-records")
    records = ranked.where("preferred").select(*RECORD)
    others = ranked.where(~F.col("preferred")).drop("preferred").withColumn("reason", F.lit("earlier_id_preferred"))
    aside = judged.where(F.col("reason").isNotNull()).unionByName(others)
    published = publish_tables(
        {
            "entity": _in_order(merging.remaining_rows(entities, "entity", records)),
            "attribute": _in_order(merging.remaining_rows(attributes, "attribute")),
            "record": records,
            "set_aside": aside.drop("entity_place", "attribute_place"),
            "merged": merging.merge_list(entities, attributes),
        },
        dest,
    )
    return _flattened(published["record"])


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.withColumn("seq", F.col("place.seq")).drop("place")


MEND_STORED_DATASET_SQL = f"""WITH e AS ({_merged_sql('ds_entity', 'entity', 'entity_uuid', 'entity_name', '', 'seq')}),
a AS ({_merged_sql('ds_attribute', 'attribute', 'attribute_uuid', 'lower(attribute_name)', '', 'seq')})
SELECT r.datetime, e.kept AS entity_uuid, a.kept AS attribute_uuid, {FLAT_VALUE_SQL.replace('record_value', 'r.record_value')}
FROM ds_record r JOIN e ON e.id = r.entity_uuid JOIN a ON a.id = r.attribute_uuid
QUALIFY row_number() OVER (PARTITION BY r.datetime, e.kept, a.kept ORDER BY e.place, a.place) = 1"""


# ---- raw sources ----------------------------------------------------------------------------


def _aged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows of both sources with ids; ``_age`` is the moment, id and arrival of the row that each comes from."""

    def age(moment: str, row_id: str, received: str | None) -> F.Column:
        arrival = F.col(received) if received else F.lit(None)
        times = F.col(moment).cast("timestamp_ntz").alias("moment"), arrival.cast("timestamp_ntz").alias("received_at")
        return F.struct(times[0], F.col(row_id).cast("long").alias("row_id"), times[1])

    sites, feed = (read_table(spark, data_dir, name) for name in ("site_readings", "sensor_feed"))
    return reshape.with_ids(
        reshape.union_sources(
            [
                reshape.to_long(sites, SITE_READINGS, 0, age("reading_date", "reading_id", None)),
                reshape.to_long(feed, SENSOR_FEED, 1, age("ts", "event_id", "received_at")),
            ]
        )
    )


def build_dataset_from_sources(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """A dataset of the site readings and the sensor feed that passes every error check.

    Of records that share a key the latest counts: by the moment measured, then
    the row's id, its arrival and its value. All others are written to
    ``dest/set_aside``. The check report is written to ``dest/report``.
    """
    dest = dest or run_folder(spark, "build-dataset")
    rows = _aged_rows(spark, data_dir).drop("entity_description").withColumn("reason", merging.record_fault())
    ranked = staged(merging.preferred_records(rows, ["_age", "record_value"], ["reason"]), "ranked-rows")
    latest = F.col("reason").isNull() & F.col("preferred")
    aside = ranked.where(~latest).withColumn("reason", F.coalesce("reason", F.lit("later_row_preferred")))
    aside.drop("preferred", "_part").write.mode("errorifexists").parquet(f"{dest}/set_aside")
    long = ranked.where(latest).drop("_age", "reason", "preferred")
    tables = reshape.build_tables(long.withColumn("attribute_name", F.lower("attribute_name")), site_descriptions(spark, data_dir))
    validate_and_write(tables, dest, raise_on_error=True)
    return _flattened(long)


BUILD_DATASET_FROM_SOURCES_SQL = f"""WITH rows AS (
  SELECT l.datetime, entity_name, attribute_name, value_kind, value_num, value_text, reading_date AS moment, row_id, NULL::TIMESTAMP AS received_at
  FROM ({_SITE_WIDE_SQL}) l JOIN site_readings s ON s.reading_id = l.row_id
  UNION ALL SELECT strftime(ts, '%Y-%m-%d %H:%M:%S'), device, metric, 'float', value, NULL, ts, event_id, received_at
  FROM sensor_feed WHERE value IS NOT NULL AND NOT isnan(value)),
keyed AS (SELECT *, CAST(CAST(md5('entity:' || entity_name) AS UUID) AS VARCHAR) AS entity_uuid,
  CAST(CAST(md5('attribute:' || lower(attribute_name)) AS UUID) AS VARCHAR) AS attribute_uuid FROM rows WHERE datetime IS NOT NULL)
SELECT datetime, entity_uuid, attribute_uuid, value_kind, value_num, value_text FROM keyed
QUALIFY row_number() OVER (PARTITION BY datetime, entity_uuid, attribute_uuid ORDER BY moment DESC NULLS LAST, row_id DESC,
  received_at DESC NULLS LAST, value_kind DESC, value_num DESC NULLS LAST, value_text DESC NULLS LAST) = 1"""
