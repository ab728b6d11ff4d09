"""Lookup and query jobs over the stored dataset (``ds_entity``, ``ds_attribute``, ``ds_record``).

Each job takes (spark, data_dir) and returns a DataFrame; record values are
flattened to (value_kind, value_num, value_text). The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; the
tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eavtide.functions.values import flatten_value
from eavtide.operators.lookup import RESULT_COLUMNS, Dataset
from eavtide.sources.tables import read_stored

# DuckDB text of the flattened value of ``record_value``.
FLAT_VALUE_SQL = """record_value.kind AS value_kind,
  CASE record_value.kind WHEN 'float' THEN record_value.f
       WHEN 'int' THEN CAST(record_value.i AS DOUBLE) END AS value_num,
  CASE WHEN record_value.kind IN ('str', 'unsupported') THEN record_value.s
       WHEN record_value.kind = 'bool' THEN CASE WHEN record_value.b THEN 'true'
            WHEN NOT record_value.b THEN 'false' END
       WHEN record_value.kind = 'bytes' THEN upper(hex(record_value.bin))
       WHEN record_value.kind = 'list' THEN record_value.list_json END AS value_text"""

_JOINED_SQL = f"""SELECT r.datetime, e.entity_name, a.attribute_name, {FLAT_VALUE_SQL.replace('record_value', 'r.record_value')}
FROM ds_record r JOIN ds_entity e ON r.entity_uuid = e.entity_uuid
JOIN ds_attribute a ON r.attribute_uuid = a.attribute_uuid"""

HOT_ENTITY = "Marrowgate Central Gauge"


def load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    t = read_stored(spark, data_dir)
    return Dataset(t.entity, t.attribute, t.record, order="seq")


def flat_result(df: DataFrame) -> DataFrame:
    """Query rows with the value flattened to three plain columns."""
    keep = [c for c in df.columns if c != "record_value"]
    return df.select(*keep, *flatten_value("record_value"))


# ---- resolve ---------------------------------------------------------------

RESOLVE_ENTITY_NAME_SQL = f"""SELECT '{HOT_ENTITY}' AS entity_name, arg_min(entity_uuid, seq) AS entity_uuid
FROM ds_entity WHERE entity_name = '{HOT_ENTITY}'"""


def resolve_entity_name(spark: SparkSession, data_dir: str, term: str = HOT_ENTITY) -> DataFrame:
    """The id of the first stored entity row with exactly this name; an unknown name raises."""
    ds = load_dataset(spark, data_dir)
    return spark.createDataFrame([(term, ds.entity_id(term))], "entity_name string, entity_uuid string")


RESOLVE_ATTRIBUTE_NAME_SQL = """SELECT 'flow_rate_lps' AS attribute_name, arg_min(attribute_uuid, seq) AS attribute_uuid
FROM ds_attribute WHERE attribute_name = 'flow_rate_lps'"""


def resolve_attribute_name(spark: SparkSession, data_dir: str, term: str = "flow_rate_lps") -> DataFrame:
    """The id of the first stored attribute row with exactly this name; the term is not lower-cased."""
    ds = load_dataset(spark, data_dir)
    return spark.createDataFrame([(term, ds.attribute_id(term))], "attribute_name string, attribute_uuid string")


# ---- describe ----------------------------------------------------------------

DESCRIBE_ENTITY_SQL = f"""SELECT a.attribute_name, {FLAT_VALUE_SQL.replace('record_value', 'r.record_value')}
FROM ds_record r JOIN ds_attribute a ON r.attribute_uuid = a.attribute_uuid
WHERE r.entity_uuid = (SELECT arg_min(entity_uuid, seq) FROM ds_entity WHERE entity_name = '{HOT_ENTITY}')"""


def describe_entity(spark: SparkSession, data_dir: str, entity_name: str = HOT_ENTITY) -> DataFrame:
    """Attribute names and values of one entity, its id given upper-case in braces."""
    ds = load_dataset(spark, data_dir)
    spelled = "{" + ds.entity_id(entity_name).upper() + "}"
    return flat_result(ds.describe_entity(spelled))


DESCRIBE_ATTRIBUTE_SQL = f"""SELECT e.entity_name, {FLAT_VALUE_SQL.replace('record_value', 'r.record_value')}
FROM ds_record r JOIN ds_entity e ON r.entity_uuid = e.entity_uuid
WHERE r.attribute_uuid = (SELECT arg_min(attribute_uuid, seq) FROM ds_attribute WHERE attribute_name = 'ph')"""


def describe_attribute(spark: SparkSession, data_dir: str, attribute_name: str = "ph") -> DataFrame:
    """Entity names and values of one attribute, its id given as a ``urn:uuid:`` spelling."""
    ds = load_dataset(spark, data_dir)
    return flat_result(ds.describe_attribute("urn:uuid:" + ds.attribute_id(attribute_name)))


ENTITIES_WITH_ATTRIBUTE_SQL = """SELECT e.entity_uuid, e.entity_name FROM ds_entity e
WHERE e.entity_uuid IN (SELECT entity_uuid FROM ds_record WHERE attribute_uuid =
  (SELECT arg_min(attribute_uuid, seq) FROM ds_attribute WHERE attribute_name = 'inspection_grade'))"""


def entities_with_attribute(spark: SparkSession, data_dir: str, attribute_name: str = "inspection_grade") -> DataFrame:
    """Entity rows with at least one record of the named attribute."""
    return load_dataset(spark, data_dir).entities_with_attribute(attribute_name)


# ---- listings ------------------------------------------------------------------

LIST_ENTITIES_SQL = "SELECT entity_name, entity_description FROM ds_entity"
LIST_ATTRIBUTES_SQL = "SELECT attribute_name, attribute_description FROM ds_attribute"
LIST_VALUES_SQL = f"SELECT {FLAT_VALUE_SQL} FROM ds_record"


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).list_entities()


def list_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_dataset(spark, data_dir).list_attributes()


def list_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_result(load_dataset(spark, data_dir).list_values())


# ---- queries ---------------------------------------------------------------------

def _first_entity_sql(name_sql: str) -> str:
    return f"(SELECT arg_min(entity_uuid, seq) FROM ds_entity WHERE entity_name = {name_sql})"


def _first_attribute_sql(name_sql: str) -> str:
    return f"(SELECT arg_min(attribute_uuid, seq) FROM ds_attribute WHERE attribute_name = {name_sql})"


QUERY_ENTITY_NAME_SQL = f"{_JOINED_SQL}\nWHERE r.entity_uuid = {_first_entity_sql(repr(HOT_ENTITY))}"


def query_entity_name(spark: SparkSession, data_dir: str, entity: str = HOT_ENTITY) -> DataFrame:
    """Records of one entity given by name."""
    return flat_result(load_dataset(spark, data_dir).query(entity=entity))


QUERY_ENTITY_UUID_SQL = QUERY_ENTITY_NAME_SQL


def query_entity_uuid(spark: SparkSession, data_dir: str, entity_name: str = HOT_ENTITY) -> DataFrame:
    """Records of one entity given by id; the id is passed upper-case and compared canonically."""
    ds = load_dataset(spark, data_dir)
    return flat_result(ds.query(entity_id=ds.entity_id(entity_name).upper()))


QUERY_ENTITY_LIST_SQL = f"""{_JOINED_SQL}
WHERE r.entity_uuid IN (SELECT arg_min(entity_uuid, seq) FROM ds_entity
  WHERE entity_name IN (SELECT '{HOT_ENTITY}' UNION ALL
                        SELECT entity_name FROM (SELECT entity_name FROM ds_entity ORDER BY seq LIMIT 2))
  GROUP BY entity_name)"""


def query_entity_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of several entities by name: the hot gauge, the two first stored entities, the gauge again."""
    ds = load_dataset(spark, data_dir)
    first_two = [r["entity_name"] for r in ds.entity.orderBy("seq").select("entity_name").limit(2).collect()]
    return flat_result(ds.query(entity=[HOT_ENTITY, *first_two, HOT_ENTITY]))


QUERY_ATTRIBUTE_NAME_SQL = f"{_JOINED_SQL}\nWHERE r.attribute_uuid = {_first_attribute_sql(repr('level_m'))}"


def query_attribute_name(spark: SparkSession, data_dir: str, attribute: str = "level_m") -> DataFrame:
    """Records of one attribute given by name."""
    return flat_result(load_dataset(spark, data_dir).query(attribute=attribute))


QUERY_ATTRIBUTE_UUID_SQL = f"{_JOINED_SQL}\nWHERE r.attribute_uuid = {_first_attribute_sql(repr('ph'))}"


def query_attribute_uuid(spark: SparkSession, data_dir: str, attribute_name: str = "ph") -> DataFrame:
    """Records of one attribute given by id; the id is passed without hyphens."""
    ds = load_dataset(spark, data_dir)
    return flat_result(ds.query(attribute_id=ds.attribute_id(attribute_name).replace("-", "")))


QUERY_ATTRIBUTE_LIST_SQL = f"""{_JOINED_SQL}
WHERE r.attribute_uuid IN (SELECT arg_min(attribute_uuid, seq) FROM ds_attribute
  WHERE attribute_name IN ('ph', 'status') GROUP BY attribute_name)"""


def query_attribute_list(spark: SparkSession, data_dir: str, attributes: tuple[str, ...] = ("ph", "status", "ph")) -> DataFrame:
    """Records of several attributes by name; a repeated name adds no rows."""
    return flat_result(load_dataset(spark, data_dir).query(attribute=list(attributes)))


QUERY_AFTER_SQL = f"{_JOINED_SQL}\nWHERE r.datetime > '2024-06'"


def query_after(spark: SparkSession, data_dir: str, after_date: str = "2024-06") -> DataFrame:
    """Records dated strictly after a bound, compared as text."""
    return flat_result(load_dataset(spark, data_dir).query(after_date=after_date))


QUERY_BEFORE_SQL = f"{_JOINED_SQL}\nWHERE r.datetime < '2023-02'"


def query_before(spark: SparkSession, data_dir: str, before_date: str = "2023-02") -> DataFrame:
    """Records dated strictly before a bound, compared as text."""
    return flat_result(load_dataset(spark, data_dir).query(before_date=before_date))


QUERY_COMBINED_SQL = f"""{_JOINED_SQL}
WHERE r.entity_uuid = {_first_entity_sql(repr(HOT_ENTITY))}
  AND r.attribute_uuid = {_first_attribute_sql(repr('level_m'))}
  AND r.datetime > '2024' AND r.datetime < '2024-07'"""


def query_combined(
    spark: SparkSession,
    data_dir: str,
    entities: tuple[str, ...] = (HOT_ENTITY,),
    attribute: str = "level_m",
    after_date: str = "2024",
    before_date: str = "2024-07",
) -> DataFrame:
    """Flagship: records of chosen entities and one attribute between two text bounds."""
    ds = load_dataset(spark, data_dir)
    return flat_result(
        ds.query(entity=list(entities), attribute=attribute, after_date=after_date, before_date=before_date)
    )


QUERY_DENORMALIZE_SQL = _JOINED_SQL


def query_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with entity and attribute names in place of ids."""
    ds = load_dataset(spark, data_dir)
    return flat_result(ds.denormalize(ds.record).select(*RESULT_COLUMNS))


__all__ = [
    "describe_attribute",
    "describe_entity",
    "entities_with_attribute",
    "list_attributes",
    "list_entities",
    "list_values",
    "query_after",
    "query_attribute_list",
    "query_attribute_name",
    "query_attribute_uuid",
    "query_before",
    "query_combined",
    "query_denormalize",
    "query_entity_list",
    "query_entity_name",
    "query_entity_uuid",
    "resolve_attribute_name",
    "resolve_entity_name",
]
