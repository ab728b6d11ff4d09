"""Reshape sources into entity, attribute and record tables.

A ``SourceMapping`` names which columns hold the entity, the datetime and the
values. Wide sources list value columns and are unpivoted; long sources name
an attribute column and a value column. Every value is tagged with its kind
before the unpivot or union, so columns of different types share one
struct column without coercion.

Ids are derived from names (md5 of ``entity:`` + name and ``attribute:`` +
lower-cased name, written 8-4-4-4-12), so sources, chunks and retries agree
on ids without a lookup. Nothing is aggregated: repeated keys reach the
record checks as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavtide.functions.datetimes import render_datetime
from eavtide.functions.uuids import name_uuid
from eavtide.functions.values import VALUE_TYPE, tag_kind, tag_value, value_is_present
from eavtide.operators.chunks import CHUNK_ROWS, assign_chunks

_KIND_TYPES = {
    "float": T.DoubleType(),
    "int": T.LongType(),
    "str": T.StringType(),
    "bool": T.BooleanType(),
    "bytes": T.BinaryType(),
}

LONG_COLUMNS = ("_source", "_part", "_row", "datetime", "entity_name", "entity_description", "attribute_name", "record_value")


@dataclass(frozen=True)
class SourceMapping:
    """How one source becomes long rows.

    ``values`` maps value columns of a wide source to a kind (``float``,
    ``int``, ``str``, ``bool``, ``bytes``, ``list``) or to None to take the
    kind from the column type. A long source instead sets ``attribute`` and
    ``value`` (and optionally ``value_kind``). ``order`` is a column giving
    the source's row order, within ``part`` (a file or chunk number) where one
    is named; ``datetime_pattern`` renders date and timestamp
    columns as text at the wanted precision; without it dates show days and
    timestamps all they hold.
    """

    entity: str
    datetime: str
    order: str
    values: dict[str, str | None] = field(default_factory=dict)
    attribute: str | None = None
    value: str | None = None
    value_kind: str | None = None
    description: str | None = None
    part: str | None = None
    datetime_pattern: str | None = None

    def __post_init__(self):
        wide = bool(self.values)
        long = self.attribute is not None and self.value is not None
        if wide == long:
            raise ValueError("a mapping names either value columns (wide) or an attribute and a value column (long)")


def datetime_text(df: DataFrame, column: str, pattern: str | None = None):
    """A datetime column as text: dates and timestamps by the pattern or in full, all else as written."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType) and pattern is None:
        return F.col(column).cast("string")
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return render_datetime(column, pattern)
    return F.col(column).cast("string")


def _tagged(df: DataFrame, column: str, kind: str | None):
    dtype = df.schema[column].dataType
    if kind is None:
        return tag_value(column, dtype)
    if kind == "list":
        return tag_kind(column, "list")
    target = _KIND_TYPES[kind]
    col = F.col(column) if dtype == target else F.col(column).try_cast(target)
    return tag_kind(col, kind)


def to_long(df: DataFrame, mapping: SourceMapping, source_index: int = 0, age: Column | None = None) -> DataFrame:
    """One row per source row and value column (or per long row) whose value is present.

    ``age`` is carried along as the column ``_age``: of rows that repeat a record key, it tells the latest.
    """
    base = [
        F.lit(source_index).cast("int").alias("_source"),
        (F.col(mapping.part) if mapping.part else F.lit(0)).cast("long").alias("_part"),
        F.col(mapping.order).cast("long").alias("_row"),
        datetime_text(df, mapping.datetime, mapping.datetime_pattern).alias("datetime"),
        F.col(mapping.entity).cast("string").alias("entity_name"),
        (F.col(mapping.description).cast("string") if mapping.description else F.lit(None).cast("string")).alias(
            "entity_description"
        ),
    ]
    extra = [] if age is None else ["_age"]
    if extra:
        base.append(age.alias("_age"))
    if mapping.values:
        names = list(mapping.values)
        tagged = df.select(*base, *[_tagged(df, c, k).alias(c) for c, k in mapping.values.items()])
        ids = ["_source", "_part", "_row", "datetime", "entity_name", "entity_description", *extra]
        long = tagged.unpivot(ids, names, "attribute_name", "record_value")
    else:
        long = df.select(
            *base,
            F.col(mapping.attribute).cast("string").alias("attribute_name"),
            _tagged(df, mapping.value, mapping.value_kind).alias("record_value"),
        )
    return long.where(value_is_present("record_value")).select(*LONG_COLUMNS, *extra)


@dataclass(frozen=True)
class ReshapedTables:
    """Raw reshape output in the layout of per-job output tables (position = source, chunk or file, row)."""

    entity: DataFrame
    attribute: DataFrame
    record: DataFrame


def _position(df: DataFrame) -> list:
    return [
        F.col("_source").alias("source_index"),
        F.col("_part").alias("chunk_no"),
        F.col("_row").alias("row_no"),
    ]


def with_ids(long: DataFrame) -> DataFrame:
    """Long rows with their name-derived ``entity_uuid`` and ``attribute_uuid``."""
    if "entity_uuid" in long.columns:
        return long
    return long.withColumns(
        {
            "entity_uuid": name_uuid("entity:", "entity_name"),
            "attribute_uuid": name_uuid("attribute:", F.lower("attribute_name")),
        }
    )


def _first_places(long: DataFrame, *name: str) -> DataFrame:
    """Each name with the place ``o`` of its first row.

    The first row of each part comes from a hash aggregate over plain numbers; a
    minimum over whole places would first sort all rows of a task by name.
    """
    parts = long.groupBy(*name, "_source", "_part").agg(F.min("_row").alias("_row"))
    return parts.groupBy(*name).agg(F.min(F.struct("_source", "_part", "_row")).alias("o"))


def build_tables(long: DataFrame, descriptions: DataFrame | None = None) -> ReshapedTables:
    """Split long rows into entity, attribute and record tables with name-derived ids.

    One entity row per distinct name among the records, with its first
    non-null description by row order (from ``descriptions`` when given,
    which holds ``_source, _part, _row, entity_name, entity_description``), else
    ''. One attribute row per distinct name as given, description ''.
    """
    long = with_ids(long)
    desc_rows = descriptions if descriptions is not None else long
    first_desc = (
        desc_rows.where(F.col("entity_description").isNotNull())
        .groupBy("entity_name")
        .agg(F.min(F.struct("_source", "_part", "_row", "entity_description")).alias("d"))
        .select("entity_name", F.col("d.entity_description").alias("entity_description"))
    )
    entity = (
        _first_places(long, "entity_name", "entity_uuid")
        .join(first_desc, "entity_name", "left")
        .select(
            "entity_uuid",
            "entity_name",
            F.coalesce("entity_description", F.lit("")).alias("entity_description"),
            F.col("o._source").alias("source_index"),
            F.col("o._part").alias("chunk_no"),
            F.col("o._row").alias("row_no"),
        )
    )
    attribute = _first_places(long, "attribute_name", "attribute_uuid").select(
        "attribute_uuid",
        "attribute_name",
        F.lit("").alias("attribute_description"),
        F.col("o._source").alias("source_index"),
        F.col("o._part").alias("chunk_no"),
        F.col("o._row").alias("row_no"),
    )
    record = long.select("datetime", "entity_uuid", "attribute_uuid", "record_value", *_position(long))
    return ReshapedTables(entity, attribute, record)


def source_key_conflicts(df: DataFrame, site: str, date: str, row_id: str, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Rows sharing a (site, day) that would repeat a record key, with their ids sorted.

    Keys are counted first (a partial aggregate); only rows of repeated keys
    are then gathered into lists.
    """
    keyed = df.where(F.col(date).isNotNull()).select(
        F.col(site).alias("site_name"), render_datetime(date, pattern).alias("day"), F.col(row_id).alias("_id")
    )
    repeated = keyed.groupBy("site_name", "day").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)
    return (
        keyed.join(repeated.select("site_name", "day"), ["site_name", "day"], "left_semi")
        .groupBy("site_name", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("_id")).alias("reading_ids"))
    )


# ---- per-chunk user functions ---------------------------------------------------------

CHUNK_OUTPUT_SCHEMA = (
    "chunk_no int, row_no long, datetime string, entity_name string, entity_description string, "
    "attribute_name string, value_kind string, value_num double, value_text string"
)


def value_from_flat(kind, num, text):
    """Build the tagged value from flat (kind, number, text) columns returned by a chunk function."""
    k = F.col(kind)
    n = F.col(num)
    t = F.col(text)
    parts = {
        "kind": k,
        "f": F.when(k == "float", n),
        "i": F.when(k == "int", n.cast("long")),
        "s": F.when(k.isin("str", "unsupported"), t),
        "b": F.when(k == "bool", F.lower(t) == "true"),
        "bin": F.when(k == "bytes", F.unhex(t)),
        "list_json": F.when(k == "list", t),
    }
    struct = F.struct(*[parts[f.name].cast(f.dataType).alias(f.name) for f in VALUE_TYPE.fields])
    return F.when(k.isNotNull(), struct)


def transform_chunks(
    df: DataFrame,
    order: str,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    chunk_rows: int = CHUNK_ROWS,
    source_index: int = 0,
) -> ReshapedTables:
    """Cut a source into chunks in row order, apply ``function`` to each chunk, and split its output."""
    return build_tables(chunk_long_rows(df, order, function, chunk_rows, source_index))


def chunk_long_rows(
    df: DataFrame,
    order: str,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    chunk_rows: int = CHUNK_ROWS,
    source_index: int = 0,
) -> DataFrame:
    """Long rows from applying ``function`` to each chunk of a source cut in row order.

    Each chunk (at most ``chunk_rows`` rows) is one pandas DataFrame handed to
    ``function`` on an executor; it returns long rows with the columns of
    ``CHUNK_OUTPUT_SCHEMA``. The chunk number is always the input's; rows
    without a ``row_no`` are numbered as returned. Chunks are bounded, so no group outgrows a task.
    """
    chunked = assign_chunks(df, [order], chunk_rows)
    flat = chunked.groupBy("chunk_no").applyInPandas(lambda chunk: chunk_output(function, chunk), CHUNK_OUTPUT_SCHEMA)
    return typed_long_rows(flat, F.lit(source_index))


def chunk_output(function: Callable[[pd.DataFrame], pd.DataFrame], chunk: pd.DataFrame) -> pd.DataFrame:
    """What ``function`` returns for one chunk, with all columns of ``CHUNK_OUTPUT_SCHEMA``."""
    result = function(chunk.sort_values("row_no").reset_index(drop=True))
    result = result.assign(chunk_no=int(chunk["chunk_no"].iloc[0]) if len(chunk) else 0)
    if "row_no" not in result:
        result["row_no"] = range(len(result))
    names = [f.strip().split(" ")[0] for f in CHUNK_OUTPUT_SCHEMA.split(",")]
    return result.assign(**{name: None for name in names if name not in result})[names]


def typed_long_rows(flat: DataFrame, source_index: Column) -> DataFrame:
    """Long rows with tagged values from the flat output of chunk functions, those without a value dropped."""
    rows = flat.select(
        source_index.cast("int").alias("_source"),
        F.col("chunk_no").cast("long").alias("_part"),
        F.col("row_no").alias("_row"),
        "datetime",
        "entity_name",
        "entity_description",
        "attribute_name",
        value_from_flat("value_kind", "value_num", "value_text").alias("record_value"),
    ).where(value_is_present("record_value"))
    return rows.select(*LONG_COLUMNS)


def melt_site_readings(pdf: pd.DataFrame) -> pd.DataFrame:
    """Chunk function for wide site readings: one long row per reading and present measurement."""
    specs = (("level_m", "float"), ("visitor_count", "int"), ("status", "str"), ("is_online", "bool"), ("tags", "list"))
    day = pd.to_datetime(pdf["reading_date"]).dt.strftime("%Y-%m-%d")
    note = pdf["site_note"] if "site_note" in pdf else pd.Series([None] * len(pdf), index=pdf.index, dtype="object")
    frames = []
    for column, kind in specs:
        values = pdf[column]
        keep = values.notna()
        n = int(keep.sum())
        if n == 0:
            continue
        numeric = kind in ("float", "int")
        if kind == "bool":
            text = values[keep].map(lambda v: "true" if v else "false")
        elif kind == "list":
            text = values[keep].map(lambda v: json.dumps(list(v), ensure_ascii=False, separators=(",", ":")))
        elif kind == "str":
            text = values[keep].astype("object")
        else:
            text = pd.Series([None] * n, index=values[keep].index, dtype="object")
        frames.append(
            pd.DataFrame(
                {
                    "row_no": pdf["row_no"][keep],
                    "datetime": day[keep],
                    "entity_name": pdf["site_name"][keep],
                    "entity_description": note[keep],
                    "attribute_name": column,
                    "value_kind": kind,
                    "value_num": values[keep].astype("float64") if numeric else float("nan"),
                    "value_text": text,
                }
            )
        )
    columns = ["row_no", "datetime", "entity_name", "entity_description", "attribute_name", "value_kind", "value_num", "value_text"]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=columns)


# Transformation keys known to this library, each naming a chunk function.
CHUNK_FUNCTIONS: dict[str, Callable[[pd.DataFrame], pd.DataFrame]] = {
    "site-readings-melt-v1": melt_site_readings,
}


def union_sources(parts: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of long rows from several sources, aligned by name."""
    if not parts:
        raise ValueError("at least one source is needed")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
