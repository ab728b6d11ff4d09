"""Turn sources into one validated dataset, and validate entity, attribute and record tables.

``transform`` reshapes each source by the transformation its key names (a
``SourceMapping`` or a ``ChunkFunction``), unions the long rows of all
sources, builds the three tables and validates them once, as one job.
``validate_tables`` runs the same checks on tables built elsewhere.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eavtide.functions.values import flatten_value, value_is_present
from eavtide.operators import checks, reshape
from eavtide.operators.lookup import Dataset
from eavtide.operators.reshape import SourceMapping
from eavtide.sources.files import Source
from eavtide.workspace import checkpointed, run_folder

REQUIRED = {
    "entity": ("entity_uuid", "entity_name", "entity_description"),
    "attribute": ("attribute_uuid", "attribute_name", "attribute_description"),
    "record": ("datetime", "entity_uuid", "attribute_uuid", "record_value"),
}


class ValidationFailed(ValueError):
    """An error check found violations; ``report`` holds every check's count."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class ChunkFunction:
    """A pandas function applied to each chunk of a source, in the order of ``order``."""

    function: Callable[[pd.DataFrame], pd.DataFrame]
    order: str
    chunk_rows: int = reshape.CHUNK_ROWS


@dataclass(frozen=True)
class ValidatedTables:
    report: DataFrame  # step, check, severity, violations
    dataset: Dataset  # cleaned tables; ``order`` column is ``_ord``


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Column names lower-cased, leaving the input DataFrame as it is."""
    return df.toDF(*[c.lower() for c in df.columns])


def require_columns(df: DataFrame, table: str, keep: Sequence[str] = ()) -> DataFrame:
    """The required columns of a table in fixed order (plus ``keep``); a missing one raises KeyError."""
    missing = [c for c in REQUIRED[table] if c not in df.columns]
    if missing:
        raise KeyError(f"the {table} table needs columns {', '.join(REQUIRED[table])}; missing {', '.join(missing)}")
    return df.select(*REQUIRED[table], *[c for c in keep if c in df.columns])


def _with_order(df: DataFrame, order: Sequence[str] | None) -> tuple[DataFrame, list[str]]:
    if order:
        return df, list(order)
    # No order given: number rows by file, place in the file and row as read, and freeze the numbering.
    place = F.struct(F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id())
    return checkpointed(df.withColumn("_ord", place)), ["_ord"]


def _tagged_values(record: DataFrame) -> DataFrame:
    """Records with text datetimes and tagged values, whatever types the columns have."""
    kind = record.schema["record_value"].dataType
    if not (isinstance(kind, StructType) and "kind" in kind.fieldNames()):
        record = record.withColumn("record_value", reshape.tag_value("record_value", kind))
    return record.withColumn("datetime", reshape.datetime_text(record, "datetime"))


def validate_tables(
    entity: DataFrame,
    attribute: DataFrame,
    record: DataFrame,
    entity_order: Sequence[str] | None = None,
    attribute_order: Sequence[str] | None = None,
    raise_on_error: bool = True,
) -> ValidatedTables:
    """Check three tables as one job and return the report and the cleaned tables.

    Column names are matched case-insensitively and extra columns dropped.
    Dimension rows keep their first occurrence in ``*_order`` (file name
    and place in the file when not given). Dates, timestamps and numbers in
    ``datetime`` become text, and plain typed ``record_value`` columns tagged values. With ``raise_on_error`` the first failing error
    check, by step and check order, raises ``ValidationFailed``.
    """
    e = require_columns(lowercase_columns(entity), "entity", entity_order or ())
    a = require_columns(lowercase_columns(attribute), "attribute", attribute_order or ())
    r = _tagged_values(require_columns(lowercase_columns(record), "record"))
    e, e_order = _with_order(e, entity_order)
    a, a_order = _with_order(a, attribute_order)
    job = F.lit(0).cast("long").alias("job_id")
    result = checks.check_jobs(
        e.select(job, *e.columns), a.select(job, *a.columns), r.select(job, *r.columns),
        entity_order=e_order, attribute_order=a_order,
    )
    report = result.counts.select("step", "check", "severity", "violations")
    if raise_on_error:
        first = checks.failed_jobs(result.counts).collect()
        if first:
            raise ValidationFailed(f"check {first[0]['first_check']} failed with {first[0]['violations']} violations", report)
    ent = result.entities.select(
        F.col("_cuuid").alias("entity_uuid"), "entity_name",
        F.coalesce(F.col("entity_description").cast("string"), F.lit("")).alias("entity_description"),
        F.struct(*e_order).alias("_ord"),
    )
    att = result.attributes.select(
        F.col("_cuuid").alias("attribute_uuid"), F.lower("attribute_name").alias("attribute_name"),
        F.coalesce(F.col("attribute_description").cast("string"), F.lit("")).alias("attribute_description"),
        F.struct(*a_order).alias("_ord"),
    )
    rec = result.records.select(
        "datetime", F.col("_ce").alias("entity_uuid"), F.col("_ca").alias("attribute_uuid"), "record_value"
    )
    return ValidatedTables(report, Dataset(ent, att, rec, order="_ord"))


def judge_records(record: DataFrame, dest: str | None = None) -> DataFrame:
    """Records of a table built elsewhere as dataset records, each with its ``error``.

    ``datetime`` may be a date, a timestamp or text, ``record_value`` any plain
    type; further columns stay in front. Rows without a value are left out. The
    error is ``record_key_null`` or, for all rows that share a key,
    ``record_key_repeat``. ``dest/status`` says whether the table passed: it
    fails with any error, and with a null key even where there is no value.
    """
    dest = dest or run_folder(record.sparkSession, "judge-records")
    key = list(checks.RECORD_KEY)
    others = [c for c in record.columns if c not in (*key, "record_value")]
    rows = _tagged_values(record)
    null_key = F.greatest(*[F.col(c).isNull() for c in key])
    repeated = checks.repeated_keys(rows.where(~null_key), group=()).select(*key, F.lit(True).alias("_repeated"))
    judged = rows.join(repeated, key, "left").withColumn(
        "error", F.when(null_key, "record_key_null").when(F.col("_repeated"), "record_key_repeat")
    )
    faults = judged.agg(F.count_if(null_key).alias("null_keys"), F.count_if(F.col("_repeated") & value_is_present("record_value")).alias("repeated_keys"))
    status = F.when(F.col("null_keys") + F.col("repeated_keys") > 0, "failed").otherwise("passed").alias("status")
    faults.select(status, "null_keys", "repeated_keys").write.mode("errorifexists").parquet(f"{dest}/status")
    return judged.where(value_is_present("record_value")).select(*others, *key, *flatten_value("record_value"), "error")


def transform(
    spark: SparkSession,
    sources: Sequence[Source],
    transformations: dict[str, SourceMapping | ChunkFunction],
    raise_on_error: bool = True,
) -> ValidatedTables:
    """Reshape every source by its key, union them and validate the result once."""
    if not sources:
        raise ValueError("at least one source is needed")
    if not all(isinstance(s, Source) for s in sources):
        raise ValueError("every input must be a Source")
    parts = []
    for i, source in enumerate(sources):
        if source.transformation_key not in transformations:
            raise KeyError(f"no transformation named {source.transformation_key!r}")
        spec = transformations[source.transformation_key]
        df = source.load(spark)
        if isinstance(spec, ChunkFunction):
            parts.append(reshape.chunk_long_rows(df, spec.order, spec.function, spec.chunk_rows, i))
        else:
            parts.append(reshape.to_long(df, spec, i))
    tables = reshape.build_tables(reshape.union_sources(parts))
    position = ["source_index", "chunk_no", "row_no"]
    return validate_tables(
        tables.entity, tables.attribute, tables.record.drop(*position),
        entity_order=position, attribute_order=position, raise_on_error=raise_on_error,
    )
