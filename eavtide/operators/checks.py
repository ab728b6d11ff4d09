"""Data-quality checks and validation of raw reshape output, per transform job.

Each check returns a DataFrame of violations, or counts them per job; a job
fails when any error-severity check has violations, and warnings never
fail it. Every check is an aggregate or an anti join over pre-aggregated
keys, so no job, entity or attribute is gathered into one task.

Check steps, in the order errors are reported:

1. entity table:    entity_uuid_null, entity_name_null (errors), entity_uuid_repeat,
                    entity_name_repeat (warnings), entity_uuid_invalid (error)
2. attribute table: the same with ``attribute_``
3. record table:    record_key_null, record_key_repeat, datetime_format,
                    record_uuid_invalid, value_type (errors)
4. references:      orphan_entity, orphan_attribute, unused_entity (errors),
                    unused_attribute (warning)
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.functions.datetimes import has_datetime_shape
from eavtide.functions.uuids import canonical_uuid
from eavtide.functions.values import ALLOWED_KINDS, value_is_null, value_is_present
from eavtide.operators.dedup import POSITION
from eavtide.workspace import broadcast_if_bounded, checkpointed

ERROR = "error"
WARNING = "warning"

# (step, check, severity) in report order.
CHECKS: tuple[tuple[int, str, str], ...] = (
    (1, "entity_uuid_null", ERROR),
    (1, "entity_name_null", ERROR),
    (1, "entity_uuid_repeat", WARNING),
    (1, "entity_name_repeat", WARNING),
    (1, "entity_uuid_invalid", ERROR),
    (2, "attribute_uuid_null", ERROR),
    (2, "attribute_name_null", ERROR),
    (2, "attribute_uuid_repeat", WARNING),
    (2, "attribute_name_repeat", WARNING),
    (2, "attribute_uuid_invalid", ERROR),
    (3, "record_key_null", ERROR),
    (3, "record_key_repeat", ERROR),
    (3, "datetime_format", ERROR),
    (3, "record_uuid_invalid", ERROR),
    (3, "value_type", ERROR),
    (4, "orphan_entity", ERROR),
    (4, "orphan_attribute", ERROR),
    (4, "unused_entity", ERROR),
    (4, "unused_attribute", WARNING),
)
CHECK_ORDER = {name: i for i, (_, name, _) in enumerate(CHECKS)}
REFERENCE_STEP = 4
RECORD_KEY = ("datetime", "entity_uuid", "attribute_uuid")
ENTITY_CHECKS = ("entity_uuid_null", "entity_name_null", "entity_uuid_invalid")
ATTRIBUTE_CHECKS = ("attribute_uuid_null", "attribute_name_null", "attribute_uuid_invalid")
RECORD_CHECKS = ("record_key_null", "record_key_repeat", "datetime_format", "record_uuid_invalid", "value_type")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


# ---- row-level listings -------------------------------------------------------


def null_columns(df: DataFrame, columns: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """One row per input row and listed column that is null, naming the column; one scan."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    hits = F.filter(names, lambda x: x.isNotNull())
    return df.select(*keep, F.explode(hits).alias("column_name"))


def bad_datetimes(record: DataFrame) -> DataFrame:
    """Records with a present value and a non-null datetime outside the five allowed shapes."""
    return record.where(
        value_is_present("record_value") & F.col("datetime").isNotNull() & ~has_datetime_shape("datetime")
    )


def unsupported_values(record: DataFrame) -> DataFrame:
    """Records with a present value of a kind outside float, int, str, bool, bytes and list."""
    return record.where(value_is_present("record_value") & ~F.col("record_value.kind").isin(*ALLOWED_KINDS))


def repeated_keys(record: DataFrame, group: Sequence[str] = ("job_id",)) -> DataFrame:
    """Record keys, as spelled, held by two or more rows with a present value (nulls compare equal)."""
    return (
        record.where(value_is_present("record_value"))
        .groupBy(*group, *RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def uuid_spellings(columns: Sequence[DataFrame]) -> DataFrame:
    """Every distinct non-null uuid spelling among single-column DataFrames, canonicalised."""
    texts = None
    for df in columns:
        one = df.toDF("raw_uuid").where(F.col("raw_uuid").isNotNull()).distinct()
        texts = one if texts is None else texts.unionByName(one)
    return texts.distinct().select(
        "raw_uuid",
        canonical_uuid("raw_uuid").alias("canonical_uuid"),
        canonical_uuid("raw_uuid").isNotNull().alias("valid"),
    )


# ---- per-job check report -------------------------------------------------------


@dataclass(frozen=True)
class JobCheckResult:
    """Per-job check counts plus the rows that remain after each table's cleaning steps."""

    counts: DataFrame  # job_id, step, check, severity, violations (zeros included)
    entities: DataFrame  # surviving entity rows with canonical ``_cuuid``
    attributes: DataFrame  # surviving attribute rows with canonical ``_cuuid``
    records: DataFrame  # records with a present value, canonical ``_ce`` and ``_ca``


def _long_counts(wide: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Per-job wide counts to one row per (job, check), with step and severity."""
    meta = {name: (step, sev) for step, name, sev in CHECKS}
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(meta[n][0]).alias("step"),
                    F.lit(n).alias("check"),
                    F.lit(meta[n][1]).alias("severity"),
                    F.coalesce(F.col(n).cast("long"), F.lit(0).cast("long")).alias("violations"),
                )
                for n in names
            ]
        )
    ).alias("c")
    return wide.select(*group, stack).select(*group, "c.step", "c.check", "c.severity", "c.violations")


def _stack_all(parts: Sequence[DataFrame], group: Sequence[str]) -> DataFrame:
    """Per-job wide count tables to one long table, by union rather than joins."""
    out = None
    for part in parts:
        names = [c for c in part.columns if c not in group]
        long = _long_counts(part, group, names)
        out = long if out is None else out.unionByName(long)
    return out


def dimension_checks(
    df: DataFrame, prefix: str, group: Sequence[str] = ("job_id",), order: Sequence[str] = POSITION
) -> tuple[DataFrame, DataFrame]:
    """Step 1 (entity) or 2 (attribute) counts per job, and the rows left after sequential dedup.

    One aggregate per (job, id) yields the first row per id together with
    the null and repeat counts; a second per (job, name) over those rows
    yields the survivors and the name repeats. The survivors carry the
    canonical id in ``_cuuid`` (null when invalid).
    """
    counts, survivors, _ = _dimension_parts(df, prefix, list(group), list(order))
    return counts, survivors


def _same(df: DataFrame) -> DataFrame:
    return df


def _dimension_parts(df: DataFrame, prefix: str, group: Sequence[str], order: Sequence[str], materialize=_same):
    group = list(group)
    order = list(order)
    uid, name = f"{prefix}_uuid", f"{prefix}_name"
    rest1 = [c for c in df.columns if c not in group and c != uid and c not in order]
    by_uuid = df.groupBy(*group, uid).agg(
        F.count(F.lit(1)).alias("_n"),
        _count_if(F.col(name).isNull()).alias("_name_nulls"),
        F.min(F.struct(*order, *rest1)).alias("_first"),
    )
    by_uuid = materialize(by_uuid)
    after_uuid = by_uuid.select(*group, uid, *[F.col(f"_first.{c}").alias(c) for c in order + rest1]).select(*df.columns)
    rest2 = [c for c in df.columns if c not in group and c != name and c not in order]
    by_name = after_uuid.groupBy(*group, name).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order, *rest2)).alias("_first")
    )
    survivors = (
        by_name.select(*group, name, *[F.col(f"_first.{c}").alias(c) for c in order + rest2])
        .select(*df.columns)
        .withColumn("_cuuid", canonical_uuid(uid))
    )
    first_pass = by_uuid.groupBy(*group).agg(
        F.sum(F.when(F.col(uid).isNull(), F.col("_n")).otherwise(0)).alias(f"{prefix}_uuid_null"),
        F.sum("_name_nulls").alias(f"{prefix}_name_null"),
        F.sum(F.col("_n") - 1).alias(f"{prefix}_uuid_repeat"),
    )
    second_pass = (
        by_name.select(*group, "_n", F.col(f"_first.{uid}").alias("_u"))
        .withColumn("_c", canonical_uuid("_u"))
        .groupBy(*group)
        .agg(
            F.sum(F.col("_n") - 1).alias(f"{prefix}_name_repeat"),
            _count_if(F.col("_u").isNotNull() & F.col("_c").isNull()).alias(f"{prefix}_uuid_invalid"),
        )
    )
    return _stack_all([first_pass, second_pass], group), survivors, by_uuid


def record_key_counts(record: DataFrame, group: Sequence[str] = ("job_id",)) -> DataFrame:
    """One row per (job, key as spelled): all rows, rows with a present value, unsupported present values."""
    present = value_is_present("record_value")
    return record.groupBy(*group, *RECORD_KEY).agg(
        F.count(F.lit(1)).alias("n_all"),
        _count_if(present).alias("n_present"),
        _count_if(present & ~F.col("record_value.kind").isin(*ALLOWED_KINDS)).alias("n_unsupported"),
    )


def record_checks(record: DataFrame, group: Sequence[str] = ("job_id",)) -> tuple[DataFrame, DataFrame]:
    """Step 3 counts per job, and the records with a present value (canonical ids in ``_ce``, ``_ca``).

    All five checks come from one aggregate per (job, key): the datetime and
    uuid tests then run once per distinct key instead of once per row.
    """
    counts, present, _ = record_checks_with_keys(record, group)
    return counts, present


def _grouping_id(columns: Sequence[str], grouped: Sequence[str]) -> int:
    bits = [0 if c in grouped else 1 for c in columns]
    return int("".join(map(str, bits)), 2)


def record_checks_with_keys(record: DataFrame, group: Sequence[str] = ("job_id",), materialize=_same):
    """Step 3 counts, records with a present value, and a summary of record keys per job and per id.

    The per-key counts are summarised in one pass with grouping sets: per job
    (the step 3 counts) and per (job, canonical entity id) and (job,
    canonical attribute id) (present records, for step 4). The summary is as
    large as the dimensions, not as the records, so it is the part worth
    keeping for several consumers.
    """
    group = list(group)
    keys = record_key_counts(record, group).withColumns(
        {"_ce": canonical_uuid("entity_uuid"), "_ca": canonical_uuid("attribute_uuid")}
    )
    key_null = F.col("datetime").isNull() | F.col("entity_uuid").isNull() | F.col("attribute_uuid").isNull()
    bad_dt = F.col("datetime").isNotNull() & ~has_datetime_shape("datetime")
    bad_uuid = (F.col("entity_uuid").isNotNull() & F.col("_ce").isNull()) | (
        F.col("attribute_uuid").isNotNull() & F.col("_ca").isNull()
    )
    flagged = keys.select(
        *group,
        "_ce",
        "_ca",
        "n_present",
        F.when(key_null, F.col("n_all")).otherwise(0).alias("record_key_null"),
        F.greatest(F.col("n_present") - 1, F.lit(0)).alias("record_key_repeat"),
        F.when(bad_dt, F.col("n_present")).otherwise(0).alias("datetime_format"),
        F.when(bad_uuid, F.col("n_present")).otherwise(0).alias("record_uuid_invalid"),
        F.col("n_unsupported").alias("value_type"),
    )
    columns = [*group, "_ce", "_ca"]
    summary = flagged.groupingSets([group, [*group, "_ce"], [*group, "_ca"]], *columns).agg(
        F.grouping_id().alias("_gid"),
        F.sum("n_present").alias("n_present"),
        *[F.sum(c).alias(c) for c in RECORD_CHECKS],
    )
    summary = materialize(summary)
    per_job = summary.where(F.col("_gid") == F.lit(_grouping_id(columns, group))).select(*group, *RECORD_CHECKS)
    present = record.where(value_is_present("record_value")).withColumns(
        {"_ce": canonical_uuid("entity_uuid"), "_ca": canonical_uuid("attribute_uuid")}
    )
    return _long_counts(per_job, group, RECORD_CHECKS), present, summary


def reference_checks(
    entities: DataFrame, attributes: DataFrame, key_summary: DataFrame, group: Sequence[str] = ("job_id",)
) -> DataFrame:
    """Step 4 counts per job on canonical ids, from the per-id rows of the record key summary."""
    group = list(group)
    columns = [*group, "_ce", "_ca"]
    by_entity = F.col("_gid") == F.lit(_grouping_id(columns, [*group, "_ce"]))
    by_attribute = F.col("_gid") == F.lit(_grouping_id(columns, [*group, "_ca"]))
    live = F.col("n_present") > 0
    rec_e = key_summary.where(by_entity & live).select(*group, "_ce", F.col("n_present").alias("n"))
    rec_a = key_summary.where(by_attribute & live).select(*group, "_ca", F.col("n_present").alias("n"))
    ent_ids = entities.select(*group, F.col("_cuuid").alias("_ce")).where(F.col("_ce").isNotNull()).distinct()
    att_ids = attributes.select(*group, F.col("_cuuid").alias("_ca")).where(F.col("_ca").isNotNull()).distinct()
    orphan_e = rec_e.join(ent_ids, [*group, "_ce"], "left_anti").groupBy(*group).agg(F.sum("n").alias("orphan_entity"))
    orphan_a = rec_a.join(att_ids, [*group, "_ca"], "left_anti").groupBy(*group).agg(
        F.sum("n").alias("orphan_attribute")
    )
    used_e = rec_e.where(F.col("_ce").isNotNull()).select(*group, F.col("_ce").alias("_cuuid"))
    used_a = rec_a.where(F.col("_ca").isNotNull()).select(*group, F.col("_ca").alias("_cuuid"))
    unused_e = entities.join(used_e, [*group, "_cuuid"], "left_anti").groupBy(*group).agg(
        F.count(F.lit(1)).alias("unused_entity")
    )
    unused_a = attributes.join(used_a, [*group, "_cuuid"], "left_anti").groupBy(*group).agg(
        F.count(F.lit(1)).alias("unused_attribute")
    )
    return _stack_all([orphan_e, orphan_a, unused_e, unused_a], group)


def check_jobs(
    entity: DataFrame,
    attribute: DataFrame,
    record: DataFrame,
    group: Sequence[str] = ("job_id",),
    entity_order: Sequence[str] = POSITION,
    attribute_order: Sequence[str] = POSITION,
) -> JobCheckResult:
    """Run every check on every job; one count row per job and check, zeros included."""
    group = list(group)
    # The per-(job, id) aggregates each feed several checks, and column pruning
    # would give every check its own scan and shuffle. They are the size of
    # the dimensions, never of the records, so each is written once to the
    # checkpoint folder and read back by every check that needs it.
    e_counts, entities, e_first = _dimension_parts(entity, "entity", group, list(entity_order), checkpointed)
    a_counts, attributes, a_first = _dimension_parts(attribute, "attribute", group, list(attribute_order), checkpointed)
    r_counts, present, key_summary = record_checks_with_keys(record, group, checkpointed)
    ref_counts = reference_checks(entities, attributes, key_summary, group)
    measured = e_counts.unionByName(a_counts).unionByName(r_counts).unionByName(ref_counts)
    per_job_rows = F.col("_gid") == F.lit(_grouping_id([*group, "_ce", "_ca"], group))
    jobs = (
        e_first.select(*group)
        .unionByName(a_first.select(*group))
        .unionByName(key_summary.where(per_job_rows).select(*group))
        .distinct()
    )
    every_check = F.array(
        *[F.struct(F.lit(step).alias("step"), F.lit(n).alias("check"), F.lit(sev).alias("severity")) for step, n, sev in CHECKS]
    )
    grid = jobs.select(*group, F.explode(every_check).alias("c")).select(*group, "c.step", "c.check", "c.severity")
    counts = grid.join(measured.select(*group, "check", "violations"), [*group, "check"], "left").select(
        *group, "step", "check", "severity", F.coalesce("violations", F.lit(0).cast("long")).alias("violations")
    )
    counts = checkpointed(counts)
    return JobCheckResult(counts=counts, entities=entities, attributes=attributes, records=present)


def job_status(
    counts: DataFrame, checks: Sequence[str] | None = None, group: Sequence[str] = ("job_id",)
) -> DataFrame:
    """Every job as ``passed`` or ``failed``, with its first failing check by step and order.

    A job fails when any error check (of ``checks`` where given) has violations; warnings never fail it.
    """
    bad = (F.col("severity") == ERROR) & (F.col("violations") > 0)
    if checks is not None:
        bad &= F.col("check").isin(*checks)
    order = F.create_map(*[x for name, i in CHECK_ORDER.items() for x in (F.lit(name), F.lit(i))])
    failure = F.struct("step", order[F.col("check")].alias("place"), F.col("check").alias("first_check"), "violations")
    return counts.groupBy(*group).agg(F.min(F.when(bad, failure)).alias("first")).select(
        *group,
        F.when(F.col("first").isNull(), "passed").otherwise("failed").alias("status"),
        "first.step", "first.first_check", "first.violations",
    )


def failed_jobs(counts: DataFrame, checks: Sequence[str] | None = None, group: Sequence[str] = ("job_id",)) -> DataFrame:
    """Jobs with an error violation among the given checks, with the first failing check by step and order."""
    return job_status(counts, checks, group).where(F.col("status") == "failed").drop("status")


def passing(rows: DataFrame, failed: DataFrame, group: Sequence[str] = ("job_id",)) -> DataFrame:
    """Rows of jobs not in ``failed``; the few failed jobs are broadcast, so that the rows stay where they are."""
    return rows.join(broadcast_if_bounded(failed.select(*group)), list(group), "left_anti")


def reference_violations(
    entities: DataFrame, attributes: DataFrame, records: DataFrame, group: Sequence[str] = ("job_id",)
) -> DataFrame:
    """One row per job, check and distinct canonical id that breaks referential integrity."""
    group = list(group)
    rec_e = records.select(*group, F.col("entity_uuid").alias("uuid")).distinct()
    rec_a = records.select(*group, F.col("attribute_uuid").alias("uuid")).distinct()
    ent = entities.select(*group, F.col("entity_uuid").alias("uuid")).distinct()
    att = attributes.select(*group, F.col("attribute_uuid").alias("uuid")).distinct()

    def tag(df: DataFrame, check: str, severity: str) -> DataFrame:
        return df.select(*group, F.lit(check).alias("check"), "uuid", F.lit(severity).alias("severity"))

    return (
        tag(rec_e.join(ent, [*group, "uuid"], "left_anti"), "orphan_entity", ERROR)
        .unionByName(tag(rec_a.join(att, [*group, "uuid"], "left_anti"), "orphan_attribute", ERROR))
        .unionByName(tag(ent.join(rec_e, [*group, "uuid"], "left_anti"), "unused_entity", ERROR))
        .unionByName(tag(att.join(rec_a, [*group, "uuid"], "left_anti"), "unused_attribute", WARNING))
    )


__all__ = [
    "CHECKS",
    "JobCheckResult",
    "bad_datetimes",
    "check_jobs",
    "failed_jobs",
    "job_status",
    "null_columns",
    "passing",
    "reference_violations",
    "repeated_keys",
    "unsupported_values",
    "uuid_spellings",
    "value_is_null",
]
