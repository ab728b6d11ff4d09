"""Merge ids that stand for one thing, and move records to the ids that remain.

A dimension may know one thing under several ids, or one id under several
names. Every id takes the name of its first row that has one; ids that then
share a name merge into the one whose row comes first. Names and places are
chosen by aggregates with a partial step, so one id or name on a large share of
the rows is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.functions.datetimes import has_datetime_shape
from eavtide.functions.values import ALLOWED_KINDS
from eavtide.operators.checks import RECORD_KEY
from eavtide.workspace import broadcast_if_bounded


def merged_ids(
    rows: DataFrame, prefix: str, order: Sequence[str], group: Sequence[str] = (), fold_names: bool = False
) -> DataFrame:
    """One row for each id that has a name: ``id, name, description, place, kept_id``, within each ``group``.

    ``place`` is the position of the row that named the id, ``kept_id`` the id it
    merged into (itself, if it stays). ``fold_names`` compares names in lower
    case. Rows tied at one position are ordered by name, then description.
    """
    name = F.lower(f"{prefix}_name") if fold_names else F.col(f"{prefix}_name")
    named = rows.where(F.col(f"{prefix}_uuid").isNotNull() & name.isNotNull()).select(
        *group, F.col(f"{prefix}_uuid").alias("id"), F.struct(*order).alias("place"), name.alias("name"),
        F.coalesce(F.col(f"{prefix}_description").cast("string"), F.lit("")).alias("description"),
    )
    first = named.groupBy(*group, "id").agg(F.min(F.struct("place", "name", "description")).alias("row")).select(*group, "id", "row.*")
    kept = first.groupBy(*group, "name").agg(F.min(F.struct("place", "id"))["id"].alias("kept_id"))
    return first.join(kept, [*group, "name"]).select(*group, "id", "name", "description", "place", "kept_id")


def moved_records(records: DataFrame, entities: DataFrame, attributes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Records at the ids that theirs merged into; ``entity_place`` and ``attribute_place`` say where their own ids stood.

    An id without a named row leaves a null id and place.
    """
    for prefix, ids in (("entity", entities), ("attribute", attributes)):
        known = ids.select(*group, F.col("id").alias(f"{prefix}_uuid"), F.col("kept_id").alias("_kept"), F.col("place").alias(f"{prefix}_place"))
        records = records.join(broadcast_if_bounded(known, 500_000), [*group, f"{prefix}_uuid"], "left")
        records = records.withColumn(f"{prefix}_uuid", F.col("_kept")).drop("_kept")
    return records


def record_fault() -> Column:
    """Why a record with a value cannot be used, or null: its datetime, an id without a named row, or its value's type."""
    return (
        F.when(F.col("datetime").isNull(), "datetime_null")
        .when(~has_datetime_shape("datetime"), "datetime_format")
        .when(F.col("entity_uuid").isNull(), "entity_unknown")
        .when(F.col("attribute_uuid").isNull(), "attribute_unknown")
        .when(~F.col("record_value.kind").isin(*ALLOWED_KINDS), "value_type")
    )


def remaining_rows(
    ids: DataFrame, prefix: str, records: DataFrame | None = None, group: Sequence[str] = ()
) -> DataFrame:
    """The dimension rows of the ids that stay; with ``records``, only of those that have a record."""
    rows = ids.where(F.col("id") == F.col("kept_id")).select(
        *group, F.col("id").alias(f"{prefix}_uuid"), F.col("name").alias(f"{prefix}_name"),
        F.col("description").alias(f"{prefix}_description"), "place",
    )
    if records is None:
        return rows
    used = records.select(*group, f"{prefix}_uuid").distinct()
    return rows.join(used, [*group, f"{prefix}_uuid"], "left_semi")


def merge_list(entities: DataFrame, attributes: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Every id that merged into another: ``table_name, id, kept_id, name``."""
    lists = [
        ids.where(F.col("id") != F.col("kept_id")).select(*group, F.lit(table).alias("table_name"), "id", "kept_id", "name")
        for table, ids in (("entity", entities), ("attribute", attributes))
    ]
    return lists[0].unionByName(lists[1])


def preferred_records(records: DataFrame, preference: Sequence[Column | str], group: Sequence[str] = ()) -> DataFrame:
    """The distinct records; ``preferred`` marks, of those that share a key, the one with the greatest ``preference``.

    Ties go to the greatest of the remaining columns. Rows are sorted by key only
    after the shuffle, so a task holds its share of the keys and not the whole part of the input it read.
    """
    key = [*group, *RECORD_KEY]
    rest = [F.desc(c) for c in records.columns if c not in key]
    latest_first = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in preference], *rest)
    places = {"_place": F.rank().over(latest_first), "_row_place": F.row_number().over(latest_first)}
    # Copies of a row share its rank; only the first of them has it as its row number too.
    distinct = records.withColumns(places).where(F.col("_place") == F.col("_row_place"))
    return distinct.withColumn("preferred", F.col("_place") == 1).drop("_place", "_row_place")


def compared_records(records: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Records with the ``reason`` ``values_differ`` where their key holds different values; ``first`` marks one per key.

    Records that have a reason already keep it, are not compared, and are spread
    over all tasks, so that many without a usable key do not meet in one.
    """
    known_fault = F.when(F.col("reason").isNotNull(), F.xxhash64(*records.columns))
    by_value = Window.partitionBy(*group, *RECORD_KEY, known_fault).orderBy("record_value")
    of_key = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    differ = F.first("record_value").over(of_key) != F.last("record_value").over(of_key)
    compared = records.withColumns({"first": F.row_number().over(by_value) == 1, "_differ": differ})
    return compared.withColumn("reason", F.coalesce("reason", F.when(F.col("_differ"), "values_differ"))).drop("_differ")
