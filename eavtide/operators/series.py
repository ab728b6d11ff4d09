"""Time-series analytics over record tables.

A series is one (entity_uuid, attribute_uuid) pair. Datetimes are text and
compare in code-point order. Every aggregate here has a map-side partial
step, so an entity or attribute holding a large share of the records is
combined before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavtide.functions.datetimes import has_datetime_shape, is_calendar_valid
from eavtide.functions.values import flatten_value, value_number

SERIES_KEY = ("entity_uuid", "attribute_uuid")


def latest_values(record: DataFrame, at_or_before: str | None = None) -> DataFrame:
    """The record with the greatest datetime per series, optionally only among those not after a bound."""
    rows = record
    if at_or_before is not None:
        rows = rows.where(F.col("datetime") <= F.lit(at_or_before))
    latest = rows.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("datetime", "record_value")).alias("last")
    )
    return latest.select(*SERIES_KEY, F.col("last.datetime").alias("datetime"), *flatten_value("last.record_value"))


def series_summary(record: DataFrame) -> DataFrame:
    """Size, first and last datetime, and numeric range and mean per series."""
    num = value_number("record_value")
    return record.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
        F.count(num).alias("numeric_records"),
        F.min(num).alias("num_min"),
        F.max(num).alias("num_max"),
        F.avg(num).alias("num_mean"),
    )


def attribute_profile(record: DataFrame) -> DataFrame:
    """Per attribute: records, distinct entities, records per value kind and the datetime range."""
    per_kind = (
        record.groupBy("attribute_uuid", F.col("record_value.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("attribute_uuid")
        .agg(F.map_from_entries(F.collect_list(F.struct("kind", "n"))).alias("kinds"))
    )
    per_entity = (
        record.groupBy("attribute_uuid", "entity_uuid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("datetime").alias("lo"),
            F.max("datetime").alias("hi"),
        )
        .groupBy("attribute_uuid")
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("entities"),
            F.min("lo").alias("first_datetime"),
            F.max("hi").alias("last_datetime"),
        )
    )
    return per_entity.join(per_kind, "attribute_uuid").select(
        "attribute_uuid", "records", "entities", "kinds", "first_datetime", "last_datetime"
    )


def first_dimension_names(attribute: DataFrame, order: str = "seq") -> DataFrame:
    """The name of the first stored row per attribute id."""
    return attribute.groupBy("attribute_uuid").agg(F.min_by("attribute_name", order).alias("attribute_name"))


def value_kind_conflicts(record: DataFrame, attribute: DataFrame, order: str = "seq") -> DataFrame:
    """Attributes whose records carry two or more value kinds, with the kinds and record count."""
    kinds = (
        record.groupBy("attribute_uuid", F.col("record_value.kind").alias("kind"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("attribute_uuid")
        .agg(F.sort_array(F.collect_list("kind")).alias("kinds"), F.sum("n").alias("records"))
        .where(F.size("kinds") >= 2)
    )
    return kinds.join(first_dimension_names(attribute, order), "attribute_uuid", "left").select(
        "attribute_uuid", "attribute_name", "kinds", "records"
    )


def pivot_wide(record: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per (entity_uuid, datetime) with one numeric column per chosen attribute id.

    ``columns`` maps output column name to attribute id. Records are first
    narrowed to the chosen ids, so the scan skips the rest.
    """
    ids = sorted(set(columns.values()))
    num = value_number("record_value")
    aggs = [
        F.max(F.when(F.col("attribute_uuid") == F.lit(aid), num)).alias(name)
        for name, aid in columns.items()
    ]
    return (
        record.where(F.col("attribute_uuid").isin(ids))
        .groupBy("entity_uuid", "datetime")
        .agg(*aggs)
    )


def monthly_counts(record: DataFrame) -> DataFrame:
    """Records per attribute and month as written (first seven characters; null for a year alone)."""
    month = F.when(F.length("datetime") >= 7, F.substring("datetime", 1, 7))
    return record.groupBy("attribute_uuid", month.alias("month")).agg(F.count(F.lit(1)).alias("records"))


def daily_numeric_rollup(record: DataFrame) -> DataFrame:
    """Count, sum, minimum and maximum of numeric values per attribute and day (day precision or finer)."""
    num = value_number("record_value")
    return (
        record.where(F.col("record_value.kind").isin("float", "int") & (F.length("datetime") >= 10))
        .groupBy("attribute_uuid", F.substring("datetime", 1, 10).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum(num).alias("total"),
            F.min(num).alias("minimum"),
            F.max(num).alias("maximum"),
        )
    )


def entity_activity_span(record: DataFrame, entity: DataFrame) -> DataFrame:
    """Per entity with records: first and last datetime, records, attributes and its stored names."""
    per_series = record.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("datetime").alias("lo"), F.max("datetime").alias("hi")
    )
    span = per_series.groupBy("entity_uuid").agg(
        F.min("lo").alias("first_datetime"),
        F.max("hi").alias("last_datetime"),
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("attributes"),
    )
    names = entity.groupBy("entity_uuid").agg(F.sort_array(F.collect_list("entity_name")).alias("names"))
    return span.join(names, "entity_uuid", "left").select(
        "entity_uuid",
        "first_datetime",
        "last_datetime",
        "records",
        "attributes",
        F.coalesce("names", F.array().cast("array<string>")).alias("names"),
    )


def top_entities(record: DataFrame, k: int = 5) -> DataFrame:
    """Per attribute, the k entities with most records (ties by entity id ascending).

    Counts are aggregated first; the rank window then runs over one row per
    (attribute, entity), and Spark inserts a partial group limit before its
    shuffle so each attribute's partition receives at most k rows per task.
    """
    counts = record.groupBy("attribute_uuid", "entity_uuid").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("attribute_uuid").orderBy(F.col("records").desc(), F.col("entity_uuid").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("attribute_uuid", F.col("rank").cast("int").alias("rank"), "entity_uuid", "records")
    )


def invalid_calendar_dates(record: DataFrame) -> DataFrame:
    """Well-shaped datetimes that name no real moment (month 13, 30 February, hour 24 and so on)."""
    return record.where(has_datetime_shape("datetime") & ~is_calendar_valid("datetime")).select(
        "datetime", "entity_uuid", "attribute_uuid"
    )


def approx_distinct_entities(record: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct entities per attribute (relative standard deviation ``rsd``)."""
    return record.groupBy("attribute_uuid").agg(
        F.approx_count_distinct("entity_uuid", rsd).cast("double").alias("entities_approx")
    )


def approx_quantiles(
    record: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of numeric values per attribute, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per group; with accuracy
    A the rank error is at most n / A.
    """
    num = value_number("record_value")
    numeric = record.where(F.col("record_value.kind").isin("float", "int")).select(
        "attribute_uuid", num.alias("v")
    )
    q = numeric.groupBy("attribute_uuid").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("v", list(quantiles), accuracy).alias("q"),
    )
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return q.select("attribute_uuid", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def sample_records(record: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample: each row is kept when a seeded hash of its key falls below ``fraction``.

    The choice depends only on the row's key and the seed, not on
    partitioning or task retries, so reruns and recomputed partitions draw
    the same rows.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "datetime", "entity_uuid", "attribute_uuid"), F.lit(scale))
    return record.where(draw < F.lit(int(fraction * scale)))


def dimension_collisions(entity: DataFrame, attribute: DataFrame, order: str = "seq") -> DataFrame:
    """Ids and names found on two or more dimension rows, with the other column's distinct values."""

    def repeated(df: DataFrame, table: str, column: str, other: str) -> DataFrame:
        return (
            df.groupBy(F.col(column).alias("value"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min(order).alias("first_seq"),
                F.sort_array(F.collect_set(other)).alias("others"),
            )
            .where(F.col("rows") >= 2)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "rows",
                "first_seq",
                "others",
            )
        )

    return (
        repeated(entity, "ds_entity", "entity_uuid", "entity_name")
        .unionByName(repeated(entity, "ds_entity", "entity_name", "entity_uuid"))
        .unionByName(repeated(attribute, "ds_attribute", "attribute_uuid", "attribute_name"))
        .unionByName(repeated(attribute, "ds_attribute", "attribute_name", "attribute_uuid"))
    )


def parsed_moment(datetime_text: str = "datetime"):
    """The datetime text of day precision or finer as a zone-less timestamp; null for coarser or impossible dates."""
    s = F.col(datetime_text)
    usable = has_datetime_shape(s) & (F.length(s) >= 10) & is_calendar_valid(s)
    # Complete day or minute precision to seconds: ' 00:00:00' from the position the text stops.
    padded = F.concat(s, F.lit(" 00:00:00").substr(F.length(s) - 9, F.lit(9)))
    return F.when(usable, F.to_timestamp_ntz(padded, F.lit("yyyy-MM-dd HH:mm:ss")))


def series_gaps(record: DataFrame, min_gap_days: float) -> DataFrame:
    """Consecutive records of a series (day precision or finer) further apart than ``min_gap_days`` (0 or more).

    Time is cut into spans no longer than the gap looked for, so a gap can
    only lie between two spans. The first and last record per series and span
    come from one aggregate, and only these are put in order per series.
    """
    seconds = max(1, int(min_gap_days * 86400))
    since = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("at.moment"))
    spans = (
        record.where(F.col("entity_uuid").isNotNull() & F.col("attribute_uuid").isNotNull())
        .select("entity_uuid", "attribute_uuid", F.struct(parsed_moment().alias("moment"), "datetime").alias("at"))
        .where(F.col("at.moment").isNotNull())
        .groupBy("entity_uuid", "attribute_uuid", F.floor(since / seconds).alias("span"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    series = Window.partitionBy("entity_uuid", "attribute_uuid").orderBy("span")
    days = F.timestamp_diff("SECOND", F.col("last.moment"), F.col("next.moment")) / F.lit(86400.0)
    return spans.withColumn("next", F.lead("first").over(series)).where(days > F.lit(min_gap_days)).select(
        "entity_uuid",
        "attribute_uuid",
        F.col("last.datetime").alias("gap_start"),
        F.col("next.datetime").alias("gap_end"),
        days.alias("gap_days"),
    )


def unit_conflicts(feed: DataFrame) -> DataFrame:
    """Per device and metric as given, the units reported when there are two or more, with counts."""
    per_unit = feed.where(F.col("unit").isNotNull()).groupBy("device", "metric", "unit").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_unit.groupBy("device", "metric")
        .agg(
            F.sort_array(F.collect_list("unit")).alias("units"),
            F.map_from_entries(F.collect_list(F.struct("unit", "n"))).alias("unit_rows"),
            F.sum("n").alias("rows"),
        )
        .where(F.size("units") >= 2)
    )
