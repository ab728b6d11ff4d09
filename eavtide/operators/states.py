"""What was going on at a moment: how long entities stayed in a state, and what instruments read at an event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.operators.series import SERIES_KEY, parsed_moment
from eavtide.operators.signals import numeric_values


def _seconds(start: Column, end: Column) -> Column:
    return F.timestamp_diff("SECOND", start, end)


def monthly_uptime(states: DataFrame) -> DataFrame:
    """Seconds of each month in which an entity's state was known, and those in which it was true.

    ``states`` are records of boolean values. A state lasts until the entity's next
    record, over months without any, too. Of records at one moment, the one with the
    greatest datetime text counts, then the greatest attribute id. Records
    without a real day or a value are left out.

    States are put in order within a month; only the first and last of each month
    meet those of others, so a busy entity is spread over many tasks.
    """
    known = states.select("entity_uuid", parsed_moment().alias("at"), "datetime", "attribute_uuid", F.col("record_value.b").alias("on"))
    moments = (
        known.where(F.col("at").isNotNull() & F.col("on").isNotNull())
        .groupBy("entity_uuid", F.trunc("at", "month").cast("timestamp_ntz").alias("begin"), "at")
        .agg(F.max(F.struct("datetime", "attribute_uuid", "on")).alias("row"))
        .select("entity_uuid", "begin", "at", F.col("row.on").alias("on"))
    )
    here = Window.partitionBy("entity_uuid", "begin").orderBy("at")
    within = moments.withColumn("until", F.lead("at").over(here)).where(F.col("until").isNotNull())
    inside = within.select("entity_uuid", "begin", _seconds(F.col("at"), F.col("until")).alias("seconds"), "on")

    edges = moments.groupBy("entity_uuid", "begin").agg(F.min("at").alias("first"), F.max(F.struct("at", "on")).alias("last"))
    edges = edges.withColumn("until", F.lead("first").over(Window.partitionBy("entity_uuid").orderBy("begin")))
    touched = F.sequence(F.col("begin"), F.col("until"), F.expr("INTERVAL 1 MONTH"))
    across = edges.where(F.col("until").isNotNull()).select("entity_uuid", "last", "until", F.explode(touched).alias("begin"))
    end = F.col("begin") + F.expr("INTERVAL 1 MONTH")
    spans = across.select(
        "entity_uuid", "begin",
        _seconds(F.greatest("last.at", "begin"), F.least(F.col("until"), end)).alias("seconds"), F.col("last.on").alias("on"),
    )
    total = inside.unionByName(spans).where(F.col("seconds") > 0).groupBy("entity_uuid", F.date_format("begin", "yyyy-MM").alias("month"))
    return total.agg(
        F.sum("seconds").alias("known_seconds"), F.sum(F.when(F.col("on"), F.col("seconds")).otherwise(0)).alias("online_seconds")
    ).withColumn("uptime", F.col("online_seconds") / F.col("known_seconds"))


def readings_at_events(record: DataFrame, events: DataFrame) -> DataFrame:
    """The last reading of every numeric series of an entity at each of its events, and how unusual it was.

    ``events`` has the columns ``entity_uuid`` and ``datetime``. ``deviation`` is the distance from
    the mean of the whole series in standard deviations, null where all values are equal. Series that
    start after an event give no row for it.

    Events join the series month by month: a month is put in order by itself, and the last reading
    of earlier months is carried over its border, so a long series is spread over many tasks.
    """
    month = F.left("datetime", F.lit(7)).alias("month")
    readings = numeric_values(record, *SERIES_KEY, month, "datetime")
    months = readings.groupBy(*SERIES_KEY, "month").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    )
    # Distances from one of the values stay exact where all values are large.
    base = months.withColumn("base", F.min("low").over(Window.partitionBy(*SERIES_KEY))).withColumn("shift", F.col("mean") - F.col("base"))
    centred = base.withColumn(
        "centre", F.sum(F.col("n") * F.col("shift")).over(Window.partitionBy(*SERIES_KEY)) / F.sum("n").over(Window.partitionBy(*SERIES_KEY))
    )
    off = F.col("shift") - F.col("centre")
    series = centred.groupBy(*SERIES_KEY, "base", "centre").agg(
        F.sqrt(F.sum(F.col("n") * (F.col("variance") + off * off)) / F.sum("n")).alias("spread"), F.max("high").alias("high")
    )

    asked = events.select("entity_uuid", "datetime").distinct().join(series, "entity_uuid")
    scale = F.struct("base", "centre", "spread", "high")
    rows = readings.select(*SERIES_KEY, "month", "datetime", F.struct("datetime", "value").alias("reading"), F.lit(None).alias("scale"))
    rows = rows.unionByName(asked.select(*SERIES_KEY, month, "datetime", F.lit(None).alias("reading"), scale.alias("scale")))
    before = Window.partitionBy(*SERIES_KEY).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*SERIES_KEY, "month").agg(F.max("reading").alias("last"), F.count("scale").alias("events"))
    carried = carried.withColumn("earlier", F.last("last", ignorenulls=True).over(before)).where(F.col("events") > 0)
    here = Window.partitionBy(*SERIES_KEY, "month").orderBy("datetime", F.col("scale").isNotNull(), "reading")
    latest = F.last("reading", ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, 0))
    found = rows.join(carried.select(*SERIES_KEY, "month", "earlier"), [*SERIES_KEY, "month"]).withColumn("latest", F.coalesce(latest, "earlier"))
    distance = F.col("latest.value") - F.col("scale.base") - F.col("scale.centre")
    return found.where(F.col("scale").isNotNull() & F.col("latest").isNotNull()).select(
        "entity_uuid", F.col("datetime").alias("event_datetime"), "attribute_uuid",
        F.col("latest.datetime").alias("reading_datetime"), F.col("latest.value").alias("value"),
        F.when(F.col("scale.high") > F.col("scale.base"), F.try_divide(distance, F.col("scale.spread"))).alias("deviation"),
    )
