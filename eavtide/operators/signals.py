"""Patterns in numeric series: jumps between neighbouring values and attributes that move together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.functions.values import value_number
from eavtide.operators.series import SERIES_KEY

#: A range of means this small against their size is rounding, not movement.
ROUNDING = 1e-12


def numeric_values(record: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns and ``value`` of every record that holds a finite number."""
    rows = record.select(*columns, value_number("record_value").alias("value"))
    return rows.where(F.col("value").isNotNull() & (F.abs("value") < float("inf")))


def value_jumps(record: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Values that differ from the one before by more than ``threshold`` standard deviations of their series.

    A series is cut into months, which are sorted each by itself, so one that
    holds a large share of all records is spread over many tasks. A table with a row per series and
    month carries the last value across each border, and the moments of the
    months add up to the spread of the series. Neither depends on where the
    values lie, only on their distances. Repeated datetimes are ordered by value.
    """
    month = ["_month"]
    values = numeric_values(record, *SERIES_KEY, "datetime").where(F.col("datetime").isNotNull())
    values = values.withColumn("_month", F.left("datetime", F.lit(7)))
    months = values.groupBy(*SERIES_KEY, *month).agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("variance"),
        F.max(F.struct("datetime", "value")).alias("last"),
    )
    series = Window.partitionBy(*SERIES_KEY)
    # Distances from one of the means stay exact where the means themselves are large.
    months = months.withColumn("shift", F.col("mean") - F.min("mean").over(series)).withColumn("size", F.sum("n").over(series))
    centre = F.sum(F.col("n") * F.col("shift")).over(series) / F.col("size")
    months = months.withColumn("off", F.col("shift") - centre)
    total = F.sum(F.col("n") * (F.col("variance") + F.col("off") * F.col("off"))).over(series)
    borders = months.select(
        *SERIES_KEY, *month, F.sqrt(total / F.col("size")).alias("spread"),
        F.lag("last").over(series.orderBy("_month")).alias("before"),
    )
    here = Window.partitionBy(*SERIES_KEY, *month).orderBy("datetime", "value")
    rows = values.join(borders, [*SERIES_KEY, *month]).withColumn(
        "before", F.coalesce(F.lag(F.struct("datetime", "value")).over(here), "before")
    )
    change = F.col("value") - F.col("before.value")
    return rows.where(F.abs(change) > threshold * F.col("spread")).select(
        *SERIES_KEY, "datetime", "value", F.col("before.datetime").alias("previous_datetime"),
        F.col("before.value").alias("previous_value"), change.alias("change"), "spread",
    )


def attribute_correlations(record: DataFrame, least_days: int = 2) -> DataFrame:
    """Pearson's correlation of the daily means of every two attributes, over the days on which an entity reports both.

    Means of one entity and day meet in one row, at most one for each
    attribute; the statistics of a pair merge by central moments, so offsets
    do not wear down their precision. Attributes whose means do not move have no correlation.
    """
    daily = numeric_values(record.where(F.length("datetime") >= 10), *SERIES_KEY, F.left("datetime", F.lit(10)).alias("day"))
    means = daily.groupBy("entity_uuid", "day", "attribute_uuid").agg(F.avg("value").alias("mean"))
    together = means.groupBy("entity_uuid", "day").agg(F.array_sort(F.collect_list(F.struct("attribute_uuid", "mean"))).alias("all"))
    first = together.where(F.size("all") > 1).select("all", F.posexplode("all").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("b"))

    def moves(side: str) -> Column:
        low, high = F.min(f"{side}.mean"), F.max(f"{side}.mean")
        return high - low > ROUNDING * F.greatest(F.abs(low), F.abs(high))

    spread = F.stddev_pop("a.mean") * F.stddev_pop("b.mean")
    both = pairs.groupBy(F.col("a.attribute_uuid").alias("attribute_a"), F.col("b.attribute_uuid").alias("attribute_b")).agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.when(moves("a") & moves("b"), F.try_divide(F.covar_pop("a.mean", "b.mean"), spread)).alias("correlation"),
    )
    return both.where(F.col("shared_days") >= least_days)
