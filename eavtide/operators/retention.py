"""Keeping a growing dataset small: old readings give way to their monthly means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavtide.functions.values import tag_value, value_number
from eavtide.operators.checks import RECORD_KEY
from eavtide.operators.series import SERIES_KEY
from eavtide.workspace import broadcast_if_bounded


def thin_readings(record: DataFrame, cutoff: str) -> DataFrame:
    """Replace numeric readings dated before ``cutoff`` by one mean per series and month.

    A mean is dated by its month alone. Where a series already has a record with that
    date, the month stays as it is, so thinning twice changes nothing. Records
    of other kinds, non-finite numbers and records of month or year precision stay.
    ``readings`` counts the records that each row stands for.
    """
    month = F.left("datetime", F.lit(7)).alias("month")
    taken = record.where(F.length("datetime") == 7).select(*SERIES_KEY, month).distinct().withColumn("taken", F.lit(True))
    number = value_number("record_value")
    old = (F.abs(number) < float("inf")) & (F.length("datetime") > 7) & (F.col("datetime") < cutoff)
    rows = record.select(*RECORD_KEY, "record_value", month, F.coalesce(old, F.lit(False)).alias("old"))
    rows = rows.join(broadcast_if_bounded(taken), [*SERIES_KEY, "month"], "left")
    thinned = F.col("old") & F.col("taken").isNull()
    means = rows.where(thinned).groupBy(*SERIES_KEY, "month").agg(F.avg(number).alias("mean"), F.count(F.lit(1)).alias("readings"))
    means = means.select(F.col("month").alias("datetime"), *SERIES_KEY, tag_value("mean", T.DoubleType()).alias("record_value"), "readings")
    return rows.where(~thinned).select(*RECORD_KEY, "record_value", F.lit(1).cast("long").alias("readings")).unionByName(means)
