"""Intermediate tables kept in the session's shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.workspace import run_folder

#: Shuffle files go when a write ends, and Python workers get texts in batches of a few megabytes.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
_FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", **SMALL_BATCHES}


@contextmanager
def _frugal(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _FRUGAL}
    for key, value in _FRUGAL.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the written table.

    This cuts lineage like a checkpoint, keeps only the columns later steps
    ask for, and survives lost executors. Shuffle files that the write needed
    are removed when it ends, so disk use is that of the largest step.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    with _frugal(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def columns_of(df: DataFrame, *but: str) -> list[Column]:
    """All columns of ``df`` except those named in ``but``, whatever characters their names hold."""
    return [F.col("`{}`".format(name.replace("`", "``"))) for name in df.columns if name not in but]
