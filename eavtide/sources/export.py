"""Dataset tables as Parquet: exports in files of bounded row count, and publishing of tables that belong together.

Published tables become visible at once: a manifest that lists them is written
last, and readers take only what it lists. A run that stops earlier leaves
nothing published.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "published"


class ExportMismatchError(RuntimeError):
    """A table read back differs from what was written."""


class NotPublishedError(RuntimeError):
    """A folder holds no manifest: nothing was published there, or the run stopped before its end."""


def publish_tables(tables: dict[str, DataFrame], dest: str) -> dict[str, DataFrame]:
    """Write each table to ``dest/<name>``, then the manifest; returns the published tables."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(os.path.join(dest, name))
    spark = next(iter(tables.values())).sparkSession
    manifest = spark.createDataFrame([(name,) for name in tables], "table_name string").coalesce(1)
    manifest.write.mode("errorifexists").parquet(os.path.join(dest, MANIFEST))
    return read_published(spark, dest)


def read_published(spark: SparkSession, dest: str) -> dict[str, DataFrame]:
    """The tables published in a folder; raises ``NotPublishedError`` where no run was completed."""
    try:
        listed = spark.read.schema("table_name string").parquet(os.path.join(dest, MANIFEST)).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        listed = []
    if not listed:
        raise NotPublishedError(f"nothing is published in {dest}")
    return {row["table_name"]: spark.read.parquet(os.path.join(dest, row["table_name"])) for row in listed}


def table_fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free sum of row hashes: equal multisets give equal fingerprints.

    One pass with a partial aggregate, no shuffle of the rows themselves.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(h), F.lit(0)).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"])


def read_dataset(spark, folder: str) -> dict[str, DataFrame]:
    """A dataset written by ``export_tables``: one Parquet folder per table."""
    return {name: spark.read.parquet(os.path.join(folder, name)) for name in ("entity", "attribute", "record")}


def export_tables(tables: dict[str, DataFrame], dest: str, max_rows: int = 30_000) -> DataFrame:
    """Write each table to ``dest/<name>`` with at most ``max_rows`` rows per file, then verify.

    Each table read back must match its input in schema, row count and row
    fingerprint. Returns one row per table: rows, files written and rows in
    the largest file.
    """
    summary = []
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        path = os.path.join(dest, name)
        df.write.mode("errorifexists").option("maxRecordsPerFile", max_rows).parquet(path)
        back = spark.read.parquet(path)
        if [(f.name, f.dataType) for f in back.schema] != [(f.name, f.dataType) for f in df.schema]:
            raise ExportMismatchError(f"{name}: schema read back differs")
        if table_fingerprint(back) != table_fingerprint(df):
            raise ExportMismatchError(f"{name}: rows read back differ from the input")
        per_file = back.groupBy(F.col("_metadata.file_path").alias("f")).agg(F.count(F.lit(1)).alias("n"))
        stats = per_file.agg(F.count(F.lit(1)).alias("files"), F.max("n").alias("max_rows"), F.sum("n").alias("rows")).collect()[0]
        summary.append((name, int(stats["rows"] or 0), int(stats["files"] or 0), int(stats["max_rows"] or 0)))
    return spark.createDataFrame(summary, "table_name string, rows bigint, files bigint, max_file_rows bigint")
