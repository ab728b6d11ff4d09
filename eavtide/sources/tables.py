"""Readers for the stored dataset, raw reshape output and raw source tables.

Every table is one Parquet file or folder named after the table under a data
folder. Reads are lazy, so filters and projections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class StoredTables:
    """A stored, earlier validated dataset; ``seq`` is the stored row order of the dimensions."""

    entity: DataFrame
    attribute: DataFrame
    record: DataFrame


def read_stored(spark: SparkSession, data_dir: str, prefix: str = "ds_") -> StoredTables:
    return StoredTables(
        entity=read_table(spark, data_dir, f"{prefix}entity"),
        attribute=read_table(spark, data_dir, f"{prefix}attribute"),
        record=read_table(spark, data_dir, f"{prefix}record"),
    )


@dataclass(frozen=True)
class JobOutputs:
    """Raw reshape output of transform jobs, one row per emitted row with its position.

    Position within a job is (source_index, chunk_no, row_no).
    """

    entity: DataFrame
    attribute: DataFrame
    record: DataFrame


def read_job_outputs(spark: SparkSession, data_dir: str) -> JobOutputs:
    return JobOutputs(
        entity=read_table(spark, data_dir, "entity_out"),
        attribute=read_table(spark, data_dir, "attribute_out"),
        record=read_table(spark, data_dir, "record_out"),
    )
