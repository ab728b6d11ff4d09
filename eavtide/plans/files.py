"""Jobs over landed files and Parquet exports of a dataset."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eavtide.operators import reshape
from eavtide.operators.reshape import SourceMapping
from eavtide.plans.ingest import validate_and_write
from eavtide.sources.export import export_tables
from eavtide.sources.landing import profile_landed_files, scan_landed_files
from eavtide.sources.tables import read_stored, read_table
from eavtide.workspace import run_folder, staged

# Landed readings reshape with their date text as written; rows are in order of file and place in it.
LANDED_READINGS = SourceMapping(
    entity="site_name",
    datetime="reading_date",
    part="file_id",
    order="row_index",
    values={"level_m": "float", "visitor_count": "int", "status": "str", "is_online": "bool"},
)


def scan_landing_files(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Read every landed CSV, JSON and XLSX file into one typed table of site readings.

    Rejected files (other extensions) are written with their reason to
    ``dest/rejected``.
    """
    rows, rejected = scan_landed_files(read_table(spark, data_dir, "source_files"))
    rejected.write.mode("errorifexists").parquet(os.path.join(dest or run_folder(spark, "scan-landing"), "rejected"))
    return rows


def profile_landing_files(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The columns and value kinds of every landed file, with those that differ between files marked.

    Files that cannot be read are written with path and reason to ``dest/rejected``.
    """
    profiles, rejected = profile_landed_files(read_table(spark, data_dir, "source_files"))
    rejected.write.mode("errorifexists").parquet(os.path.join(dest or run_folder(spark, "profile-landing"), "rejected"))
    return profiles


def ingest_landing_files(
    spark: SparkSession, data_dir: str, dest: str | None = None, raise_on_error: bool = False
) -> DataFrame:
    """Scan landed files, reshape their readings, validate them as one job and write the dataset when valid.

    Returns the per-check report; rejected files are written to ``dest/rejected``.
    """
    dest = dest or run_folder(spark, "ingest-landing")
    rows, rejected = scan_landed_files(read_table(spark, data_dir, "source_files"))
    rejected.write.mode("errorifexists").parquet(os.path.join(dest, "rejected"))
    # Parsing is the costly part; keep one copy of the long rows for the checks and writes.
    long = staged(reshape.with_ids(reshape.to_long(rows, LANDED_READINGS, 0)), "long-rows")
    tables = reshape.build_tables(long)
    return validate_and_write(tables, dest, raise_on_error)


def export_dataset(spark: SparkSession, data_dir: str, dest: str | None = None, max_rows: int = 30_000) -> DataFrame:
    """Write the stored dataset as Parquet folders of at most 30,000 rows per file and read it back."""
    t = read_stored(spark, data_dir)
    return export_tables(
        {"entity": t.entity, "attribute": t.attribute, "record": t.record},
        dest or run_folder(spark, "export"),
        max_rows,
    )
