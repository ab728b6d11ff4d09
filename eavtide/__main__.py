"""Run one job over a data folder and print or write its result.

    python -m eavtide NAME DATA_DIR [--out FOLDER] [--show N]

NAME is any job of ``eavtide.plans.catalog.JOBS``; DATA_DIR holds the
tables as ``<table>.parquet``. With ``--out`` the result is written as
Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eavtide.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eavtide")
    parser.add_argument("name", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"eavtide-{args.name}").getOrCreate()
    result = JOBS[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
