"""Sources: a table bound to a transformation key, loaded from a DataFrame or a file path.

A path is read by its lower-cased extension: ``.csv``, ``.parquet``,
``.json`` and ``.xlsx``; folders and globs are read the same way by the
extension of the files they hold. A missing path raises
``FileNotFoundError`` before the extension is looked at; an unknown
extension raises ``ValueError``; any other kind of input raises
``TypeError``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eavtide.sources.landing import NULL_TEXTS, as_number, xlsx_cells

READERS = ("csv", "parquet", "json", "xlsx")

# Column names read as timestamps in JSON files: these names, names ending
# with these suffixes, and names starting with "timestamp".
_DATE_LIKE = ("date", "datetime", "modified")
_DATE_SUFFIXES = ("_at", "_time")


def _found(spark: SparkSession, path: str) -> list[str]:
    """What a path, folder or glob names in the file system that Spark reads it from; folders count by what they hold."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = target.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in system.globStatus(target) or []:
        inside = system.listStatus(status.getPath()) if status.isDirectory() else []
        names = sorted(f.getPath().getName() for f in inside)
        found += [n for n in names if not n.startswith(("_", "."))][:1] or [status.getPath().getName()]
    return found


def _column(name: str) -> Column:
    """A column by its whole name, dots included."""
    return F.col("`{}`".format(name.replace("`", "``")))


def _infer_csv_types(df: DataFrame) -> DataFrame:
    """Null texts to null, then each column to bigint, double or boolean when every value converts."""
    if not df.columns:
        return df
    cleaned = df.select([F.when(~_column(c).isin(*NULL_TEXTS), _column(c)).alias(c) for c in df.columns])
    fits = {
        "bigint": lambda v: v.try_cast("bigint"),
        "double": lambda v: F.when(as_number(v).isNotNull(), v.try_cast("double")),
        "boolean": lambda v: F.when(F.lower(v).isin("true", "false"), F.lower(v) == "true"),
    }
    counts = [F.struct(F.count(_column(c)), *[F.count(read(_column(c))) for read in fits.values()]) for c in cleaned.columns]
    out = []
    for name, (held, *converted) in zip(cleaned.columns, cleaned.agg(*counts).head(), strict=True):
        reads = [read for read, n in zip(fits.values(), converted, strict=True) if held and n == held]
        out.append(reads[0](_column(name)).alias(name) if reads else _column(name))
    return cleaned.select(out)


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Comma-separated with a header row and double-quote quoting; null texts become null; dates stay text.

    Quoted fields may hold line breaks, so a file is read by one task. Pass
    ``line_breaks=False`` for large files without them, which are then split.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", line_breaks)
    return _infer_csv_types(reader.csv(path))


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """One JSON document per file: an array of rows, or columns as ``{column: {index: value}}``.

    Date-like column names (``date``, ``datetime``, ``modified``, ``*_at``,
    ``*_time``, ``timestamp*``) are read as timestamps if all their texts are.
    """
    docs = spark.read.option("wholetext", True).text(path).select(F.col("_metadata.file_path").alias("_file"), F.trim("value").alias("doc"))
    first = docs.select(F.substring("doc", 1, 1).alias("c")).distinct().collect()
    if {r["c"] for r in first} == {"{"}:
        cells = docs.select("_file", F.explode(F.from_json("doc", "map<string,map<string,string>>")).alias("col", "by_index"))
        long = cells.select("_file", "col", F.explode("by_index").alias("idx", "v"))
        names = sorted(r["col"] for r in long.select("col").distinct().collect())
        df = long.groupBy("_file", F.col("idx").cast("long").alias("_idx")).pivot("col", names).agg(F.first("v")).drop("_file", "_idx")
        df = _infer_csv_types(df)
    else:
        df = spark.read.option("multiLine", True).json(path)
    dates = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
        and (f.name.lower() in _DATE_LIKE or f.name.lower().endswith(_DATE_SUFFIXES) or f.name.lower().startswith("timestamp"))
    ]
    if not dates:
        return df
    other = [F.count_if(_column(c).isNotNull() & F.try_to_timestamp(_column(c)).isNull()) for c in dates]
    parsed = {c for c, n in zip(dates, df.agg(*other).head(), strict=True) if n == 0}
    return df.select([F.try_to_timestamp(_column(c)).alias(c) if c in parsed else _column(c) for c in df.columns])


def read_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """First sheet of each workbook, each read by its own first row; workbooks are parsed in parallel on the executors."""
    books = spark.read.format("binaryFile").load(path).select("content")

    def headers(batches):
        for batch in batches:
            names = [str(name) for content in batch["content"] for name in (xlsx_cells(bytes(content)) or [[]])[0]]
            yield pd.DataFrame({"name": names, "place": range(len(names))})

    found = books.mapInPandas(headers, "name string, place long").groupBy("name").agg(F.min("place").alias("place"))
    names = [row["name"] for row in found.orderBy("place", "name").collect()]
    schema = ", ".join(f"`{n}` string" for n in names)

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                header, *rows = xlsx_cells(bytes(content)) or [[]]
                own = [str(name) for name in header]
                yield pd.DataFrame([[dict(zip(own, row)).get(n) for n in names] for row in rows], columns=names, dtype=object)

    return _infer_csv_types(books.mapInPandas(parse, schema))


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob by extension."""
    if not isinstance(path, str):
        raise TypeError(f"a path must be text, got {type(path).__name__}")
    found = _found(spark, path)
    if not found:
        raise FileNotFoundError(path)
    ext = os.path.splitext(found[0])[1].lower().lstrip(".")
    if ext == "csv":
        return read_csv(spark, path)
    if ext == "parquet":
        return spark.read.parquet(path)
    if ext == "json":
        return read_json(spark, path)
    if ext == "xlsx":
        return read_xlsx(spark, path)
    raise ValueError(f"unsupported file format: {ext or '(none)'}")


@dataclass
class Source:
    """A table and the key naming the transformation to apply to it."""

    transformation_key: str
    data: object
    frame: DataFrame | None = field(default=None, repr=False)

    def load(self, spark: SparkSession) -> DataFrame:
        if self.frame is not None:
            return self.frame
        if isinstance(self.data, DataFrame):
            self.frame = self.data
        elif isinstance(self.data, pd.DataFrame):
            self.frame = spark.createDataFrame(self.data)
        elif isinstance(self.data, str):
            self.frame = read_file(spark, self.data)
        else:
            raise TypeError("a source is a Spark or pandas DataFrame or a file path")
        return self.frame
