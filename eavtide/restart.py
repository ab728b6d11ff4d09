"""Chunked transforms that continue after a stop.

Every chunk's rows are written together with a log line that says whether its
function succeeded. A later run in the same work folder reads the log, applies
the functions to the chunks that never succeeded, and keeps the output of all
others. The tables are published once no chunk is left.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.operators.chunks import assign_chunks, chunks_to_resume
from eavtide.operators.reshape import CHUNK_OUTPUT_SCHEMA, build_tables, chunk_output, typed_long_rows
from eavtide.sources.export import publish_tables
from eavtide.sources.files import Source
from eavtide.transform import ChunkFunction
from eavtide.workspace import staged

#: Writes per source and run: a stopped session loses at most the one at hand.
PORTIONS = 20

_OUTPUT = f"{CHUNK_OUTPUT_SCHEMA}, status string, error string"
_LOG_COLUMNS = ["job_id", "job_uuid", "transformation_key", "source_index", "chunk_no", "chunks_total", "attempt", "status", "error"]
_WRITTEN = (
    "job_id long, job_uuid string, transformation_key string, source_index int, chunks_total int, attempt int, " + _OUTPUT
)


def _written(spark: SparkSession, work: str) -> DataFrame:
    """All output rows and log lines of earlier runs; those of chunks have a ``status``."""
    try:
        return spark.read.schema(_WRITTEN).parquet(os.path.join(work, "chunks", "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _WRITTEN)


def chunk_log(spark: SparkSession, work: str) -> DataFrame:
    """One line per attempt at a chunk, ``status`` being ``succeeded`` or ``failed`` with its ``error``."""
    return _written(spark, work).where(F.col("status").isNotNull()).select(*_LOG_COLUMNS)


def _run_chunk(spec: ChunkFunction, chunk: pd.DataFrame) -> pd.DataFrame:
    """The rows of one chunk and its log line; a function that raises leaves the line alone."""
    line = {"chunk_no": int(chunk["chunk_no"].iloc[0]), "status": "succeeded", "error": None}
    try:
        rows = chunk_output(spec.function, chunk)
    except Exception as error:
        rows, line = None, line | {"status": "failed", "error": f"{type(error).__name__}: {error}"}
    names = [f.strip().split(" ")[0] for f in _OUTPUT.split(",")]
    logged = pd.DataFrame([line], columns=names, dtype="object")
    return logged if rows is None else pd.concat([rows.astype("object").reindex(columns=names), logged], ignore_index=True)


def _run_open_chunks(source: DataFrame, spec: ChunkFunction, key: str, index: int, job_uuid: str, work: str) -> None:
    spark = source.sparkSession
    log = chunk_log(spark, work).where(F.col("source_index") == index)
    attempt = (log.agg(F.max("attempt")).head()[0] or 0) + 1
    done = staged(log.where("status = 'succeeded'").select("chunk_no").distinct(), "finished-chunks")
    numbered = staged(assign_chunks(source, [spec.order], spec.chunk_rows), "numbered-chunks")
    total = (numbered.agg(F.max("chunk_no")).head()[0] or 0) + 1
    portion = F.floor(F.col("chunk_no") * PORTIONS / total)
    unfinished = numbered.join(done, "chunk_no", "left_anti").withColumn("_portion", portion)
    for row in unfinished.select("_portion").distinct().orderBy("_portion").collect():
        chunks = unfinished.where(F.col("_portion") == row["_portion"]).drop("_portion")
        output = chunks.groupBy("chunk_no").applyInPandas(lambda chunk: _run_chunk(spec, chunk), _OUTPUT)
        output.select(
            F.lit(0).cast("long").alias("job_id"),
            F.lit(job_uuid).alias("job_uuid"),
            F.lit(key).alias("transformation_key"),
            F.lit(index).alias("source_index"),
            F.lit(total).alias("chunks_total"),
            F.lit(attempt).alias("attempt"),
            "*",
        ).write.parquet(os.path.join(work, "chunks", uuid.uuid4().hex))


def resume_transform(
    spark: SparkSession, sources: Sequence[Source], transformations: dict[str, ChunkFunction], work: str, dest: str
) -> DataFrame:
    """Run every chunk that has not succeeded in ``work`` yet, and publish to ``dest`` once all have.

    Returns the chunks that are still open, as ``chunks_to_resume`` lists
    them. When there are none, ``dest`` (a new folder) holds the entity,
    attribute and record tables; otherwise nothing is published, and calling
    again with the same sources and ``work`` goes on with the open chunks
    under the same job uuid. One run at a time may use a work folder.
    """
    unknown = [s.transformation_key for s in sources if s.transformation_key not in transformations]
    if unknown:
        raise KeyError(f"no transformation named {unknown[0]!r}")
    job_uuid = chunk_log(spark, work).agg(F.min("job_uuid")).head()[0] or str(uuid.uuid4())
    for index, source in enumerate(sources):
        key = source.transformation_key
        _run_open_chunks(source.load(spark), transformations[key], key, index, job_uuid, work)
    still_open = chunks_to_resume(chunk_log(spark, work))
    if still_open.isEmpty():
        rows = _written(spark, work).where(F.col("status").isNull())
        tables = build_tables(typed_long_rows(rows, F.col("source_index")))
        publish_tables({"entity": tables.entity, "attribute": tables.attribute, "record": tables.record}, dest)
    return still_open
