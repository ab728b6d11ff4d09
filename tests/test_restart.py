"""A chunked transform that stopped goes on with its open chunks only and is published when whole."""

import os
import tempfile

import pandas as pd
import pytest

from eavtide.operators.reshape import transform_chunks
from eavtide.restart import chunk_log, resume_transform
from eavtide.sources.export import NotPublishedError, read_published
from eavtide.sources.files import Source
from eavtide.transform import ChunkFunction


def levels(chunk: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "row_no": chunk["row_no"], "datetime": "2024-01-01", "entity_name": chunk["site"], "attribute_name": "level",
        "value_kind": "float", "value_num": chunk["level"],
    })


def levels_below_five(chunk: pd.DataFrame) -> pd.DataFrame:
    if chunk["id"].isin([5]).any():
        raise ValueError("no five")
    return levels(chunk)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_only_open_chunks_run_again(spark):
    work = tempfile.mkdtemp(prefix="restart-")
    dest = os.path.join(work, "published")
    readings = spark.createDataFrame([(i, f"site {i % 3}", i / 2) for i in range(10)], "id long, site string, level double")
    sources = [Source("levels", readings), Source("levels", readings.where("id < 3")), Source("levels", readings.where("id < 0"))]

    left = resume_transform(spark, sources, {"levels": ChunkFunction(levels_below_five, "id", 2)}, work, dest)
    assert [(r.source_index, r.chunk_no, r.attempts) for r in left.collect()] == [(0, 2, 1)]
    with pytest.raises(NotPublishedError):
        read_published(spark, dest)

    assert resume_transform(spark, sources, {"levels": ChunkFunction(levels, "id", 2)}, work, dest).isEmpty()
    log = chunk_log(spark, work)
    assert log.where("attempt = 2").select("source_index", "chunk_no").collect() == [(0, 2)]
    assert log.select("job_uuid").distinct().count() == 1
    assert log.where("status = 'failed'").select("error").collect() == [("ValueError: no five",)]

    published = read_published(spark, dest)
    whole = transform_chunks(readings, "id", levels, 2)
    assert _rows(published["record"].where("source_index = 0")) == _rows(whole.record)
    assert published["record"].count() == 13
    assert published["entity"].count() == 3


def test_an_unknown_transformation_is_refused(spark):
    with pytest.raises(KeyError):
        resume_transform(spark, [Source("other", "unused.csv")], {}, "unused", "unused")
