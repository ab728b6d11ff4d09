"""Where jobs keep checkpoints and their written tables, and size-checked broadcasts.

Jobs that cut lineage or write intermediate tables use the shared folder the
session names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a folder of its own, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions where it is unset."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="eavtide-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet in the shared folder and read it back.

    Cuts lineage like a checkpoint, but later steps read only the columns they need.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast a dimension only after counting it; above the bound the planner decides.

    The count is one cheap job over a small table. Above the bound the plan
    keeps a shuffle join, which AQE may still turn into a broadcast at run
    time from measured sizes.
    """
    rows = df.count()
    return F.broadcast(df) if rows <= max_rows else df
