"""From raw documents to shards of training data.

Each stage takes the rows that the one before it kept and is written as
Parquet before the next begins, so a lost executor never costs more than the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.llm.decontamination import without_benchmark_passages
from eavtide.llm.jobs import held_out
from eavtide.llm.kd_shards import with_shards
from eavtide.llm.mixing import mixed_documents
from eavtide.llm.near_dedup import without_near_duplicates
from eavtide.llm.quality_fm import GOOD_SCORE, train_quality_model, with_quality_score
from eavtide.llm.storage import SMALL_BATCHES, stored
from eavtide.sources.tables import read_table


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches for the rest of the session, so that workers which serve all stages stay small."""
    for key, value in SMALL_BATCHES.items():
        spark.conf.set(key, value)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality machine does not reject; null and empty texts are judged like others."""
    small_batches(spark)
    labels = read_table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return with_quality_score(docs, model, "_quality").where(F.col("_quality") >= GOOD_SCORE).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of equal or nearly equal ones, the first by id; of repeated rows one."""
    return without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights; null is a source too."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the shard that each belongs to; equal texts share one."""
    return with_shards(docs, shards=8)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's written result."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
