"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eavtide.llm import decontamination, host_rules, kd_shards, license_scan, lm_scores, mixing, near_dedup, packing, quality_fm
from eavtide.llm import substring_dedup
from eavtide.llm.storage import stored
from eavtide.sources.tables import read_table

HELD_OUT_FOLD = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == HELD_OUT_FOLD, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a machine trained outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = quality_fm.train_quality_model(docs, labels.where(~held_out(F.col("doc_id"))))
    return quality_fm.with_quality_score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= quality_fm.GOOD_SCORE).cast("int").alias("predicted"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mix = F.col("mix")
    return mixing.with_copies(docs).select(
        "doc_id", mix["size"].alias("size"), "source", mix["source_size"].alias("source_size"),
        mix["target"].alias("target"), (mix["size"] * mix["copies"]).alias("taken"),
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with gapless slots."""
    placed = kd_shards.shard_documents(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it and its host are kept."""
    judged = host_rules.apply_host_rules(read_table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "host", "host_rate")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document inside passages of benchmark items, and a digest of these items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return decontamination.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        (hits["n_hit"] > 0).alias("contaminated"),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def unrepeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of 20 words that stand earlier are removed, and a digest of them."""
    kept = substring_dedup.without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by the n-grams of all others."""
    return lm_scores.lm_scores(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to, and whether it is the one that stays."""
    return near_dedup.near_duplicate_classes(read_table(spark, data_dir, "documents")).drop("text_key")


def packed_documents(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens, with a checksum of its ids."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), ranks_file, with_ids=False)
    return packing.pack_pieces(stored(pieces, "measured-pieces"))
