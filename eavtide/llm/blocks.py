"""Blocks of documents that ask partitioned tables about their distinct keys.

Some operators need a fact about every n-gram of a corpus: how often it occurs,
or where first. A row per n-gram would be many times the corpus. Here documents
are stored in blocks of a few megabytes, and a block asks once per distinct
key, however often its documents repeat it. Keys are dealt by hash into
buckets; a bucket joins the questions of all blocks and answers each. So a key
that half of all documents hold costs one entry per block, and buckets grow in
number, not in size, with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import stored
from eavtide.llm.words import plain_words

BLOCK_BYTES = 3 << 20
#: Words whose keys one bucket answers for; at most one key comes from each.
BUCKET_WORDS = 1_500_000

_QUESTIONS = "block long, bucket int, keys binary, facts binary"
_ANSWERS = "block long, bucket int, answers binary"


def store_blocks(
    docs: DataFrame, split: Callable[[bytes | None], list[bytes]] = plain_words, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Store ``doc_id`` and ``text`` as rows ``block, doc_ids, texts, words`` of about ``block_bytes``.

    ``words`` counts the words that ``split`` finds in the block. A longer text ends its block.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, words = [], [], 0, 0

        def block() -> pa.RecordBatch:
            columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())), pa.array([words], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["doc_ids", "texts", "words"])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc)
                texts.append(text.as_py())
                size += 16 + len(texts[-1] or b"")
                words += len(split(texts[-1]))
                if size >= block_bytes:
                    yield block()
                    ids, texts, size, words = [], [], 0, 0
        if ids:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    packed = rows.mapInArrow(pack, "doc_ids array<long>, texts array<binary>, words long")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "blocks")


def word_total(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("words")).head()[0] or 0


def _runs(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The order that sorts keys by bucket, and (bucket, start, end) of each bucket's run in it."""
    # The smallest type that holds them: up to 16 bits are sorted by counting.
    bucket = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    present, starts = np.unique(bucket[order], return_index=True)
    ends = np.append(starts, len(keys))[1:]
    return order, list(zip(present.tolist(), starts.tolist(), ends.tolist(), strict=True))


def ask(
    blocks: DataFrame,
    buckets: int,
    question: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    fact: np.dtype,
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Answer every block's question; returns the stored answers, one row per block and bucket.

    ``question(block)`` gives 64-bit keys and one fact of type ``fact`` per key. ``answer(keys, facts)`` gets
    all questions of a bucket and returns one value each.
    """

    def pose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in rows_of(batch):
                keys, facts = question(block)
                order, runs = _runs(keys, buckets)
                keys, facts = keys[order], facts[order]
                columns = [
                    pa.array([block["block"]] * len(runs), pa.int64()),
                    pa.array([bucket for bucket, _, _ in runs], pa.int32()),
                    pa.array([keys[start:end].tobytes() for _, start, end in runs], pa.binary()),
                    pa.array([facts[start:end].tobytes() for _, start, end in runs], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "keys", "facts"])

    def reply(asked: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k.as_buffer(), np.uint64) for k in asked["keys"]]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        facts = np.concatenate([np.frombuffer(f.as_buffer(), fact) for f in asked["facts"]])
        found = answer(np.concatenate(parts), facts)
        ends = np.cumsum(lengths)
        replies = [found[end - n : end].tobytes() for n, end in zip(lengths, ends, strict=True)]
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "answers": pa.array(replies, pa.binary())})

    questions = blocks.mapInArrow(pose, _QUESTIONS)
    return stored(questions.groupBy("bucket").applyInArrow(reply, _ANSWERS), "answers")


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch as dictionaries, made one at a time."""
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Add each block's answers as the array ``name``; a block without questions gets a null."""
    replies = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "answers")).alias(name))
    return blocks.join(replies, "block", "left")


def answers_of(keys: np.ndarray, buckets: int, replies: list[dict] | None, kind: type) -> np.ndarray:
    """The answers in the order in which the question gave its keys."""
    out = np.zeros(len(keys), kind)
    order, runs = _runs(keys, buckets)
    by_bucket = {reply["bucket"]: reply["answers"] for reply in replies or []}
    for bucket, start, end in runs:
        out[order[start:end]] = np.frombuffer(by_bucket[bucket], kind)
    return out


def total_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """An answer: the sum of a key's counts over all blocks."""
    _, place = np.unique(keys, return_inverse=True)
    return np.bincount(place, counts)[place].astype(np.uint64)
