"""Benchmark decontamination: passages of benchmark items found in documents.

Every window of ten consecutive item words must occur word for word. The join
is prefix-filtered: the words of a window are ordered by how rare they are in
the corpus, and as a containing document holds all of them, it is enough to
look for the rarest. Where a document has that word, its place in the window
gives the only possible start; starts outside the document are skipped, the
others are compared word by word.

Windows are dealt into blocks of bounded size. Each block goes to all
executors, and every document is read against each block, so the benchmark
may grow beyond what one task can hold.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import columns_of
from eavtide.llm.words import folded_words, in_portions

WINDOW_WORDS = 10
BLOCK_BYTES = 32 << 20
#: Texts that a worker holds as Python objects at a time.
PORTION_BYTES = 1 << 18


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``window, item_id``: the folded words of each window of each item, joined by spaces.

    An item of fewer words is one window; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, ids = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words = folded_words(text)
                for start in range(max(1, len(words) - width + 1) if words else 0):
                    windows.append(b" ".join(words[start : start + width]).decode())
                    ids.append(item)
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(ids, pa.string())], ["window", "item_id"])

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    return rows.mapInArrow(cut, "window string, item_id string").distinct()


def word_frequencies(texts: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in the whole ``text`` column; at most one row per wanted word is returned."""
    known = texts.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in chain.from_iterable(in_portions(batch.column(0))):
                counts.update(filter(known.value.__contains__, folded_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in parts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def _by_rarest_word(pairs: list[tuple[bytes, str | None]], frequency: dict[bytes, int]) -> dict:
    """For each word that is the rarest of a window: the word's place in it, the window's words and its items."""
    items = defaultdict(list)
    for window, item in pairs:
        items[window].append(item)
    index = defaultdict(list)
    for window, ids in items.items():
        words = window.split()
        place = min(range(len(words)), key=lambda k: (frequency.get(words[k], 0), words[k], k))
        index[words[place]].append((place, words, [i for i in ids if i is not None]))
    return dict(index)


def _finder(index):
    """Column function: the word count of a text, the places of its hit words and the items found."""

    @F.arrow_udf("struct<n_words:long,places:array<int>,items:array<string>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])
        portions = in_portions(texts, PORTION_BYTES)
        return pa.concat_arrays([pa.array([], kind), *(pa.array(map(hits, portion), kind) for portion in portions)])

    def hits(text: bytes | None) -> dict:
        words = folded_words(text)
        places, items = set(), set()
        for at in [i for i, word in enumerate(words) if word in index.value]:
            for place, window, ids in index.value[words[at]]:
                start = at - place
                if start >= 0 and words[start : start + len(window)] == window:
                    places.update(range(start, start + len(window)))
                    items.update(ids)
        return {"n_words": len(words), "places": sorted(places), "items": sorted(items)}

    return find


def with_benchmark_hits(
    docs: DataFrame, items: DataFrame, name: str = "hits", width: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add the struct ``name`` (n_words, n_hit, items) to every row of ``docs``, found from its ``text``.

    ``n_hit`` counts the words inside any occurrence of a window, ``items``
    lists the ids (as sorted text) of the items with such windows. A null or
    empty text has no words and no hits; an item with a null id hits words but
    is not listed. Repeated rows are each judged alike. ``name`` replaces a
    column of the same name; all other columns stay.
    """
    spark = docs.sparkSession
    pairs = item_windows(items, width).persist()
    size = pairs.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 16)).head()[0] or 0
    blocks = size // block_bytes + 1
    finds = []
    for block in range(blocks):
        part = pairs.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(blocks)) == block)
        rows = [(r.window.encode(), r.item_id) for r in part.collect()]
        vocabulary = frozenset(word for window, _ in rows for word in window.split())
        frequency = word_frequencies(docs, vocabulary) if rows else {}
        finds.append(_finder(spark.sparkContext.broadcast(_by_rarest_word(rows, frequency)))(F.col("text").cast("binary")))
    pairs.unpersist()
    found = F.array(*finds)
    merged = F.struct(
        F.element_at("_found", 1)["n_words"].alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.col("_found.places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.col("_found.items")))).alias("items"),
    )
    rows = docs.select(F.struct(*columns_of(docs, name)).alias("_row"), found.alias("_found"))
    return rows.select("_row.*", merged.alias(name))


def without_benchmark_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no window of any item, with their columns unchanged."""
    name = "_benchmark_hits"
    return with_benchmark_hits(docs, items, name).where(F.col(name)["n_hit"] == 0).drop(name)
