"""Spelling variants: rare words traced to the frequent word that they differ from by one edit.

An edit lies in one half of a word, so the other half stands unchanged at the
same end of the variant. Words are therefore dealt out by their halves, and in
each portion every word is searched in an index of suffix ranks: one half
exactly, then across the other with one edit. Portions of words that share a
beginning are indexed from right to left, which makes both searches the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import stored
from eavtide.llm.suffix_ranks import SuffixRanks

#: Runs of Latin letters, and the sizes that bound what a task holds.
WORD = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_WORDS = 200_000
PORTION_WORDS = 50_000


def count_words(docs: DataFrame, respell: Callable[[int, str], str] | None = None) -> DataFrame:
    """``word, n``: how often each run of Latin letters occurs in ``text``, with A-Z lower-cased.

    ``respell(doc_id, word)`` may return another spelling for a word of a
    document. Null and empty texts hold no words; repeated rows all count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = Counter(WORD.findall((text.as_py() or b"").lower().decode(errors="replace")))
                if respell:
                    for word, n in words.items():
                        total[respell(doc, word)] += n
                else:
                    total.update(words)
                if len(total) > COUNTED_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    counts = docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, "word string, n long")
    return counts.where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n"))


def _dealt(words: DataFrame) -> DataFrame:
    """A row for each portion in which a word is searched or ``held``; halves that many words share get several portions.

    A word one edit away may be longer or shorter, which moves its middle, so it is held under two cuts on either side.
    """
    length, half = F.length("word"), F.floor(F.length("word") / 2).cast("int")
    cuts = [
        F.struct(F.lit(side).alias("first"), size.alias("size"), F.lit(own).alias("asks"))
        for side, size, own in (
            (True, half, True), (True, F.when(length % 2 == 0, half - 1).otherwise(half + 1), False),
            (False, length - half, True), (False, F.when(length % 2 == 0, half + 1).otherwise(half), False),
        )
    ]
    shared = F.when(F.col("cut.first"), F.left("word", "cut.size")).otherwise(F.right("word", "cut.size"))
    rows = words.withColumn("cut", F.explode(F.array(*cuts))).select("word", "n", "cut.*", F.xxhash64("cut.first", shared).alias("half"))
    crowded = rows.groupBy("half").agg(F.count(F.lit(1)).alias("many")).where(F.col("many") > PORTION_WORDS // 2)
    parts = F.coalesce(F.floor(F.col("many") * 2 / PORTION_WORDS) + 1, F.lit(1))
    mine = F.pmod("code", "parts")
    portions = words.count() * 2 // PORTION_WORDS + 1
    spread = rows.join(crowded, "half", "left").withColumns({"parts": parts, "code": F.xxhash64("word")}).withColumn(
        "part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(mine)))
    )
    portion = F.pmod(F.xxhash64("half", "part"), F.lit(portions)) * 2 + F.col("first").cast("int")
    return spread.select("word", "n", "code", "first", "size", "asks", "part", "parts", (mine == F.col("part")).alias("held"), portion.alias("portion"))


def _columns(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names), strict=True)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all pairs of the distinct words in ``words`` (``word, n``) one inserted, deleted or replaced letter apart."""

    def search(portion: pa.Table) -> pa.Table:
        first = portion["first"][0].as_py()
        turn = slice(None, None, -1 if first else 1)
        held = {word[turn]: (word, n, code) for word, n, code in _columns(portion.filter(portion["held"]), "word", "n", "code")}
        asking = list(_columns(portion.filter(portion["asks"]), "word", "size", "part", "parts"))
        found = []
        if held and asking:
            index = SuffixRanks(list(held))
            for query, place in zip(*index.near([row[0][turn] for row in asking], np.array([row[1] for row in asking])), strict=True):
                word, size, part, parts = asking[query]
                near, n, code = held[index.words[place]]
                # A pair counts once: in the part that its half puts it in, and by the first half if that is equal.
                if code % parts == part and (first or word[: len(word) - size] != near[: len(word) - size]):
                    found.append((word, near, n))
        kinds = {"word": pa.string(), "near": pa.string(), "near_n": pa.int64()}
        return pa.table([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    return _dealt(words).groupBy("portion").applyInArrow(search, "word string, near string, near_n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Follow each word's ``form`` to the last; every round doubles the steps taken."""
    current = stored(forms.withColumn("root", F.coalesce("form", "word")), "spelling-roots")
    while current.where(F.col("root") != F.col("word")).join(forms.where("form is not null").select(F.col("word").alias("root")), "root", "left_semi").head(1):
        onward = current.where(F.col("root") != F.col("word")).select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = current.join(onward, "root", "left").withColumn("root", F.coalesce("_next", "root"))
        current = stored(further.select(*forms.columns, "root"), "spelling-roots")
    return current


def spelling_variants(counts: DataFrame, letters: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in ``counts`` (``word, n``) with enough letters and occurrences.

    ``form`` is the most frequent word one edit away, ties going to the
    smaller, if it is at least ``ratio`` times as frequent; ``root`` is where forms lead in the end,
    the word itself without one. Words are distinct in ``counts``. Null words
    are left out, and an empty table gives no rows.
    """
    words = stored(counts.where((F.length("word") >= letters) & (F.col("n") >= least)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.less") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(clear, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(clear, -F.col("best.less")).alias("form_n"),
    )
    return _with_roots(stored(forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")
