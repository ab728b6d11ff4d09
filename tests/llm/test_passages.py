"""Passage operators against brute-force readings of the same small rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eavtide.llm.decontamination import with_benchmark_hits, without_benchmark_passages
from eavtide.llm.lm_scores import BACKOFF, lm_scores
from eavtide.llm.substring_dedup import without_repeated_passages

SCHEMA = "doc_id long, text string"
A = " ".join(f"a{i}" for i in range(45))
B = " ".join(f"b{i}" for i in range(30))


def folded(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: shared passages at odd places, repeats inside a text, nulls, ties and repeated rows.
    return [
        (1, f"x y {A}\n{B}"), (2, f"{B} z {A[60:]}"), (3, A), (3, A), (4, None), (5, ""), (None, f"q {A}"), (None, None),
        (6, "w " * 60), (7, " ".join(A.split()[:19])), (8, f"été x {' '.join(B.split()[5:25])} end"), (9, B + " " + B),
    ]


def unrepeated(rows, length):
    ids = [(10**9 if doc is None else doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in ids:
        for i in range(len(words) - length + 1):
            key = tuple(words[i : i + length])
            first[key] = min(first.get(key, (doc, i)), (doc, i))
    for doc, words in ids:
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < (doc, i):
                gone.update(range(i, i + length))
        yield (doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))


@pytest.mark.parametrize("length", [14, 20])
def test_repeated_passages_are_removed_once(spark, rows, length):
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), length)
    got = [(r.doc_id if r.doc_id is not None else 10**9, r.n_words, r.n_removed, r.text) for r in found.collect()]
    assert sorted(got) == sorted(unrepeated(rows, length))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert without_repeated_passages(none).count() == 0
    assert lm_scores(none).count() == 0
    assert without_benchmark_passages(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_leaves_out_own_counts(spark, order):
    docs = [(1, "the cat sat"), (2, "The cat ran."), (3, None), (4, "the"), (5, "so the cat sat down")]
    got = {r.doc_id: r.score for r in lm_scores(spark.createDataFrame(docs, SCHEMA), order).collect()}
    texts = {doc: folded(text) for doc, text in docs}

    def score(doc):
        others = [words for d, words in texts.items() if d != doc]
        grams = Counter(tuple(words[i : i + n]) for words in others for n in range(1, order + 1) for i in range(len(words) - n + 1))
        total = sum(map(len, others))

        def likely(gram):
            if len(gram) == 1:
                return max(grams[gram], 0.5) / total
            return grams[gram] / grams[gram[:-1]] if grams[gram] else BACKOFF * likely(gram[1:])

        product = 1.0
        for i in range(len(texts[doc])):
            product *= likely(tuple(texts[doc][max(0, i + 1 - order) : i + 1]))
        return product ** (1 / len(texts[doc]))

    assert got.pop(3) is None
    assert {doc: 10**value for doc, value in got.items()} == pytest.approx({doc: score(doc) for doc in got})


def test_known_pairs_in_an_unknown_order_score_lower(spark):
    texts = ["a b c", "d e f", "a b c", "a b", "b c", "b", "d e", "e f", "d e", "e f"]
    got = {r.doc_id: r.score for r in lm_scores(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert got[1] < got[0] - 0.1


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_hits_match_brute_force(spark, rows, block_bytes):
    items = [(1, A), (2, "B3 b4, b5"), (10, A + " tail"), (3, None), (4, "!"), (None, B), (5, "w w w w w w w w w w w"), (5, "w w")]
    docs = [(i, doc, text) for i, (doc, text) in enumerate(rows)]
    made = spark.createDataFrame(docs, "hits long, doc_id long, text string").withColumn("n", F.col("hits"))
    found = with_benchmark_hits(made, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for row in found.collect():
        words, hit, ids = folded(row.text), set(), set()
        for item, text in items:
            wanted = folded(text)
            for k in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[k : k + 10]
                for i in range(len(words)):
                    if words[i : i + len(window)] == window:
                        hit.update(range(i, i + len(window)))
                        ids |= {str(item)} - {"None"}
        assert (row.hits.n_words, row.hits.n_hit, row.hits["items"]) == (len(words), len(hit), sorted(ids)), row
