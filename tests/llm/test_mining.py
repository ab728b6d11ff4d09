"""Hard negatives, spelling variants and packing against plain Python on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eavtide.llm import hard_negatives as hn
from eavtide.llm import packing, spelling
from eavtide.llm.hard_negatives import hard_negatives
from eavtide.llm.spelling import count_words, spelling_variants
from eavtide.llm.suffix_ranks import SuffixRanks
from eavtide.llm.tokens import TokenIds


def plain_negatives(rows, positives, negatives):
    """All scores of every anchor (ids divisible by 10), sorted."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        scored = sorted((-int(vector @ v), i, other) for i, other, v in rows if i != anchor and len(v) == len(vector))
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -best <= 100 * -s[0] <= 90 * -best][:negatives]
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(inside, 1)]
    return sorted(found)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_hard_negatives_like_all_scores(spark, monkeypatch, spread):
    # Made-up vectors: near one of three directions, so that ranges prune, or anywhere; of several lengths, with equal ones.
    monkeypatch.setattr(hn, "BUCKET_ROWS", 64)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(3, 6))
    vectors = (centres[rng.integers(0, 3, 400)] + spread * rng.normal(size=(400, 6))) * rng.choice([0.5, 1, 3], 400)[:, None]
    vectors[100:160] = vectors[100]
    rows = [(i, i % 4, [float(x) for x in v], "x") for i, v in enumerate(vectors)] + [(900, 0, [1.0, 2.0], "x"), (910, 0, [1.0, 1.0], "x"), (911, 1, [0.5, 0.5], "x")]
    odd = [(1000, 1, None, "x"), (None, 1, [1.0] * 6, "x"), (1010, None, [1.0] * 6, "x"), (1020, 1, [1.0, None] * 3, "x"), (1030, 1, [float("nan")] * 6, "x"), (1040, 1, [], "x")]
    table = spark.createDataFrame(rows + odd + rows[:50], "vec_id long, label int, embedding array<double>, rank string").repartition(5)
    whole = [(i, label, np.floor(256 * np.array(v))) for i, label, v, _ in rows]
    found = hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == plain_negatives(whole, 3, 4)
    assert hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


@pytest.mark.parametrize("letters", ["ab", "abcdefgé"])
def test_suffix_ranks_find_all_words_one_edit_away(letters):
    draw = random.Random(letters)
    for many in (1, 3, 250):
        words = sorted({"".join(draw.choices(letters, k=draw.randint(1, 8))) for _ in range(many)})
        queries = [*words, "zz", "abab"]
        exact = np.array([draw.randint(0, len(word)) for word in queries])
        index = SuffixRanks(words)
        found = {(queries[q], index.words[w]) for q, w in zip(*index.near(queries, exact))}
        want = {(q, w) for q, n in zip(queries, exact) for w in words if q[len(q) - n :] == w[max(0, len(w) - n) :] and one_edit(q[: len(q) - n], w[: max(0, len(w) - n)])}
        assert found == want


@pytest.mark.parametrize("portion", [40, 50_000])
def test_spelling_variants_like_all_pairs(spark, monkeypatch, portion):
    # Made-up words with a common beginning, some with a letter dropped, doubled or changed; and odd texts.
    monkeypatch.setattr(spelling, "PORTION_WORDS", portion)
    draw = random.Random(3)
    base = ["conta" + "".join(draw.choices("abc", k=draw.randint(2, 5))) for _ in range(40)]
    texts = []
    for word in base:
        texts += [f"{word.upper()}, {word}!"] * draw.choice([1, 15, 160])
        at = draw.randrange(len(word))
        texts += [f"{word[:at]}{word[at + 1 :]} {word[:at]}x{word[at:]}"] * draw.choice([2, 12])
    texts += [None, "", "1 2", "Ärger " + "q" * 3000, "q" * 3000 + " Ärger"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    n = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in words if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 10 * words[w] else None for w, v in best.items()}
    counts = count_words(docs)
    assert {r.word: r.n for r in counts.collect()} == n
    found = {r.word: r for r in spelling_variants(counts).collect()}
    assert found.keys() == words.keys() and any(form.values())
    for word, row in found.items():
        root = word
        while form[root]:
            root = form[root]
        assert row[1:] == (form[word], root, words[word], len(near[word]), words.get(form[word])), word
    assert spelling_variants(counts.limit(0)).count() == 0


def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def encoder():
    tokenizer = Tokenizer.from_file(os.path.join(folder(), "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_pieces_encode_like_whole_texts(encoder):
    ids = TokenIds(os.path.join(folder(), "byte_bpe_50k.tiktoken"))
    draw = random.Random(5)
    texts = ["it's <|endoftext|> é", *["".join(draw.choices("ab '9é.\n\t　", k=draw.randint(0, 14))) for _ in range(3000)]]
    for text in texts:
        assert np.frombuffer(ids(text), "<u4").tolist() == encoder(text), repr(text)


def test_packed_sequences_hold_every_document(spark, encoder):
    # Made-up texts: null, empty, repeated, of many lengths and one that fills several sequences.
    texts = [None, "", "a b", *["w " * k for k in range(1, 60)], "long text " * 150, *["copy"] * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, texts[5], 1)], "doc_id long, text string, offset int").repartition(3)
    ranks = os.path.join(folder(), "byte_bpe_50k.tiktoken")
    found, total = defaultdict(list), 0
    sequences = packing.packed_sequences(docs, ranks, 64).collect()
    for row in sequences:
        ids, end = np.frombuffer(row.ids, "<u4").tolist(), 0
        for part in row.documents:
            assert part.offset == end
            end += part.length
            found[part.doc_id].append((part.piece, ids[part.offset : end]))
        assert end == len(ids) <= 64
        total += end
    assert len(sequences) == -(-total // 64)
    for doc, text in enumerate(texts):
        pieces = [ids for _, ids in sorted(found[doc])]
        assert sum(pieces, []) == (encoder(text) + [0]) * (2 if doc == 5 else 1)
        assert all(len(ids) == 64 for ids in pieces[1:]) or doc == 5
    assert packing.packed_sequences(docs.limit(0), ranks).count() == 0


def test_best_fit_fills_the_smallest_gap():
    assert packing.best_fit([(7, 1), (6, 1), (3, 1), (4, 1)], 10) == [(0, 1, 0, 0, 7), (1, 1, 1, 0, 6), (2, 1, 1, 6, 4), (3, 1, 0, 7, 3)]
    assert packing.best_fit([], 10) == []
