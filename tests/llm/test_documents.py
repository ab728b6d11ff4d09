"""Per-document and per-source operators on small made-up rows."""

import re
from collections import Counter, defaultdict
from re import _parser

import pytest
from pyspark.sql import functions as F

from eavtide.llm.host_rules import apply_host_rules
from eavtide.llm.kd_shards import shard_documents, with_shards
from eavtide.llm.license_rules import all_rules
from eavtide.llm.license_scan import scan_text
from eavtide.llm.mixing import mixed_documents, with_copies
from eavtide.llm.near_dedup import near_duplicate_classes, probability_jaccard, signatures, shingles, without_near_duplicates
from eavtide.llm.quality_fm import train_quality_model, with_quality_score
from eavtide.llm.quote_threads import reply_conversations

SCHEMA = "doc_id long, text string, lang string, source string, size long"


def plain(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents of very different lengths, with nulls, empty texts, copies and a column that clashes with results.
    rows = [(i, " ".join(f"w{(i * j) % 97}" for j in range(i * 7 % 230)), "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i) for i in range(300)]
    rows += [(1000 + i, rows[33][1], "de", "s1", 0) for i in range(40)] + [(307, None, None, None, None), (307, None, None, None, None), (None, "x", "en", "s2", 1)]
    rows += [(2000, "one two three four five\n" * 9 + "#$ a|b", "en", "s3", 1), (2001, "a b c d e f a b c d e g", "en", "s3", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def test_host_rules_count_like_plain_python(docs):
    for row in apply_host_rules(docs).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        words, text = plain(row.text), row.text or ""
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if plain(line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, row
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_host_with_many_failures_loses_all(spark):
    good = " ".join(f"w{i}" for i in range(50))
    rows = [(i, good, "good") for i in range(200)] + [(500 + i, good if i == 0 else "bad", "spam") for i in range(100)]
    kept = apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept")
    assert {r.host for r in kept.select("host").distinct().collect()} == {"good"}


def test_mix_reaches_targets_below_caps(docs):
    mixed = with_copies(docs).select("source", "mix.*").collect()
    by_source = defaultdict(list)
    for row in mixed:
        by_source[row.source].append(row)
        assert row.copies <= 2
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(by_source, key=lambda s: (s is None, s)))}
    size = {s: sum(r.size for r in rows) for s, rows in by_source.items()}
    left, open_, target = 1.5 * sum(size.values()), set(size), {}
    while over := {s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * size[s]}:
        target |= {s: 2 * size[s] for s in over}
        left, open_ = left - sum(2 * size[s] for s in over), open_ - over
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    for source, rows in by_source.items():
        assert rows[0].target == pytest.approx(target[source])
        assert sum(r.size * r.copies for r in rows) == pytest.approx(target[source], rel=0.05)
    again = mixed_documents(docs)
    assert again.columns == docs.columns
    assert again.count() == sum(r.copies for r in mixed)


def test_shards_are_even_gapless_and_keep_copies_together(docs):
    placed = shard_documents(docs, shards=5)
    rows = placed.collect()
    assert len(rows) == docs.count()
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row)
    sums = [sum(r["size"] for r in found) for found in by_shard.values()]
    assert len(sums) == 5 and max(sums) < 1.35 * min(sums)
    assert all(sorted(r.slot for r in found) == list(range(len(found))) for found in by_shard.values())
    copies = with_shards(docs, shards=5).where(F.col("doc_id") >= 1000).where(F.col("doc_id") < 2000)
    assert copies.select("shard").distinct().count() == 1
    assert with_shards(docs, shards=None, target_bytes=20_000).agg(F.max("shard")).head()[0] > 3


def test_licences_by_priority():
    found = scan_text(b"Licensed under the Apache License, Version 2.0. CC-BY-NC-SA 4.0! under the MIT license")
    assert found["labels"] == "apache-2,cc-by-nc,cc-by-nc-sa-4.0,mit"
    assert (found["n_base"], found["first_word"], found["last_word"]) == (3, 3, 14)
    assert scan_text(b"GNU GPL version 3")["labels"] == "gpl-3"
    assert scan_text(b"underthe mit license for smitten")["base_labels"] == ""
    assert scan_text(None)["labels"] == "" and scan_text(None)["score"] == 0


def spellings(pattern):
    """One text for every choice of alternatives and optional parts in a parsed pattern."""
    texts = [""]
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "ANY":
                parts = ["x"]
            case "IN":
                parts = [chr(code) for _, code in value]
            case "SUBPATTERN":
                parts = spellings(value[3])
            case "BRANCH":
                parts = [text for branch in value[1] for text in spellings(branch)]
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts = [""] * (value[0] == 0) + spellings(value[2])
            case "ASSERT" | "AT":
                parts = [""]
        texts = [text + part for text in texts for part in parts]
    return texts


def test_every_spelling_of_a_licence_holds_a_keyword():
    for rule in all_rules():
        for text in spellings(_parser.parse(rule.pattern.pattern.decode())):
            assert rule.pattern.search(text.encode()), (rule.label, text)
            assert set(rule.keywords) & set(text.encode().split()), (rule.label, text)


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("FreeBSD License", "bsd-2-clause"), ("PSF License", "python-2.0"), ("Apache License v2.0", "apache-2"), ("Apache License v1.1", "apache-1.1"),
        ("Mozilla Public License v2.0", "mpl-2.0"), ("GPL v3", "gpl-3"), ("LGPL v2.1", "lgpl-2.1"), ("PHP License v3.01", "php-3.01"),
        ("General Public License v2 or any later version", "gpl-2-or-later"), ("GPL v3 or later", "gpl-3-or-later"),
    ],
)
def test_licence_names_with_short_versions(text, label):
    assert scan_text(text.encode())["labels"] == label


def test_signatures_estimate_weighted_similarity():
    sets = [shingles(" ".join(f"w{i % m}" for i in range(n)).encode()) for n, m in ((400, 350), (420, 380))]
    import numpy as np

    won = signatures([np.unique(s, return_counts=True) for s in sets], 4000)
    assert (won[0] == won[1]).mean() == pytest.approx(probability_jaccard(*map(np.sort, sets)), abs=0.04)


def test_near_duplicates_form_classes(spark):
    base = [f"w{i * i % 1009}" for i in range(300)]
    edited = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(5, 300, 10)]
    other = [" ".join(f"{c}{i}" for i in range(80)) for c in "xyz"]
    texts = [" ".join(base).upper() + "!", *edited, *other, other[0], "", "", "?", "a b", "A, b", None, None]
    docs = spark.createDataFrame([(i + 10, t, i) for i, t in enumerate(texts)], "doc_id long, text string, class_id int").repartition(4)
    classes = defaultdict(set)
    for row in near_duplicate_classes(docs).collect():
        classes[row.class_id].add(row.doc_id)
    n = 10 + len(edited)
    assert sorted(map(sorted, classes.values())) == [
        list(range(10, n + 1)), [n + 1, n + 4], [n + 2], [n + 3], [n + 5, n + 6], [n + 7], [n + 8, n + 9], [n + 10], [n + 11],
    ]
    stay = without_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in stay.collect()) == sorted(classes) and stay.columns == docs.columns


def test_quality_model_on_held_out_rows(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = with_quality_score(docs, train_quality_model(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    right = scored.where((F.col("score") >= 0.7) == (F.col("quality") == 1)).count()
    assert right / scored.count() > 0.9


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "x")], "doc_id long, text string")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(0.3 < r.score < 0.7 for r in with_quality_score(docs, model).collect())


def test_replies_follow_quotations(spark):
    # Made-up mail: a chain, a reply to a missing message that quotes its own history, a forward reference and repeats.
    mail = [
        (1, "l", 1, "a", "Shall we meet?\nI am free on Monday."),
        (2, "l", 2, "b", "Yes.\n\nOn Monday, a wrote:\n> Shall we meet?\n> I am   free on monday."),
        (4, "l", 4, "c", "Late again\n> No idea\n>> Yes.\n>>> Shall we meet?"),
        (5, "l", 5, "d", "Unrelated"),
        (6, "m", 6, "d", "> Shall we meet?\nother list"),
        (7, None, 7, "d", None),
        (None, "l", None, None, "> Yes."),
    ]
    found = reply_conversations(spark.createDataFrame(mail, "message_id long, channel string, sent long, author string, text string"))
    got = {r.message_id: (r.conversation_id, r.position, r.reply_to, r.text) for r in found.collect()}
    assert got[1] == (1, 0, None, "Shall we meet?\nI am free on Monday.")
    assert got[2] == (1, 1, 1, "Yes.") and got[4] == (1, 2, 2, "Late again")
    assert got[5] == (5, 0, None, "Unrelated") and got[6][:3] == (6, 0, None) and got[7] == (7, 0, None, "")
    assert got[None][:3] == (None, 0, None)


MAIL = "message_id long, channel string, sent long, author string, text string"


def test_replies_find_the_latest_message_that_holds_the_quotation(spark):
    # Made-up mail in a busy channel whose messages reuse lines; one quotation is wrapped anew, two are excerpts.
    mail = [
        (1, "l", 1, "a", "Hello all,\nthe build is green."),
        (2, "l", 2, "b", "Hello all,\nthe tests are slow."),
        (3, "l", 3, "c", "Hello all,\nthe build is green.\nthe tests are slow."),
        (4, "l", 4, "d", "Good.\n> Hello all,\n> the build is green.\n> the tests are slow."),
        (5, "l", 5, "a", "Hello all,\nthe build is green."),
        (6, "l", 6, "b", "Again?\n> Hello all, the build\n> is green."),
        (7, "l", 7, "c", "A first part.\n\nHello all,\n\nA last part."),
        (8, "l", 8, "d", "Hello all,"),
        (9, "l", 9, "a", "Which?\n> A first\n> part.\n>\n> Hello all,"),
        (10, "l", 10, "b", "Why?\n> the tests are slow.\n> Hello all,\n> Nobody wrote this."),
        (11, "l", 10, "c", "At once\n> Why?"),
    ]
    found = {r.message_id: r.reply_to for r in reply_conversations(spark.createDataFrame(mail, MAIL)).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3, 5: None, 6: 5, 7: None, 8: None, 9: 7, 10: 3, 11: None}
