"""Licence detection by ordered signature rules.

A text is folded to lower-case words joined by single spaces. Rules run only
where one of their keywords is among the text's words, so most texts are passed by a
set intersection. Overlapping detections are settled in order of priority,
then length: one that lies inside another of at least its priority is suppressed
(``gpl`` inside ``gnu gpl version 3``).
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.license_rules import Rule, all_rules
from eavtide.llm.words import folded_words

#: Phrases that always count as a licence statement, whatever stronger detection covers them.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Detection:
    label: str
    priority: int
    start: int
    end: int


@cache
def rules_by_keyword() -> dict[bytes, list[Rule]]:
    index = defaultdict(list)
    for rule in all_rules():
        for keyword in rule.keywords:
            index[keyword].append(rule)
    return dict(index)


def detections(text: bytes, words: set[bytes]) -> list[Detection]:
    """Every rule match in a folded text, by byte offsets; repeated if the text holds several keywords of a rule."""
    rules = rules_by_keyword()
    return [
        Detection(rule.label, rule.priority, *match.span())
        for keyword in rules.keys() & words
        for rule in rules[keyword]
        for match in rule.pattern.finditer(text)
    ]


def unsuppressed(found: list[Detection]) -> list[Detection]:
    """The detections that do not lie inside one of the same or a higher priority.

    In order of start, longest first, every detection comes after all that may
    contain it, so the furthest end seen per priority decides.
    """
    reach: dict[int, int] = {}
    kept = []
    for one in sorted(found, key=lambda d: (d.start, -d.end, -d.priority, d.label)):
        if not any(end >= one.end for priority, end in reach.items() if priority >= one.priority):
            kept.append(one)
        reach[one.priority] = max(one.end, reach.get(one.priority, 0))
    return kept


def phrase_places(text: bytes, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Byte offset and label of every place where a phrase's words stand consecutively."""
    return [
        (match.start(), label)
        for phrase, label in phrases.items()
        if phrase.encode() in text
        for match in re.finditer(rb"(?:(?<= )|^)(?=" + re.escape(phrase.encode()) + rb"(?: |$))", text)
    ]


def scan_text(text: bytes | None, phrases: dict[str, str] = BASE_PHRASES) -> dict:
    """Licence labels of one text; see ``scan_licenses`` for the fields."""
    words = folded_words(text)
    joined = b" ".join(words)
    places = phrase_places(joined, phrases)
    kept = unsuppressed(detections(joined, set(words)))
    base = {label for _, label in places}
    at = [joined.count(b" ", 0, start) for start in (min(places)[0], max(places)[0])] if places else [None, None]
    strength = max([d.priority / 10 for d in kept] + [0.7] * bool(places), default=0.0)
    return {
        "n_words": len(words),
        "n_base": len(places),
        "first_word": at[0],
        "last_word": at[1],
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {d.label for d in kept})),
        "score": strength,
    }


_FIELDS = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: its licence statements.

    ``n_base``, ``first_word`` and ``last_word`` count and place the base
    phrases (null places without any); ``labels`` joins their labels with those
    of all unsuppressed rules, sorted and comma-joined; ``score`` is the
    strength of the strongest detection, 0 without any. A null or empty text
    has no words and no labels. Repeated rows and null ids are kept as they are.
    """
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    @F.arrow_udf(f"struct<{','.join(f'{name}:{kind}' for name, kind in _FIELDS.items())}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan_text, texts.to_pylist()), pa.struct([(n, kinds[k]) for n, k in _FIELDS.items()]))

    return docs.select("doc_id", scan(F.col("text").cast("binary")).alias("_found")).select("doc_id", "_found.*")
