"""Removal of long passages that already stand earlier in the corpus.

A passage of ``length`` words or more that occurs twice is found by
difference-cover anchors. Word positions are taken modulo 13, and only the
windows that start at a remainder of 0, 1, 3 or 9 are hashed. Every difference
modulo 13 is one between two of these remainders, so two copies of a passage,
wherever they stand, both have an anchor at the same place within their first
13 words. Anchors that occur once rule out the windows around them; the rest
are extended to whole windows of ``length`` words, whose first occurrence in
the corpus is looked up. All later ones are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eavtide.llm import blocks as bl
from eavtide.llm.words import WordBatch, plain_words

LENGTH = 20
PERIOD = 13
COVER = (0, 1, 3, 9)

_NO_ID = np.iinfo(np.int64).max
_PLACE = np.dtype([("check", "<u4"), ("doc", "<i8"), ("at", "<i4")])


def _batch(block: dict) -> WordBatch:
    return WordBatch([plain_words(text) for text in block["texts"]])


def _anchors(words: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = words.windows(length - PERIOD + 1)
    covered = np.isin(words.place[at] % PERIOD, COVER)
    return at[covered], hashes[covered]


def _repeatable(words: WordBatch, length: int, buckets: int, replies: list[dict] | None) -> np.ndarray:
    """Where a window of ``length`` words starts that holds, at a covered place, an anchor found twice or more."""
    at, hashes = _anchors(words, length)
    keys, inverse = np.unique(hashes, return_inverse=True)
    totals = bl.answers_of(keys, buckets, replies, np.uint64)
    shared = at[totals[inverse] > 1]
    reach = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(reach, np.maximum(shared - PERIOD + 1, 0), 1)
    np.add.at(reach, shared + 1, -1)
    return np.cumsum(reach)[:-1] > 0


def _windows(block: dict, words: WordBatch, length: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Starts of the windows to look up, with their keys and places, and for each the first equal one of the block."""
    at, hashes = words.windows(length)
    _, checks = words.windows(length, seed=1)
    wanted = _repeatable(words, length, buckets, block["anchors"])[at]
    at, hashes = at[wanted], hashes[wanted]
    places = np.empty(len(at), _PLACE)
    places["check"] = (checks[wanted] >> np.uint64(32)).astype(np.uint32)
    ids = np.array([_NO_ID if doc is None else doc for doc in block["doc_ids"]], np.int64)
    places["doc"], places["at"] = ids[words.text_of[at]], words.place[at]
    return at, hashes, places, _first_equal(hashes, places)


def _first_equal(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each window the index of the earliest one with the same words."""
    order = np.lexsort((places["at"], places["doc"], places["check"], keys))
    new = np.ones(len(keys), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(places["check"][order]) != 0)
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
    return first


def _stands_earlier(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the same words start in an earlier document or earlier in the same one."""
    first = places[_first_equal(keys, places)]
    return ((first["doc"] != places["doc"]) | (first["at"] != places["at"])).astype(np.uint8)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and the kept ``text``.

    Words stand between ASCII whitespace and are compared unchanged. A word is
    removed if it lies in a window of ``length`` words that also starts
    earlier: in a document with a smaller id, or before it in its own. Windows
    are judged on the input. Kept words are joined by single spaces. ``length``
    must exceed 13.

    A null text has no words and gives an empty one. Rows with one id count as
    one document, so exact repeats of a row do not remove each other; rows
    without an id come last, as one document. An empty table gives no rows.
    """
    if length <= PERIOD:
        raise ValueError(f"length must exceed {PERIOD}")
    blocks = bl.store_blocks(docs)
    buckets = bl.word_total(blocks) // bl.BUCKET_WORDS + 1

    def anchor_question(block: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = np.unique(_anchors(_batch(block), length)[1], return_counts=True)
        return keys, counts.astype(np.uint32)

    def window_question(block: dict) -> tuple[np.ndarray, np.ndarray]:
        _, keys, places, first = _windows(block, _batch(block), length, buckets)
        own = np.unique(first)
        return keys[own], places[own]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bl.rows_of(batch):
                yield _cleaned(block, length, buckets)

    anchors = bl.ask(blocks, buckets, anchor_question, np.dtype(np.uint32), bl.total_counts)
    known = bl.with_answers(blocks, anchors, "anchors")
    earlier = bl.ask(known, buckets, window_question, _PLACE, _stands_earlier)
    return bl.with_answers(known, earlier, "earlier").mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def _cleaned(block: dict, length: int, buckets: int) -> pa.RecordBatch:
    words = _batch(block)
    at, keys, places, first = _windows(block, words, length, buckets)
    own, group = np.unique(first, return_inverse=True)
    elsewhere = bl.answers_of(keys[own], buckets, block["earlier"], np.uint8)[group] > 0
    here = (places["doc"] != places["doc"][first]) | (places["at"] != places["at"][first])
    repeated = at[elsewhere | here]
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + length] -= 1
    kept = np.cumsum(cover)[:-1] == 0
    texts, removed = [], []
    for found, start, end in zip(words.words, words.starts, words.ends, strict=True):
        mask = kept[start:end]
        removed.append(int(end - start - mask.sum()))
        texts.append(b" ".join(found if not removed[-1] else [found[i] for i in np.flatnonzero(mask)]).decode())
    columns = [
        pa.array(block["doc_ids"], pa.int64()),
        pa.array(words.lengths, pa.int64()),
        pa.array(removed, pa.int64()),
        pa.array(texts, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])
