"""Language-model scores of documents by stupid backoff over the corpus's own n-gram counts.

The score of a word is its n-gram's count over that of the words before it.
An n-gram that no other document has backs off to the next shorter one at a
fixed discount. A document's own occurrences are left out of all counts, so a
text is never likely merely because it was counted itself.

Counts of n-grams are partitioned by hash and joined to the distinct n-grams
of blocks of documents (see ``blocks``); scores are summed per document. Longer
n-grams are counted one length at a time, so the disk needed is that of one
length, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eavtide.llm import blocks as bl
from eavtide.llm.words import WordBatch, folded_words

#: With two words of context, common pairs in an order that no text has do not pass as fluent.
ORDER = 3
BACKOFF = 0.4


def _rounds(order: int) -> list[list[int]]:
    """The lengths counted together: single words repeat much, so they go with pairs."""
    return [[n for n in (1, 2) if n <= order], *([n] for n in range(3, order + 1))]


def _words(block: dict) -> WordBatch:
    return WordBatch([folded_words(text) for text in block["texts"]])


def _grams(words: WordBatch, lengths: list[int]) -> tuple[list[np.ndarray], np.ndarray]:
    """The places where n-grams start by n, and the hashes of all these n-grams in turn."""
    found = [words.windows(n) for n in lengths]
    return [at for at, _ in found], np.concatenate([hashes for _, hashes in found])


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, each element's place among them, and how often its owner has the same hash.

    Owners ascend among equal hashes, so that one stable sort groups by both.
    """
    order = np.argsort(hashes, kind="stable")
    ordered, owners = hashes[order], owner[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    run = fresh.copy()
    run[1:] |= owners[1:] != owners[:-1]
    place, own = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    place[order] = np.cumsum(fresh) - 1
    starts = np.flatnonzero(run)
    sizes = np.diff(starts, append=len(order))
    own[order] = np.repeat(sizes, sizes)
    return ordered[fresh], place, own


def _by_position(words: WordBatch, starts: list[np.ndarray], counts: np.ndarray) -> list[np.ndarray]:
    """By n and position: the count of the n-gram that starts there, 0 where none does."""
    found, end = [], 0
    for at in starts:
        by_position = np.zeros(len(words.hashes), np.int64)
        by_position[at] = counts[end : end + len(at)]
        found.append(by_position)
        end += len(at)
    return found


def _log_scores(words: WordBatch, counts: list[np.ndarray], starts: list[np.ndarray], corpus: int) -> np.ndarray:
    """Log10 score of every word; one that no other document has counts as half an occurrence."""
    others = np.maximum(corpus - words.lengths[words.text_of], 1)
    score = np.maximum(counts[0], 0.5) / others
    level = np.ones(len(score))
    for n in range(2, len(counts) + 1):
        at = starts[n - 1]
        at = at[counts[n - 1][at] > 0]
        score[at + n - 1] = counts[n - 1][at] / counts[n - 2][at]
        level[at + n - 1] = n
    possible = np.minimum(words.place + 1, len(counts))
    return np.log10(score) + (possible - level) * np.log10(BACKOFF)


def lm_scores(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``log_score`` (sum of log10) and ``score`` (its mean per word).

    Words are folded. Texts without words, null ones too, have a sum of 0 and
    a null mean. Repeated rows count as separate documents, so each makes the
    others likelier. An empty table gives no rows.
    """
    blocks = bl.store_blocks(docs, folded_words)
    corpus = bl.word_total(blocks)
    rounds = {f"totals_{lengths[-1]}": lengths for lengths in _rounds(order)}
    buckets = {name: len(lengths) * corpus // bl.BUCKET_WORDS + 1 for name, lengths in rounds.items()}

    def count(name: str) -> DataFrame:
        def question(block: dict) -> tuple[np.ndarray, np.ndarray]:
            keys, counts = np.unique(_grams(_words(block), rounds[name])[1], return_counts=True)
            return keys, counts.astype(np.uint32)

        return bl.ask(blocks, buckets[name], question, np.dtype(np.uint32), bl.total_counts)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in bl.rows_of(batch):
                words = _words(block)
                starts, counts = [], []
                for name, lengths in rounds.items():
                    at, hashes = _grams(words, lengths)
                    keys, place, own = _distinct(hashes, words.text_of[np.concatenate(at)])
                    totals = bl.answers_of(keys, buckets[name], block.pop(name), np.uint64).astype(np.int64)
                    starts += at
                    counts += _by_position(words, at, totals[place] - own)
                logs = _log_scores(words, counts, starts, corpus)
                sums = np.bincount(words.text_of, logs, len(words.words))
                means = sums / np.maximum(words.lengths, 1)
                columns = [
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(words.lengths, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(means, pa.float64(), mask=words.lengths == 0),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "log_score", "score"])

    asked = blocks
    for name in rounds:
        asked = bl.with_answers(asked, count(name), name)
    return asked.mapInArrow(score, "doc_id long, n_words long, log_score double, score double")
