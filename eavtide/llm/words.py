"""Words and their hashes, for the operators that work on Arrow batches.

Texts arrive as UTF-8 bytes. Two word rules are used: plain words are what
stands between ASCII whitespace, unchanged; folded words are lower-cased
(A-Z) runs of ASCII letters and digits and of all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def _folded(code: int) -> int:
    char = chr(code)
    return code if code >= 128 else ord(char.lower()) if char.isalnum() else ord(" ")


_FOLD = bytes(map(_folded, range(256)))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def plain_words(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def folded_words(text: bytes | None) -> list[bytes]:
    return text.translate(_FOLD).split() if text else []


def word_hashes(words: Iterable[bytes], count: int = -1) -> np.ndarray:
    """64-bit hashes of words, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def window_hashes(hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every window of ``width`` consecutive word hashes, by its first position."""
    n = max(0, len(hashes) - width + 1)
    step = _STEP + np.uint64(2 * seed)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= step
        out += hashes[k : k + n]
    return out


class WordBatch:
    """The words of several texts in one array of hashes, with where each text starts."""

    def __init__(self, words: Sequence[list[bytes]]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        self.hashes = word_hashes(chain.from_iterable(words), int(self.lengths.sum()))
        self.text_of = np.repeat(np.arange(len(words)), self.lengths)
        self.place = np.arange(len(self.hashes)) - self.starts[self.text_of]

    def windows(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a window of one text starts, and the hashes of these windows."""
        hashes = window_hashes(self.hashes, width, seed)
        at = np.flatnonzero(self.place[: len(hashes)] + width <= self.lengths[self.text_of[: len(hashes)]])
        return at, hashes[at]


def in_portions(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list]:
    """The texts of a batch in lists of about ``limit`` bytes, so that arrays made of them stay small."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()))
    portion = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(portion, prepend=-1)) if len(sizes) else []
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield texts.slice(start, end - start).to_pylist()
