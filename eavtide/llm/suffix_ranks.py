"""Words within one edit of each other, found by suffix ranks (an FM-index) over a vocabulary.

The words stand one after another between delimiters. All suffixes of this text
that start with a given string have consecutive ranks, and the character before
each suffix suffices to find the ranks of a string longer by one on the left.
"""

from __future__ import annotations

import numpy as np

#: Stand before every letter: the end of the text and the mark between words.
_END, _MARK = 0, 1
PORTION_WORDS = 20_000


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order, by ranks of prefixes of doubling length."""
    bits, width, rank = int(text.max()).bit_length(), 1, text
    while True:
        if 2 * bits > 62 or width >= len(text):
            values, rank = np.unique(rank, return_inverse=True)
            if len(values) == len(text):
                return np.argsort(rank)
            bits = len(text).bit_length()
        later = np.zeros_like(rank)
        later[:-width] = rank[width:]
        rank = (rank << bits) | later
        width, bits = 2 * width, 2 * bits


class SuffixRanks:
    """An index over distinct words that finds all within one edit, where the end of the word is free of it."""

    def __init__(self, words: list[str]):
        self.words = sorted(words)
        letters = _codes(self.words)
        self.alphabet = np.unique(letters)
        lengths = np.fromiter(map(len, self.words), np.int64, len(self.words))
        text = np.full(len(letters) + len(words) + 2, _MARK)
        text[np.arange(len(letters)) + np.repeat(np.arange(len(words)), lengths) + 1] = np.searchsorted(self.alphabet, letters) + 2
        text[-1] = _END
        self.before = text[_suffix_order(text) - 1]
        self.size = len(text)
        self._sorted = np.sort(self.before * self.size + np.arange(self.size))

    def _longer(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the strings that begin with ``letter`` and go on with those ranked ``low`` to ``high``."""
        return np.searchsorted(self._sorted, letter * self.size + low), np.searchsorted(self._sorted, letter * self.size + high)

    def _letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and letter of every letter that stands before a suffix of each range."""
        kinds = len(self.alphabet)
        many = high - low > kinds
        few = np.flatnonzero(~many)
        size = (high - low)[few]
        row = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(low[few], size)
        seen = np.unique(np.repeat(few, size) * (kinds + 2) + self.before[row])
        every = np.flatnonzero(many)[:, None] * (kinds + 2) + np.arange(2, kinds + 2)
        index, letter = np.divmod(np.concatenate([seen, every.ravel()]), kinds + 2)
        return index[letter > _MARK], letter[letter > _MARK]

    def near(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's index and that of a word in ``words`` one edit away, equal to it in the last ``exact`` letters."""
        found = [self._search(queries[i : i + PORTION_WORDS], exact[i : i + PORTION_WORDS]) for i in range(0, len(queries), PORTION_WORDS)]
        shifted = [(query + i * PORTION_WORDS, word) for i, (query, word) in enumerate(found)]
        return np.concatenate([q for q, _ in shifted]), np.concatenate([w for _, w in shifted])

    def _search(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters = _codes(queries)
        place = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        known = np.where(self.alphabet[place] == letters, place + 2, len(self.alphabet) + 2)
        lengths = np.fromiter(map(len, queries), np.int64, len(queries))
        last, free = np.cumsum(lengths) - 1, lengths - exact
        # Read the exact half from the end of the word.
        query = np.arange(len(queries))
        low, high = self._longer(np.full(len(query), _MARK), np.zeros(len(query), np.int64), np.full(len(query), self.size))
        for step in range(int(exact.max())):
            more = exact[query] > step
            low[more], high[more] = self._longer(known[last[query[more]] - step], low[more], high[more])
            kept = high > low
            query, low, high = query[kept], low[kept], high[kept]
        # Go on through the other half: ``query`` without an edit so far, ``edited`` after one.
        edited = (query[:0], low[:0], high[:0])
        results = []
        for step in range(int(free.max()) + 1):
            rest = free[query] - step
            letter = np.where(rest > 0, known[np.maximum(last[query] - exact[query] - step, 0)], _MARK)
            index, other = self._letters_before(low, high)
            index, other = index[other != letter[index]], other[other != letter[index]]
            other_low, other_high = self._longer(other, low[index], high[index])
            inserted = (query[index], other_low, other_high)
            now = [np.concatenate(parts) for parts in zip(edited, inserted, strict=True)]
            done = free[now[0]] == step
            results.append((now[0][done], *self._longer(np.full(done.sum(), _MARK), now[1][done], now[2][done])))
            now = [part[~done] for part in now]
            wanted = known[last[now[0]] - exact[now[0]] - step]
            replaced, missing = rest[index] > 0, rest > 0
            steps = [
                (now[0], *self._longer(wanted, now[1], now[2])),
                (query[index][replaced], other_low[replaced], other_high[replaced]),
                (query[missing], low[missing], high[missing]),
            ]
            edited = [np.concatenate(parts) for parts in zip(*steps, strict=True)]
            edited = [part[edited[2] > edited[1]] for part in edited]
            low, high = self._longer(letter, low, high)
            kept = missing & (high > low)
            query, low, high = query[kept], low[kept], high[kept]
        query, low, high = (np.concatenate(parts) for parts in zip(*results, strict=True))
        # A whole word between marks has one rank; marks sort first, the one at the end of the text before all others.
        pairs = np.unique(np.stack([query, low - 2])[:, high > low], axis=1)
        return pairs[0], pairs[1]
