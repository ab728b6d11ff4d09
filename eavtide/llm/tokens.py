"""Token ids of texts, for the operators that measure documents in tokens.

A byte-level tokenizer never joins a word to the space after it, so a text may
be cut before each space and its pieces encoded by themselves. Pieces recur far
more often than texts do; each process keeps the ids of those it has met.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache
from pathlib import Path

import tiktoken

#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a process keeps before it starts afresh.
KEPT_PIECES = 700_000
#: A space that may not be cut off, as the white space around it would be grouped differently.
_TIED_SPACE = re.compile(r"\s (?:\s|\Z)")


class TokenIds(dict):
    """Encodes texts as little-endian 32-bit ids, by a file of ranks; names of special tokens are ordinary text.

    As a dictionary it holds the ids of the pieces met so far, without the space before them.
    """

    def __init__(self, ranks_file: str):
        lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _whole(self, text: str) -> bytes:
        return array("I", self._encode(text)).tobytes()

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self._whole(" " + piece)
        return ids

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _TIED_SPACE.search(text):
            return self._whole(text)
        if len(self) > KEPT_PIECES:
            self.clear()
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def token_ids(ranks_file: str) -> TokenIds:
    """The tokenizer of a file, read once per process."""
    return TokenIds(ranks_file)
