"""Pack documents into token sequences of bounded length by bulk-synchronous best fit.

Pieces and gaps are both kept in order of size. A sweep takes the longest
pieces left to their successors, the smallest gaps that hold them; where
several want one gap, their rank among pieces of that size decides. Then the
gaps shrink and the next sweep begins. Only when no gap is large enough are new
sequences opened.

Pieces of one size are interchangeable, and so are gaps, so a sweep moves whole
runs of them. There are at most as many sizes as a sequence has tokens, however
many documents there are: the sweeps see counts, while ranking the pieces and
taking each to its place is spread over the cluster.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import stored
from eavtide.llm.tokens import token_ids
from eavtide.llm.words import in_portions
from eavtide.operators.chunks import consecutive_positions

SEQUENCE_TOKENS = 2048
#: Ends every document.
END_ID = 0


def token_pieces(
    docs: DataFrame, ranks_file: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = True
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids`` (little-endian 32-bit) of every piece of every row of ``docs``.

    A document is its text's ids and ``end_id``. One of more than ``longest``
    ids is cut so that only its first piece is shorter. Null and empty texts
    consist of ``end_id``; repeated rows are packed as often as they occur.
    Columns other than ``doc_id`` and ``text`` are left out.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(ranks_file)
        for batch in batches:
            at = 0
            for texts in in_portions(batch.column("text")):
                rows = []
                for doc, text in zip(batch.column("doc_id").slice(at, len(texts)).to_pylist(), texts, strict=True):
                    ids = encode(text) + end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % longest + 1, total + 1, longest)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[4 * a : 4 * b]
                        rows.append((doc, k, a, b - a, crc32(own), own))
                at += len(texts)
                cells = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for kind, x in zip(kinds.values(), cells)], list(kinds))

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    kinds |= {"ids": pa.binary()} if with_ids else {}
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(sizes: Iterable[tuple[int, int]], longest: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``(size, how many)`` pieces, ranked from 0 by falling size, in sequences of ``longest``.

    Returns runs ``(rank, each, sequence, offset, size)``: from ``rank`` on, every ``each`` pieces
    lie one after another from ``offset`` in one sequence, beginning with ``sequence``.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
    open_gaps: list[int] = []
    runs, rank, opened = [], 0, 0

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap and many:
            if not gaps[gap]:
                insort(open_gaps, gap)
            gaps[gap].append((sequence, many))

    for size, left in sorted(sizes, reverse=True):
        while left:
            successor = bisect_left(open_gaps, size)
            if successor == len(open_gaps):
                new = -(-left // (longest // size))
                leave(longest, opened, new)
                opened += new
                continue
            gap = open_gaps[successor]
            sequence, many = gaps[gap].pop()
            if not gaps[gap]:
                del open_gaps[successor]
            each = min(gap // size, left)
            filled = min(many, left // each)
            runs.append((rank, each, sequence, longest - gap, size))
            leave(gap, sequence + filled, many - filled)
            leave(gap - each * size, sequence, filled)
            rank += filled * each
            left -= filled * each
    return runs


def pack_pieces(pieces: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The rows of ``pieces`` with the ``sequence_id`` and ``offset`` at which each lies; columns of these names are replaced.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` of 1 to ``longest``.
    Offsets leave no gap within a sequence. An empty table gives no rows.
    """
    rows = pieces.drop("sequence_id", "offset").withColumn("_size", -F.col("length"))
    ranked = consecutive_positions(rows, ["_size", "doc_id", "piece"], "_rank").drop("_size")
    sizes = [(r.length, r.many) for r in ranked.groupBy("length").agg(F.count(F.lit(1)).alias("many")).collect()]
    runs = np.array(best_fit(sizes, longest), np.int64).reshape(-1, 5)
    known = pieces.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(ranks: pa.Array) -> pa.Array:
        rank = np.asarray(ranks)
        first, each, sequence, offset, size = known.value[np.searchsorted(known.value[:, 0], rank, "right") - 1].T
        nth, before = np.divmod(rank - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + nth), pa.array(offset + before * size)], ["sequence_id", "offset"])

    return ranked.withColumn("_place", place("_rank")).select(*rows.drop("_size").columns, "_place.*")


def packed_sequences(docs: DataFrame, ranks_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """``sequence_id, ids, documents``: the joined ids of each sequence and where its pieces come from, in their order."""
    pieces = pack_pieces(stored(token_pieces(docs, ranks_file, longest), "token-pieces"), longest)
    inside = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(inside.alias("_in")).select(
        "sequence_id",
        F.aggregate("_in.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"),
        F.transform("_in", lambda p: F.struct(p["doc_id"], p["piece"], p["offset"], p["length"])).alias("documents"),
    )
