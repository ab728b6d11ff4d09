"""Hard negatives of embedded rows, found by pruning on vector length and single coordinates.

Rows lie in buckets of similar vector length, each with its rows in the order of
every coordinate. A search knows the least score that still counts: the lower
end of its band or its worst result so far. With the bucket's greatest length
this bounds the angle to the anchor, and so the range in which each coordinate
of a match must lie. For the coordinates on which the anchor is strongest, the
rows within these ranges are read off the sorted lists and intersected; what is
left is scored exactly. Where the ranges rule out too little, the whole bucket
is scored as one matrix product.

Scores are inner products of whole components, so they do not depend on the
machine or on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.llm.storage import stored

BUCKET_ROWS = 2048
#: Searches that are answered together.
BLOCK_ROWS = 256
TASK_BLOCKS = 64
#: Coordinates whose ranges are intersected, and the share of a bucket that the narrowest may hold.
FOCUS = 3
SELECTIVE = 0.1

_BUCKET = "ids array<long>, labels array<long>, vectors array<double>, sorted array<int>"
_FOUND = "anchor_id long, positive_id long, id long, score long"


def _usable(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, with components in whole steps of ``1 / scale``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    known = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    first = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("_row"))
    return first.select("vec_id", "_row.*")


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _buckets(rows: DataFrame) -> DataFrame:
    """The rows in buckets of one width and similar length, with their order by each coordinate of their directions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.diff(np.asarray(batch["vector"].offsets))
            cuts = {0, batch.num_rows, *range(0, batch.num_rows, BUCKET_ROWS), *(np.flatnonzero(np.diff(widths)) + 1).tolist()}
            for start, end in zip(sorted(cuts), sorted(cuts)[1:]):
                part = batch.slice(start, end - start)
                vectors = part["vector"].flatten()
                order = np.argsort(_directions(np.asarray(vectors).reshape(part.num_rows, -1)), axis=0).T
                cells = [part["vec_id"], part["label"], vectors, pa.array(order.ravel(), pa.int32())]
                columns = [pa.ListArray.from_arrays([0, len(cell)], cell) for cell in cells]
                yield pa.RecordBatch.from_arrays(columns, ["ids", "labels", "vectors", "sorted"])

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sizes = rows.select(F.size("vector").alias("_width"), length.alias("_length"), *rows.columns)
    order = ["_width", F.desc("_length"), "vec_id"]
    return sizes.repartitionByRange(*order).sortWithinPartitions(*order).drop("_width", "_length").mapInArrow(pack, _BUCKET)


class _Searches:
    """A block of searches and the best rows that each has found so far."""

    def __init__(self, block: pa.StructArray, same_label: bool, most: int):
        self.anchors, self.positives, self.labels = (np.asarray(block.field(name)) for name in ("vec_id", "positive_id", "label"))
        self.low, self.high = (np.asarray(block.field(name)) for name in ("low", "high"))
        self.vectors = np.asarray(block.field("vector").flatten()).reshape(len(block), -1)
        self.same_label, self.most = same_label, most
        self.least = self.low.copy()
        self.found = np.zeros((3, 0), np.int64)

    def _ranges(self, vectors: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The focus coordinates of each search, and where the feasible range of each begins and ends in its sorted list."""
        mine, theirs = _directions(self.vectors), _directions(vectors)
        reach = np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(vectors, axis=1).max()
        cosine = np.where(self.least > 0, self.least / np.maximum(reach, 1e-300), -1)
        angle = np.arccos(np.minimum(cosine, 1))[:, None] + 1e-6
        focus = np.argsort(-abs(mine), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(mine, focus, 1), -1, 1))
        bounds = np.cos(np.minimum(own + angle, np.pi)) - 1e-9, np.cos(np.maximum(own - angle, 0)) + 1e-9
        begin, end = np.zeros_like(focus), np.zeros_like(focus)
        for axis in np.unique(focus):
            values, here = theirs[order[axis], axis], focus == axis
            begin[here] = np.searchsorted(values, bounds[0][here], "left")
            end[here] = np.searchsorted(values, bounds[1][here], "right")
        end[cosine > 1 + 1e-9] = 0
        return focus, begin, end

    def look(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, order: np.ndarray) -> None:
        """Take the rows of a bucket into account."""
        focus, begin, end = self._ranges(vectors, order)
        narrow = (end - begin).min(axis=1) < SELECTIVE * len(ids)
        for search in np.flatnonzero(narrow & (end > begin).all(axis=1)):
            lists = [order[axis, a:b] for axis, a, b in zip(focus[search], begin[search], end[search], strict=True)]
            held = np.bincount(np.concatenate(lists), minlength=len(ids))
            rows = np.flatnonzero(held == len(lists))
            self._take(np.array([search]), vectors[rows] @ self.vectors[search][:, None], ids[rows], labels[rows])
        wide = np.flatnonzero(~narrow)
        self._take(wide, vectors @ self.vectors[wide].T, ids, labels)

    def _take(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        """Keep the best of what was found and the given rows, whose scores have a column for each search."""
        scores = scores.T
        fits = (labels == self.labels[searches, None]) == self.same_label
        fits &= (ids != self.anchors[searches, None]) & (scores >= self.least[searches, None]) & (scores <= self.high[searches, None])
        if scores.shape[1] > self.most:
            best = np.partition(np.where(fits, scores, -np.inf), -self.most, axis=1)[:, -self.most]
            fits &= scores >= best[:, None]
        search, row = np.nonzero(fits)
        if not len(search):
            return
        new = np.stack([searches[search], scores[search, row].astype(np.int64), ids[row]])
        found = np.concatenate([self.found, new], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        starts = np.searchsorted(found[0], np.arange(len(self.least) + 1))
        self.found = found[:, np.arange(found.shape[1]) - starts[found[0]] < self.most]
        full = np.flatnonzero(np.diff(starts) >= self.most)
        self.least[full] = found[1, starts[full] + self.most - 1]

    def results(self) -> pa.RecordBatch:
        search, score, row = self.found
        columns = [self.anchors[search], self.positives[search], row, score]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "positive_id", "id", "score"])


def _best(searches: DataFrame, buckets: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows of each search (``vec_id, label, vector, positive_id, low, high``), with their ``rank`` from 1."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, _Searches] = {}
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch["block"][i].as_py()
                if block not in blocks:
                    blocks[block] = _Searches(batch["searches"][i].values, same_label, most)
                ids, labels, vectors, order = (np.asarray(batch[name][i].values) for name in ("ids", "labels", "vectors", "sorted"))
                if len(vectors) == len(ids) * blocks[block].vectors.shape[1]:
                    blocks[block].look(ids, labels, vectors.reshape(len(ids), -1), order.reshape(-1, len(ids)))
        for searched in blocks.values():
            yield searched.results()

    parts = searches.count() // BLOCK_ROWS + 1
    block = F.xxhash64(F.size("vector"), F.pmod(F.xxhash64("vec_id", "positive_id"), F.lit(parts)))
    together = searches.groupBy(block.alias("block")).agg(F.collect_list(F.struct(*searches.columns)).alias("searches"))
    # Every task takes up to TASK_BLOCKS blocks through its share of the buckets.
    blocks = stored(together, "search-blocks").coalesce(parts // TASK_BLOCKS + 1)
    found = stored(blocks.crossJoin(buckets).mapInArrow(look, _FOUND), "best-of-buckets")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``anchor`` holds.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``; other columns are left
    out. An anchor's positives are its best other rows of the same label; the
    negatives of each are the best rows of other labels whose score lies within
    ``band``, in percent of the positive's. Ties go to the smaller id. All anchors
    are compared with all rows, a block with a bucket at a time.

    Components are rounded down to steps of ``1 / scale``; scores count these steps and
    are exact up to 2**53. Rows with a null id, label, vector or component, an
    infinite one or none take no part. Of rows that share an id, the one with the
    smallest label, then vector, counts. Only vectors of equal width are compared.
    Anchors without positives, and an empty table, give no rows.
    """
    usable = stored(_usable(rows, scale), "usable-vectors")
    buckets = stored(_buckets(usable), "length-buckets")
    anchors = usable.where(anchor)
    every = anchors.withColumns({"positive_id": F.col("vec_id"), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    found = _best(every, buckets, True, positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    pairs = stored(found, "positives")
    limits = {"low": F.col("positive_score") * band[0] / 100, "high": F.col("positive_score") * band[1] / 100}
    searches = anchors.join(pairs.withColumns(limits).drop("positive_score"), "vec_id")
    return _best(searches, buckets, False, negatives).join(
        pairs.withColumnRenamed("vec_id", "anchor_id"), ["anchor_id", "positive_id"]
    ).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
