"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is the weighted set of its five-word shingles. Each shingle sends
arrivals of a Poisson process whose rate is its weight to random registers,
and a register keeps the shingle that arrived first. The share of registers in
which two documents agree then estimates their probability Jaccard similarity.
Arrivals are drawn in order of time, so a shingle stops as soon as it is later
than every register of its document.

Documents that agree in all registers of a band are candidates. In each bucket
all are compared exactly with one leader, which links most copies. Buckets
whose members are still in different parts are then compared in full, in cells
of bounded size from which only links are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavtide.llm.storage import columns_of, stored
from eavtide.llm.words import folded_words, in_portions, window_hashes, word_hashes
from eavtide.operators.components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 24
BAND_REGISTERS = 6
CELL_ROWS = 400


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of all five-word windows; a shorter text with words is one shingle."""
    words = folded_words(text)
    return window_hashes(word_hashes(words, len(words)), min(SHINGLE_WORDS, len(words))) if words else np.zeros(0, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from distinct ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of ``registers`` winning shingles per weighted set (shingles, weights); zeros for an empty set."""
    lengths = [len(keys) for keys, _ in sets]
    first = np.full(len(sets) * registers, np.inf)
    winner = np.zeros(len(sets) * registers, np.uint64)
    if not sum(lengths):
        return winner.reshape(-1, registers)
    owner = np.repeat(np.arange(len(sets)), lengths)
    keys = np.concatenate([keys for keys, _ in sets])
    rate = np.concatenate([weights for _, weights in sets]).astype(float)
    time, arrival = np.zeros(len(keys)), 0
    while len(keys):
        arrival += 1
        drawn = _mixed(keys + np.uint64(arrival * 0x9E3779B97F4A7C15 % (1 << 64)))
        uniform = (drawn >> np.uint64(11)) * 2.0**-53
        time -= np.log1p(-uniform) / rate
        slot = owner * registers + (_mixed(drawn) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        winner[slot[won]] = keys[won]
        if arrival < 8 or arrival % 16 == 0:
            going = time < first.reshape(-1, registers).max(1)[owner]
            owner, keys, rate, time = owner[going], keys[going], rate[going], time[going]
    return winner.reshape(-1, registers)


def probability_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Exact similarity of two sorted arrays of shingles, a repeated shingle weighing more.

    Each common shingle d adds 1 / sum over all e of max(a_e / a_d, b_e / b_d).
    In order of a_e / b_e these sums are running totals.
    """
    keys, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(place[: len(a)], minlength=len(keys))
    y = np.bincount(place[len(a) :], minlength=len(keys))
    common = (x > 0) & (y > 0)
    if x.max(initial=0) <= 1 and y.max(initial=0) <= 1:
        return float(common.sum() / max(1, len(keys)))
    order = np.argsort(-np.arctan2(x, y), kind="stable")
    x, y, common = x[order], y[order], common[order]
    upto, beyond = np.cumsum(x), y.sum() - np.cumsum(y)
    return float((1 / (upto[common] / x[common] + beyond[common] / y[common])).sum())


def _text_key(docs_text: Column, doc_id: Column) -> Column:
    """Equal for equal texts; a null text equals only those of the same id."""
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("="), docs_text), F.concat(F.lit("null"), doc_id.cast("string")), F.lit("null"))))


def _signed(docs: DataFrame) -> DataFrame:
    """Stored: each row's number, id, text key, band keys and packed shingles."""
    registers = BANDS * BAND_REGISTERS
    kind = pa.struct([("bands", pa.list_(pa.int64())), ("shingles", pa.binary())])

    @F.arrow_udf("struct<bands:array<long>,shingles:binary>")
    def sign(texts: pa.Array) -> pa.Array:
        rounds = np.arange(BANDS, dtype=np.uint64)
        signed = [pa.array([], kind)]
        for portion in in_portions(texts):
            found = [shingles(text) for text in portion]
            won = signatures([np.unique(s, return_counts=True) for s in found], registers).reshape(-1, BANDS, BAND_REGISTERS)
            keys = rounds[None, :].repeat(len(found), 0)
            for k in range(BAND_REGISTERS):
                keys = _mixed(keys * np.uint64(31) + won[:, :, k])
            packed = [np.sort((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in found]
            bands = [own if len(s) else [] for s, own in zip(found, keys.view(np.int64), strict=True)]
            signed.append(pa.array([{"bands": b, "shingles": s} for b, s in zip(bands, packed, strict=True)], kind))
        return pa.concat_arrays(signed)

    key = _text_key(F.col("text"), F.col("doc_id"))
    rows = docs.select("doc_id", key.alias("text_key"), sign(F.col("text").cast("binary")).alias("signed"))
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", "signed.*"), "near-signatures")


def _verified(pairs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose exact similarity reaches the threshold."""

    @F.arrow_udf("double")
    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        unpack = lambda value: np.frombuffer(value.as_buffer(), np.uint32)
        return pa.array([probability_jaccard(unpack(a), unpack(b)) for a, b in zip(first, second, strict=True)], pa.float64())

    sets = signed.select("row", "shingles")
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    return stored(both.select("a", "b", compare("sa", "sb").alias("similarity")).where(F.col("similarity") >= similarity), "near-links")


def _with_leaders(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The members of buckets with several, and the distinct pairs of each bucket's leader with the others.

    The leader is the member that meets most others over all bands. In a group
    of edited copies that is the text they were made from, which is closer to
    each of them than they are to each other.
    """
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    met = stored(bands.join(sizes, "band"), "near-met")
    ranked = met.join(met.groupBy("node").agg(F.sum("n").alias("others")), "node")
    leaders = ranked.groupBy("band").agg(F.max(F.struct("others", "node")).alias("first")).select("band", F.col("first.node").alias("lead"))
    pairs = met.join(leaders, "band").where(F.col("node") != F.col("lead"))
    return met, pairs.select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct()


def _links(texts: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Verified pairs of rows that connect all near-duplicate distinct texts."""
    bands, near = _with_leaders(texts.select("node", F.explode("bands").alias("band")))
    links = _verified(near, signed, similarity)
    groups = connected_components(links, "a", "b")
    placed = bands.join(groups, bands["node"] == groups["node"], "left").select(
        "band", bands["node"], F.coalesce("component", bands["node"]).alias("part")
    )
    return links.select("a", "b").unionByName(_links_between_parts(placed, signed, similarity))


def _links_between_parts(placed: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """Links between members of one bucket (``band, node, part``) that are still in different parts.

    Members are compared in cells of bounded size, and only links leave a
    cell: a bucket that outgrows one is cut, and every two cuts share a cell.
    """
    apart = placed.groupBy("band").agg(F.min("part").alias("lo"), F.max("part").alias("hi"), F.count(F.lit(1)).alias("n"))
    cuts = apart.where(F.col("lo") < F.col("hi")).select("band", F.ceil(F.col("n") / CELL_ROWS).alias("cuts"))
    cut = F.pmod(F.xxhash64("node"), F.col("cuts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1), lambda i: (i != F.col("cut")) | (F.col("cuts") == 1))
    cells = (
        placed.join(cuts, "band")
        .withColumn("cut", cut)
        .withColumn("other", F.explode(others))
        .select("band", F.least("cut", "other").alias("x"), F.greatest("cut", "other").alias("y"), "node", "part")
        .join(signed.select(F.col("row").alias("node"), "shingles"), "node")
    )

    def compare(cell: pa.Table) -> pa.Table:
        nodes, parts = (np.asarray(cell[name]) for name in ("node", "part"))
        found = _cell_links(parts, [np.frombuffer(s.as_buffer(), np.uint32) for s in cell["shingles"]], similarity)
        ends = nodes[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": ends.min(1, initial=1 << 62), "b": ends.max(1, initial=-1)})

    return stored(cells.groupBy("band", "x", "y").applyInArrow(compare, "a long, b long").distinct(), "near-links")


def _cell_links(parts: np.ndarray, sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Pairs of members that reach ``similarity``, one for every two parts that have any.

    Products of shingle tables give, for all pairs at once, the common shingles
    and the sum over d of sqrt(a_d b_d), which the similarity cannot exceed.
    For sets without repeats the first is exact; others are compared one by one.
    """
    counted = [np.unique(s, return_counts=True) for s in sets]
    sizes = np.array([len(keys) for keys, _ in counted])
    plain = np.array([counts.max(initial=1) == 1 for _, counts in counted])
    member = np.repeat(np.arange(len(sets)), sizes)
    share = np.concatenate([np.sqrt(counts / counts.sum()) for _, counts in counted])
    _, column, uses = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(uses[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    dense = np.unique(column[shared], return_inverse=True)[1]
    common, bound = np.zeros((2, len(sets), len(sets)), np.float32)
    for first in range(0, int(dense.max(initial=-1)) + 1, 4096):
        start, end = np.searchsorted(dense, [first, first + 4096])
        table = np.zeros((2, len(sets), 4096), np.float32)
        at = shared[start:end]
        table[0, member[at], dense[start:end] - first] = 1
        table[1, member[at], dense[start:end] - first] = share[at]
        common += table[0] @ table[0].T
        bound += table[1] @ table[1].T
    exact = plain[:, None] & plain[None, :]
    near = np.where(exact, common / np.maximum(sizes[:, None] + sizes[None, :] - common, 1), bound) >= similarity - 1e-6
    left, right = np.nonzero(np.triu(near & (parts[:, None] != parts[None, :]), 1))
    links: dict[tuple[int, int], tuple[int, int]] = {}
    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        pair = (min(parts[i], parts[j]), max(parts[i], parts[j]))
        if pair not in links and (exact[i, j] or probability_jaccard(sets[i], sets[j]) >= similarity):
            links[pair] = (i, j)
    return list(links.values())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``class_id``, ``class_rows`` and ``kept``.

    Documents belong to one class if a chain of texts links them in which each
    is equal to the next or has a similarity of ``similarity`` or more.
    ``class_id`` is the smallest id of the class, ``kept`` marks the one row of
    it that stays, the first by id. Words are folded, so case and punctuation
    do not matter. Texts without words are duplicates only of equal texts; a
    null text only of null texts with the same id. Rows without an id come
    last; a class of such rows alone has a null id. An empty table gives no rows.
    """
    signed = _signed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    texts = stored(
        signed.groupBy("text_key")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows"), F.first("bands").alias("bands"))
        .withColumn("node", F.col("first.row")),
        "near-texts",
    )
    parts = connected_components(_links(texts, signed, similarity), "a", "b").withColumnRenamed("node", "_node")
    placed = stored(
        texts.join(parts, F.col("node") == F.col("_node"), "left").select(
            "text_key", "first", "rows", F.coalesce("component", "node").alias("component")
        ),
        "near-classes",
    )
    classes = placed.groupBy("component").agg(F.min("first").alias("best"), F.sum("rows").alias("class_rows"))
    of_text = placed.join(classes, "component").select("text_key", "best", "class_rows")
    return signed.select("row", "doc_id", "text_key").join(of_text, "text_key").select(
        "doc_id", "text_key", F.col("best.doc_id").alias("class_id"), "class_rows", (F.col("row") == F.col("best.row")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay, one per class, with their columns unchanged."""
    stay = near_duplicate_classes(docs, similarity).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    rows = docs.select(
        F.struct(*columns_of(docs)).alias("_row"), F.col("doc_id").alias("_doc"), _text_key(F.col("text"), F.col("doc_id")).alias("_key")
    )
    same = (F.col("_key") == F.col("_text")) & F.col("_doc").eqNullSafe(F.col("_id"))
    return rows.join(stay, same).dropDuplicates(["_key", "_doc"]).select("_row.*")
