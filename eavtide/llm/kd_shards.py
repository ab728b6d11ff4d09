"""Shards of nearly equal size from a k-d tree over document metadata.

A node of the tree holds some shards' worth of documents. It is split at a
weighted median along the dimension in which its documents are spread widest
(length, language or source), until every leaf is one shard. Similar documents
thus land together, and all shards get nearly the same bytes.

Medians are found by Spark aggregations: bytes per coordinate, and for the
coordinate at which the median lies, bytes per slice of a text hash. Only one
row per node is kept of each level, so neither texts nor sizes are gathered.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.llm.storage import columns_of, stored

_STEPS = 1 << 13
_DIMENSIONS = ("length", "lang", "source")
SLOT_ROWS = 50_000


def text_size(text: Column) -> Column:
    """Bytes of a text and its line end; a null text has no bytes of its own."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _nominal(value: Column) -> Column:
    """A fixed place from 0 to 1 for each value of a column without an order."""
    return F.coalesce(F.crc32(value.cast("string")) / float(1 << 32), F.lit(0.0))


def _text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(F.concat(F.lit("="), text), F.lit("null"))))


def _points(rows: DataFrame, largest: int) -> DataFrame:
    """One weighted point per distinct text, so equal texts share a shard.

    Only a text whose copies fill more than ``largest`` bytes is dealt into
    several points.
    """
    bytes_ = F.sum("size")
    groups = rows.groupBy("text_key").agg(
        bytes_.alias("bytes"), F.max("size").alias("size"), F.min("lang").alias("lang"), F.min("source").alias("source")
    )
    parts = F.when(F.col("bytes") > largest, F.ceil(4 * F.col("bytes") / largest)).otherwise(1).cast("int")
    step = lambda share: F.least(F.floor(share * _STEPS), F.lit(_STEPS - 1)).cast("int")
    return groups.withColumn("parts", parts).select(
        "text_key",
        "parts",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        (F.col("bytes") / F.col("parts")).alias("weight"),
        step(F.log2("size") / 31).alias("length"),
        step(_nominal(F.col("lang"))).alias("lang"),
        step(_nominal(F.col("source"))).alias("source"),
    ).withColumn("tie", F.pmod(F.xxhash64("text_key", "part"), F.lit(_STEPS)).cast("int"))


def _cut(points: DataFrame, along: str, share: Column) -> DataFrame:
    """Per node (``first``) the value of ``along`` at which ``share`` of its weight lies below, and the weight before it."""
    sums = points.groupBy("first", along).agg(F.sum("weight").alias("w"), F.first("want").alias("want"))
    upto = F.sum("w").over(Window.partitionBy("first").orderBy(along))
    return (
        sums.withColumn("upto", upto)
        .where(F.col("upto") >= share)
        .groupBy("first")
        .agg(F.min(F.struct(along, (F.col("want") - F.col("upto") + F.col("w")).alias("rest"))).alias("cut"))
        .select("first", F.col(f"cut.{along}").alias(f"{along}_cut"), F.col("cut.rest").alias("rest"))
    )


def _split(points: DataFrame) -> DataFrame:
    """One row per node with more than one shard: the dimension, coordinate and tie at which it is split."""
    widths = F.greatest(*[F.struct((F.max(d) - F.min(d)).alias("width"), F.lit(d).alias("name")) for d in _DIMENSIONS])
    nodes = points.where(F.col("shards") > 1).groupBy("first").agg(
        widths["name"].alias("dimension"),
        (F.sum("weight") * F.first(F.floor(F.col("shards") / 2) / F.col("shards"))).alias("want"),
    )
    placed = points.join(nodes, "first").withColumn("at", _coordinate())
    cuts = _cut(placed, "at", F.col("want"))
    ties = placed.drop("want").join(cuts.withColumnRenamed("rest", "want"), "first").where(F.col("at") == F.col("at_cut"))
    return nodes.select("first", "dimension").join(cuts.drop("rest"), "first").join(_cut(ties, "tie", F.col("want")).drop("rest"), "first")


def _coordinate() -> Column:
    chosen = F.col(_DIMENSIONS[0])
    for name in _DIMENSIONS[1:]:
        chosen = F.when(F.col("dimension") == name, F.col(name)).otherwise(chosen)
    return chosen


def _descend(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Move every point from its node to the half on its side of the split."""
    half = F.floor(F.col("shards") / 2).cast("int")
    at = _coordinate()
    upper = (at > F.col("at_cut")) | ((at == F.col("at_cut")) & (F.col("tie") > F.col("tie_cut")))
    divided = F.col("dimension").isNotNull()
    return points.join(splits, "first", "left").select(
        *[c for c in points.columns if c not in ("first", "shards")],
        F.when(divided & upper, F.col("first") + half).otherwise(F.col("first")).alias("first"),
        F.when(divided & upper, F.col("shards") - half).when(divided, half).otherwise(F.col("shards")).alias("shards"),
    )


def _metadata(docs: DataFrame) -> DataFrame:
    text = F.col("text")
    return docs.select("doc_id", _text_key(text).alias("text_key"), text_size(text).alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source")


def _tree(rows: DataFrame, shards: int | None, target_bytes: int | None) -> DataFrame:
    total = rows.agg(F.sum("size")).head()[0] or 0
    shards = shards or max(1, ceil(total / target_bytes))
    points = stored(_points(rows, max(1, total // shards)), "shard-points")
    points = points.withColumn("first", F.lit(0)).withColumn("shards", F.lit(shards))
    for _ in range((shards - 1).bit_length()):
        points = _descend(points, stored(_split(points), "shard-splits"))
    return stored(points.select("text_key", "parts", "part", F.col("first").alias("shard")), "shard-leaves")


def _placed(rows: DataFrame, leaves: DataFrame) -> DataFrame:
    """Join each row to the leaf of its text, and of its part where the text's copies are dealt out."""
    whole = leaves.where(F.col("parts") == 1).select("text_key", "shard")
    dealt = leaves.where(F.col("parts") > 1).groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("part", "shard"))).alias("_dealt")
    )
    both = whole.withColumn("_dealt", F.lit(None).cast(dealt.schema["_dealt"].dataType)).unionByName(
        dealt.withColumn("shard", F.lit(None).cast("int"))
    )
    mine = F.get("_dealt", F.pmod(F.xxhash64("doc_id"), F.size("_dealt")).cast("int"))["shard"]
    return rows.join(both, "text_key").withColumn("shard", F.coalesce("shard", mine)).drop("_dealt")


def shard_documents(docs: DataFrame, shards: int | None = 8, target_bytes: int | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Give the number of shards, or ``shards=None`` and the bytes a shard may
    hold. Slots count from 0 without gaps in each shard. Equal texts share a
    shard unless their copies alone outgrow it. Null texts have size 1 and no
    checksum; null languages and sources are values like others; repeated rows
    get a slot each. An empty table gives no rows.
    """
    rows = stored(_metadata(docs), "shard-rows")
    placed = stored(_placed(rows, _tree(rows, shards, target_bytes)).drop("text_key", "lang", "source"), "shard-placed")
    slices = placed.count() // SLOT_ROWS + 1
    sliced = placed.withColumn("slice", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slices)))
    earlier = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy("shard", "slice").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select("shard", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy("doc_id", "text_crc32", "size"))
    return sliced.join(offsets, ["shard", "slice"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + within - 1).alias("slot")
    )


def with_shards(docs: DataFrame, shards: int | None = 8, target_bytes: int | None = None) -> DataFrame:
    """The rows of ``docs`` with their columns and the ``shard`` each belongs to; a column of that name is replaced."""
    leaves = _tree(stored(_metadata(docs), "shard-rows"), shards, target_bytes)
    rows = docs.select(F.struct(*columns_of(docs, "shard")).alias("_row"), _text_key(F.col("text")).alias("text_key"), "doc_id")
    return _placed(rows, leaves).select("_row.*", "shard")
