"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the words wanted in proportion to its weight,
but no more than a set number of passes over it; what a capped source cannot
take goes to the others in proportion to their weights, until none is above
its cap. That is one water level: the target is ``min(cap, level * weight)``.

Documents are then repeated whole as often as the target holds the source,
and a seeded part of them once more. Which ones is decided by a hash of the
row against a limit per source, so the texts are not shuffled and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eavtide.llm.storage import columns_of, stored

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0
#: Rows that a source may get beyond those in the order of its draw.
TOP_UPS = 3


def word_count(text: Column) -> Column:
    """Runs of characters between ASCII whitespace; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (``size``, ``weight``).

    In order of the level at which sources reach their cap, each gives the
    level that holds if exactly those before it are capped; the first that
    leaves its own source uncapped, which is the highest such, is right. Where all caps together hold less than the total, every source is capped.
    """
    cap = F.col("size") * F.lit(max_epochs)
    filled = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(cap / F.col("weight"), "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = sources.agg((F.sum("size") * total_share).alias("wanted"))
    levels = sources.crossJoin(F.broadcast(whole)).select(
        "*",
        cap.alias("cap"),
        ((F.col("wanted") - F.coalesce(F.sum(cap).over(filled), F.lit(0.0))) / F.sum("weight").over(rest)).alias("level"),
    )
    level = levels.where(F.col("level") * F.col("weight") <= F.col("cap")).agg(F.max("level").alias("water"))
    target = F.least(F.col("cap"), F.coalesce(F.col("water") * F.col("weight"), F.col("cap")))
    return levels.crossJoin(F.broadcast(level)).select(*sources.columns, target.alias("target"))


def weigh_sources(rows: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """``source, size, weight`` from rows of (source, size): weights repeat over the sources in code-point order, null last."""
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return totals.select("source", "size", weight.alias("weight"))


def _draw(seed: int) -> Column:
    """A row's place in the seeded order of its source, from 0 to 2**62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit("null"))


def _copy_limits(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Per ``key`` which rows are taken once more than ``whole`` times: ``draw < below``, and each ``draw`` in ``also``.

    Rows are taken in order of their draw while they fit into the part of the
    target that whole passes leave. The order is cut into slices: their sums
    show the one in which the target ends, and only its rows are summed one by
    one, so a huge source is not gathered in one task. A few further rows, each
    the one whose size comes closest to what is still missing, top the source up.
    """
    sliced = rows.withColumn("slice", F.shiftright("draw", 50))
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("key", "slice").agg(F.sum("size").alias("part"))
    offsets = sums.select("key", "slice", F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("offset"))
    last = (
        offsets.join(plan, "key")
        .where(F.col("offset") <= F.col("missing"))
        .groupBy("key")
        .agg(F.max_by(F.struct("slice", "offset", "missing"), "slice").alias("last"))
        .select("key", "last.*")
    )
    in_slice = Window.partitionBy("key").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    edge = sliced.join(last, ["key", "slice"]).withColumn("filled", F.col("offset") + F.sum("size").over(in_slice))
    too_much = F.col("filled") > F.col("missing")
    cut = stored(
        edge.groupBy("key")
        .agg(
            F.coalesce(F.min(F.when(too_much, F.col("draw"))), F.max("draw") + 1).alias("below"),
            (F.first("missing") - F.coalesce(F.max(F.when(~too_much, F.col("filled"))), F.first("offset"))).alias("gap"),
        ),
        "mix-limits",
    )
    limits = cut.withColumn("also", F.array().cast("array<long>"))
    for _ in range(TOP_UPS):
        off = F.abs(F.col("gap") - F.col("size"))
        left = (F.col("draw") >= F.col("below")) & ~F.array_contains("also", F.col("draw")) & (off < F.abs("gap"))
        best = rows.join(limits, "key").where(left).groupBy("key").agg(F.min(F.struct(off.alias("off"), "draw", "size")).alias("best"))
        limits = stored(
            limits.join(best, "key", "left").select(
                "key", "below", (F.col("gap") - F.coalesce("best.size", F.lit(0))).alias("gap"),
                F.array_compact(F.array_append("also", F.col("best.draw"))).alias("also"),
            ),
            "mix-limits",
        )
    return limits.drop("gap")


def with_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 11,
    name: str = "mix",
) -> DataFrame:
    """Add the struct ``name`` to every row: ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix holds the row: 0 up to ``max_epochs``
    rounded up. Null and empty texts have size 0 and are copied with the whole
    passes only. A null source is a source of its own. Repeated rows are taken
    or left together. Sources without words have a target of 0. ``name`` replaces a
    column of the same name; all others stay.
    """
    size = word_count(F.col("text"))
    rows = stored(docs.select("source", size.alias("size"), _draw(seed).alias("draw")), "mix-rows")
    filled = water_fill(weigh_sources(rows, weights), total_share, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "size")), F.lit(0))
    plan = stored(
        filled.select(
            _source_key(F.col("source")).alias("key"),
            F.col("size").alias("source_size"),
            "target",
            whole.alias("whole"),
            (F.col("target") - whole * F.col("size")).alias("missing"),
        ),
        "mix-plan",
    )
    keyed = rows.where(F.col("size") > 0).select(_source_key(F.col("source")).alias("key"), "size", "draw")
    limits = stored(plan.join(_copy_limits(keyed, plan), "key", "left").withColumnRenamed("key", "_key"), "mix-copies")
    once_more = (size > 0) & ((F.col("_draw") < F.col("below")) | F.coalesce(F.array_contains("also", F.col("_draw")), F.lit(False)))
    mix = F.struct(
        size.alias("size"),
        F.col("source_size"),
        F.col("target"),
        (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")).alias("copies"),
    )
    row = docs.select(F.struct(*columns_of(docs, name)).alias("_row"), _source_key(F.col("source")).alias("_key"), _draw(seed).alias("_draw"), "text")
    return row.join(limits, "_key").select("_row.*", mix.alias(name))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``with_copies`` says, with its columns unchanged."""
    name = "_copies_in_mix"
    copies = F.col(f"{name}.copies")
    counted = with_copies(docs, **settings, name=name).where(copies > 0)
    return counted.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), copies))).drop(name)
