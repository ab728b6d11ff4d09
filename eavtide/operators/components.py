"""Connected components of a graph given as an edge table.

Edges are rewired in rounds until every node points at the smallest node of
its component. One round links all larger neighbours of a node to its smallest
one, then all smaller neighbours likewise; this shortens chains by a constant
factor, so the number of rounds grows with the logarithm of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.workspace import checkpointed


def _rewired(edges: DataFrame) -> DataFrame:
    """One round over edges (``hi``, ``lo``) with ``hi > lo``."""
    both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
    nearest = both.groupBy("node").agg(F.min("near").alias("least"))
    large = (
        both.where(F.col("near") > F.col("node"))
        .join(nearest, "node")
        .select(F.col("near").alias("hi"), F.least("node", "least").alias("lo"))
        .distinct()
    )
    least = large.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = large.join(least, "hi").where(F.col("lo") > F.col("least")).select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.toDF("hi", "lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).head())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an edge between two different nodes.

    ``component`` is the smallest node of the component. Edges with a null end
    are left out, as are edges of a node to itself.
    """
    known = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    current = checkpointed(known.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before, now = None, _fingerprint(current)
    while now != before:
        current = checkpointed(_rewired(current))
        before, now = now, _fingerprint(current)
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return current.toDF("node", "component").union(roots)
