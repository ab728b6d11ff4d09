"""Connected components of entity ids linked by shared names.

Ids and names form a bipartite graph: an id is linked to every name it was
spelled with, and ids that share a name, directly or through others, are one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.operators.components import connected_components


def name_components(edges: DataFrame, node: str, name: str) -> DataFrame:
    """Label each node with the smallest node of its component; ``edges`` holds (node, name) pairs.

    Returns ``node, group`` with one row per distinct node. Ids are marked so
    that they sort before names, which makes the smallest member an id.
    """
    ends = edges.select(F.concat(F.lit("0"), node).alias("id"), F.concat(F.lit("1"), name).alias("name"))
    groups = connected_components(ends, "id", "name").where(F.col("node").startswith("0"))
    found = groups.select(F.substr("node", F.lit(2)).alias(node), F.substr("component", F.lit(2)).alias("group"))
    return edges.select(node).distinct().join(found, node, "left").select(node, F.coalesce("group", node).alias("group"))


def group_summary(edges: DataFrame, components: DataFrame, node: str, name: str) -> DataFrame:
    """Per node: its group id, the group's size and the group's distinct names, sorted."""
    sizes = components.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    names = (
        edges.select(node, name)
        .distinct()
        .join(components, node)
        .groupBy("group")
        .agg(F.sort_array(F.collect_set(name)).alias("names"))
    )
    return components.join(sizes, "group").join(names, "group").select(
        node, F.col("group").alias("group_uuid"), "group_size", "names"
    )
