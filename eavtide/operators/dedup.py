"""Keep-first deduplication by row order, and the rows it drops.

Order is carried as columns (for raw job output: source_index, chunk_no,
row_no within a job). "First" is the row with the smallest order. Both
operators aggregate instead of windowing, so a key held by a large share of
the rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavtide.workspace import checkpointed

POSITION = ("source_index", "chunk_no", "row_no")


def first_rows(df: DataFrame, by: Sequence[str], order: Sequence[str] = POSITION) -> DataFrame:
    """The first row per key (nulls form one key).

    Rows tied at one position are ordered by their remaining columns, nulls
    first, so the choice is deterministic; identical rows collapse to one.
    """
    by = list(by)
    order = list(order)
    rest = [c for c in df.columns if c not in by and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_first")
    return df.groupBy(*by).agg(packed).select(
        *[F.col(c) for c in by], *[F.col(f"_first.{c}").alias(c) for c in order + rest]
    ).select(*df.columns)


def sequential_dedup(
    df: DataFrame, id_col: str, name_col: str, group: Sequence[str] = ("job_id",), order: Sequence[str] = POSITION
) -> DataFrame:
    """Keep the first row per id text, then among those the first per name.

    The passes are sequential: a name whose first row lost to an earlier id
    survives through its next row.
    """
    by_id = first_rows(df, [*group, id_col], order)
    return first_rows(by_id, [*group, name_col], order)


def later_rows(df: DataFrame, key: str, group: Sequence[str] = ("job_id",), order: Sequence[str] = POSITION) -> DataFrame:
    """Every row but the first per (group, key); of identical rows at the first position, all but one.

    The first position per key comes from an aggregate joined back on the key
    (null-safe, so null keys compare equal). Rows tied at that position are
    copies of one row: each gets a row id, frozen by a checkpoint, and every
    copy but the first (by remaining columns, nulls first, as ``first_rows``
    keeps it) is dropped. The kept id per key is an aggregate with a partial
    step, so even a key with a great many copies is combined map-side, and
    the join back can be split across tasks.
    """
    group = list(group)
    order = list(order)
    pos = F.struct(*order)
    firsts = df.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group], F.col(key).alias("_g_key")).agg(
        F.min(pos).alias("_first_pos")
    )
    same_key = [F.col(c) == F.col(f"_g_{c}") for c in group] + [F.col(key).eqNullSafe(F.col("_g_key"))]
    joined = df.join(firsts, same_key, "inner").select(*df.columns, "_first_pos")
    pos_of = F.struct(*order)
    after = joined.where(pos_of > F.col("_first_pos")).drop("_first_pos")
    tied = checkpointed(
        joined.where(pos_of == F.col("_first_pos")).drop("_first_pos").withColumn("_copy", F.monotonically_increasing_id())
    )
    rest = [c for c in df.columns if c not in group and c != key and c not in order]
    keep = tied.groupBy(*[F.col(c).alias(f"_g_{c}") for c in group], F.col(key).alias("_g_key")).agg(
        F.min(F.struct(*rest, "_copy"))["_copy"].alias("_keep")
    )
    extra_copies = (
        tied.join(keep, same_key, "inner").where(F.col("_copy") != F.col("_keep")).select(*df.columns)
    )
    return after.unionByName(extra_copies)


def dropped_by_sequential_dedup(
    df: DataFrame, id_col: str, name_col: str, group: Sequence[str] = ("job_id",), order: Sequence[str] = POSITION
) -> DataFrame:
    """The rows sequential_dedup drops, with ``reason`` 'uuid' (first pass) or 'name' (second pass)."""
    by_id = later_rows(df, id_col, group, order).withColumn("reason", F.lit("uuid"))
    survivors = first_rows(df, [*group, id_col], order)
    by_name = later_rows(survivors, name_col, group, order).withColumn("reason", F.lit("name"))
    return by_id.unionByName(by_name)
