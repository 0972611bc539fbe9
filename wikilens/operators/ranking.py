"""Ordering, global top-k, per-group top-k and global positions.

Ties are always broken by an explicit column list, so results are
deterministic. Per-group top-k uses ``row_number`` (a hard cut of k rows even
inside a tie); Spark plans it as a partial ``WindowGroupLimit`` before the
shuffle, so at most k rows per group and partition cross the network. Global
top-k with ``limit`` becomes ``TakeOrderedAndProject``: each task keeps k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikilens.config import materialize

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_desc(df: DataFrame, score: str, tie: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Total order: ``score`` descending, then the tie-break columns ascending."""
    return df.orderBy(F.col(score).desc(), *_cols(tie))


def top_k(df: DataFrame, score: str, tie: Sequence[ColumnOrName], k: int) -> DataFrame:
    """The first ``k`` rows by ``score`` descending then ``tie`` ascending (all if fewer)."""
    return sort_desc(df, score, tie).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """At most ``k`` rows per group in the given order; optionally keep the rank."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    name = rank_col or "__rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def with_global_position(df: DataFrame, order: Sequence[ColumnOrName], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without moving them into one partition.

    The rows are range-partitioned and sorted, and the sort's partition and
    row index are stored with each row when it is materialized. ``monotonically_increasing_id`` then encodes
    (partition, index within partition); a per-partition count, which has one
    row per partition, gives each partition's offset. The order must be total
    (include a unique column) for positions to be deterministic.
    """
    sorted_rows = materialize(df.orderBy(*_cols(order)).withColumn("__mid", F.monotonically_increasing_id()), "rank")
    part = F.shiftright(F.col("__mid"), 33)
    local = F.col("__mid") - F.shiftleft(part, 33)
    with_part = sorted_rows.withColumn("__part", part).withColumn("__local", local)
    counts = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    # One row per partition of the sorted data: bounded by the partition count.
    return (
        with_part.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long"))
        .drop("__mid", "__part", "__local", "__offset")
    )
