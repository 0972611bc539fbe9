"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors and queries are dealt out so that every group of queries meets every
share of the vectors once. In a share, similar vectors are put next to each
other and cut into blocks of ``BLOCK`` vectors with their components: the
block's forward index. Each component counts as two terms, one for its positive
and one for its negative part, and a block keeps every term's maximum.

A query's bound for a block is its weights times those maxima. The query takes
its ``FIRST`` blocks in falling order of bound and scores them whole, which gives
it k good vectors. Then every block is scored once, for all queries whose bound
does not fall below their k-th best score so far. Each share returns up to k
vectors a query, and the best k of them all are the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.operators.ranking import top_k_per_group

BLOCK = 64
FIRST = 2
VECTORS = 16_384  # vectors and queries that meet in one task
QUERIES = 4_096
NONE = np.iinfo(np.int64).min


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of integers as rows of ``width``; shorter lists end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best ``k`` vectors, itself left out; score ``NONE`` marks a free place."""
    most = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float64 if most < 2**53 else np.int64  # doubles are exact up to here, and faster
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    # Vectors nearest to the same pivot share blocks, which keeps the maxima low. The result doesn't depend on it.
    pivots = vectors[:: max(len(vectors) // 64, 1)]
    order = np.argsort((vectors @ pivots.T).argmax(1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    up = np.maximum.reduceat(vectors, starts, axis=0)
    down = np.maximum.reduceat(-vectors, starts, axis=0)
    bounds = np.maximum(queries, 0) @ up.T + np.maximum(-queries, 0) @ down.T
    scores = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def take(own: np.ndarray, block: int) -> None:
        at = starts[block]
        their = ids[at : at + BLOCK]
        new = (queries[own] @ vectors[at : at + BLOCK].T).astype(np.int64)
        new[query_ids[own][:, None] == their] = NONE
        better = (new >= scores[own, -1][:, None]).any(1)  # an equal score can still win by a smaller id
        own, new = own[better], new[better]
        all_scores = np.concatenate((scores[own], new), axis=1)
        all_ids = np.concatenate((found[own], np.broadcast_to(their, new.shape)), axis=1)
        best = np.lexsort((all_ids, -(all_scores + 1)), axis=1)[:, :k]  # +1: the free mark has no negative
        scores[own] = np.take_along_axis(all_scores, best, 1)
        found[own] = np.take_along_axis(all_ids, best, 1)

    turn = np.argsort(-bounds, axis=1, kind="stable")[:, :FIRST]
    for step in range(turn.shape[1]):
        for block in np.unique(turn[:, step]):
            take(np.flatnonzero(turn[:, step] == block), block)
    np.put_along_axis(bounds, turn, -np.inf if kind is np.float64 else NONE, axis=1)  # scored already
    for block in np.argsort(-bounds.max(0, initial=0), kind="stable"):
        active = np.flatnonzero((bounds[:, block] >= scores[:, -1]) & (bounds[:, block] > NONE))
        if len(active):
            take(active, block)
    return scores, found


def quantised(vector: Column) -> Column:
    """``floor(256 * x)`` of each component as BIGINT; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k vectors with the highest inner product with each query.

    Both tables have ``vec_id`` and an integer array ``vector``; a shorter
    vector counts as ending in zeros. A query's own id is never among its
    results, ties go to the smaller id, and fewer than k vectors give fewer
    rows. Rows with a null id or vector take no part. Of several queries with
    one id the least vector counts; repeated vectors count each time; an empty
    table of either kind gives no rows.
    """
    whole = "vec_id IS NOT NULL AND vector IS NOT NULL"
    vectors = vectors.where(whole).select("vec_id", "vector")
    queries = queries.where(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    shares = -(-vectors.count() // VECTORS) or 1
    groups = -(-queries.count() // QUERIES) or 1

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = vectors.withColumn("share", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shares)).cast("int")).withColumn("group", everywhere(groups))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("share", everywhere(shares))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ("query_id", "vec_id", "score")
        if not len(left) or not len(right):
            return pa.table({n: pa.array([], pa.int64()) for n in names})
        width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (left, right))
        query_ids = right.column("vec_id").to_numpy()
        scores, ids = search(
            left.column("vec_id").to_numpy(), matrix(left.column("vector"), width), query_ids, matrix(right.column("vector"), width), k
        )
        real = scores != NONE
        return pa.table(dict(zip(names, (np.repeat(query_ids, real.sum(1)), ids[real], scores[real]), strict=True)))

    found = dealt.groupBy("share", "group").cogroup(asked.groupBy("share", "group")).applyInArrow(
        meet, "query_id long, vec_id long, score long"
    )
    ranked = top_k_per_group(found, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank")
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
