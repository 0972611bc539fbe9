"""Approximate answers for very large inputs, and category similarity.

Each query states its error bound; all of them read their input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.operators.similarity import distinct_members, similar_sets

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_authors_per_category(lastauthor: DataFrame, log_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL authors per category.

    A sketch starts as a short list and grows with its category, so small
    categories take little memory and are counted exactly. With 2**14 registers
    the standard error of large counts is under 1%.
    """
    author = F.when(F.col("author").isNotNull(), F.xxhash64("author"))
    sketches = (
        lastauthor.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.hll_sketch_agg(author, log_registers).alias("sketch"))
    )
    return sketches.select("category", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("long").alias("approx_authors"))


def approx_category_size_quantiles(members: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of category sizes (membership rows), and the maximum.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna sketch per task; its
    rank error is at most n / ``accuracy``. The 1.0 quantile is the exact max.
    """
    sizes = (
        members.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    summary = sizes.agg(
        F.percentile_approx("size", list(QUANTILES), accuracy).alias("qs"), F.max("size").alias("top")
    )
    points = F.arrays_zip(
        F.array(*[F.lit(q) for q in (*QUANTILES, 1.0)]).alias("quantile"),
        F.concat(F.col("qs"), F.array(F.col("top"))).alias("num_rows"),
    )
    return summary.select(F.explode(points).alias("p")).select(
        F.col("p.quantile").cast("double").alias("quantile"), F.col("p.num_rows").cast("long").alias("num_rows")
    )


def approx_heavy_categories(lastauthor: DataFrame, support: float = 0.01, counters: int = 8000) -> DataFrame:
    """Categories holding at least ``support`` of all non-NULL-category rows.

    One pass keeps a frequent-items sketch of at most ``counters`` counters per
    task. An estimate is never under the true count and exceeds it by at most
    3.5 n / ``counters``, so no heavy category is missed and none is reported
    that falls short of ``support`` by more than that share.
    """
    most = int(1.2 / support)  # more than can reach the support, estimates' error included
    found = lastauthor.where(F.col("category").isNotNull()).agg(
        F.expr(f"approx_top_k(category, {most}, {counters})").alias("items"), F.count(F.lit(1)).alias("n")
    )
    return (
        found.select(F.explode("items").alias("top"), "n")
        .where(F.col("top.count") >= F.lit(support) * F.col("n"))
        .select(F.col("top.item").alias("category"), F.col("top.count").alias("approx_rows"))
    )


def approx_similar_categories(
    members: DataFrame,
    threshold: float = 0.4,
    min_members: int = 5,
    bands: int = 64,
    rows_per_band: int = 2,
) -> DataFrame:
    """Category pairs whose member article sets have Jaccard similarity of at least ``threshold``.

    MinHash LSH proposes candidates (see ``wikilens.operators.similarity``):
    with 64 bands of 2 hashes a pair at s = 0.4 is proposed with probability
    1 - (1 - 0.16)^64 > 0.9999, and categories sharing no article never are.
    Candidates are scored exactly, so ``approx_jaccard`` is the true value.
    """
    similar = similar_sets(members, "category", "page_id", threshold, min_members, bands, rows_per_band)
    return similar.select(
        F.col("a").alias("category_a"), F.col("b").alias("category_b"), F.col("jaccard").alias("approx_jaccard")
    )


def category_co_membership(members: DataFrame, min_shared: int = 20) -> DataFrame:
    """Category pairs sharing at least ``min_shared`` member articles, with their Jaccard.

    Only categories with at least ``min_shared`` members can qualify, so the
    rest are dropped before pairs are formed. Pairs are formed per article
    (an article in k categories gives k(k-1)/2 pairs) and counted with a
    partial aggregate right after the join.
    """
    pairs, sizes = distinct_members(members, "category", "page_id", min_shared)
    a = pairs.select(F.col("set").alias("category_a"), F.col("elem").alias("page_id"))
    b = pairs.select(F.col("set").alias("category_b"), F.col("elem").alias("page_id"))
    shared = (
        a.join(b, "page_id")
        .where(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("shared_pages"))
        .where(F.col("shared_pages") >= min_shared)
    )
    sa = sizes.select(F.col("set").alias("category_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("set").alias("category_b"), F.col("size").alias("size_b"))
    return shared.join(sa, "category_a").join(sb, "category_b").select(
        "category_a",
        "category_b",
        "shared_pages",
        (F.col("shared_pages") / (F.col("size_a") + F.col("size_b") - F.col("shared_pages"))).alias("jaccard"),
    )
