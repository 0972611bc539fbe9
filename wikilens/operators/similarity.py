"""Similar sets by MinHash locality-sensitive hashing, checked exactly.

Input is a membership relation ``(set, element)``. Each set gets a MinHash
signature; signatures are cut into bands, and two sets that agree on a whole
band become a candidate pair. Two sets with Jaccard similarity s agree on a
band of r hashes with probability s^r, so with b bands they are proposed with
probability 1 - (1 - s^r)^b, while sets that share no element are never
proposed. Candidates are then scored exactly, walking the smaller set and
probing the larger, so reported similarities are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.operators.ranking import with_global_position
from wikilens.operators.sketches import minhash_signatures


def distinct_members(members: DataFrame, set_col: str, elem_col: str, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(set, elem)`` of sets with at least ``min_size`` elements, and ``(set, size)``."""
    pairs = (
        members.where(F.col(set_col).isNotNull() & F.col(elem_col).isNotNull())
        .select(F.col(set_col).alias("set"), F.col(elem_col).alias("elem"))
        .distinct()
    )
    sizes = pairs.groupBy("set").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= min_size)
    return pairs.join(sizes.select("set"), "set", "left_semi"), sizes


def candidate_pairs(pairs: DataFrame, bands: int, rows_per_band: int) -> DataFrame:
    """``(a, b)`` with ``a < b``: sets agreeing on at least one band of their signatures."""
    sig = minhash_signatures(pairs, "set", "elem", bands * rows_per_band)
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("bucket"),
            )
            for b in range(bands)
        ]
    )
    buckets = sig.select("set", F.explode(band_keys).alias("k")).select(
        "set", F.col("k.band").alias("band"), F.col("k.bucket").alias("bucket")
    )
    left = buckets.select(F.col("set").alias("a"), "band", "bucket")
    right = buckets.select(F.col("set").alias("b"), "band", "bucket")
    return left.join(right, ["band", "bucket"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def exact_overlap(candidates: DataFrame, pairs: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, size_a, size_b, shared, jaccard)`` for candidate pairs ``(a, b)`` that reach ``threshold``.

    Pairs whose sizes alone rule that out are dropped before their elements are compared.
    """
    sa = sizes.select(F.col("set").alias("a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("set").alias("b"), F.col("size").alias("size_b"))
    fits = F.greatest("size_a", "size_b") * F.lit(threshold) <= F.least("size_a", "size_b") + F.lit(1e-9)
    sized = candidates.join(sa, "a").join(sb, "b").where(fits)
    a_small = (F.col("size_a") < F.col("size_b")) | (
        (F.col("size_a") == F.col("size_b")) & (F.col("a") < F.col("b"))
    )
    oriented = sized.select(
        "a",
        "b",
        "size_a",
        "size_b",
        F.when(a_small, F.col("a")).otherwise(F.col("b")).alias("walk"),
        F.when(a_small, F.col("b")).otherwise(F.col("a")).alias("probe"),
    )
    walked = oriented.join(pairs.select(F.col("set").alias("walk"), "elem"), "walk")
    probed = walked.join(pairs.select(F.col("set").alias("probe"), "elem"), ["probe", "elem"], "left_semi")
    shared = probed.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
    jaccard = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.withColumn("jaccard", jaccard).where(F.col("jaccard") >= threshold)


def similar_sets(
    members: DataFrame,
    set_col: str,
    elem_col: str,
    threshold: float,
    min_size: int = 1,
    bands: int = 64,
    rows_per_band: int = 2,
) -> DataFrame:
    """Pairs of sets ``(a, b)``, ``a < b``, with exact Jaccard at least ``threshold``."""
    pairs, sizes = distinct_members(members, set_col, elem_col, min_size)
    return exact_overlap(candidate_pairs(pairs, bands, rows_per_band), pairs, sizes, threshold)


def _min_overlap(fraction: float, size: F.Column) -> F.Column:
    # ceil(fraction * size), guarded against floating-point noise just above an integer.
    return F.ceil(F.lit(fraction) * size - F.lit(1e-9))


def similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """``(x, y, shared)``: all pairs of sets with Jaccard at least ``threshold``, and their common elements.

    ``sets`` has ``set``, ``elems`` and any other columns; ``x`` and ``y`` are
    such rows, the smaller set first. ``elems`` holds distinct numbers in
    ascending order, rare elements having low ones.

    Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007; the
    probe/index split of PPJoin, Xiao et al. 2008). If ``J(x, y) >= t`` with
    ``|x| <= |y|``, the overlap is at least ``t/(1+t) * (|x| + |y|)``, hence at
    least ``2t/(1+t) * |x|`` and at least ``t * |y|``; then the first
    ``|x| - ceil(2t/(1+t)|x|) + 1`` elements of ``x`` (its probe prefix) meet
    the first ``|y| - ceil(t|y|) + 1`` elements of ``y`` (its index prefix).
    Only such pairs are scored, so no similar pair is missed. A very common
    element sits at the end of every order and is almost never in a probe
    prefix, so it does not pair up the many sets holding it. Suited to small
    sets such as an article's categories.

    Both sets are at hand where they meet, and a pair counts only at its first
    common element. So candidates are neither stored nor shuffled.
    """
    t = threshold
    size = F.size("elems")

    def prefix(name: str, fraction: float) -> DataFrame:
        first = F.slice("elems", 1, (size - _min_overlap(fraction, size) + 1).cast("int"))
        return sets.select(F.struct(*sets.columns).alias(name), F.explode(first).alias("elem"))

    x_size, y_size = F.size("x.elems"), F.size("y.elems")
    smaller_first = (x_size < y_size) | ((x_size == y_size) & (F.col("x.set") < F.col("y.set")))
    shared = F.array_intersect("x.elems", "y.elems")
    similar = F.exists(  # finds the common elements once for both conditions
        F.array(shared), lambda s: (s[0] == F.col("elem")) & (F.size(s) / (x_size + y_size - F.size(s)) >= t)
    )
    # Size filter: J >= t needs |y| <= |x| / t.
    fits = smaller_first & (y_size * F.lit(t) <= x_size + F.lit(1e-9))
    return prefix("x", 2 * t / (1 + t)).join(prefix("y", t), "elem").where(fits & similar).select("x", "y", shared.alias("shared"))


def similar_sets_exact(
    members: DataFrame, set_col: str, elem_col: str, threshold: float, min_size: int = 1
) -> DataFrame:
    """All pairs of sets ``(a, b)``, ``a < b``, with Jaccard at least ``threshold``, exactly; see ``similar_pairs``."""
    pairs, _ = distinct_members(members, set_col, elem_col, min_size)
    numbers = with_global_position(pairs.groupBy("elem").agg(F.count(F.lit(1)).alias("freq")), ["freq", "elem"], "number")
    sets = pairs.join(numbers, "elem").groupBy("set").agg(F.sort_array(F.collect_list("number")).alias("elems"))
    first = F.col("x.set") < F.col("y.set")
    a, b = F.when(first, F.col("x")).otherwise(F.col("y")), F.when(first, F.col("y")).otherwise(F.col("x"))
    return similar_pairs(materialize(sets, "sets"), threshold).select(
        a["set"].alias("a"), b["set"].alias("b"), F.size(a["elems"]).cast("long").alias("size_a"), F.size(b["elems"]).cast("long").alias("size_b"),
        F.size("shared").cast("long").alias("shared"),
    ).withColumn("jaccard", F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared")))
