"""Mix sources to target weights by repeating and sampling whole documents.

The sizes of each source are summed, the mix's size is shared out by weight up
to a bound on repetition, and each document is taken ``floor(rate)`` times plus
once more with probability ``rate - floor(rate)``. That last draw is a hash of
the document's id and a seed, so reruns and retried tasks agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.llm.text import WORD_PATTERN, unused_name
from wikilens.operators.ranking import with_global_position

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2.0


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """``(source, source_size, target, rate)`` from rows ``(source, size)``.

    Sources in code-point order, null last, have the ``weights`` in turn. All
    targets together are ``share`` times all sizes. No target exceeds
    ``max_repeats`` times its source's size: what is above is shared out again
    among the other sources by weight, until none is above.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = with_global_position(totals, [F.col("source").isNull(), "source"], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = materialize(
        placed.select("source", "source_size", F.get(turn, (F.col("place") - 1) % len(weights)).alias("weight")), "sources"
    )
    bound = max_repeats * F.col("source_size")
    level, full = 0.0, -1
    while True:
        above = bound < F.lit(level) * F.col("weight")
        now = sources.agg(
            F.sum("source_size").alias("all"),
            F.count_if(above).alias("full"),
            F.sum(F.when(above, bound).otherwise(0.0)).alias("bounded"),
            F.sum(F.when(above, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if now["full"] == full or not now["open"]:
            break
        full = now["full"]
        level = max(0.0, share * now["all"] - now["bounded"]) / now["open"]
    target = F.least(bound, F.lit(level) * F.col("weight"))
    return sources.select(
        "source", "source_size", target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def copies(doc_id: Column, rate: Column, seed: int = 0) -> Column:
    """How many times a document is taken; equal ids and rates give equal numbers."""
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_plan(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Each row's ``doc_id, size, source_size, target`` and the number of ``copies`` the mix takes.

    ``docs`` has columns doc_id, text and source; others are ignored. A null
    source is a source of its own. An empty table gives an empty plan.
    """
    sizes = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    rates = source_rates(sizes).withColumnRenamed("source", "of")
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", copies(F.col("doc_id"), F.col("rate"), seed).alias("copies")
    )


def mix(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed documents, all columns kept: each row as often as ``mixing_plan`` takes it."""
    sizes = docs.select("source", word_count(F.col("text")).alias("size"))
    of, rate, taken = (unused_name(docs, name) for name in ("of", "rate", "copies"))
    rates = source_rates(sizes).select(F.col("source").alias(of), F.col("rate").alias(rate))
    return (
        docs.join(rates, F.col("source").eqNullSafe(F.col(of)))
        .withColumn(taken, copies(F.col("doc_id"), F.col(rate), seed))
        .where(F.col(taken) > 0)
        .withColumn(taken, F.explode(F.sequence(F.lit(1), F.col(taken))))
        .select(*[f"`{c}`" for c in docs.columns])
    )
