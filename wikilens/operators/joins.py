"""Null-aware exclusion: SQL ``x NOT IN (SELECT y ...)`` as a scalable anti join.

Spark plans a literal ``NOT IN`` subquery as a null-aware anti join that
broadcasts the whole subquery result, whatever its size. Here the exclusion is
a plain ``left_anti`` equi-join (the planner may broadcast it after its own
size check, or sort-merge it), and a one-value scalar subquery over the right
side restores the three-valued logic:

* right side empty          -> every left row survives, NULL keys included;
* right side holds a NULL   -> no left row survives;
* otherwise                 -> left rows whose key is not NULL and not matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EMPTY, _HAS_NULL, _NO_NULL = 0, 1, 2


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` is ``NOT IN`` the ``right_key`` values of ``right``."""
    keys = right.select(F.col(right_key).alias("__key"))
    state = keys.agg(
        F.when(F.count(F.lit(1)) == 0, F.lit(_EMPTY))
        .when(F.count(F.lit(1)) > F.count("__key"), F.lit(_HAS_NULL))
        .otherwise(F.lit(_NO_NULL))
        .alias("__state")
    ).scalar()
    distinct_keys = keys.where(F.col("__key").isNotNull()).distinct()
    unmatched = left.join(distinct_keys, left[left_key] == distinct_keys["__key"], "left_anti")
    # One reference to the scalar subquery, so it runs once: pick the rule by state.
    keep = F.element_at(
        F.array(F.lit(True), F.lit(False), F.col(left_key).isNotNull()), state + F.lit(1)
    )
    return unmatched.where(keep)
