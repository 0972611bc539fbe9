"""MinHash signatures of sets, as one partial + final aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, set_col: str, element_col: str, num_hashes: int) -> DataFrame:
    """``(set_col, h0 .. h{num_hashes-1})``: per set, the minimum of each seeded hash."""
    hashes = [F.min(F.xxhash64(F.col(element_col), F.lit(i))).alias(f"h{i}") for i in range(num_hashes)]
    return members.groupBy(set_col).agg(*hashes)
