"""What to do with NULL in a column a job needs: drop the row or fail the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ON_NULL_MODES = ("drop", "error")


def apply_null_policy(df: DataFrame, cols: Sequence[str], on_null: str = "drop", what: str = "") -> DataFrame:
    """Drop rows with NULL in ``cols``, or fail on the first such row.

    ``on_null="error"`` keeps the check inside the plan (``raise_error`` in a
    filter), so it runs on the executors as part of the scan and needs no
    separate pass over the data.
    """
    if on_null not in ON_NULL_MODES:
        raise ValueError(f"on_null must be one of {ON_NULL_MODES}, got {on_null!r}")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    if on_null == "drop":
        return df.where(~any_null)
    label = what or ", ".join(cols)
    failing = F.when(any_null, F.raise_error(F.lit(f"NULL value in required column(s): {label}")))
    return df.where(F.coalesce(failing.cast("boolean"), F.lit(True)))
