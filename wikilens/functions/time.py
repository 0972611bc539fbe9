"""Calendar buckets in UTC, independent of the session time zone.

A TIMESTAMP is an instant. Formatting it directly would use
``spark.sql.session.timeZone``; counting whole days since the epoch does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of an instant as ``'YYYY-MM'``."""
    return F.date_format(utc_date(ts), "yyyy-MM")
