"""String predicates and normalisations.

Everything that Spark can express with built-in functions stays JVM-side.
Unicode NFC composition has no built-in, so ``nfc`` is an Arrow-batched pandas
UDF; callers apply it to distinct values only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# IPv4 in dotted-decimal form: four numbers 0-255 without leading zeros.
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"

_HEX = r"[0-9A-Fa-f]{1,4}"


def _ipv6_alternatives(groups: int) -> list[str]:
    """Textual forms of ``groups`` 16-bit fields: full, or with one ``::``.

    ``::`` stands for one or more zero fields, so the explicit fields on its
    two sides add up to at most ``groups - 1``.
    """
    alts = [rf"(?:{_HEX}:){{{groups - 1}}}{_HEX}" if groups > 0 else ""]
    for left in range(groups):
        left_part = rf"(?:{_HEX}:){{{left - 1}}}{_HEX}" if left > 0 else ""
        right_max = groups - 1 - left
        right_part = rf"(?:{_HEX}(?::{_HEX}){{0,{right_max - 1}}})?" if right_max > 0 else ""
        alts.append(f"{left_part}::{right_part}")
    return alts


def _ipv6_pattern() -> str:
    plain = _ipv6_alternatives(8)
    # Forms that end in an embedded IPv4 address hold six 16-bit fields first.
    embedded = [rf"(?:{_HEX}:){{6}}{IPV4_PATTERN}"]
    for left in range(6):
        left_part = rf"(?:{_HEX}:){{{left - 1}}}{_HEX}" if left > 0 else ""
        right_max = 5 - left
        if right_max > 0:
            embedded.append(rf"{left_part}::(?:(?:{_HEX}:){{1,{right_max}}})?{IPV4_PATTERN}")
        else:
            embedded.append(rf"{left_part}::{IPV4_PATTERN}")
    return "(?:" + "|".join(plain + embedded) + ")"


IPV6_PATTERN = _ipv6_pattern()
IP_ADDRESS_PATTERN = rf"^(?:{IPV4_PATTERN}|{IPV6_PATTERN})\z"


def is_ip_address(col: Column) -> Column:
    """True when the whole value is an IPv4 or IPv6 address (anonymous editor)."""
    return F.coalesce(col.rlike(IP_ADDRESS_PATTERN), F.lit(False))


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC composition, Arrow-batched; NULL stays NULL."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


@F.pandas_udf(T.StringType())
def normalize_author_name(values: pd.Series) -> pd.Series:
    """NFC, trim surrounding white space, then full Unicode lower-casing."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower()
    )


@F.pandas_udf(T.StringType())
def normalize_category_title(values: pd.Series) -> pd.Series:
    """NFC, trim surrounding white space, spaces to underscores, first character upper-cased."""

    def one(v):
        if v is None:
            return None
        t = unicodedata.normalize("NFC", v).strip().replace(" ", "_")
        return t[:1].upper() + t[1:]

    return values.map(one)
