"""SimHash near-duplicates found by covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint: the bitwise majority of its word shingles'
hashes. Two fingerprints are linked if they differ in at most ``radius`` bits,
and linked texts form groups.

Candidates come from ``2 ** (radius + 1) - 1`` tables. Bit i carries a code of
``radius + 1`` bits, and table v keeps the bits whose code has odd overlap with
v. For any ``radius`` bits there is a v that overlaps none of their codes oddly,
so every pair within the radius agrees on all kept bits of some table: no link
is missed (Pagh, "Locality-sensitive hashing without false negatives", 2016).

Equal fingerprints are merged first. A bucket links its members with about as
many edges as members, found by a search that only looks at members not yet
reached. A bucket over ``MAX_BUCKET`` members is dealt out again by a further
set of tables over its remaining bits, which is exact for the same reason.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wikilens.config import materialize
from wikilens.llm.text import unused_name
from wikilens.operators.graph import connected_components

SEED = 42
MAX_BUCKET = 20_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a null text or one without words.

    Shingles are ``shingle`` consecutive words (A-Z lower-cased) joined by
    spaces, repeats included; a shorter text is one shingle. A bit is set if it
    is set in over half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8").lower().split()  # bytes split at space and 0x09-0x0D
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle, len(words))
    n = len(words) - k + 1
    starts = np.concatenate(([0], ends[: n - 1] + 1))
    pieces = map(joined.__getitem__, map(slice, starts.tolist(), ends[k - 1 :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        block = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(block.astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int) -> Column:
    """``text_fingerprint`` as a BIGINT column."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """One signed 64-bit mask per table; other levels assign the codes to the bits differently."""
    codes = (1 << (radius + 1)) - 1
    code = [(i * (2 * level + 1) + (i // codes) * level) % codes + 1 for i in range(64)]
    masks = [sum(1 << i for i in range(64) if (code[i] & v).bit_count() & 1) for v in range(1, codes + 1)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _near(members: np.ndarray, one: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(members ^ one) <= radius


def _bucket_edges(members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edges that connect exactly the members joined by links; about one per member."""
    left = np.sort(members)  # buckets that share members then share edges too
    while len(left) > 1:
        frontier, left = deque([left[0]]), left[1:]
        while frontier and len(left):
            one = frontier.popleft()
            near = _near(left, one, radius)
            if near.any():
                found = left[near]
                yield np.full(len(found), one), found
                left = left[~near]
                frontier.extend(found)


def _link_buckets(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (mask, kept bits) in; edges out, and the rows of too large buckets with their mask."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("mask", pa.int64())])

    def out(src, dst, mask=None):
        masks = pa.nulls(len(src), pa.int64()) if mask is None else pa.array(np.full(len(src), mask, np.int64))
        return pa.record_batch([pa.array(src), pa.array(dst), masks], schema=schema)

    def solve(mask: np.ndarray, value: np.ndarray) -> Iterator[pa.RecordBatch]:
        """All members of whole buckets."""
        kept = mask & value
        first = np.flatnonzero(np.concatenate(([True], (mask[1:] != mask[:-1]) | (kept[1:] != kept[:-1]))))
        size = np.diff(np.append(first, len(value)))
        src, dst = [], []
        small = np.repeat((size > 1) & (size <= 4), size)
        bucket = np.repeat(np.arange(len(size)), size)
        for step in (1, 2, 3):  # buckets of up to four: compare each member with the next ones
            same = small[step:] & (bucket[step:] == bucket[:-step])
            a, b = value[:-step][same], value[step:][same]
            near = _near(a, b, radius)
            src.append(a[near])
            dst.append(b[near])
        for i in np.flatnonzero(size > 4):
            members = value[first[i] : first[i] + size[i]]
            if size[i] > MAX_BUCKET and mask[first[i]] != -1:
                yield out(members, members, mask[first[i]])
                continue
            for a, b in _bucket_edges(members, radius):
                src.append(a)
                dst.append(b)
        pairs = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)]), axis=1) if src else np.empty((2, 0), np.int64)
        if pairs.shape[1]:
            yield out(pairs[0], pairs[1])

    mask, value = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        mask = np.concatenate((mask, batch.column("mask").to_numpy()))
        value = np.concatenate((value, batch.column("value").to_numpy()))
        kept = mask & value
        last = np.flatnonzero((mask != mask[-1]) | (kept != kept[-1])) if len(mask) else mask
        end = int(last[-1]) + 1 if len(last) else 0  # the last bucket may go on in the next batch
        if end:
            yield from solve(mask[:end], value[:end])
            mask, value = mask[end:], value[end:]
    if len(mask):
        yield from solve(mask, value)


def links(values: DataFrame, radius: int) -> DataFrame:
    """Edges ``(src, dst)`` that connect the fingerprints in column ``value`` as all links within ``radius`` would."""
    found = None
    level, rest = 0, values.select("value", F.lit(0).cast("long").alias("mask"))
    while True:
        masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius, level)])
        dealt = rest.select("value", F.explode(masks).alias("table"), F.col("mask").alias("shared")).select(
            F.col("table").bitwiseOR(F.col("shared")).alias("mask"), "value"
        )
        kept = F.col("mask").bitwiseAND(F.col("value"))
        solved = materialize(
            dealt.repartition(F.col("mask"), kept)
            .sortWithinPartitions("mask", kept)
            .mapInArrow(lambda batches: _link_buckets(batches, radius), "src long, dst long, mask long"),
            "simhash",
        )
        edges = solved.where("mask IS NULL").select("src", "dst")
        found = edges if found is None else found.unionByName(edges)
        rest = solved.where("mask IS NOT NULL").select(F.col("src").alias("value"), "mask")
        if rest.isEmpty():
            return found.distinct()
        level += 1


def fingerprint_groups(docs: DataFrame, radius: int, id_col: str = "doc_id") -> DataFrame:
    """One row per distinct fingerprint of ``docs(id, fingerprint)``.

    ``group`` is the smallest fingerprint of its group, ``component_id`` the
    smallest id in the group (null ids never count), ``keeper`` the fingerprint
    that this id has.
    """
    distinct = materialize(
        docs.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "fingerprints"
    )
    edges = materialize(links(distinct.select(F.col("fingerprint").alias("value")), radius), "links")
    linked = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    labels = connected_components(linked, edges).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(labels, "fingerprint", "left").withColumn(
        "group", F.coalesce("component", "fingerprint")
    )
    # A null id sorts after all others.
    order = F.struct(F.col("first_id").isNull().alias("none"), "first_id", "fingerprint")
    heads = grouped.groupBy("group").agg(F.min(order).alias("head"))
    return materialize(
        grouped.join(heads, "group").select(
            "fingerprint", "group", F.col("head.first_id").alias("component_id"), F.col("head.fingerprint").alias("keeper")
        ),
        "groups",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated rows; columns other than the id and text are
    ignored; an empty table gives an empty result.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")), "prints"
    )
    groups = fingerprint_groups(prints, radius).select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of each group of near-duplicates, all columns kept: the one with the smallest id.

    Of repeated rows with that id, one stays. Rows with null ids stay only if
    their group has no other.
    """
    mark, row = unused_name(docs, "fingerprint"), unused_name(docs, "row")
    # Stored, so that fingerprints are computed once and row numbers stay the same.
    marked = materialize(
        docs.withColumn(mark, fingerprint(F.col(text_col), shingle)).withColumn(row, F.monotonically_increasing_id()),
        "marked",
    )
    # Ordered by id with null ids last; the row number settles which of repeated rows stays.
    order = F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    groups = fingerprint_groups(marked.select(order.alias("doc_id"), F.col(mark).alias("fingerprint")), radius)
    kept = groups.where("fingerprint = keeper").select(F.col("component_id.row").alias(row))
    return marked.join(kept, row, "left_semi").drop(mark, row)
