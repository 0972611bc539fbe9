"""Vectorised word spans and hashes over Arrow string columns.

A word is a run of bytes other than space and the controls 0x09-0x0D. Text
columns are scanned as one UTF-8 buffer with numpy, so per-word work stays out
of the Python interpreter. Null texts count as empty.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte classes for word_spans: 0 separates, other values form runs of one kind.
WORDS = np.ones(256, np.uint8)
WORDS[[0x20, *range(0x09, 0x0E)]] = 0

LINES = np.ones(256, np.uint8)
LINES[0x0A] = 0

_MULTIPLIER = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offset in them (one more than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``max_bytes`` of text each; long texts stand alone."""
    _, bounds = utf8(batch.column(column))
    start = 0
    while start < len(batch):
        end = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
        end = min(max(end, start + 1), len(batch))
        yield batch.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # an idle worker would keep it


def word_spans(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of every run of one byte class; no run crosses two rows."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    kind = classes[data]
    change = np.empty(len(data) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[bounds] = True
    edges = np.flatnonzero(change)
    inside = kind[edges[:-1]] > 0
    return edges[:-1][inside], edges[1:][inside]


def rows_of(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First span of each row, as indexes into ``starts`` (one more than rows)."""
    return np.searchsorted(starts, bounds)


@functools.cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.cache
def _block_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_MULTIPLIER, _BLOCK), _powers(pow(_MULTIPLIER, -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each span's bytes; ``fold_case`` makes A-Z equal to a-z.

    The hash is a polynomial in the bytes, taken from running sums over about a
    megabyte at a time, so the cost does not depend on the number of spans.
    """
    out = np.empty(len(starts), np.uint64)
    values = _byte_values(fold_case)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + _BLOCK, "right")), first + 1)
        size = int(ends[last - 1] - base)
        up, down = _block_powers() if size <= _BLOCK else (
            _powers(_MULTIPLIER, size), _powers(pow(_MULTIPLIER, -1, 1 << 64), size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[base : base + size]] * up[:size], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s]
        first = last
    return mix(out)


def unused_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
