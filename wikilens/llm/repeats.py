"""Remove every long byte string that a corpus holds more than once.

The texts' suffixes are sorted by their first ``length`` bytes, and neighbours
that agree are repeated. Sorting all of them would take many times the corpus,
so a difference cover decides first which ones have to be sorted. Its places,
a few in every ``v`` bytes, have the property that any two offsets of a corpus
reach a place each after the same number of steps below ``v``. Hence:

1. Two equal strings share an equal shorter string that starts on the cover.
   Suffixes near no repeated cover string can't be repeated and are never sorted.
2. Cover strings that are longer than ``length`` by ``v - 1`` bytes are ranked.
   Where two rank alike, all suffixes up to ``v`` bytes on are tied. These long
   ties are thereby known as repeated, and only their first copy is sorted.
3. The other suffixes are sorted bucket by bucket, each bucket a range of keys
   that one task holds.

Keys are 64-bit hashes of the strings, since only equality matters. Texts stay
where they are, in units of a few megabytes; units send their distinct keys to
the buckets and get back one bit for each.
"""

from __future__ import annotations

import functools
import io
import posixpath
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize, scratch_path
from wikilens.llm.files import open_file, write_file
from wikilens.llm.packing import pack_sorted, unpack_sorted
from wikilens.llm.text import slices, span_hashes, utf8, word_spans

# Perfect difference sets: every remainder is the difference of exactly one pair.
COVERS = {
    13: (0, 1, 5, 11),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    183: (0, 1, 8, 24, 37, 41, 59, 107, 119, 128, 134, 139, 153, 181),
}
UNIT_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20  # text whose keys meet in one bucket
FILE_BITS = 3  # units whose numbers differ in these last bits only share a file of flags
_COVERED = np.array([0, 1], np.uint8)


@dataclass(frozen=True)
class Unit:
    """Some whole texts as one run of bytes, with each text's first byte."""

    number: int
    data: np.ndarray
    bounds: np.ndarray

    def fitting(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Those starts whose string of ``size`` bytes ends within their text."""
        return starts[starts + size <= self.bounds[np.searchsorted(self.bounds, starts, "right").clip(max=len(self.bounds) - 1)]]

    def keys(self, starts: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(self.data, starts, starts + size)


@dataclass(frozen=True)
class Flags:
    """For a unit's distinct keys in order: does another unit have them, does an earlier one?"""

    shared: np.ndarray
    earlier: np.ndarray


@functools.lru_cache(4)
def _flag_file(uri: str) -> dict[int, list]:
    """Each unit's number of keys and both flags of each, in bits."""
    with open_file(uri) as f:
        table = pa.ipc.open_stream(f.read()).read_all()
    columns = (table.column(c).to_pylist() for c in ("unit", "n", "shared", "earlier"))
    return {unit: rest for unit, *rest in zip(*columns, strict=True)}


class Search:
    """The steps of the search for one unit; each builds on flags that the step before it stored under a folder."""

    def __init__(self, length: int):
        self.length = length
        self.v = max((v for v in COVERS if 2 * v <= length + 1), default=0)
        if not self.v:
            raise ValueError(f"length must be at least {2 * min(COVERS) - 1}")
        self.places = np.zeros(self.v, bool)
        self.places[list(COVERS[self.v])] = True

    def flags(self, folder: str, unit: Unit) -> Flags:
        n, *bits = _flag_file(posixpath.join(folder, f"{unit.number >> FILE_BITS}.flags"))[unit.number]
        return Flags(*(np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b in bits))

    def cover(self, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
        """Cover places and the keys of the short strings there."""
        period = np.resize(self.places, len(unit.data))
        size = self.length - self.v + 1
        starts = unit.fitting(np.flatnonzero(period), size)
        return starts, unit.keys(starts, size)

    def long(self, unit: Unit, folders: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cover places whose short string is repeated and that begin a long string, and its key."""
        starts, keys = self.cover(unit)
        starts = unit.fitting(starts[_repeated(keys, self.flags(folders[0], unit))], self.length + self.v - 1)
        return starts, unit.keys(starts, self.length + self.v - 1)

    def suffixes(self, unit: Unit, folders: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Suffixes still to be sorted, their keys, and those known as repeated by long ties."""
        starts, keys = self.cover(unit)
        near = starts[_repeated(keys, self.flags(folders[0], unit))]
        possible = _marked(len(unit.data), np.maximum(near - self.v + 1, 0), near + 1)
        long, keys = self.long(unit, folders)
        flags = self.flags(folders[1], unit)
        tied = _repeated(keys, flags)
        _, first, back = np.unique(keys, return_index=True, return_inverse=True)
        copies = tied & (flags.earlier[back] | (np.arange(len(keys)) != first[back]))
        known = _marked(len(unit.data), long[tied], long[tied] + self.v)
        left = unit.fitting(np.flatnonzero(possible & ~_marked(len(unit.data), long[copies], long[copies] + self.v)), self.length)
        return left, unit.keys(left, self.length), np.flatnonzero(known)

    def repeated(self, unit: Unit, folders: list[str]) -> np.ndarray:
        """Which bytes of the unit lie in a repeated string."""
        left, keys, known = self.suffixes(unit, folders)
        found = np.concatenate((known, left[_repeated(keys, self.flags(folders[2], unit))]))
        return _marked(len(unit.data), found, found + self.length)


def _repeated(keys: np.ndarray, flags: Flags) -> np.ndarray:
    """Which keys occur again in this unit or in another."""
    _, back, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return ((counts > 1) | flags.shared)[back] if len(keys) else np.empty(0, bool)


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which places lie in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(np.minimum(ends, size), minlength=size + 1)
    return np.cumsum(change)[:-1] > 0


def _units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Unit, pa.RecordBatch]]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            data = np.frombuffer(row.column("data")[0].as_buffer(), np.uint8)
            yield Unit(row.column("unit")[0].as_py(), data, row.column("bounds")[0].values.to_numpy()), row
        pa.default_memory_pool().release_unused()


def _store_flags(units: DataFrame, keys_of: Callable[[Unit], np.ndarray], buckets: int) -> str:
    """Let the units' keys meet in buckets, and store each unit's flags; returns their folder."""
    folder = scratch_path(units.sparkSession, "flags")
    edges = (np.arange(buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets)).astype(np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, _ in _units_of(batches):
            keys = np.unique(keys_of(unit))
            cuts = np.append(np.searchsorted(keys, edges), len(keys))
            used = np.flatnonzero(np.diff(cuts)) if len(keys) else np.zeros(1, np.int64)  # a unit without keys has flags too
            yield pa.RecordBatch.from_pydict({
                "bucket": pa.array(used), "unit": pa.array([unit.number] * len(used), pa.int64()), "n": pa.array(np.diff(cuts)[used]),
                "keys": pa.array([pack_sorted(keys[cuts[b] : cuts[b + 1]]) for b in used], pa.binary()),
            })

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by("unit")
        sizes = table.column("n").to_numpy()
        ends = np.cumsum(sizes)
        keys = np.empty(ends[-1], np.uint64)
        for packed, end, n in zip(table.column("keys"), ends, sizes, strict=True):
            keys[end - n : end] = unpack_sorted(packed.as_py(), n)
        table = table.select(["unit", "bucket", "n"])
        order = np.argsort(keys, kind="stable")  # equal keys stay in the order of their units
        ties = np.diff(keys[order]) == 0
        earlier, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        earlier[order[1:]] = ties
        shared[order[:-1]] = ties
        shared |= earlier

        def bits(flags: np.ndarray) -> pa.Array:
            return pa.array([np.packbits(flags[end - n : end]).tobytes() for end, n in zip(ends, sizes, strict=True)], pa.binary())

        return table.append_column("shared", bits(shared)).append_column("earlier", bits(earlier))

    def write(table: pa.Table) -> pa.Table:
        table = table.sort_by([("unit", "ascending"), ("bucket", "ascending")])
        units, sizes = table.column("unit").to_numpy(), table.column("n").to_numpy()
        first = np.flatnonzero(np.diff(units, prepend=-1))

        def joined(column: str) -> pa.Array:
            parts = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(table.column(column).to_pylist(), sizes, strict=True)]
            return pa.array([np.packbits(np.concatenate(parts[a:b])).tobytes() for a, b in zip(first, [*first[1:], len(parts)], strict=True)], pa.binary())

        flags = pa.table({"unit": units[first], "n": np.add.reduceat(sizes, first), "shared": joined("shared"), "earlier": joined("earlier")})
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, flags.schema) as out:
            out.write_table(flags)
        write_file(posixpath.join(folder, f"{units[0] >> FILE_BITS}.flags"), [sink.getvalue()])
        return pa.table({"units": pa.array([len(first)], pa.int64())})

    kind = "unit long, bucket long, n long"
    flags = units.mapInArrow(send, "bucket long, unit long, n long, keys binary").groupBy("bucket").applyInArrow(
        meet, f"{kind}, shared binary, earlier binary"
    )
    materialize(flags.groupBy(F.shiftright("unit", FILE_BITS)).applyInArrow(write, "units long"), "flag-files")
    return folder


def _as_units(docs: DataFrame, id_type: str) -> DataFrame:
    """All texts in runs of about ``UNIT_BYTES``, one a row; the upper bits of its number are those of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows in slices(batch, "text", UNIT_BYTES):
                data, bounds = utf8(rows.column("text"))
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id"))
                yield pa.RecordBatch.from_pydict({
                    "unit": pa.array([number], pa.int64()), "doc_ids": ids, "bounds": pa.array([bounds], pa.list_(pa.int64())),
                    "data": pa.array([data.tobytes()], pa.binary()),
                })
                number += 1

    schema = f"unit long, doc_ids array<{id_type}>, bounds array<long>, data binary"
    path = scratch_path(docs.sparkSession, "units")
    # Parquet would gather a hundred of these large rows before it looks at their size.
    docs.mapInArrow(run, schema).write.options(**{"compression": "zstd", "parquet.block.row.count.limit": "1"}).parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` of every row.

    ``removed`` lists the ranges of bytes covered by strings of ``length`` bytes
    that start in more than one place, in one text or in several; ``kept`` is
    the rest, which may begin or end inside a character. Null texts are empty;
    of equal long texts, every one is removed; null and repeated ids give a row
    each; an empty table gives none. Other columns are ignored. Two
    different strings are taken as equal if their 64-bit hashes are.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    search = Search(length)
    units = _as_units(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), id_type)
    total = units.agg(F.sum(F.element_at("bounds", -1))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))
    folders: list[str] = []
    folders.append(_store_flags(units, lambda unit: search.cover(unit)[1], buckets))
    for step in (search.long, search.suffixes):
        known = list(folders)
        folders.append(_store_flags(units, lambda unit, step=step, known=known: step(unit, known)[1], buckets))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit, row in _units_of(batches):
            gone = search.repeated(unit, folders)
            starts, ends = word_spans(gone.view(np.uint8), unit.bounds, _COVERED)
            text = np.searchsorted(unit.bounds, starts, "right") - 1
            first = np.searchsorted(text, np.arange(len(unit.bounds)))
            offsets = np.concatenate(([0], np.cumsum(~gone)))[unit.bounds]
            spans = pa.StructArray.from_arrays([pa.array(x - unit.bounds[text]) for x in (starts, ends)], ["start", "stop"])
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(unit.bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(unit.data[~gone])]
            )
            yield pa.RecordBatch.from_pydict({
                "doc_id": row.column("doc_ids").flatten(), "n_bytes": np.diff(unit.bounds),
                "removed": pa.ListArray.from_arrays(pa.array(first, pa.int32()), spans), "kept": kept.cast(pa.binary()),
            })

    return units.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
