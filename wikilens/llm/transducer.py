"""Sorted term lists as minimal acyclic transducers.

A transducer accepts exactly the terms it was built from and gives each its
place among them in byte order, its ordinal. Terms that end alike share their
last states, so the automaton is far smaller than the list. Every transition
carries the number of terms that come before those it leads to; the ordinal is
the sum along a term's path.

``Vocabulary`` holds one list of terms for each key, such as a language. Spark
range-sorts the terms, every task builds the automata of its own run and writes
them to the shared folder, and tasks that look terms up map these files.
"""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wikilens.config import materialize, scratch_path
from wikilens.llm.files import map_array, write_file
from wikilens.llm.text import utf8

SHARD_TERMS = 1_000_000
FIELDS = {"edges": "<u8", "targets": "<u4", "skips": "<u8", "finals": "u1"}


class Transducer:
    """A minimal acyclic automaton over bytes.

    ``edges`` holds each transition as its state and byte in one sorted number;
    ``targets`` and ``skips`` lie beside it. The last state is the first to enter.
    """

    def __init__(self, edges: np.ndarray, targets: np.ndarray, skips: np.ndarray, finals: np.ndarray):
        self.edges, self.targets, self.skips, self.finals = edges, targets, skips, finals

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """Add distinct terms in byte order; a state is shared as soon as no later term can change it."""
        states: dict[tuple, int] = {}
        sizes: list[int] = []  # terms that can be completed from each state
        path: list[list] = [[False, []]]  # of the last term: [is a term, transitions]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, moves = path.pop()
                state = states.setdefault((ends, *moves), len(states))
                if state == len(sizes):
                    sizes.append(ends + sum(sizes[to] for _, to in moves))
                path[-1][1].append((last[len(path) - 1], state))

        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(last, term, strict=False)) if a != b), min(len(last), len(term)))
            close(shared)
            path.extend([False, []] for _ in term[shared:])
            path[-1][0] = True
            last = term
        close(0)
        states[("first", *path[0][1])] = len(states)
        finals = np.fromiter((key[0] is True for key in states), np.uint8, len(states))
        finals[-1] = path[0][0]
        edges, targets, skips = [], [], []
        for (_, *moves), state in states.items():
            before = int(finals[state])
            for byte, to in moves:
                edges.append(state << 8 | byte)
                targets.append(to)
                skips.append(before)
                before += sizes[to]
        return cls(np.array(edges, np.uint64), np.array(targets, np.uint32), np.array(skips, np.uint64), finals)

    def ordinals(self, terms: pa.Array) -> np.ndarray:
        """Each term's ordinal, or -1; all terms take one byte at a time together."""
        data, bounds = utf8(terms)
        at, end = bounds[:-1].copy(), bounds[1:]
        state = np.full(len(at), len(self.finals) - 1, np.int64)
        found = np.zeros(len(at), np.int64)
        active = np.arange(len(at))
        while len(active := active[at[active] < end[active]]):
            wanted = state[active].astype(np.uint64) << np.uint64(8) | data[at[active]]
            move = np.searchsorted(self.edges, wanted)
            known = self.edges[np.minimum(move, len(self.edges) - 1)] == wanted if len(self.edges) else np.zeros(len(move), bool)
            found[active[~known]] = -1
            end = np.where(found < 0, 0, end)
            active, move = active[known], move[known]
            state[active] = self.targets[move]
            found[active] += self.skips[move].astype(np.int64)
            at[active] += 1
        return np.where((found >= 0) & (self.finals[state] > 0), found, -1)

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, spelled = len(self.finals) - 1, bytearray()
        while ordinal or not self.finals[state]:
            first, stop = np.searchsorted(self.edges, [state << 8, (state + 1) << 8])
            move = first + int(np.searchsorted(self.skips[first:stop], ordinal, "right")) - 1
            ordinal -= int(self.skips[move])
            spelled.append(int(self.edges[move]) & 255)
            state = int(self.targets[move])
        return bytes(spelled)

    def write(self, base: str) -> None:
        for name, kind in FIELDS.items():
            write_file(f"{base}.{name}", [getattr(self, name).astype(kind).tobytes()])


@functools.lru_cache(4096)
def _open(base: str) -> Transducer:
    """One per worker process; the operating system keeps the parts in use in memory."""
    return Transducer(*(map_array(f"{base}.{name}", kind) for name, kind in FIELDS.items()))


@dataclass(frozen=True)
class Shard:
    """A run of one key's terms: the first term, the ordinal it has, how many there are, and where their files are."""

    first: bytes
    start: int
    size: int
    base: str


@dataclass(frozen=True)
class Vocabulary:
    """Each key's terms in shards by byte order."""

    shards: dict[str, list[Shard]]

    def size(self, key: str) -> int:
        return sum(s.size for s in self.shards.get(key, ()))

    def ordinals(self, key: str, terms: pa.Array) -> np.ndarray:
        """Each term's ordinal among the key's terms, or -1."""
        out = np.full(len(terms), -1, np.int64)
        shards = self.shards.get(key, ())
        order = pc.sort_indices(terms).to_numpy() if len(shards) > 1 else np.arange(len(terms))
        ordered = terms.take(pa.array(order)) if len(shards) > 1 else terms
        begin = 0
        for i, shard in enumerate(shards):
            stop = _first_from(ordered, shards[i + 1].first, begin) if i + 1 < len(shards) else len(terms)
            if stop > begin:
                found = _open(shard.base).ordinals(ordered[begin:stop])
                out[order[begin:stop]] = np.where(found < 0, -1, found + shard.start)
            begin = stop
        return out

    def term(self, key: str, ordinal: int) -> str:
        shard = next(s for s in reversed(self.shards[key]) if s.start <= ordinal)
        return _open(shard.base).term(ordinal - shard.start).decode()


def _first_from(ordered: pa.Array, term: bytes, low: int) -> int:
    """The first place in the ordered terms that holds ``term`` or a later one."""
    high = len(ordered)
    while low < high:
        middle = (low + high) // 2
        if ordered[middle].as_py().encode() < term:
            low = middle + 1
        else:
            high = middle
    return low


def build_vocabulary(terms: DataFrame, folder: str | None = None, shard_terms: int = SHARD_TERMS) -> Vocabulary:
    """The vocabulary of a table of distinct ``(key, term)`` strings without nulls.

    The driver sees one row for each shard: the session's shuffle partitions,
    the keys and the number of ``shard_terms`` bound how many there are.
    """
    spark = terms.sparkSession
    folder = folder or scratch_path(spark, "vocabulary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        current = None

        def flush() -> pa.RecordBatch:
            base = posixpath.join(folder, uuid.uuid4().hex)
            Transducer.build(held).write(base)
            row = {"key": [current], "first": pa.array(held[:1], pa.binary()), "size": pa.array([len(held)], pa.int64()), "base": [base]}
            held.clear()
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for key, term in zip(batch.column("key").to_pylist(), batch.column("term").to_pylist(), strict=True):
                if held and (key != current or len(held) >= shard_terms):
                    yield flush()
                current = key
                held.append(term.encode())
        if held:
            yield flush()

    ordered = terms.select("key", "term").repartitionByRange(parts, "key", "term").sortWithinPartitions("key", "term")
    shards: dict[str, list[Shard]] = {}
    written = materialize(ordered.mapInArrow(run, "key string, first binary, size long, base string"), "shards").collect()
    for row in sorted(written, key=lambda r: (r["key"], bytes(r["first"]))):
        own = shards.setdefault(row["key"], [])
        own.append(Shard(bytes(row["first"]), own[-1].start + own[-1].size if own else 0, row["size"], row["base"]))
    return Vocabulary(shards)
