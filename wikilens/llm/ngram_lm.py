"""An interpolated modified Kneser-Ney model of words in runs of three.

Training counts words, pairs and triples in Spark. Every task counts its own
rows, packs its sorted counts by key range, and one task per range merges them
into files under the model's folder: sorted arrays of word hashes, of pair keys
and of triple keys, with their counts beside them. Scoring tasks memory-map
these arrays and look up a block's distinct keys at a time, so the operating
system keeps only the parts in use in memory.

A text is its words (A-Z lower-cased) and then one end token; two end tokens
are the context of the first word. A word's number is its place in the sorted
word hashes, and a pair's key holds the numbers of both words. Triples lie in
one file for each file of pairs; a triple's key holds the place of its first two
words in that file and the number of its last word. The key ranges follow the
word counts, and a frequent word's pairs are spread over several ranges, so no
task merges more than its share.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize, scratch_path
from wikilens.llm.files import map_array, write_file
from wikilens.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from wikilens.llm.text import rows_of, slices, span_hashes, unused_name, utf8, word_spans

END = np.uint64(1)  # the end token's hash
LOW = np.uint64(0xFFFFFFFF)  # the last word's number in a key
BLOCK_TOKENS = 4_000_000  # tokens that a task counts before it sends its counts on
CONTEXT = ("total", "after1", "after2", "after3")  # columns on what follows a word or pair

_PART = "part int, kind string, keys binary, counts binary, n long"


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _parts(kind: str, keys: np.ndarray, counts: np.ndarray, edges: np.ndarray) -> Iterator[dict]:
    """Rows for the merging tasks: part i holds the keys from ``edges[i]`` up to the next edge."""
    cuts = np.append(np.searchsorted(keys, edges), len(keys))
    for part, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
        if a < b:
            yield {"part": part, "kind": kind, "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b]), "n": b - a}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    schema = pa.schema(
        [("part", pa.int32()), ("kind", pa.string()), ("keys", pa.binary()), ("counts", pa.binary()), ("n", pa.int64())]
    )
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _merge(batches: Iterator[pa.RecordBatch]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The parts of each kind, added up as they come.

    Parts wait until they are as long as what is merged already, so memory
    follows the distinct keys and not the number of tasks that sent parts.
    """
    merged = defaultdict(lambda: (np.empty(0, np.uint64), np.empty(0, np.int64)))
    waiting: dict[str, list] = defaultdict(list)
    lengths: dict[str, int] = defaultdict(int)

    def add(kind: str) -> None:
        keys, counts = zip(merged[kind], *waiting.pop(kind), strict=True)
        merged[kind] = _add_up(np.concatenate(keys), np.concatenate(counts))
        lengths[kind] = 0

    for batch in batches:
        for kind, keys, counts, n in zip(*(batch.column(x).to_pylist() for x in ("kind", "keys", "counts", "n")), strict=True):
            if not n:
                continue
            waiting[kind].append((unpack_sorted(keys, n), unpack(counts, n, "int64")))
            lengths[kind] += n
            if lengths[kind] > max(len(merged[kind][0]), 1 << 20):
                add(kind)
    for kind in list(waiting):
        add(kind)
    return merged


def _part_and_rest(batches: Iterator[pa.RecordBatch]) -> tuple[int, Iterator[pa.RecordBatch]]:
    """The part's number and all of its batches."""
    first = next(batches)
    return first.column("part")[0].as_py(), chain([first], batches)


def _every_part(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` and an empty row for each part, so that a part without counts gets its files too."""
    ids = rows.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    return rows.unionByName(
        ids.select("part", F.lit("").alias("kind"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"), F.lit(0).cast("long").alias("n"))
    )


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in one byte each; those of 255 or more follow with their places, in 8 bytes each."""
    large = np.flatnonzero(counts >= 255)
    small = np.minimum(counts, 255).astype("u1").tobytes()
    return small + bytes(-len(small) % 8) + large.astype("<i8").tobytes() + counts[large].astype("<i8").tobytes()


def write_sorted(uri: str, keys: np.ndarray, columns: dict[str, np.ndarray]) -> None:
    """Write one file of ``SortedFiles``: sorted keys, and columns of counts beside them."""
    write_file(f"{uri}.keys", [keys.astype("<u8").tobytes()])
    for name, counts in columns.items():
        write_file(f"{uri}.{name}", [_narrow(counts)])


class Counts:
    """The ``n`` counts of a file that ``_narrow`` made, memory-mapped."""

    def __init__(self, uri: str, n: int):
        data = map_array(uri, "u1")
        self.small = data[:n]
        self.places, self.large = data[n + -n % 8 :].view("<i8").reshape(2, -1)

    def __getitem__(self, places: np.ndarray | slice) -> np.ndarray:
        found = self.small[places].astype(np.int64)
        high = np.flatnonzero(found == 255)
        if isinstance(places, slice):
            places = np.arange(len(self.small))[places]
        found[high] = self.large[np.searchsorted(self.places, places[high])]
        return found


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row's words, and the offset of each row's first token."""
    data, bounds = utf8(column)
    starts, ends = word_spans(data, bounds)
    first = rows_of(starts, bounds)
    tokens = np.full(len(starts) + len(column), END, np.uint64)
    rows = np.repeat(np.arange(len(column)), np.diff(first))
    tokens[np.arange(len(starts)) + rows] = span_hashes(data, starts, ends, fold_case=True)
    return tokens, first + np.arange(len(first))


def _counted(
    batches: Iterator[pa.RecordBatch],
    keys_of: Callable[[np.ndarray], np.ndarray],
    parts_of: Callable[[np.ndarray], Iterator[dict]],
) -> Iterator[pa.RecordBatch]:
    """The texts' keys, counted in blocks: ``parts_of`` makes the merging tasks' rows of a block's keys."""
    held: list[np.ndarray] = []
    size = 0
    for batch in batches:
        for rows in slices(batch, "text"):
            held.append(keys_of(text_tokens(rows.column("text"))[0]))
            size += len(held[-1])
            if size >= BLOCK_TOKENS:
                block = np.concatenate(held)
                held.clear()
                yield _batch(list(parts_of(block)))
                size = 0
    if held:
        yield _batch(list(parts_of(np.concatenate(held))))


def _count_ranges(kind: str, edges: np.ndarray) -> Callable[[np.ndarray], Iterator[dict]]:
    """Counts a block's keys and parts them at ``edges``."""

    def parts_of(keys: np.ndarray) -> Iterator[dict]:
        keys, counts = np.unique(keys, return_counts=True)
        return _parts(kind, keys, counts.astype(np.int64), edges)

    return parts_of


@dataclass(frozen=True)
class SortedFiles:
    """Sorted arrays over several files, in key order: (first key, length) of each and its files' names."""

    folder: str
    name: str
    firsts: tuple[int, ...]
    sizes: tuple[int, ...]
    parts: tuple[int, ...]

    def offsets(self) -> np.ndarray:
        """Place of each file's first key among all keys, and the number of all keys."""
        return np.concatenate(([0], np.cumsum(self.sizes, dtype=np.int64))).astype(np.int64)

    def open(self, *columns: str) -> OpenFiles:
        uri = posixpath.join(self.folder, self.name)
        return OpenFiles(
            np.array(self.firsts, np.uint64),
            self.offsets(),
            [map_array(f"{uri}-{p:05d}.keys", "<u8") for p in self.parts],
            {c: [Counts(f"{uri}-{p:05d}.{c}", n) for p, n in zip(self.parts, self.sizes, strict=True)] for c in columns},
        )


class OpenFiles:
    """Memory-mapped ``SortedFiles``."""

    def __init__(self, firsts: np.ndarray, offsets: np.ndarray, keys: list, columns: dict[str, list]):
        self.firsts, self.offsets, self.keys, self.columns = firsts, offsets, keys, columns

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Place of each of the sorted ``wanted`` keys among all keys, or -1."""
        places = np.full(len(wanted), -1, np.int64)
        cuts = np.append(np.searchsorted(wanted, self.firsts), len(wanted))
        for i in np.flatnonzero(cuts[1:] > cuts[:-1]):
            keys, part = self.keys[i], wanted[cuts[i] : cuts[i + 1]]
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            places[cuts[i] : cuts[i + 1]] = np.where(keys[at] == part, at + self.offsets[i], -1)
        return places

    def take(self, column: str, places: np.ndarray) -> np.ndarray:
        """The column's values at sorted places; 0 for place -1."""
        out = np.zeros(len(places), np.int64)
        for i, at in _by_file(places, self.offsets):
            out[at] = self.columns[column][i][places[at] - self.offsets[i]]
        return out


def _word_places(tokens: np.ndarray, words: OpenFiles) -> tuple[np.ndarray, np.ndarray]:
    """Which distinct word each of an end token and ``tokens`` is, and these words' places."""
    distinct, back = np.unique(np.append(END, tokens), return_inverse=True)
    return back, words.find(distinct)


def _pair_keys(numbers: np.ndarray) -> np.ndarray:
    """Keys of each two neighbours among word numbers."""
    numbers = numbers.astype(np.uint64)
    return numbers[:-1] << np.uint64(32) | numbers[1:]


def _pair_places(numbers: np.ndarray, end: int, pairs: OpenFiles) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pair that each word ends and of the pair before it, -1 where unknown.

    ``numbers`` are the words' numbers after an end token's, whose number is ``end``.
    """
    known = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
    keys = np.append(_pair_keys(np.array([end, end])), _pair_keys(numbers)[known])
    wanted, where = np.unique(keys, return_inverse=True)
    found = pairs.find(wanted)[where]
    ending = np.full(len(known), -1, np.int64)
    ending[known] = found[1:]
    before = np.append(found[0], ending[:-1])
    before[numbers[:-1] == end] = found[0]
    return ending, before


def _by_file(places: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each file that holds some of ``places``, and which of them it holds; -1 is in none."""
    order = np.argsort(places, kind="stable")
    cuts = np.searchsorted(places[order], offsets)
    for i in np.flatnonzero(cuts[1:] > cuts[:-1]).tolist():
        yield i, order[cuts[i] : cuts[i + 1]]


def _triple_keys(places: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of pairs' places in their file, each with the word that follows."""
    return places.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64)


@lru_cache(maxsize=4)
def _opened(files: SortedFiles) -> OpenFiles:
    """The files' keys, opened once in each worker process."""
    return files.open()


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Discounts for counts 1, 2 and 3 or more, from how many keys have counts 1 to 4.

    Small corpora may lack some of these counts; then 0.5, 1 and 1.5 are used.
    """
    if min(n) <= 0:
        return 0.5, 1.0, 1.5
    y = n[0] / (n[0] + 2 * n[1])
    found = tuple(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))
    return found if all(0 < d < i for i, d in enumerate(found, 1)) else (0.5, 1.0, 1.5)


def _discount(counts: np.ndarray, by: tuple[float, float, float]) -> np.ndarray:
    return np.array((0.0, *by))[np.minimum(counts, 3)]


def _kinds(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class Model:
    """A trained model: where its arrays are and a few totals.

    Beside a word or pair lie: ``before``, how many different words come before
    it; ``total``, the counts of all that follows it, added up; ``after1`` to
    ``after3``, how many of these counts are 1, 2, and 3 or more. A triple's count
    is how often it occurs, a pair's is its ``before``.
    """

    words: SortedFiles
    pairs: SortedFiles
    triples: SortedFiles
    tokens: int
    kinds: int
    known_pairs: int  # different pairs in the texts
    triple_discounts: tuple[float, float, float]
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_rest: float  # share of the single words' distribution left for unseen words and spread evenly


def _files(folder: str, name: str, rows: list) -> SortedFiles:
    rows = sorted((r for r in rows if r["n"]), key=lambda r: r["part"])
    return SortedFiles(
        folder, name, tuple(int(r["first"]) for r in rows), tuple(r["n"] for r in rows), tuple(r["part"] for r in rows)
    )


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None, parts: int | None = None) -> Model:
    """Count all of ``docs`` and write the model's arrays under ``folder``.

    ``parts`` is the number of key ranges, by default the session's number of
    shuffle partitions; the driver sees one row of totals for each. Null texts
    are empty; repeated rows count each time; an empty table gives a model that
    knows no word.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "ngrams")
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(text_col).alias("text"))
    by_hash = (np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)).astype(np.uint64)

    def write_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _part_and_rest(batches)
        keys, counts = _merge(batches)["word"]
        base = posixpath.join(folder, f"words-{part:05d}")
        write_sorted(base, keys, {"counts": counts})
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "first": [str(keys[0])], "n": [len(keys)], "total": [int(counts.sum())]}
        )

    counted = texts.mapInArrow(lambda b: _counted(b, lambda tokens: tokens, _count_ranges("word", by_hash)), _PART)
    word_rows = materialize(
        counted.groupBy("part").applyInArrow(write_words, "part int, first string, n long, total long"), "words"
    ).collect()
    words = _files(folder, "words", word_rows)
    total = sum(r["total"] for r in word_rows)
    kinds = sum(words.sizes)
    if kinds >= 1 << 32:
        raise OverflowError(f"{kinds} distinct words, but a pair's key has room for {(1 << 32) - 1}")
    word_edges = words.offsets()[:-1].astype(np.uint64)

    # Pair ranges of about equal token counts. Within a word, its successors are taken as evenly spread.
    edges = _pair_edges(words, kinds, total, parts)

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _opened(words)

        def keys_of(tokens: np.ndarray) -> np.ndarray:
            back, places = _word_places(np.append(END, tokens), known)  # two end tokens come first
            return np.unique(_pair_keys(places[back]))

        yield from _counted(batches, keys_of, _count_ranges("pair", edges))

    def write_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _part_and_rest(batches)
        keys, _ = _merge(batches)["pair"]
        if len(keys) >= 1 << 32:
            raise OverflowError(f"{len(keys)} pairs in one range, but a triple's key has room for {(1 << 32) - 1}: use more parts")
        write_file(posixpath.join(folder, f"pairs-{part:05d}.keys"), [keys.tobytes()])
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "first": [str(keys[0])], "n": [len(keys)]})

    pairs = _files(
        folder,
        "pairs",
        materialize(
            texts.mapInArrow(find_pairs, _PART).groupBy("part").applyInArrow(write_pairs, "part int, first string, n long"), "pairs"
        ).collect(),
    )
    pair_edges = pairs.offsets()

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_words, all_pairs = _opened(words), _opened(pairs)

        def keys_of(tokens: np.ndarray) -> np.ndarray:
            back, places = _word_places(tokens, all_words)
            numbers = places[back]
            return np.stack([_pair_places(numbers, numbers[0], all_pairs)[1], numbers[1:]], axis=1)

        def parts_of(block: np.ndarray) -> Iterator[dict]:
            for part, at in _by_file(block[:, 0], pair_edges):
                keys, counts = np.unique(_triple_keys(block[at, 0] - pair_edges[part], block[at, 1]), return_counts=True)
                yield _row(part, "triple", keys, counts)

        yield from _counted(batches, keys_of, parts_of)

    def write_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _part_and_rest(batches)
        keys, counts = _merge(batches)["triple"]
        base = posixpath.join(folder, f"triples-{pairs.parts[part]:05d}")
        write_sorted(base, keys, {"counts": counts})
        context = keys >> np.uint64(32)
        for name, ids, values in _context_counts(context, counts):
            write_column(pairs, part, name, ids, values)
        opened = _opened(pairs)
        ends = opened.keys[part][context] << np.uint64(32) | keys & LOW
        ends, before = np.unique(ends, return_counts=True)
        rows = _parts("before", opened.find(ends).astype(np.uint64), before.astype(np.int64), pair_edges[:-1].astype(np.uint64))
        yield _batch([*rows, _row(part, "kinds", np.arange(4, dtype=np.uint64), np.array(_kinds(counts))), _size(part, len(keys))])

    def write_column(files: SortedFiles, part: int, name: str, ids: np.ndarray, values: np.ndarray) -> None:
        column = np.zeros(files.sizes[part], np.int64)
        column[ids] = values
        write_file(posixpath.join(folder, f"{files.name}-{files.parts[part]:05d}.{name}"), [_narrow(column)])

    merged = materialize(
        _every_part(texts.mapInArrow(count_triples, _PART), len(pairs.parts)).groupBy("part").applyInArrow(write_triples, _PART),
        "triples",
    )
    sizes = {r["part"]: r["n"] for r in merged.where("kind = 'size'").collect()}
    triples = SortedFiles(folder, "triples", pairs.firsts, tuple(sizes[i] for i in range(len(pairs.parts))), pairs.parts)

    def write_pairs_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _part_and_rest(batches)
        places, counts = _merge(batches)["before"]
        places = places - np.uint64(pair_edges[part])
        write_column(pairs, part, "before", places, counts)
        keys = _opened(pairs).keys[part][places]
        rows = [r for name, ids, values in _context_counts(keys >> np.uint64(32), counts) for r in _parts(name, ids, values, word_edges)]
        rows += _parts("before", *_add_up(keys & LOW, np.ones(len(keys), np.int64)), word_edges)
        yield _batch([*rows, _row(part, "kinds", np.arange(4, dtype=np.uint64), np.array(_kinds(counts))), _size(part, len(keys))])

    befores = materialize(
        _every_part(merged.where("kind = 'before'"), len(pairs.parts)).groupBy("part").applyInArrow(write_pairs_before, _PART), "before"
    )
    known_pairs = sum(r["n"] for r in befores.where("kind = 'size'").collect())

    def write_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, batches = _part_and_rest(batches)
        found = _merge(batches)
        for name in ("before", *CONTEXT):
            ids, counts = found[name]
            write_column(words, part, name, ids - word_edges[part], counts)
        before = found["before"][1]
        yield pa.RecordBatch.from_pydict({"kinds": [_kinds(before)], "more": [int((before > 2).sum())]})

    sums = materialize(
        _every_part(befores.where("kind NOT IN ('kinds', 'size')"), len(words.parts))
        .groupBy("part")
        .applyInArrow(write_neighbours, "kinds array<long>, more long"),
        "neighbours",
    ).collect()
    word_kinds = np.sum([r["kinds"] for r in sums], axis=0).tolist() if sums else [0] * 4
    lower = _discounts(word_kinds)
    rest = lower[0] * word_kinds[0] + lower[1] * word_kinds[1] + lower[2] * sum(r["more"] for r in sums)
    return Model(
        words,
        pairs,
        triples,
        total,
        kinds,
        known_pairs,
        _discounts(_all_kinds(merged)),
        _discounts(_all_kinds(befores)),
        lower,
        rest / known_pairs if known_pairs else 1.0,
    )


def _row(part: int, kind: str, keys: np.ndarray, counts: np.ndarray) -> dict:
    return {"part": part, "kind": kind, "keys": pack_sorted(keys), "counts": pack(counts.astype(np.int64)), "n": len(keys)}


def _size(part: int, n: int) -> dict:
    return {"part": part, "kind": "size", "keys": b"", "counts": b"", "n": n}


def _all_kinds(rows: DataFrame) -> list[int]:
    """How many keys have counts 1 to 4, over all parts."""
    found = [unpack(r["counts"], 4, "int64") for r in rows.where("kind = 'kinds'").select("counts").collect()]
    return np.sum(found, axis=0).tolist() if found else [0] * 4


def _context_counts(context: np.ndarray, counts: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The columns that describe what follows each of the sorted contexts: name, contexts and values."""
    yield "total", *_add_up(context, counts)
    for i in (1, 2, 3):
        ids = context[np.minimum(counts, 3) == i]
        yield f"after{i}", *_add_up(ids, np.ones(len(ids), np.int64))


def _pair_edges(words: SortedFiles, kinds: int, total: int, parts: int) -> np.ndarray:
    """First key of each of ``parts`` ranges that hold about the same number of tokens."""
    edges, seen, number = [0], 0, 0
    opened = words.open("counts") if kinds else None
    for counts in (c[:] for c in opened.columns["counts"]) if opened else ():
        sums = seen + np.cumsum(counts, dtype=np.int64)
        while len(edges) < parts and (goal := total * len(edges) // parts) < sums[-1]:
            at = int(np.searchsorted(sums, goal, "right"))
            inside = 1 - (int(sums[at]) - goal) / int(counts[at])
            edges.append((number + at) << 32 | int(inside * kinds))
        seen, number = int(sums[-1]), number + len(counts)
    return np.unique(np.array(edges, np.uint64))


SCORES = "n_tokens long, n_known long, base_score double, score double"


class Scorer:
    """Scores texts against a model whose arrays this process maps."""

    def __init__(self, model: Model):
        self.model = model
        self.words = model.words.open("counts", "before", *CONTEXT)
        self.pairs = model.pairs.open("before", *CONTEXT)
        self.triples = model.triples.open("counts")

    def triple_counts(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each known word follows the pair at a place."""
        counts = np.zeros(len(contexts), np.int64)
        for i, at in _by_file(contexts, self.pairs.offsets):
            wanted, where = np.unique(_triple_keys(contexts[at] - self.pairs.offsets[i], words[at]), return_inverse=True)
            keys = self.triples.keys[i]
            if len(keys):
                places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                counts[at] = np.where(keys[places] == wanted, self.triples.columns["counts"][i][places], 0)[where]
        return counts

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray]:
        m = self.model
        tokens, first = text_tokens(texts)
        back, places = _word_places(tokens, self.words)
        counts = self.words.take("counts", places)
        before = self.words.take("before", places)
        single = (before - _discount(before, m.word_discounts)) / max(m.known_pairs, 1) + m.word_rest / (m.kinds + 1)
        word, numbers = back[1:], places[back]
        ending, context = _pair_places(numbers, numbers[0], self.pairs)
        total, left = _context(self.words, places, m.pair_discounts)
        p = _mixed(self.pairs.take("before", ending), m.pair_discounts, total[back[:-1]], left[back[:-1]], single[word])
        seen = np.zeros(len(word), np.int64)
        known = numbers[1:] >= 0
        seen[known] = self.triple_counts(context[known], numbers[1:][known])
        p = _mixed(seen, m.triple_discounts, *_context(self.pairs, context, m.triple_discounts), p)
        base = np.log10((counts + 0.1) / (m.tokens + 0.1 * (m.kinds + 1)))
        begin = first[:-1]
        return {
            "n_tokens": np.diff(first),
            "n_known": np.add.reduceat((counts > 0)[word].astype(np.int64), begin),
            "base_score": np.add.reduceat(base[word], begin),
            "score": np.add.reduceat(np.log10(p), begin),
        }


def _context(files: OpenFiles, places: np.ndarray, discounts: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """The counts that follow each place, added up, and what the discounts take from them."""
    return files.take("total", places), sum(by * files.take(f"after{i}", places) for i, by in enumerate(discounts, 1))


def _mixed(
    seen: np.ndarray, discounts: tuple[float, float, float], total: np.ndarray, left: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Discounted shares, with the lower order's probabilities for what is left; an unseen context leaves everything to these."""
    return np.where(total > 0, (seen - _discount(seen, discounts) + left * lower) / np.maximum(total, 1), lower)


@lru_cache(maxsize=1)
def _scorer(model: Model) -> Scorer:
    """The model's scorer, opened once in each worker process."""
    return Scorer(model)


def score(docs: DataFrame, model: Model, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and each text's token counts and log10 probabilities.

    ``base_score`` is that of single words with 0.1 added to each count,
    ``score`` the model's. A null or empty text is one end token; repeated rows
    are scored alike, and an empty table gives an empty result.
    """
    text = unused_name(docs, "text")
    fields = [f for f in docs.select(*keep).schema.fields]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), SCORES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(model)
        for batch in batches:
            for rows in slices(batch, text):
                found = scorer(rows.column(text))
                columns = [*(rows.column(c) for c in keep), *(pa.array(v) for v in found.values())]
                yield pa.RecordBatch.from_arrays(columns, [*keep, *found])

    return docs.select(*keep, F.col(text_col).alias(text)).mapInArrow(run, schema)
