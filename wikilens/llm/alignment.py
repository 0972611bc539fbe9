"""Align the tokens of two tokenizers through the bytes they cover.

Both encode a text with a space before it: ``A`` by byte-level BPE, ``B`` by
SentencePiece, which adds that space itself. Wherever a token of each ends at
the same byte, a group ends, and the tokens of one group are linked.

A fragment is what a range of bytes tells: an open head up to its first shared
end, closed groups, and an open tail. Two neighbours join by resolving the tail
of one with the head of the other, and it does not matter which pairs are joined
first. A text of up to ``CHUNK`` bytes is one fragment. A longer one is cut into
ranges that Spark spreads over its tasks, each tokenizer's range going from
one place where it never joins two bytes to another; a tree of joins then
puts each text together.
"""

from __future__ import annotations

import functools
import io
import os
import posixpath
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikilens.config import materialize, scratch_path
from wikilens.llm.ngram_lm import SortedFiles, write_sorted
from wikilens.llm.text import slices, utf8
from wikilens.llm.token_files import CachedTokenizer

CHUNK = 64 << 10
FAN = 8  # neighbouring fragments that one task joins
RUN_TOKENS = 200_000
KNOWN_WORDS = 250_000  # words whose ids each tokenizer keeps
WIDE_GROUP = 256  # links from which a group's repeated ids are counted instead of listed
ALIGNED = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>"
_LIST = pa.list_(pa.int32())


class CachedPieces:
    """Encodes texts by SentencePiece, each distinct part once.

    Merging never joins two neighbouring bytes that no piece of the vocabulary
    holds side by side, so texts are cut there. The store of known parts is
    emptied when full; this changes no result.
    """

    def __init__(self, path: str, max_words: int = KNOWN_WORDS):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.splits = np.ones((256, 256), bool)
        for token in self.tokens:
            held = np.frombuffer(token, np.uint8)
            self.splits[held[:-1], held[1:]] = False
        self.splits[:, 0x80:0xC0] = False  # a character stays whole
        if not (self.splits[0x0A, :0x80].all() and self.splits[0x20, 0x0A]):
            raise ValueError("the vocabulary joins line breaks to what surrounds them")
        self.max_words = max_words
        self.before = len(self.model.encode("\n"))
        self.known: dict[str, bytes] = {}

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Whether a text can be cut before each byte but the first."""
        return self.splits[data[:-1], data[1:]]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts of texts that begin where a text can be cut, and the offset of each part's first id."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = self.cuts(data)
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
        words = pieces.dictionary.to_pylist()
        if len(self.known) > self.max_words:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        # The model puts a space before every text; a line break keeps it apart.
        found = self.model.encode(["\n" + w for w in new], num_threads=1)
        self.known.update(zip(new, (array("i", ids[self.before :]).tobytes() for ids in found), strict=True))
        coded = pa.array([self.known[w] for w in words], pa.large_binary()).take(pieces.indices)
        _, offsets, ids = coded.buffers()
        return np.frombuffer(ids, np.int32), np.frombuffer(offsets, np.int64)[np.searchsorted(edges, bounds)] // 4


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


class ByteLevel:
    """A byte-level BPE tokenizer's ids and the bytes of its tokens."""

    def __init__(self, path: str):
        self.cached = CachedTokenizer(path, KNOWN_WORDS)
        byte_of = _byte_of()
        size = self.cached.tokenizer.get_vocab_size()
        names = (self.cached.tokenizer.id_to_token(i) or "" for i in range(size))
        self.tokens = [bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else b"" for name in names]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data))
        ids, counts = self.cached.encode(texts, 0)
        ends = np.cumsum(counts)
        return np.delete(ids, ends - 1).astype(np.int32), np.concatenate(([0], ends - np.arange(1, len(ends) + 1)))


class Pair:
    """Both tokenizers, with the bytes of all their tokens."""

    def __init__(self, a_path: str, b_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.both = ByteLevel(a_path), CachedPieces(b_path)
        self.tokens = [pa.array(t.tokens, pa.large_binary()) for t in self.both]

    def encode(self, side: int, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids, each id's last byte (as an offset), each text's first id, and whether its tokens' bytes are the text's."""
        if not len(data):
            return np.empty(0, np.int32), np.empty(0, np.int64), np.zeros(len(bounds), np.int64), np.ones(len(bounds) - 1, bool)
        ids, first = self.both[side].encode(data, bounds)
        _, offsets, joined = self.tokens[side].take(pa.array(ids)).buffers()
        ends = np.frombuffer(offsets, np.int64)[: len(ids) + 1]
        joined = np.frombuffer(joined, np.uint8)[: ends[-1]] if ends[-1] else np.empty(0, np.uint8)
        if np.array_equal(joined, data):
            return ids, ends[1:], first, np.ones(len(bounds) - 1, bool)
        at = ends[first]
        same = [np.array_equal(joined[at[i] : at[i + 1]], data[bounds[i] : bounds[i + 1]]) for i in range(len(bounds) - 1)]
        return ids, ends[1:], first, np.array(same)


def tokenizer_pair(spark: SparkSession, a_path: str, b_path: str) -> Callable[[], Pair]:
    """Send both tokenizer files to every executor once; tasks call the result to open them."""
    names = []
    for path in (a_path, b_path):
        spark.sparkContext.addFile(path)
        names.append(path.rsplit("/", 1)[-1])
    return lambda: _pair(*(SparkFiles.get(n) for n in names))


@functools.cache
def _pair(a_path: str, b_path: str) -> Pair:
    return Pair(a_path, b_path)


@dataclass(frozen=True)
class Open:
    """Tokens of both sides whose groups aren't all known yet: ids and the byte after each one's last."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def __add__(self, other: Open) -> Open:
        return Open(*(np.concatenate(x) for x in zip(self.parts(), other.parts(), strict=True)))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.a_ends, self.b, self.b_ends

    def group(self) -> Groups:
        return Groups(self.a, self.b, np.array([len(self.a)]), np.array([len(self.b)]))


@dataclass(frozen=True)
class Groups:
    """Closed groups: the ids of both sides, and how many each group has."""

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(*(np.concatenate(x) for x in zip(self.parts(), other.parts(), strict=True)))

    def parts(self) -> tuple[np.ndarray, ...]:
        return self.a, self.b, self.a_sizes, self.b_sizes


@dataclass(frozen=True)
class Fragment:
    """A range of a text; without a shared end, all its tokens are in ``head`` and ``groups`` is None."""

    head: Open
    groups: Groups | None
    tail: Open

    def __add__(self, other: Fragment) -> Fragment:
        middle = resolve((self.head if self.groups is None else self.tail) + other.head)
        if self.groups is None:
            if other.groups is None:
                return middle
            return Fragment(middle.head, middle.groups + other.groups, other.tail)
        if middle.groups is None:
            return Fragment(self.head, self.groups, middle.head)
        groups = self.groups + middle.head.group() + middle.groups
        return Fragment(self.head, groups, middle.tail) if other.groups is None else Fragment(self.head, groups + other.groups, other.tail)

    def whole(self) -> Groups:
        """The groups of a whole text, whose head begins and whose last token ends with it."""
        return self.head.group() if self.groups is None else self.head.group() + self.groups


def _nothing() -> Open:
    return Open(np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64))


def resolve(tokens: Open) -> Fragment:
    """Cut a run of tokens at the ends that both sides share."""
    shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
    if not len(shared):
        return Fragment(tokens, None, _nothing())
    a_cuts, b_cuts = np.searchsorted(tokens.a_ends, shared, "right"), np.searchsorted(tokens.b_ends, shared, "right")

    def part(a: slice, b: slice) -> Open:
        return Open(tokens.a[a], tokens.a_ends[a], tokens.b[b], tokens.b_ends[b])

    closed = Groups(tokens.a[a_cuts[0] : a_cuts[-1]], tokens.b[b_cuts[0] : b_cuts[-1]], np.diff(a_cuts), np.diff(b_cuts))
    return Fragment(part(slice(a_cuts[0]), slice(b_cuts[0])), closed, part(slice(a_cuts[-1], None), slice(b_cuts[-1], None)))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def align_texts(texts: pa.Array, pair: Pair) -> dict[str, pa.Array]:
    """The groups of whole texts, all at once."""
    spaced = pc.if_else(pc.equal(pc.fill_null(texts, ""), ""), "", pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), ""))
    data, bounds = utf8(spaced)
    coded = [pair.encode(side, data, bounds) for side in (0, 1)]
    valid = coded[0][3] & coded[1][3] & (np.diff(bounds) > 0)
    if not valid.all() and (valid != (np.diff(bounds) > 0)).any():
        return align_texts(pc.if_else(pa.array(valid), texts, pa.scalar("", texts.type)), pair)
    (a, a_ends, a_first, _), (b, b_ends, b_first, _) = coded
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    groups = np.searchsorted(shared, bounds[1:], "right")
    groups = np.concatenate(([0], groups))
    sizes = [np.diff(np.searchsorted(ends, shared, "right"), prepend=0) for ends in (a_ends, b_ends)]
    return {"a": _lists(a, a_first), "b": _lists(b, b_first), "a_sizes": _lists(sizes[0], groups), "b_sizes": _lists(sizes[1], groups)}


def byte_ranges(text: str, chunk: int, pair: Pair) -> Iterator[dict]:
    """The ranges of both tokenizers in a long text with a space before it.

    Byte-level BPE joins nothing before a space that a word follows.
    """
    data = np.frombuffer(b" " + text.encode(), np.uint8)
    opens = (data[1:] == 0x20) & np.append(CachedTokenizer.OPENS_WORD[data[2:]], False)
    cuts = [np.append(np.flatnonzero(safe) + 1, len(data)) for safe in (opens, pair.both[1].cuts(data))]
    goals = np.arange(chunk, len(data), chunk)
    a, b = (np.concatenate(([0], c[np.searchsorted(c, goals)], [len(data)])) for c in cuts)
    for i in range(len(a) - 1):
        yield {"part": i, "a_start": int(a[i]), "a_text": data[a[i] : a[i + 1]].tobytes(), "b_start": int(b[i]), "b_text": data[b[i] : b[i + 1]].tobytes()}


_OPEN = "struct<a:array<int>,a_ends:array<bigint>,b:array<int>,b_ends:array<bigint>>"
_FRAGMENT = f"key long, part long, same boolean, cut boolean, head {_OPEN}, groups struct<{ALIGNED.replace(' ', ':').replace(',:', ',')}>, tail {_OPEN}"
_ARROW_OPEN = pa.struct([("a", _LIST), ("a_ends", pa.list_(pa.int64())), ("b", _LIST), ("b_ends", pa.list_(pa.int64()))])
_ARROW_GROUPS = pa.struct([(n, _LIST) for n in ("a", "b", "a_sizes", "b_sizes")])
_ARROW_FRAGMENT = pa.schema([
    ("key", pa.int64()), ("part", pa.int64()), ("same", pa.bool_()), ("cut", pa.bool_()),
    ("head", _ARROW_OPEN), ("groups", _ARROW_GROUPS), ("tail", _ARROW_OPEN)])


def _row(key: int, part: int, same: bool, f: Fragment) -> pa.RecordBatch:
    def struct(value: Open | Groups | None, kind: pa.StructType) -> pa.Array:
        parts = value.parts() if value else [np.empty(0, np.int32)] * 4
        lists = [pa.ListArray.from_arrays(pa.array([0, len(p)], pa.int32()), pa.array(p).cast(k.type.value_type)) for p, k in zip(parts, kind, strict=True)]
        return pa.StructArray.from_arrays(lists, fields=list(kind))

    values = [pa.array([key]), pa.array([part]), pa.array([same]), pa.array([f.groups is not None]),
              struct(f.head, _ARROW_OPEN), struct(f.groups, _ARROW_GROUPS), struct(f.tail, _ARROW_OPEN)]
    return pa.RecordBatch.from_arrays(values, schema=_ARROW_FRAGMENT)


def _fragment(batch: pa.Table, i: int) -> Fragment:
    def arrays(column: str) -> list[np.ndarray]:
        value = batch.column(column)[i]
        return [value[n].values.to_numpy(zero_copy_only=False) for n in (f.name for f in value.type)]

    return Fragment(Open(*arrays("head")), Groups(*arrays("groups")) if batch.column("cut")[i].as_py() else None, Open(*arrays("tail")))


def _long_texts(texts: DataFrame, pair: Callable[[], Pair], chunk: int) -> DataFrame:
    """``key`` and the groups of each text, from fragments joined as a tree."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pair()
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for found in byte_ranges(text, chunk, both):
                    yield pa.RecordBatch.from_pylist([{"key": key} | found])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pair()
        for batch in batches:
            for row in batch.to_pylist():
                sides, same = [], True
                for side, name in enumerate("ab"):
                    data = np.frombuffer(row[f"{name}_text"], np.uint8)
                    ids, ends, _, equal = both.encode(side, data, np.array([0, len(data)]))
                    sides += [ids, ends + row[f"{name}_start"]]
                    same &= bool(equal.all())
                yield _row(row["key"], row["part"], same, resolve(Open(*sides)))

    def join(table: pa.Table) -> pa.Table:
        order = np.argsort(table.column("part").to_numpy())
        joined = functools.reduce(lambda x, y: x + y, (_fragment(table, int(i)) for i in order))
        return pa.Table.from_batches([_row(table.column("key")[0].as_py(), table.column("part")[int(order[0])].as_py() // FAN,
                                           pc.all(table.column("same")).as_py(), joined)])

    ranges = texts.mapInArrow(split, "key long, part long, a_start long, a_text binary, b_start long, b_text binary")
    fragments = materialize(ranges.repartition("key", "part").mapInArrow(encode, _FRAGMENT), "fragments")
    most = fragments.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = materialize(fragments.groupBy("key", F.expr(f"part div {FAN}")).applyInArrow(join, _FRAGMENT), "fragments")
        most //= FAN

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                groups = _fragment(batch, i).whole().parts() if batch.column("same")[i].as_py() else [np.empty(0, np.int32)] * 4
                lists = {n: _lists(g, np.array([0, len(g)])) for n, g in zip(("a", "b", "a_sizes", "b_sizes"), groups, strict=True)}
                yield pa.RecordBatch.from_pydict({"key": batch.column("key")[i : i + 1], "groups": pa.array([_stored(lists)])})

    return fragments.mapInArrow(finish, "key long, groups binary")


def align(docs: DataFrame, pair: Callable[[], Pair], id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """All texts' groups, in runs: ``doc_ids`` and, as an Arrow stream, a row of ``ALIGNED`` lists for each.

    The lists are both sides' ids and how many of them each group has;
    ``score`` turns them into one row a document. They are empty for a text
    without tokens: null and empty ones, and those
    whose tokens don't spell them, such as texts with the character U+2581.
    Repeated rows and null ids give a row each, an empty table none. Other
    columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > chunk, F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pair()
        for batch in batches:
            for rows in slices(batch, "text", 1 << 20):
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("doc_id"))
                yield pa.RecordBatch.from_pydict({"doc_ids": ids, "groups": pa.array([_stored(align_texts(rows.column("text"), both))])})

    short = texts.where(~is_long).mapInArrow(run, f"doc_ids array<{id_type}>, groups binary")
    long_texts = materialize(texts.where(is_long).withColumn("key", F.monotonically_increasing_id()), "long-texts")
    joined = _long_texts(long_texts.select("key", "text"), pair, chunk).join(long_texts.select("key", "doc_id"), "key").select(
        F.array("doc_id").alias("doc_ids"), "groups"
    )
    return materialize(short.unionByName(joined), "alignments")


def _stored(lists: dict[str, pa.Array]) -> bytes:
    batch = pa.RecordBatch.from_pydict(lists)
    sink = io.BytesIO()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
    """Document ids and their lists, about ``RUN_TOKENS`` ids at a time."""
    for batch in batches:
        for names, groups in zip(batch.column("doc_ids"), batch.column("groups"), strict=True):
            rows = pa.ipc.open_stream(groups.as_buffer()).read_next_batch()
            ends = np.cumsum(pc.list_value_length(rows.column("b")).to_numpy(zero_copy_only=False))
            start = 0
            while start < len(rows):
                stop = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + RUN_TOKENS)), start + 1)
                yield names.values[start:stop], rows.slice(start, stop - start)
                start = stop
        pa.default_memory_pool().release_unused()


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, and each key's place among them."""
    coded = pa.array(keys).dictionary_encode()
    distinct = coded.dictionary.to_numpy()
    order = np.argsort(distinct)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return distinct[order], place[coded.indices.to_numpy()]


def links(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each link's row, its pair of ids as one number, and how often it occurs there.

    Groups list every link once, except wide ones, which count repeated ids.
    """
    a, b, na, nb = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("a", "b", "a_sizes", "b_sizes"))
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows.column("a_sizes")).to_numpy(zero_copy_only=False))
    a_at, b_at = np.cumsum(na) - na, np.cumsum(nb) - nb
    size = na * nb
    wide = np.flatnonzero(size > WIDE_GROUP)
    size[wide] = 0
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    keys = [a[a_at[group] + place // nb[group]] << 32 | b[b_at[group] + place % nb[group]]]
    at, times = [row[group]], [np.ones(len(group), np.int64)]
    for g in wide:
        (x, nx), (y, ny) = (np.unique(v[s : s + n], return_counts=True) for v, s, n in ((a, a_at[g], na[g]), (b, b_at[g], nb[g])))
        keys.append((x[:, None] << 32 | y).ravel())
        times.append((nx[:, None] * ny).ravel())
        at.append(np.full(len(keys[-1]), row[g]))
    return np.concatenate(at), np.concatenate(keys), np.concatenate(times)


def count_links(aligned: DataFrame, folder: str | None = None) -> SortedFiles:
    """In how many documents each pair of ids is linked, as sorted arrays under ``folder``.

    Column ``docs`` has the numbers, column ``best`` whether no other pair of
    the same first id has more.
    """
    spark = aligned.sparkSession
    folder = folder or scratch_path(spark, "links")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _runs(batches):
            row, keys, _ = links(rows)
            distinct, back = _numbered(keys)
            once = np.unique(row * max(len(distinct), 1) + back) % max(len(distinct), 1)
            yield pa.RecordBatch.from_pydict({"pair": distinct, "docs": np.bincount(once, minlength=len(distinct))})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = [batch for batch in batches if len(batch)]
        if held:
            table = pa.Table.from_batches(held)
            columns = {name: table.column(name).to_numpy().astype(np.int64) for name in ("docs", "best")}
            write_sorted(posixpath.join(folder, f"links-{part:05d}"), table.column("pair").to_numpy(), columns)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int64()), "first": table.column("pair")[:1].combine_chunks(), "n": pa.array([len(table)])})

    counts = aligned.mapInArrow(count, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
    own = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as the second vocabulary has ids
    marked = materialize(counts.withColumn("best", F.col("docs") == F.max("docs").over(own)), "link-counts")
    ordered = marked.repartitionByRange(parts, "pair").sortWithinPartitions("pair")
    files = sorted(materialize(ordered.mapInArrow(write, "part long, first long, n long"), "link-files").collect())
    return SortedFiles(folder, "links", tuple(r["first"] for r in files), tuple(r["n"] for r in files), tuple(r["part"] for r in files))


def groups_text(rows: pa.RecordBatch) -> pa.Array:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``."""
    na, nb = (rows.column(c).flatten().to_numpy().astype(np.int64) for c in ("a_sizes", "b_sizes"))
    a, b = (rows.column(c).flatten().to_numpy() for c in ("a", "b"))
    begin = np.cumsum(na + nb) - na - nb
    ids = np.empty(len(a) + len(b), np.int64)
    mark = np.zeros(len(ids), np.int8)  # what follows an id: a comma, a bar or a semicolon
    ids[np.arange(len(a)) + np.repeat(begin - np.cumsum(na) + na, na)] = a
    ids[np.arange(len(b)) + np.repeat(begin + na - np.cumsum(nb) + nb, nb)] = b
    mark[begin + na - 1] = 1
    mark[begin + na + nb - 1] = 2
    distinct, back = _numbered(ids * 3 + mark)
    names = pa.array([f"{v // 3}{',|;'[v % 3]}" for v in distinct.tolist()], pa.large_string()).take(pa.array(back))
    groups = pc.list_value_length(rows.column("a_sizes")).to_numpy(zero_copy_only=False)
    first = np.append(begin, len(ids))[np.concatenate(([0], np.cumsum(groups)))]
    if not len(ids):
        return pa.array([""] * len(rows))
    _, offsets, data = names.buffers()
    bounds = np.frombuffer(offsets, np.int64)[first]
    whole = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(bounds), data)
    return pc.utf8_rtrim(whole, ";").cast(pa.string())


def score(aligned: DataFrame, counts: SortedFiles) -> DataFrame:
    """Each alignment's sizes, its groups as text, and how common its links are.

    ``n_best`` is the number of links whose pair is the most common of its
    first id, ``count_sum`` the sum of all links' document counts.
    """
    id_type = aligned.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = counts.open("docs", "best")
        for names, rows in _runs(batches):
            row, keys, times = links(rows)
            distinct, back = _numbered(keys)
            places = known.find(distinct.astype(np.uint64))
            docs, best = known.take("docs", places)[back], known.take("best", places)[back].astype(np.int64)
            sums = [np.zeros(len(rows), np.int64) for _ in range(3)]
            for total, values in zip(sums, (times, times * best, times * docs), strict=True):
                np.add.at(total, row, values)
            lengths = {f"n_{n}": pc.list_value_length(rows.column(c)).cast(pa.int64()) for n, c in (("a", "a"), ("b", "b"), ("groups", "a_sizes"))}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": names} | lengths | dict(zip(("n_links", "n_best", "count_sum"), sums, strict=True)) | {"groups": groups_text(rows)}
            )

    return aligned.mapInArrow(
        run, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    )
