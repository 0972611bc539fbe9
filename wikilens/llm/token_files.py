"""Token-id files in a word-aligned Simple-8b coding.

Ids are coded in blocks of ``BLOCK``. A 64-bit word has a selector in its low
four bits that says how many ids of how many bits follow:

    selector  0  1  2  3  4  5  6  7  8  9 10 11 12 13
    ids      60 30 20 15 12 10  8  7  6  5  4  3  2  1
    bits      1  2  3  4  5  6  7  8 10 12 15 20 30 60

Selector 15 is an escape for an id of more than 60 bits: the other bits are its
place in the file's list of such ids. The last word of a block may have unused
places; a block's length is known.

File layout, all little-endian: the words; each block's first word (u64); the
wide ids (u64); each document's id (i64) and number of ids (u64); then eight u64
with the numbers of words, blocks, wide ids, documents, documents without an id
(these come first), ids, the block size, and the format mark. Blocks are found
by their offsets, so any range of ids is decoded without reading what precedes it.

Files are written by range of document id and read back by the list of files
that the writing tasks return, so leftovers of repeated tasks are never read.
"""

from __future__ import annotations

import functools
import os
import posixpath
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wikilens.config import materialize, scratch_path
from wikilens.llm.files import open_file, write_file
from wikilens.llm.text import slices, utf8

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 15
BLOCK = 1024
PACK_BLOCKS = 512
MARK = 0x3142385349444954
FILE_IDS = 16_000_000  # ids after which a task starts another file
MANIFEST = "part int, file int, uri string, n_docs long, n_ids long"


def pack_all(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``pack`` in runs of ``PACK_BLOCKS`` blocks, which bounds the memory it takes."""
    run = PACK_BLOCKS * BLOCK
    parts, n_words, n_wide = [pack(ids[:0])], 0, 0
    for i in range(0, len(ids), run):
        words, offsets, wide = pack(ids[i : i + run])
        words[words & np.uint64(15) == ESCAPE] += np.uint64(n_wide << 4)
        parts.append((words, offsets + np.uint64(n_words), wide))
        n_words, n_wide = n_words + len(words), n_wide + len(wide)
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code ids; returns the words, each block's first word and the wide ids.

    Every word takes as many ids as fit. The search for each word's selector
    runs over all blocks at once.
    """
    n = len(ids)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    ids = ids.astype(np.uint64)
    blocks = -(-n // BLOCK)
    wide = ids >> np.uint64(60) > 0
    # Per id: the most ids from here on that fit one word, as a selector. Ids past the end count as zeros.
    limits = np.array([1 << int(b) for b in BITS], np.uint64)
    need = np.searchsorted(limits, ids, "right").astype(np.uint8)  # first selector wide enough
    padded = np.concatenate((need, np.zeros(COUNTS[0], need.dtype)))
    best = np.full(n, -1, np.int8)
    longest, reach = padded, 1
    for s in range(len(COUNTS) - 1, -1, -1):  # from one wide id to sixty narrow ones
        count = int(COUNTS[s])
        while reach < count:  # greatest need among the next `count` ids
            step = min(reach, count - reach)
            longest = np.maximum(longest[: len(longest) - step], longest[step:])
            reach += step
        best[longest[:n] <= s] = s
    length = np.where(wide, 1, COUNTS[best])
    at = np.arange(blocks) * BLOCK
    end = np.minimum(at + BLOCK, n)
    begins = []
    while len(at):
        begins.append(at)
        at = at + length[at]
        more = at < end
        at, end = at[more], end[more]
    first = np.sort(np.concatenate(begins))
    words = np.zeros(len(first), np.uint64)
    selector = np.where(wide[first], ESCAPE, best[first])
    data = np.concatenate((ids, np.zeros(COUNTS[0], np.uint64)))
    stop = np.minimum((first // BLOCK + 1) * BLOCK, n)
    for s in np.unique(selector[selector != ESCAPE]):
        own = np.flatnonzero(selector == s)
        word = np.full(len(own), s, np.uint64)
        for i in range(COUNTS[s]):
            place = first[own] + i
            word |= np.where(place < stop[own], data[place], 0).astype(np.uint64) << np.uint64(4 + i * int(BITS[s]))
        words[own] = word
    escaped = selector == ESCAPE
    words[escaped] = np.arange(escaped.sum(), dtype=np.uint64) << np.uint64(4) | np.uint64(ESCAPE)
    return words, np.searchsorted(first, np.arange(blocks) * BLOCK).astype(np.uint64), ids[wide]


def unpack(words: np.ndarray, offsets: np.ndarray, wide: np.ndarray, n: int) -> np.ndarray:
    """Decode the ``n`` ids of consecutive blocks; ``offsets`` are the blocks' first words among ``words``."""
    if not n:
        return np.empty(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    length = np.append(COUNTS, [1, 1])[selector]
    before = np.cumsum(length) - length
    block = np.searchsorted(offsets.astype(np.int64), np.arange(len(words)), "right") - 1
    first = before - before[offsets.astype(np.int64)][block] + block * BLOCK
    stop = np.minimum((block + 1) * BLOCK, n)
    ids = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == ESCAPE:
            ids[first[own]] = wide[(words[own] >> np.uint64(4)).astype(np.int64)]
            continue
        low = np.uint64((1 << int(BITS[s])) - 1)
        for i in range(COUNTS[s]):
            place = first[own] + i
            used = place < stop[own]
            ids[place[used]] = words[own[used]] >> np.uint64(4 + i * int(BITS[s])) & low
    return ids


def write_ids(uri: str, doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> None:
    """Write one file; documents without an id must come first."""
    words, offsets, wide = pack_all(ids)
    none = sum(d is None for d in doc_ids)
    numbers = [len(words), len(offsets), len(wide), len(doc_ids), none, len(ids), BLOCK, MARK]
    names = np.array([0 if d is None else d for d in doc_ids], "<i8")
    parts = (words.astype("<u8"), offsets.astype("<u8"), wide.astype("<u8"), names, lengths.astype("<u8"), np.array(numbers, "<u8"))
    write_file(uri, (p.tobytes() for p in parts))


def read_ids(uri: str, max_ids: int = 1 << 20) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Runs of whole documents: their ids, lengths and token ids, about ``max_ids`` at a time."""
    with open_file(uri) as f:
        size = f.size()
        n_words, n_blocks, n_wide, n_docs, none, n_ids, block, mark = np.frombuffer(f.read_at(64, size - 64), "<u8").tolist()
        if mark != MARK or block != BLOCK:
            raise ValueError(f"{uri} is not a token file of this format")
        at = 8 * n_words
        offsets = np.append(np.frombuffer(f.read_at(8 * n_blocks, at), "<u8"), n_words).astype(np.int64)
        wide = np.frombuffer(f.read_at(8 * n_wide, at := at + 8 * n_blocks), "<u8")
        names = np.frombuffer(f.read_at(8 * n_docs, at := at + 8 * n_wide), "<i8").tolist()
        lengths = np.frombuffer(f.read_at(8 * n_docs, at + 8 * n_docs), "<u8").astype(np.int64)
        names[:none] = [None] * none
        ends = np.cumsum(lengths)
        doc = 0
        while doc < n_docs:
            start = int(ends[doc] - lengths[doc])
            last = max(int(np.searchsorted(ends, start + max_ids, "right")), doc + 1)
            stop = int(ends[last - 1])
            a, b = start // BLOCK, -(-stop // BLOCK)
            words = np.frombuffer(f.read_at(8 * int(offsets[b] - offsets[a]), 8 * int(offsets[a])), "<u8") if b > a else np.empty(0, np.uint64)
            ids = unpack(words, offsets[a:b] - offsets[a], wide, min(b * BLOCK, n_ids) - a * BLOCK)
            yield names[doc:last], lengths[doc:last], ids[start - a * BLOCK : stop - a * BLOCK]
            doc = last


class CachedTokenizer:
    """Encodes texts through the tokenizers library, each distinct piece once.

    Byte-level BPE joins nothing across two kinds of places, so a text is cut
    there, and the ids of known pieces are reused: before a space that a word
    follows, and between an ASCII letter and any other ASCII character but an
    apostrophe. A space before a byte that may begin white space is no cut. The
    store is emptied when full; this changes no result.
    """

    OPENS_WORD = np.ones(256, bool)
    OPENS_WORD[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
    LETTER = np.zeros(256, bool)
    LETTER[[*range(65, 91), *range(97, 123)]] = True
    ENDS_WORD = ~LETTER
    ENDS_WORD[[0x27, *range(0x80, 0x100)]] = False

    def __init__(self, path: str, max_words: int = 1_000_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.max_words = max_words
        self.known: dict[str, bytes] = {}

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All texts cut into pieces, and each text's first piece (one more than texts)."""
        cut = np.zeros(len(data) + 1, bool)
        cut[:-2] = (data[:-1] == 0x20) & self.OPENS_WORD[data[1:]]
        last = bounds[bounds > 0] - 1
        cut[last] = False  # a text's last space does not precede the next text
        cut[1:-1] |= self.LETTER[data[:-1]] & self.ENDS_WORD[data[1:]]
        cut[bounds] = True
        edges = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data))
        return pieces.dictionary_encode(), np.searchsorted(edges, bounds)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty), each followed by the end id, and each text's number of ids."""
        pieces, first = self._pieces(*utf8(texts))
        words = pieces.dictionary.to_pylist()
        if len(self.known) > self.max_words:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.known.update(zip(new, (array("I", e.ids).tobytes() for e in found), strict=True))
        coded = pa.array([self.known[w] for w in words], pa.large_binary()).take(pieces.indices)
        _, offsets, data = coded.buffers()
        ends = np.frombuffer(offsets, np.int64)[first] // 4
        ids = np.frombuffer(data, np.uint32)[: ends[-1]] if ends[-1] else np.empty(0, np.uint32)
        return np.insert(ids, ends[1:], end_id), np.diff(ends) + 1


def tokenizer_file(spark: SparkSession, path: str) -> Callable[[], CachedTokenizer]:
    """Send a tokenizer's file to every executor once; tasks call the result to open it."""
    spark.sparkContext.addFile(path)
    name = path.rsplit("/", 1)[-1]
    return lambda: _cached_tokenizer(SparkFiles.get(name))


@functools.cache
def _cached_tokenizer(path: str) -> CachedTokenizer:
    """One per worker process, so later tasks know the words of earlier ones."""
    return CachedTokenizer(path)


def write_tokens(
    docs: DataFrame, tokenizer: Callable[[], CachedTokenizer], end_id: int, folder: str | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Encode every text and write the ids in ascending document id; returns the list of files.

    Null texts are empty, so they have only the end id. Null document ids come
    first; repeated rows are written each time. An empty table writes no file.
    """
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "tokens")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        encoder, part, number = tokenizer(), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        lengths: list[np.ndarray] = []
        coded: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            uri = posixpath.join(folder, f"tokens-{part:05d}-{number:05d}.s8b")
            write_ids(uri, names, np.concatenate(lengths), np.concatenate(coded))
            row = {"part": part, "file": number, "uri": uri, "n_docs": len(names), "n_ids": size}
            for held in (names, lengths, coded):
                held.clear()
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("file", pa.int32()), ("uri", pa.string()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in batches:
            for rows in slices(batch, "text", 4 << 20):
                names += rows.column("doc_id").to_pylist()
                ids, counts = encoder.encode(rows.column("text"), end_id)
                coded.append(ids)
                lengths.append(counts)
                size += len(ids)
                if size >= FILE_IDS:
                    yield flush()
                    number, size = number + 1, 0
        if names:
            yield flush()

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    return materialize(ordered.mapInArrow(run, MANIFEST), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """The documents of a list of files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers.
    """
    # One row per file.
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column("uri").to_pylist(), batch.column("start").to_pylist(), strict=True):
                for names, lengths, ids in read_ids(uri):
                    ends = np.cumsum(lengths)
                    data = pa.Array.from_buffers(
                        pa.binary(), len(names),
                        [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))],
                    )
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(names, pa.int64()), "start": pa.array(start + ends - lengths),
                        "n_tokens": pa.array(lengths), "ids": data,
                    })
                    start += int(ends[-1])

    count = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(count, "uri").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
