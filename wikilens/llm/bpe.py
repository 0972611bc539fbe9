"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel pieces.

A text of up to ``CHUNK`` characters is encoded as it is. A longer one is cut
into chunks that overlap by ``OVERLAP`` characters, and Spark spreads the chunks
over its tasks. Each chunk is pre-tokenised on its own. Where a boundary found
by one chunk in the shared part is also found by the next, both scans agree from
there on, and the text is cut at that place. The pieces are then encoded
in parallel and their ids put together in order. A text with a junction where
no boundary is shared, such as a run of one letter over a whole overlap, is
encoded as one piece.

Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.llm.text import slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
SINGLE = 100_000  # characters from which each match of the pattern is encoded on its own
OVERLAP = 1_024


class Ranks:
    """A rank file that tasks can open: the session sends it to every executor once."""

    def __init__(self, spark, path: str, pattern: str = SPLIT_PATTERN):
        spark.sparkContext.addFile(path)
        self.name, self.pattern = path.rsplit("/", 1)[-1], pattern

    def open(self) -> tiktoken.Encoding:
        return _encoding(SparkFiles.get(self.name), self.pattern)


@functools.cache
def _encoding(path: str, pattern: str) -> tiktoken.Encoding:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _ids(text: str, encoding: tiktoken.Encoding, pattern: regex.Pattern) -> list[int]:
    """A text's ids. The library gives up on white space of about a million characters, so long pieces are split here."""
    if len(text) < SINGLE:
        return encoding.encode_ordinary(text)
    return [i for match in pattern.finditer(text) for i in encoding._encode_single_piece(match.group())]


def _encode(texts: DataFrame, ranks: Ranks, keep: str, kept_type: str) -> DataFrame:
    """``keep`` and the ids of column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pattern = ranks.open(), regex.compile(ranks.pattern)
        for batch in batches:
            for rows in slices(batch, "text", 2 << 20):
                ids = [_ids(t or "", encoding, pattern) for t in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_pydict({keep: rows.column(keep), "ids": pa.array(ids, pa.list_(pa.int32()))})

    return texts.select(keep, "text").mapInArrow(run, f"{keep} {kept_type}, ids array<int>")


def chunks_of(text: str, chunk: int, overlap: int) -> Iterator[tuple[int, str]]:
    """Chunks and their places; each but the last reaches ``overlap`` characters into the next."""
    for start in range(0, len(text), chunk):
        yield start, text[start : start + chunk + overlap]


def boundaries(text: str, start: int, pattern: regex.Pattern, whole: bool) -> list[int]:
    """Places where a pre-token of this chunk ends; unless ``whole``, not those that more text could move.

    Places after white space are left out: a run of it splits differently where the text ends than before a word.
    """
    ends = [m.end() for m in pattern.finditer(text)]
    return [start + end for end in (ends if whole else ends[:-2]) if not text[end - 1].isspace()]


def _cut(long_texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """The pieces of each long text: ``(key, piece, text)``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for start, part in chunks_of(text, chunk, overlap):
                    yield pa.RecordBatch.from_pylist([{"key": key, "start": start, "text": part}])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = regex.compile(pattern)
        for batch in batches:
            for row in batch.to_pylist():
                start, text = row["start"], row["text"]
                found = boundaries(text, start, compiled, len(text) <= chunk)
                row["head"] = [b for b in found if start < b <= start + overlap]
                row["tail"] = [b for b in found if b > start + chunk]
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([
                    ("key", pa.int64()), ("start", pa.int64()), ("text", pa.string()),
                    ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]))

    chunks = materialize(
        long_texts.mapInArrow(split, "key long, start long, text string")
        .repartition("key", "start")
        .mapInArrow(scan, "key long, start long, text string, head array<long>, tail array<long>"),
        "chunks",
    )
    # One row per junction: the first boundary that both neighbours found, or null.
    heads = chunks.where("start > 0").select("key", "start", "head")
    tails = chunks.select("key", (F.col("start") + chunk).alias("start"), "tail")
    cuts = heads.join(tails, ["key", "start"]).select("key", "start", F.array_min(F.array_intersect("head", "tail")).alias("cut"))
    # Each cut ends one chunk's piece and begins the next one's. The texts move once, to meet these numbers.
    sides = F.explode(F.array(
        F.struct("start", F.col("cut").alias("begin"), F.lit(None).cast("long").alias("end")),
        F.struct((F.col("start") - chunk).alias("start"), F.lit(None).cast("long").alias("begin"), F.col("cut").alias("end")),
    ))
    unmet = cuts.groupBy("key").agg(F.bool_or(F.col("cut").isNull()).alias("unmet"))
    bounds = cuts.select("key", sides.alias("side")).groupBy("key", "side.start").agg(
        F.max("side.begin").alias("begin"), F.max("side.end").alias("end")
    )
    placed = chunks.select("key", "start", "text").join(bounds.join(unmet, "key"), ["key", "start"])
    begin = F.coalesce("begin", "start")
    piece = F.substring("text", (begin - F.col("start") + 1).cast("int"), F.coalesce(F.col("end") - begin, F.length("text")).cast("int"))
    pieces = placed.where("NOT unmet").select("key", "start", piece.alias("text"))
    part = F.struct("start", F.substring("text", F.lit(1), F.lit(chunk)).alias("text"))
    whole = placed.where("unmet").groupBy("key").agg(F.sort_array(F.collect_list(part)).alias("parts")).select(
        "key", F.lit(0).cast("long").alias("start"), F.concat_ws("", F.col("parts.text")).alias("text")
    )
    return pieces.unionByName(whole)


def encode(
    docs: DataFrame, ranks: Ranks, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP
) -> DataFrame:
    """``(doc_id, ids)`` of every row: the ids tiktoken gives its whole text, special tokens as plain text.

    A null or empty text has no ids. Repeated rows and ids, and null ids, give a row each, an empty table none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = _encode(texts.where(~is_long), ranks, "doc_id", id_type)
    long_texts = materialize(texts.where(is_long).withColumn("key", F.monotonically_increasing_id()), "long-texts")
    pieces = _cut(long_texts.select("key", "text"), ranks.pattern, chunk, overlap)
    place = pieces.select(F.struct("key", "start").alias("place"), "text")
    encoded = _encode(place, ranks, "place", "struct<key:bigint,start:bigint>")
    joined = encoded.groupBy("place.key").agg(
        F.sort_array(F.collect_list(F.struct("place.start", "ids"))).alias("pieces")  # one document's ids
    )
    return short.unionByName(
        joined.join(long_texts.select("key", "doc_id"), "key").select("doc_id", F.flatten("pieces.ids").alias("ids"))
    )


def decode(ids: list[int], encoding: tiktoken.Encoding) -> bytes:
    """The bytes of the ids' tokens, joined; they need not be whole characters."""
    return encoding.decode_bytes(ids)
