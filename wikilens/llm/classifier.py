"""A document quality classifier on random-indexing word vectors.

Every token (a run of letters and digits, or of punctuation) has a fixed sparse
random index vector, drawn from its hash. A token's word vector is the sum of
the index vectors of its neighbours, up to two places away, over the whole
corpus. Word vectors live in a table of ``ROWS`` rows addressed by hash, so the
table has one size however large the corpus is; tasks add up their own tables
and Spark sums them by row block.

A document is the mean of its tokens' vectors. A two-layer network is fitted to
at most ``MAX_LABELLED`` labelled documents, and a temperature fitted on a fifth
of them makes its probabilities match observed shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.llm.text import WORDS, rows_of, slices, span_hashes, utf8, word_spans

ROWS = 1 << 15
WIDTH = 64
NONZERO = 4
WINDOW = 2
BLOCKS = 32
MAX_LABELLED = 20_000
HIDDEN = 32

TOKENS = WORDS.copy()
TOKENS[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = 2


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(texts)
    starts, ends = word_spans(data, bounds, TOKENS)
    return span_hashes(data, starts, ends), rows_of(starts, bounds)


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - ROWS.bit_length() + 1)).astype(np.int64)


def add_contexts(texts: pa.Array, table: np.ndarray) -> None:
    """Add the index vectors of all neighbours in ``texts`` to the flat word table."""
    hashes, first = _tokens(texts)
    rows = _rows(hashes) * WIDTH
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    for step in range(1, WINDOW + 1):
        near = np.flatnonzero(text[step:] == text[:-step])
        for a, b in ((near, near + step), (near + step, near)):
            for i in range(NONZERO):
                index = hashes[b] >> np.uint64(7 * i)
                cells = rows[a] + (index & np.uint64(WIDTH - 1)).astype(np.int64)
                up = (index >> np.uint64(6) & np.uint64(1)) == 1
                table += np.bincount(cells[up], minlength=len(table))
                table -= np.bincount(cells[~up], minlength=len(table))


def word_table(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The corpus's word vectors, each of length one; ``ROWS`` x ``WIDTH`` whatever the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * WIDTH, np.int64)
        for batch in batches:
            for rows in slices(batch, "text", 8 << 20):
                add_contexts(rows.column("text"), table)
        if table.any():
            parts = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in np.split(table, BLOCKS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "cells": pa.array(parts, pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ROWS * WIDTH // BLOCKS, np.int64)
        for batch in batches:
            for cells in batch.column("cells"):
                total += np.frombuffer(pa.decompress(cells.as_buffer(), total.nbytes, codec="zstd"), np.int64)
            block = batch.column("block")[:1]
        yield pa.RecordBatch.from_pydict({"block": block, "cells": pa.array([total.tobytes()], pa.binary())})

    summed = (
        docs.select(F.col(text_col).alias("text"))
        .mapInArrow(count, "block int, cells binary")
        .groupBy("block")
        .applyInArrow(merge, "block int, cells binary")
    )
    blocks = {r["block"]: np.frombuffer(r["cells"], np.int64) for r in summed.collect()}  # BLOCKS rows of one size
    if not blocks:
        return np.zeros((ROWS, WIDTH), np.float32)
    table = np.concatenate([blocks[i] for i in range(BLOCKS)]).reshape(ROWS, WIDTH).astype(np.float32)
    table /= np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return table - table.mean(axis=0)


def pool(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for a text without tokens."""
    hashes, first = _tokens(texts)
    rows, sums = _rows(hashes), np.zeros((len(texts), WIDTH), np.float32)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    for i in range(0, len(rows), 1 << 16):
        part = text[i : i + (1 << 16)]
        begin = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        sums[part[begin]] += np.add.reduceat(table[rows[i : i + (1 << 16)]], begin, axis=0)
    return sums / np.maximum(np.diff(first), 1)[:, None].astype(np.float32)


@dataclass(frozen=True)
class Network:
    """Standardise, one hidden layer, and a logit divided by the temperature."""

    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.mean) / self.scale @ self.w1 + self.b1, 0)
        return hidden @ self.w2 + self.b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(x) / self.temperature)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(x: np.ndarray, y: np.ndarray, epochs: int = 30, seed: int = 0) -> Network:
    """Fit the network by Adam on four fifths of the rows and its temperature on the rest.

    Without rows, every score is 0.5; with one class only, the scores go to it.
    """
    rng = np.random.default_rng(seed)
    width = x.shape[1]
    if not len(x):
        return Network(np.zeros(width), np.ones(width), np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0)
    order = rng.permutation(len(x))
    rest, own = order[: len(x) // 5], order[len(x) // 5 :]
    mean, scale = x[own].mean(0), x[own].std(0) + 1e-6
    z = (x[own] - mean) / scale
    target = y[own].astype(float)
    params = [rng.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(z))
        for i in range(0, len(z), 256):
            part = shuffled[i : i + 256]
            a = z[part] @ params[0] + params[1]
            h = np.maximum(a, 0)
            error = (_sigmoid(h @ params[2] + params[3]) - target[part]) / len(part)
            back = np.outer(error, params[2]) * (a > 0)
            step += 1
            for p, (m, v), g in zip(params, moments, (z[part].T @ back, back.sum(0), h.T @ error, error.sum()), strict=True):
                g = g + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *params[:3], float(params[3][0]))
    if not len(rest):
        return network
    logits, truth = network.logits(x[rest]), y[rest]
    temperatures = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, np.where(truth == 1, -logits, logits) / t).mean() for t in temperatures]
    return Network(mean, scale, *params[:3], float(params[3][0]), float(temperatures[int(np.argmin(losses))]))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors of all ``docs(doc_id, text)`` and a network fitted to ``labels(doc_id, quality)``.

    Labels without a document or with a null quality are left out; several
    labels of one document count as the lowest. The ``MAX_LABELLED`` documents
    used are those with the smallest id hashes.
    """
    table = word_table(docs)
    marked = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = materialize(marked.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "labelled")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                x = pool(rows.column("text"), table)
                yield pa.RecordBatch.from_pydict({"label": rows.column("label"), "x": pa.array([v.tobytes() for v in x], pa.binary())})

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(vectors, "label int, x binary").toArrow()
    x = np.frombuffer(b"".join(rows.column("x").to_pylist()), np.float32).reshape(-1, WIDTH)
    order = np.lexsort(x.T)  # the same fit whatever order the rows arrive in
    return table, fit(x[order], rows.column("label").to_numpy()[order])


def score(docs: DataFrame, model: tuple[np.ndarray, Network], text_col: str = "text") -> DataFrame:
    """Every row as the struct ``row`` and its ``score``, the probability of good quality.

    Null and empty texts are scored as a text without tokens.
    """
    table = docs.sparkSession.sparkContext.broadcast(model)  # ROWS x WIDTH numbers and a small network
    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network = table.value
        for batch in batches:
            for rows in slices(batch, "text"):
                found = network(pool(rows.column("text"), vectors).astype(float))
                yield pa.RecordBatch.from_pydict({"row": rows.column("row"), "score": pa.array(found)})

    return source.mapInArrow(run, f"row {source.schema['row'].dataType.simpleString()}, score double")
