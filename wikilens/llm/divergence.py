"""Which words set the sources of a language apart.

Terms are runs of letters (A-Z lower-cased) and of characters beyond ASCII. A
language keeps the terms that occur in enough of its documents. They make up its
vocabulary, a minimal acyclic transducer; a second pass streams all texts
through it to count every source's terms by their ordinals.

With add-one smoothing, a source gives each kept term a share p, in units of
10^-9, and whatever it is compared with gives it q. The divergence of the term
is ``(p - q)^2 / q``, rounded down. Sources are compared with each other by the
sum over all kept terms, and with their whole language term by term. All numbers
are whole, so results don't depend on the order of summation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.llm.text import rows_of, slices, utf8, word_spans
from wikilens.llm.transducer import Vocabulary, build_vocabulary
from wikilens.operators.ranking import top_k_per_group

MIN_DOCS = 3
TOP_TERMS = 200
CELLS = 1 << 21  # counts (sources times terms) that are compared at once
HELD = 2_000_000  # distinct counts that a task adds up before it sends them on

TERM_BYTES = np.zeros(256, np.uint8)
TERM_BYTES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] = _LOWER[97:123]


def find_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct strings, the number among them of every term in the texts, and each term's row."""
    data, bounds = utf8(texts)
    data = _LOWER[data]
    starts, ends = word_spans(data, bounds, TERM_BYTES)
    if not len(starts):
        return pa.array([], pa.large_string()), np.empty(0, np.int64), np.empty(0, np.int64)
    # What lies between two terms is a string of this array too; every second one is a term.
    edges = np.stack((starts, ends), axis=1).ravel()
    pieces = pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(data)).dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(rows_of(starts, bounds)))
    return pieces.dictionary, pieces.indices.to_numpy()[::2].astype(np.int64), rows


def _count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(key, term, docs)``: in how many documents of a run of texts each language has each term."""
    for batch in batches:
        for rows in slices(batch, "text"):
            terms, found, row = find_terms(rows.column("text"))
            langs = rows.column("lang").dictionary_encode()
            width = max(len(terms), 1)
            once = np.unique(row * width + found)
            keys, docs = _count(langs.indices.to_numpy()[once // width].astype(np.int64) * width + once % width)
            yield pa.RecordBatch.from_pydict({
                "key": langs.dictionary.take(pa.array(keys // width)),
                "term": terms.take(pa.array(keys % width)).cast(pa.string()), "docs": pa.array(docs, pa.int64()),
            })


def _recount(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """``(lang, source, ordinal, n)``: the kept terms of each source, added up over a part of the texts."""
    groups: dict[tuple[str, str], int] = {}
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        distinct, back = np.unique(keys, return_inverse=True)
        sums = np.zeros(len(distinct), np.int64)
        np.add.at(sums, back, counts)
        names = pa.array(distinct >> 40)
        langs, sources = (pa.array([g[i] for g in groups], pa.string()).take(names) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"lang": langs, "source": sources, "ordinal": distinct & (1 << 40) - 1, "n": sums})

    for batch in batches:
        for rows in slices(batch, "text"):
            terms, found, row = find_terms(rows.column("text"))
            names = list(zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist(), strict=True))
            group = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)[row]
            width = max(len(terms), 1)
            keys, counts = _count(group * width + found)
            group, found = keys // width, keys % width
            for lang in {lang for lang, _ in names}:
                own = np.flatnonzero(np.isin(group, [i for (name, _), i in groups.items() if name == lang]))
                distinct, back = np.unique(found[own], return_inverse=True)
                ordinals = vocabulary.ordinals(lang, terms.take(pa.array(distinct)))[back]
                kept = ordinals >= 0
                held.append((group[own][kept] << 40 | ordinals[kept], counts[own][kept]))
            if sum(len(keys) for keys, _ in held) > HELD:
                yield flush()
    if held:
        yield flush()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 1) / total)``, by long division, as the product may not fit 64 bits."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + more
    return whole + 1


def _compare(table: pa.Table, lang: str, first: int, size: int, lang_total: int) -> pa.Table:
    """Divergences within one run of a language's terms, ``size`` ordinals from ``first``.

    Rows have a source's number of occurrences of a term; one row of each
    source has its total instead. Returns sums for pairs of sources, with the
    other one as ``other``, and for each source its terms of greatest value.
    """
    sources, source = np.unique(table.column("source").to_numpy(), return_inverse=True)
    places = table.column("ordinal").fill_null(first).to_numpy() - first
    counts = np.zeros((len(sources), size), np.int64)
    np.add.at(counts, (source, places), table.column("n").to_numpy())
    totals = np.zeros(len(sources), np.int64)
    np.maximum.at(totals, source, table.column("total").to_numpy())
    p = shares(counts, totals[:, None])
    q = shares(counts.sum(0), np.int64(lang_total))
    out: list[tuple] = []
    for i, name in enumerate(sources):
        sums = ((p[i] - p) ** 2 // p).sum(1)
        out += [(name, sources[j], None, int(sums[j])) for j in range(len(sources)) if j != i]
        terms = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        values = (p[i, terms] - q[terms]) ** 2 // q[terms]
        best = np.lexsort((terms, -values))[:TOP_TERMS]
        out += [(name, None, first + int(terms[b]), int(values[b])) for b in best]
    columns = list(zip(*out, strict=True)) or [[]] * 4
    kinds = {"source": pa.string(), "other": pa.string(), "ordinal": pa.int64(), "value": pa.int64()}
    return pa.table({"lang": pa.array([lang] * len(out), pa.string())} | {n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns, strict=True)})


def audit(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` has the other sources of the language by their divergence,
    part ``term`` up to ``TOP_TERMS`` terms that the source uses more than its
    language does. Equal values are ranked by the item's bytes. Null texts,
    languages and sources count as empty strings, repeated rows count each
    time, and an empty table gives no rows. A language without a kept term has
    pairs of value 0. Other columns are ignored.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    seen = texts.select("lang", "text").mapInArrow(_document_counts, "key string, term string, docs long")
    kept = materialize(seen.groupBy("key", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs).drop("docs"), "terms")
    vocabulary = build_vocabulary(kept)
    counts = materialize(
        texts.mapInArrow(lambda b: _recount(b, vocabulary), "lang string, source string, ordinal long, n long")
        .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")),
        "term-counts",
    )
    groups = materialize(texts.select("lang", "source").distinct(), "sources")
    # One row a language.
    sources = {r["lang"]: r["n"] for r in groups.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    lang_totals = {r["lang"]: r["n"] + vocabulary.size(r["lang"]) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    widths = {lang: max(CELLS // sources[lang], 1) for lang in lang_totals}

    def of_lang(values: dict[str, int]) -> Column:
        pairs = [F.lit(x) for pair in values.items() for x in pair]
        return F.create_map(*pairs)[F.col("lang")].cast("long") if pairs else F.lit(None).cast("long")

    def compare(table: pa.Table) -> pa.Table:
        lang, first = table.column("lang")[0].as_py(), table.column("run")[0].as_py()
        first *= widths[lang]
        return _compare(table, lang, first, min(widths[lang], vocabulary.size(lang) - first), lang_totals[lang])

    # Every source meets every run of its language's terms, with its total and a count of 0.
    runs = of_lang({lang: -(-vocabulary.size(lang) // width) for lang, width in widths.items()})
    present = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").select(
        "lang", "source", F.explode(F.sequence(F.lit(0).cast("long"), runs - 1)).alias("run"), F.lit(None).cast("long").alias("ordinal"),
        F.lit(0).cast("long").alias("n"), (F.coalesce("total", F.lit(0)) + of_lang({k: vocabulary.size(k) for k in widths})).alias("total"),
    )
    placed = counts.select(
        "lang", "source", F.floor(F.col("ordinal") / of_lang(widths)).alias("run"), "ordinal", "n", F.lit(0).cast("long").alias("total")
    )
    compared = materialize(
        placed.unionByName(present).groupBy("lang", "run").applyInArrow(
            compare, "lang string, source string, other string, ordinal long, value long"
        ),
        "divergences",
    )
    sums = compared.where("other IS NOT NULL").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    others = groups.join(groups.withColumnRenamed("source", "other"), "lang").where("source <> other")
    pairs = others.join(sums, ["lang", "source", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), F.coalesce("value", F.lit(0)).alias("value")
    )
    ranked = top_k_per_group(pairs, ["lang", "source"], [F.col("value").desc(), "item"], 1 << 30, "rank")

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [vocabulary.term(*x) for x in zip(batch.column("lang").to_pylist(), batch.column("ordinal").to_pylist(), strict=True)]
            columns = {c: batch.column(c) for c in ("lang", "source", "part", "value", "rank")}
            yield pa.RecordBatch.from_pydict(columns | {"item": pa.array(names, pa.string())}).select(["lang", "source", "part", "item", "value", "rank"])

    terms = top_k_per_group(
        compared.where("ordinal IS NOT NULL"), ["lang", "source"], [F.col("value").desc(), "ordinal"], TOP_TERMS, "rank"
    ).select("lang", "source", F.lit("term").alias("part"), "ordinal", "value", "rank")
    return ranked.unionByName(terms.mapInArrow(spell, "lang string, source string, part string, item string, value long, rank int"))
