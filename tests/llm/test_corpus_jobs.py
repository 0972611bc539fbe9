"""Jobs over whole document tables against plain-Python versions of what they return.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wikilens.llm import alignment, divergence, jobs, repeats, transducer

SCHEMA = "doc_id long, text string, lang string, source string, unit string"  # `unit` clashes with a name used inside


def corpus() -> list[tuple]:
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdé ", k=1500))
    words = ["Haus", "été", "the", "THE", "x1y", "日本", "co-op", "a", "b"]
    rows = []
    for i in range(60):
        at, size = rng.randint(0, 900), rng.choice([0, 50, 390, 420, 600])
        text = " ".join(rng.choices(words, k=rng.randint(0, 60))) + passage[at : at + size] + "".join(rng.choices("xyz \n", k=30))
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "ß", None]), "u"))
    odd = [None, "", " ", "a▁b", "x" * 900, passage, passage, passage[:700] + "!" + passage[700:], "  two  \n\n spaces \x00 "]
    return rows + [(100 + i, t, "fr", "s1", None) for i, t in enumerate(odd)] + [rows[7]]


@pytest.fixture
def folder(spark, tmp_dir):
    spark.createDataFrame(corpus(), SCHEMA).repartition(3).write.parquet(os.path.join(tmp_dir, "documents.parquet"))
    return tmp_dir


@pytest.fixture
def no_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "none")
    spark.createDataFrame([], SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    return path


def covered(texts: list[bytes], length: int) -> list[bytearray]:
    counts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        marks = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if counts[t[i : i + length]] > 1:
                marks[i : i + length] = b"\1" * length
        out.append(marks)
    return out


def test_repeated_strings(spark, folder, no_rows):
    rows = corpus()
    texts = [(r[1] or "").encode() for r in rows]
    want = []
    for row, text, marks in zip(rows, texts, covered(texts, 400), strict=True):
        kept = bytes(b for b, gone in zip(text, marks, strict=True) if not gone)
        want.append((row[0], len(text), sum(marks), len(re.findall(b"\1+", marks)), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, jobs.repeated_strings(spark, folder).collect())) == sorted(want)
    assert jobs.repeated_strings(spark, no_rows).count() == 0


@pytest.mark.parametrize("length", [25, 130])
def test_repeats_across_many_units(spark, monkeypatch, length):
    monkeypatch.setattr(repeats, "UNIT_BYTES", 2000)
    docs = spark.createDataFrame([(r[0], r[1]) for r in corpus()], "doc_id long, text string").repartition(4)
    found = repeats.remove_repeats(docs, length).collect()
    texts = [(r.doc_id, (r[1] or "").encode()) for r in docs.collect()]
    want = [(i, bytes(b for b, gone in zip(t, m, strict=True) if not gone)) for (i, t), m in zip(texts, covered([t for _, t in texts], length), strict=True)]
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(want)


def test_units_are_stored_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(repeats, "UNIT_BYTES", 2000)
    docs = spark.createDataFrame([(i, "x" * 1500) for i in range(20)], "doc_id long, text string").coalesce(1)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in repeats._as_units(docs, "bigint").inputFiles()]
    assert {f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)} == {1}


@pytest.mark.parametrize("size", repeats.COVERS)
def test_covers_hold_every_difference(size):
    cover = repeats.COVERS[size]
    assert {(a - b) % size for a in cover for b in cover} == set(range(size))


def aligned(text: str | None, a: Tokenizer, b: sentencepiece.SentencePieceProcessor) -> tuple[list, list, list]:
    """Both sides' ids, and the groups between bytes where a token of each ends."""
    if not text:
        return [], [], []
    byte_of = alignment._byte_of()
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens = (
        [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    )
    if any(b"".join(t) != b" " + text.encode() for t in tokens):
        return [], [], []
    groups, held, at, place = [], ([], []), [0, 0], [0, 0]
    while place[0] < len(ids[0]) or place[1] < len(ids[1]):
        side = int(at[1] < at[0] or place[0] == len(ids[0]))
        held[side].append(ids[side][place[side]])
        at[side] += len(tokens[side][place[side]])
        place[side] += 1
        if at[0] == at[1]:
            groups.append(held)
            held = ([], [])
    return ids[0], ids[1], groups


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 300])
def test_token_alignments(spark, folder, no_rows, monkeypatch, chunk):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(alignment.align, "__defaults__", ("doc_id", "text", chunk))
    a = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=jobs.tokenizer_path("piece_bpe_32k.model"))
    found = [(r[0], *aligned(r[1], a, b)) for r in corpus()]
    links = [[(x, y) for g in groups for x in g[0] for y in g[1]] for *_, groups in found]
    docs = collections.Counter(pair for own in links for pair in set(own))
    best = collections.Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    want = []
    for (doc_id, x, y, groups), own in zip(found, links, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        want.append((doc_id, len(x), len(y), len(groups), len(own), sum(docs[p] == best[p[0]] for p in own), sum(docs[p] for p in own), digest))
    assert sorted(map(tuple, jobs.token_alignments(spark, folder).collect())) == sorted(want)
    assert jobs.token_alignments(spark, no_rows).count() == 0


def test_links_of_many_documents_are_counted(spark):
    lists = {"a": [[1, 2]] * 300 + [[1]], "b": [[5, 6]] * 300 + [[7]], "a_sizes": [[1, 1]] * 300 + [[1]], "b_sizes": [[1, 1]] * 300 + [[1]]}
    stored = alignment._stored({n: pa.array(rows, pa.list_(pa.int32())) for n, rows in lists.items()})
    aligned = spark.createDataFrame([(list(range(301)), stored)], "doc_ids array<long>, groups binary")
    scored = {r["doc_id"]: (r["n_links"], r["n_best"], r["count_sum"]) for r in alignment.score(aligned, alignment.count_links(aligned)).collect()}
    assert scored == dict.fromkeys(range(300), (2, 2, 600)) | {300: (1, 0, 1)}


def divergences(rows: list[tuple]) -> list[tuple]:
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, _ in rows:
        terms = [t.translate(lower) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        docs[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    kept = {lang: [t for t, n in own.items() if n >= 3] for lang, own in docs.items()}

    def shares(count: collections.Counter, terms: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (count[t] + 1) // total for t in terms}

    p = {group: shares(count, kept.get(group[0], [])) for group, count in counts.items()}
    out = []
    for (lang, source), own in p.items():
        whole = shares(sum((c for (other, _), c in counts.items() if other == lang), collections.Counter()), kept.get(lang, []))
        pairs = [(sum((own[t] - q[t]) ** 2 // q[t] for t in own), s) for (other, s), q in p.items() if other == lang and s != source]
        terms = [((own[t] - whole[t]) ** 2 // whole[t], t) for t in own if counts[lang, source][t] and own[t] > whole[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: None if part == "pair" else divergence.TOP_TERMS]
            out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [divergence.CELLS, 8])
def test_source_divergence(spark, folder, no_rows, monkeypatch, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    assert sorted(map(tuple, jobs.source_divergence(spark, folder).collect())) == divergences(corpus())
    assert jobs.source_divergence(spark, no_rows).count() == 0


def test_transducer_numbers_terms_in_byte_order(spark):
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}, key=str.encode)
    table = spark.createDataFrame([("k", t) for t in terms] + [("other", "a")], "key string, term string")
    vocabulary = transducer.build_vocabulary(table, shard_terms=50)
    asked = pa.array([*terms, "", "zz", "a" * 50])
    assert vocabulary.ordinals("k", asked).tolist() == [*range(len(terms)), -1, -1, -1]
    assert [vocabulary.term("k", i) for i in range(len(terms))] == terms
    assert vocabulary.ordinals("unknown", asked).tolist() == [-1] * len(asked)
