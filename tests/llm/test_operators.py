"""Each operator against a plain-Python version, a round trip or held-out rows.

All texts, vectors and pages here are made up for the tests.
"""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wikilens.llm import bpe, classifier, mixing, ngram_lm, quality_rules, quotes, simhash, token_files, topk, warc
from wikilens.llm.files import write_file

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "su", "ty") for b in ("ra", "b", "dor", "n", "Vé", "")]


def prose(rng: random.Random, n: int) -> str:
    lines = []
    while n > 0:
        size = min(n, rng.randint(6, 14))
        lines.append(" ".join(rng.choices(WORDS, k=size)) + ".")
        n -= size
    return "\n".join(lines)


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


ODD_TEXTS = [None, "", " \t\n", "word", "a  b\r\nc\x0bd", "ünï çödé 日本語 " * 3, "x" * 70_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", None if i % 2 else "s", 1) for i, t in enumerate(ODD_TEXTS)]
    return documents(spark, [*rows, rows[3], (None, "no id", None, None, None)])


@pytest.fixture(scope="module")
def nothing(spark):
    return documents(spark, [])


def tokenizer(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# vectors


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(300)]
    rows += [(300, None), (301, [1, 2]), (None, [1] * 6), (302, rows[0][1]), (303, rows[0][1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = collections.defaultdict(list)
    for r in topk.top_k(table, table.where("vec_id % 7 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    whole = {i: np.array(v + [0] * (6 - len(v))) for i, v in rows if i is not None and v is not None}
    for q in (i for i in whole if i % 7 == 0):
        assert found.pop(q) == sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
    assert not found
    assert topk.top_k(table.where("false"), table, 5).count() == 0


def test_quantised_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf")]), (5, None), (6, [])]
    found = spark.createDataFrame(rows, "id int, v array<float>").select("id", topk.quantised(F.col("v")).alias("q"))
    assert {r.id: r.q for r in found.collect()} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}


# quality rules


def test_base_measures_equal_plain_python(spark, odd):
    rng = random.Random(2)
    repeated = prose(rng, 40)
    texts = [prose(rng, 80), repeated + "\n" + repeated, "a b c a b c a b c", "# $x |\n\n# $x |\nAll rights reserved.", *ODD_TEXTS]
    measures, _ = quality_rules.screen_texts(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = collections.Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert tuple(int(measures[n][i]) for n in names) == expected, text[:40]
    assert quality_rules.screen(odd).count() == len(ODD_TEXTS) + 2


def test_bad_lines_are_removed_and_bad_documents_dropped(spark, nothing):
    rng = random.Random(3)
    good = prose(rng, 120)
    menu = " | ".join(rng.choices(WORDS, k=100))
    shouting = " ".join(w.upper() + "!!" for w in rng.choices(WORDS, k=100))
    rows = [(1, good), (2, good + "\nAll rights reserved.\n" + good.split("\n")[0]), (3, menu), (4, shouting), (5, prose(rng, 30)), (6, None)]
    docs = spark.createDataFrame([(i, t, True, 0) for i, t in rows], "doc_id long, text string, kept boolean, n_chars long")
    kept = {r.doc_id: r for r in quality_rules.keep_clean(docs, length_col="n_chars").collect()}
    assert set(kept) == {1, 2}
    assert kept[1].text == good and kept[2].text.strip() == good and kept[1].n_chars == len(good)
    assert quality_rules.keep_clean(nothing).columns == nothing.columns


def test_phrases_in_clean_prose_remove_nothing():
    rng = random.Random(11)
    mention = "Readers may log in at the desk, where the privacy policy hangs. "
    texts = [
        mention + prose(rng, 80).replace("\n", " "),
        prose(rng, 80) + "\nThe catalog in the hall shows each design in colour.\nBake the cookies until they are golden.",
    ]
    measures, cleaned = quality_rules.screen_texts(pa.array(texts))
    assert measures["kept"].all() and cleaned.to_pylist() == texts
    notices = ["Log in", "This site uses cookies.", "Click here to subscribe", "Please accept all cookies or read our cookie policy to go on to the page you want."]
    _, cleaned = quality_rules.screen_texts(pa.array([texts[0] + "\n" + "\n".join(notices)]))
    assert cleaned.to_pylist() == [texts[0] + "\n"]


def test_page_of_short_notices_is_dropped():
    phrases = ("log in", "sign up", "share this", "click here")
    notices = [f"{a}, {phrase} {b}." for phrase in phrases for a, b in zip(WORDS[:5], WORDS[6:11], strict=True)]
    measures, _ = quality_rules.screen_texts(pa.array(["\n".join(notices), prose(random.Random(12), 100) + "\n" + "\n".join(notices[:5])]))
    assert measures["n_words"][0] >= quality_rules.MIN_WORDS and not measures["base_failed"].any()
    assert measures["kept"].tolist() == [False, True]


# quotations


def test_conversations_follow_quotations(spark):
    rows = [
        (1, "Hello all"), (2, "Fine, thanks\n\nOn Monday A wrote:\n> Hello,  ALL"), (3, "And you?\n> Fine, thanks\n>> Hello all"),
        (4, "Unrelated"), (5, "Yes\n> never sent"), (6, "Hello all"), (7, "Me too\n> Hello all"), (8, None), (9, "> Unrelated"), (4, "Unrelated"), (None, "x"),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth, r.reply_to) for r in found} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (4, 0, None), 5: (5, 0, None), 6: (6, 0, None), 7: (1, 1, 1), 8: (8, 0, None), 9: (4, 1, 4),
    }
    assert {r.message_id: r.text for r in found}[2] == "Fine, thanks"
    assert [(r.conversation_id, r.depth) for r in found] == sorted((r.conversation_id, r.depth) for r in found)


def test_replies_may_quote_only_a_part(spark):
    rows = [
        (1, "Hi,\n\nthe roof leaks\nsince Monday.\n\nWho can come?\nBring a ladder."), (2, "Hi,\nlunch is at noon"),
        (3, "I can\n> Who can come?"), (4, "Which side?\n> the roof\n> leaks since Monday."), (5, "Soup?\n> Hi,\n> lunch is at noon\n> [...]"),
        (6, "Both\n> the roof leaks\n> Bring a ladder."), (7, "Not here\n> Hi,\n> this was never sent"), (8, "Now?\n> I can\n>> Who can come?"),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r.message_id: r.reply_to for r in found} == {1: None, 2: None, 3: 1, 4: 1, 5: 2, 6: 1, 7: None, 8: 3}


def test_long_reply_chain(spark):
    rows = [(i, f"message {i}" + (f"\n> message {i - 1}" if i else "")) for i in range(40)]
    found = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id) for r in found] == [(0, i, i) for i in range(40)]


# language model


def kneser_ney(texts):
    """Plain-Python probabilities of the same model."""
    seqs = [["</s>", "</s>", *(w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")), "</s>"] for t in texts]
    triples = collections.Counter(p for s in seqs for p in zip(s, s[1:], s[2:], strict=False))
    words = collections.Counter(w for s in seqs for w in s[2:])
    pairs = collections.Counter(t[1:] for t in triples)
    before = collections.Counter(p[1:] for p in pairs)

    def order(counts):
        """A function of a context, a word and the lower order's probability."""
        n = [sum(c == i for c in counts.values()) for i in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1]) if min(n) else 0
        d = [i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)] if min(n) else []
        d = (0, *d) if d and all(0 < x < i for i, x in enumerate(d, 1)) else (0, 0.5, 1.0, 1.5)
        total, left = collections.Counter(), collections.defaultdict(float)
        for key, c in counts.items():
            total[key[:-1]] += c
            left[key[:-1]] += d[min(c, 3)]

        def p(context, word, lower):
            c = counts[*context, word]
            return (c - d[min(c, 3)] + left[context] * lower) / total[context] if total[context] else lower

        return p

    p3, p2, p1 = order(triples), order(pairs), order(before)

    def p(a, b, c):
        return p3((a, b), c, p2((b,), c, p1((), c, 1 / (len(words) + 1))))

    return p, words


def test_language_model_equals_plain_python(spark, odd, nothing):
    rng = random.Random(4)
    texts = [prose(rng, rng.randint(0, 90)) for _ in range(80)]
    unseen = ["unseen words kara", "", None, texts[0]]
    docs = spark.createDataFrame(list(enumerate([*texts, *unseen])), "doc_id long, text string")
    model = ngram_lm.train(docs.where("doc_id < 80"), parts=5)
    p, words = kneser_ney(texts)
    assert model.tokens == sum(words.values()) and model.kinds == len(words)
    assert all(
        sum(p(*context, w) for w in words) + p(*context, "never seen") == pytest.approx(1)
        for context in (("kara", "lob"), ("</s>", "</s>"), ("never seen", "kara"))
    )
    for r in ngram_lm.score(docs, model, ["doc_id"]).collect():
        s = ["</s>", "</s>", *(w.lower().replace("É", "é") if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", [*texts, *unseen][r.doc_id] or "")), "</s>"]
        assert r.score == pytest.approx(sum(math.log10(p(*t)) for t in zip(s, s[1:], s[2:], strict=False)))
        base = sum(math.log10((words[w] + 0.1) / (model.tokens + 0.1 * (model.kinds + 1))) for w in s[2:])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(words[w] > 0 for w in s[2:])
    assert ngram_lm.score(odd, ngram_lm.train(odd), ["doc_id"]).count() == odd.count()
    assert ngram_lm.score(odd, ngram_lm.train(nothing), ["doc_id"]).where("n_known > 0 OR score IS NULL").count() == 0


# classifier


def test_classifier_on_held_out_documents(spark, odd, nothing):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        text = prose(rng, 60)
        rows.append((i, text if i % 3 else re.sub(r"(\w) ", r"\1## ", text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, 1), (2, None), (9999, 0)], "doc_id long, quality int")
    scores = {r.row.doc_id: r.score for r in classifier.score(docs, classifier.train(docs, labels)).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)) >= 190
    for table in (odd, nothing):
        assert classifier.score(table, classifier.train(table, labels)).where("score BETWEEN 0 AND 1").count() == table.count()


# token files


@pytest.mark.parametrize("top", [1, 2, 300, 50_000, 2**31, 2**63])
def test_packed_ids_round_trip(top, tmp_path):
    rng = np.random.default_rng(6)
    ids = rng.integers(0, top, 5000, np.uint64)
    ids[::97] //= np.uint64(max(top // 3, 1))
    for n in (0, 1, 1023, 1024, 1025, 5000):
        words, offsets, wide = token_files.pack_all(ids[:n])
        assert (token_files.unpack(words, offsets, wide, n) == ids[:n]).all()
    lengths = np.array([0, 3, 1997, 0, 3000])
    token_files.write_ids(str(tmp_path / "x"), [None, -4, 7, 7, 9], lengths, ids)
    runs = list(token_files.read_ids(str(tmp_path / "x"), 1500))
    assert [d for r in runs for d in r[0]] == [None, -4, 7, 7, 9]
    assert (np.concatenate([r[2] for r in runs]) == ids).all() and len(runs) > 1


def test_cut_texts_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    marks = [" ", " ", "\n", "\t", "\v", "\x1c", "\x7f", "\x85", "\u00a0", "\u2003", "\u3000", "\u200b", "'s", "'", ".", "7", "a", "the", "\u00e9", "\u65e5",
             "<|endoftext|>"]
    rng = np.random.default_rng(3)
    texts = [None, "", " ", "  ", "x ", *("".join(rng.choice(marks, n)) for n in rng.integers(0, 15, 5000))]
    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    whole = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    ids, lengths = token_files.CachedTokenizer(path).encode(pa.array(texts), 2)
    assert lengths.tolist() == list(map(len, whole)) and ids.tolist() == sum(whole, [])


def test_token_files_hold_the_tokenizers_ids(spark, odd, nothing):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [*ODD_TEXTS, " lead", "two  spaces\n and <|endoftext|>, don't", "tab\t x 　 y  "]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    opened = token_files.tokenizer_file(spark, path)
    start = 0
    for r in token_files.read_tokens(token_files.write_tokens(docs, opened, 2)).orderBy("doc_id").collect():
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)
    assert token_files.read_tokens(token_files.write_tokens(odd, opened, 2)).count() == odd.count()
    assert token_files.read_tokens(token_files.write_tokens(nothing, opened, 2)).count() == 0


# near-duplicates


def test_every_pair_within_the_radius_shares_a_table():
    rng = random.Random(7)
    for level in range(3):
        masks = simhash.covering_masks(4, level)
        for _ in range(2000):
            flipped = sum(1 << i for i in rng.sample(range(64), 4))
            assert any(not m & flipped for m in masks)


def groups_by_hand(prints, radius=4):
    group = {p: p for p in prints}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= radius:
                group[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


@pytest.mark.parametrize("limit", [simhash.MAX_BUCKET, 6])
def test_links_join_what_brute_force_joins(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "MAX_BUCKET", limit)
    rng = random.Random(8)
    prints = [rng.getrandbits(64) - 2**63 for _ in range(60)]
    for _ in range(240):
        flips = sum(1 << i for i in rng.sample(range(63), rng.randint(1, 6)))
        prints.append(rng.choice(prints) ^ flips)
    docs = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.group for r in simhash.fingerprint_groups(docs, 4).collect()}
    assert found == groups_by_hand(sorted(set(prints)))


def test_fingerprint_by_definition():
    text = "One two\tTHREE four five\nsix"
    words = "one two three four five six".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(3)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash.text_fingerprint(text, 4) % 2**64 == bits
    assert simhash.text_fingerprint("Two words", 4) % 2**64 == xxh64_intdigest("two words", 42)
    assert simhash.text_fingerprint(None, 4) == simhash.text_fingerprint(" \n", 4) == 0


def test_one_document_of_each_group_stays(spark, odd, nothing):
    rows = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect()}
    assert {(0, 0), (1, 0), (2, 0), (7, 7), (8, 7)} <= rows
    kept = [r.doc_id for r in simhash.drop_near_duplicates(odd).collect()]
    assert sorted(kept, key=str) == sorted([0, 3, 4, 5, 6, 7, None], key=str)
    assert simhash.near_duplicate_groups(nothing).count() == simhash.drop_near_duplicates(nothing).count() == 0


# mix


def test_mix_reaches_its_targets(spark, odd, nothing):
    rng = random.Random(9)
    sizes = {"a": 300, "b": 900, "c": 1500, None: 600}
    rows = [(i * 4 + j, "w " * rng.randint(1, 9), None, s, None) for j, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = documents(spark, rows)
    plan = mixing.mixing_plan(docs).toPandas()
    assert plan.equals(mixing.mixing_plan(docs).toPandas())
    total = plan["size"].sum()
    by = plan.assign(taken=plan["size"] * plan.copies, source=plan.doc_id % 4).groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert by.target.sum() == pytest.approx(1.5 * total) and (by.target <= 2 * by["size"] + 1e-6).all() and plan.copies.max() <= 2
    assert by.target[0] == 2 * by["size"][0]  # the smallest source with the largest weight is full
    assert (abs(by.taken - by.target) < 0.1 * by.target).all()
    assert mixing.mix(docs).count() == plan.copies.sum() and mixing.mix(docs).columns == docs.columns
    assert mixing.mixing_plan(odd).count() == odd.count() and mixing.mixing_plan(nothing).count() == mixing.mix(nothing).count() == 0


def test_columns_may_have_any_name(spark):
    rows = [(i, "one two three four five", "s", i, i, i, i) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Rate int, copies int, fingerprint int, row int")
    assert all(r.Rate == r.copies == r.doc_id for r in mixing.mix(docs).collect())
    assert [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()] == rows[:1]
    named = docs.withColumnRenamed("Rate", "text_")
    assert ngram_lm.score(named, ngram_lm.train(docs), ["text_"]).count() == 6


def test_counts_keep_their_values_at_any_size(tmp_path):
    for top in (3, 254, 255, 256, 1 << 16, 1 << 32, 1 << 40):
        counts, path = np.array([top + 1, 0, 1, top]), str(tmp_path / str(top))
        write_file(path, [ngram_lm._narrow(counts)])
        found = ngram_lm.Counts(path, 4)
        assert found[:].tolist() == counts.tolist() and found[np.array([3, 3, 1, 0])].tolist() == [top, top, 0, top + 1]


# BPE


def test_pieces_of_long_texts_give_the_ids_of_whole_texts(spark, odd, nothing):
    ranks = bpe.Ranks(spark, tokenizer("byte_bpe_50k.tiktoken"))
    whole = ranks.open()
    rng = random.Random(10)
    texts = [prose(rng, 400), "don't  stop \n\n " * 90, "a" * 700, "one " * 60 + "b" * 300 + " two" * 60, "日本語 テキスト! " * 60, "x" * 100, " " * 500, None, ""]
    docs = documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)])
    found = {r.doc_id: r.ids for r in bpe.encode(docs, ranks, chunk=100, overlap=30).collect()}
    assert found == {i: whole.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert all(bpe.decode(found[i], whole).decode() == (t or "") for i, t in enumerate(texts))
    assert bpe.encode(odd, ranks).count() == odd.count() and bpe.encode(nothing, ranks).count() == 0


@pytest.mark.parametrize("gap", ["\n\n", "\n\n\n", "  ", " \n\t"])
def test_chunk_may_start_inside_a_paragraph_break(spark, gap):
    ranks = bpe.Ranks(spark, tokenizer("byte_bpe_50k.tiktoken"))
    text = ("one, two. " * 10)[:99] + gap + "Three, four. " * 12  # the second chunk starts after the gap's first character
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert bpe.encode(docs, ranks, chunk=100, overlap=30).first().ids == ranks.open().encode_ordinary(text)


# WARC


def test_archives_round_trip(spark):
    rows = [(5, "http://a.example/", "<p>same"), (3, "http://b.example/", "<p>same"), (4, None, None), (8, "http://c.example/", ""), (9, "u\r\nv", "é" * 50_000), (9, "u\r\nv", "é" * 50_000), (None, "x", "<p>same"), (None, "y", "alone")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int")
    manifest = warc.write_archives(pages, max_bytes=300)
    found = warc.read_archives(manifest).collect()
    assert len(found) == len(rows)
    kinds = sorted(((r.page_id, r.record_type, r.refers_to) for r in found), key=str)
    assert kinds == sorted([(5, "revisit", 3), (3, "response", None), (4, "response", None), (8, "revisit", 4), (9, "response", None), (9, "response", None), (None, "revisit", 3), (None, "response", None)], key=str)
    texts = {r[0]: r[2] or "" for r in rows}
    for r in found:
        if r.page_id is not None:
            data = texts[r.page_id].encode()
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == data
    again = warc.write_archives(pages, max_bytes=300)
    assert {r.sha1 for r in again.collect()} == {r.sha1 for r in manifest.collect()}
    assert warc.read_archives(warc.write_archives(pages, min_revisit_bytes=100)).where("record_type = 'revisit'").count() == 0
    assert warc.read_archives(warc.write_archives(pages.where("false"))).count() == 0


def test_code_and_tables_stay_whole():
    # A made-up article around a function, a table and a menu.
    article = prose(random.Random(3), 160)
    code = "function all(items) {\n  items.forEach(function (item) {\n    show(item.name, item.size);\n    update(r);\n  });\n}\n\nfunction one(r) {\n    update(r);\n}"
    table = "| name | size | when |\n|---|---|---|\n| a | 1 | 2 |\n| b | 2 | 3 |"
    menu = "Home | News | About | Contact | Sign in"
    texts = [f"{article}\n{code}\n{table}\nThe end.", f"{article}\n{menu}\nThe end.", f"{menu}\n" * 20]
    measures, cleaned = quality_rules.screen_texts(pa.array(texts))
    assert measures["kept"].tolist() == [True, True, False]
    assert cleaned.to_pylist()[:2] == [texts[0], f"{article}\nThe end."]


def test_byte_bpe_takes_any_run_of_white_space(spark):
    ranks = bpe.Ranks(spark, tokenizer("byte_bpe_50k.tiktoken"))
    text = "one" + " " * 1_100_000 + "two"
    ids = bpe.encode(documents(spark, [(1, text, None, None, 0)]), ranks).first().ids
    encoding = ranks.open()
    parts = [m.group().encode() for m in regex.finditer(bpe.SPLIT_PATTERN, text)]
    assert ids == [i for part in parts for i in encoding._encode_single_piece(part)]
    assert bpe.decode(ids, encoding) == text.encode()


def test_replies_follow_all_quoted_levels(spark):
    # Two made-up conversations that share short messages, and texts that only look like quotations.
    def chain(first: int, *texts: str) -> list[tuple]:
        return [(first + i, "\n".join([t, *(">" * (i - j) + " " + texts[j] for j in range(i - 1, -1, -1))])) for i, t in enumerate(texts)]

    rows = chain(1, "Where is the hammer?", "In the shed", "Thanks") + chain(11, "Where is the saw?", "In the shed", "Thanks", "Bye")
    rows += [(20, "On the wall somebody wrote:\nKilroy"), (21, "Try this\n>>> print(1)"), (22, "Yes\nOn Monday the third Ann\nLee wrote:\n> Where is the saw?")]
    found = {r.message_id: (r.reply_to, r.text) for r in quotes.conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r for i, (r, _) in found.items()} == {1: None, 2: 1, 3: 2, 11: None, 12: 11, 13: 12, 14: 13, 20: None, 21: None, 22: 11}
    assert (found[14][1], found[20][1], found[21][1], found[22][1]) == ("Bye", rows[7][1], rows[8][1], "Yes")
