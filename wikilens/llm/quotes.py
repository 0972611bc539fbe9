"""Rebuild conversations from messages that quote what they answer.

Each message is split by quote depth (the number of leading ``>``). The text at
a depth is a passage: lower-cased, with everything but letters and digits
reduced to single spaces, and hashed. A message answers the one whose own text is
its first quoted passage. If several have that text, the one counts whose own
quotations agree with the further passages over the most levels, then the
one with the smallest id.

Many replies quote only a part. If no message has the whole passage, each of its
lines and paragraphs counts its words for the first message that has it among
its own. The message with the most words is answered, if it has at least half of them.
Only earlier messages (smaller ids) are answered, so replies form trees.

A conversation's texts lack the quotations that were linked and the lines that
introduce them. Whatever else begins with ``>`` stays.

Conversations are the trees. Each message's root and depth come from pointer
doubling, in as many rounds as the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize

ATTRIBUTION = r"^\s*(On|Am|Le|El) .*(wrote|schrieb.*|a écrit|escribió)\s*:\s*$"
ATTRIBUTION_START = r"^\s*(On|Am|Le|El) .*[^:\s]\s*$"
INTRODUCES = -1  # depth of a line that introduces a quotation


def _quoted_lines(text: Column) -> Column:
    """Each line's quote depth, its text without the quote marks, and the line as it is."""

    def line(value: Column) -> Column:
        marks = F.regexp_extract(value, r"^((?:[ \t]*>)*)", 1)
        return F.struct(
            F.length(F.regexp_replace(marks, "[^>]", "")).alias("depth"),
            F.regexp_replace(value, r"^(?:[ \t]*>)+ ?", "").alias("text"),
            value.alias("raw"),
        )

    return F.transform(F.split(text, r"\r?\n"), line)


def _introduced(lines: str) -> Column:
    """The lines, those marked that introduce a deeper quotation right after them, on one line or on two."""

    def at(place: Column) -> Column:
        return F.get(lines, place)

    def deeper(line: Column, place: Column) -> Column:
        following = F.when(F.trim(at(place)["text"]) == "", at(place + 1)).otherwise(at(place))
        return F.coalesce(following["depth"] > line["depth"], F.lit(False))

    def mark(line: Column, i: Column) -> Column:
        before, after = at(F.when(i > 0, i - 1)), at(i + 1)
        whole = line["text"].rlike(ATTRIBUTION) & deeper(line, i + 1)
        first = line["text"].rlike(ATTRIBUTION_START) & F.concat_ws(" ", line["text"], after["text"]).rlike(ATTRIBUTION) & deeper(line, i + 2)
        last = before["text"].rlike(ATTRIBUTION_START) & F.concat_ws(" ", before["text"], line["text"]).rlike(ATTRIBUTION) & deeper(line, i + 1)
        same = (before["depth"] == line["depth"]) & last
        found = whole | ((after["depth"] == line["depth"]) & first) | same
        return line.withField("depth", F.when(F.coalesce(found, F.lit(False)), INTRODUCES).otherwise(line["depth"]))

    return F.transform(lines, mark)


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _parts(passage: Column) -> Column:
    """Hash and number of words of each distinct line and paragraph."""
    parts = F.transform(F.concat(F.split(passage, r"\n\s*\n"), F.split(passage, r"\n")), _plain)
    return F.transform(
        F.filter(F.array_distinct(parts), lambda p: p != ""),
        lambda p: F.struct(F.xxhash64(p).alias("key"), F.size(F.split(p, " ")).alias("words")),
    )


def parse(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``(message_id, text, raw, passages, ...)``: a message without and with its quotations, and its passages by depth.

    ``own`` tells whether the first passage is the message's own. ``own_parts`` and
    ``quoted_parts`` are the parts of that and of the first quoted passage.
    ``text`` lacks the quotations from the first depth on that follow each other
    without a gap; a passage beyond a gap, such as a code line after ``>>>``, stays.
    """
    # A null text counts as empty; of repeated ids, the least text stays.
    texts = messages.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("message_id")).agg(
        F.coalesce(F.min(text_col), F.lit("")).alias("raw")
    )
    lines = texts.select("message_id", "raw", _quoted_lines(F.col("raw")).alias("lines")).select(
        "message_id", "raw", _introduced("lines").alias("lines")
    )
    levels = F.array_sort(F.array_distinct(F.filter(F.col("lines.depth"), lambda d: d >= 0)))

    def at(depth: Column) -> Column:
        return F.array_join(F.transform(F.filter("lines", lambda x: x["depth"] == depth), lambda x: x["text"]), "\n")

    quoted = F.filter("levels", lambda d: d > 0)
    without_gap = F.filter(F.transform(quoted, lambda d, i: F.when(d == F.get(quoted, F.lit(0)) + i, d)), lambda d: d.isNotNull())
    kept = F.filter("lines", lambda x: (x["depth"] != INTRODUCES) & ~F.array_contains(without_gap, x["depth"]))
    split = lines.withColumn("levels", levels).select(
        "message_id", "raw", F.array_join(F.transform(kept, lambda x: x["raw"]), "\n").alias("text"), at(F.lit(0)).alias("own_text"),
        F.transform("levels", at).alias("by_depth"),
    ).withColumn("by_depth", F.filter("by_depth", lambda p: _plain(p) != "")).withColumn("own", _plain(F.col("own_text")) != "")
    trimmed = [F.trim(F.col(c), F.lit(" \t\r\n")).alias(c) for c in ("text", "raw")]
    return split.select(
        "message_id", *trimmed, F.transform("by_depth", _plain).alias("passages"), "own",
        F.when(F.col("own"), _parts(F.get("by_depth", F.lit(0)))).alias("own_parts"),
        _parts(F.get("by_depth", F.col("own").cast("int"))).alias("quoted_parts"),
    )


def _chains(passages: Column) -> Column:
    """For each number of levels, the hash of so many passages from the first on."""
    return F.transform(passages, lambda _, i: F.struct((i + 1).alias("levels"), F.xxhash64(F.slice(passages, F.lit(1), i + 1)).alias("key")))


def replies(parsed: DataFrame) -> DataFrame:
    """``(message_id, reply_to)`` for every message; ``reply_to`` is null where nothing earlier is quoted."""
    quoted = F.when(F.col("own"), F.slice("passages", F.lit(2), F.greatest(F.size("passages"), F.lit(1)))).otherwise(F.col("passages"))
    keys = materialize(
        parsed.select("message_id", "own", "passages", quoted.alias("quoted")).select(
            "message_id", F.when(F.col("own"), _chains(F.col("passages"))).alias("chains"), _chains(F.col("quoted")).alias("quoted_chains")
        ),
        "quotes",
    )
    # One row per chain however many messages have it.
    owners = keys.select("message_id", F.inline("chains")).groupBy("levels", "key").agg(F.min("message_id").alias("owner"))
    whole = materialize(
        keys.select("message_id", F.inline("quoted_chains")).join(owners, ["levels", "key"]).where("owner < message_id")
        .groupBy("message_id").agg(F.max_by("owner", "levels").alias("by_whole")),
        "whole-quotes",
    )
    by_part = _partly_quoted(parsed, parsed.join(whole, "message_id", "left_anti"))
    return (
        parsed.select("message_id").join(whole, "message_id", "left").join(by_part, "message_id", "left")
        .select("message_id", F.coalesce("by_whole", "by_part").alias("reply_to"))
    )


def _partly_quoted(parsed: DataFrame, quoting: DataFrame) -> DataFrame:
    """``(message_id, by_part)``: the earlier message that has most of what each ``quoting`` message quotes."""
    # One row per part however many messages have it.
    owners = parsed.select("message_id", F.explode("own_parts.key").alias("key")).groupBy("key").agg(F.min("message_id").alias("by_part"))
    total = F.aggregate("quoted_parts", F.lit(0), lambda n, part: n + part["words"])
    parts = quoting.select("message_id", total.alias("total"), F.inline("quoted_parts"))
    found = parts.join(owners, "key").where("by_part < message_id").groupBy("message_id", "total", "by_part").agg(F.sum("words").alias("words"))
    most = F.min(F.struct((-F.col("words")).alias("less"), "by_part"))
    return found.where("2 * words >= total").groupBy("message_id").agg(most.alias("most")).select("message_id", "most.by_part")


def conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """``(conversation_id, depth, message_id, reply_to, text)`` in reply order, linked quotations removed.

    A conversation is named by its first message; a message without a known
    original starts one. Messages with a null id cannot be placed and are left
    out; other columns are ignored; an empty table gives an empty result.
    """
    parsed = materialize(parse(messages, id_col, text_col), "messages")
    links = materialize(replies(parsed), "replies")
    # Every message points upwards: to its original, or, at the top, to itself.
    places = links.select(
        "message_id", F.coalesce("reply_to", "message_id").alias("up"), F.col("reply_to").isNotNull().cast("int").alias("depth")
    )
    placed, moving = places.where("depth = 0"), places.where("depth > 0")
    while not moving.isEmpty():
        above = placed.unionByName(moving).select(F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        moved = materialize(
            moving.join(above, "up").select("message_id", F.col("top").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "more"),
            "places",
        )
        # What points to the top of its conversation is done and moves no more.
        placed = placed.unionByName(moved.where("more = 0").drop("more"))
        moving = moved.where("more > 0").drop("more")
    return (
        parsed.join(links, "message_id")
        .withColumn("text", F.when(F.col("reply_to").isNull(), F.col("raw")).otherwise(F.col("text")))
        .join(placed.select("message_id", F.col("up").alias("conversation_id"), "depth"), "message_id")
        .select("conversation_id", "depth", "message_id", "reply_to", "text")
        .orderBy("conversation_id", "depth", "message_id")
    )
