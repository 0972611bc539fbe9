"""Line-first quality rules: clean each text line by line, then drop texts that lose too much.

Three rules look at every line with a word in it:

* punctuation: more than 1.5 punctuation characters per word, as in ``!!`` or
  ``###`` after every word;
* navigation: menu separators such as ``|`` make up a fifth of at least five words;
* boilerplate: a licence, cookie, login or sharing phrase for every twelve words
  or fewer, or a line that the text has already had. A long paragraph that
  mentions such a phrase stays.

Program code and tables break these rules by nature, so they stay whole: fenced
code, runs of lines that mostly end or call as code does, and runs of lines
with ``|`` that have a separator row, outer marks or equal numbers of cells.

Other lines that fail are removed. A text is kept if it passes the base rules (50
words or more, at most half of them in repeated three-word windows) and its
failed lines hold at most 30 % of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.llm.text import LINES, WORDS, mix, rows_of, slices, span_hashes, utf8, word_spans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOSS = 0.3
WORDS_PER_PHRASE = 12

BOILERPLATE = (
    r"(?i)(?:^|[^\pL\pN])(?:all rights reserved|licensed under|released under the|terms of (?:use|service)|privacy policy"
    r"|(?:we|site|website|page) uses? cookies|(?:accept|allow|reject|manage|our) (?:all )?cookies|use of cookies"
    r"|cookie (?:policy|notice|settings|preferences)|enable (?:javascript|cookies)|sign (?:in|up)|log in|subscribe|click here"
    r"|share (?:this|on)|back to top|read more)\b"
)
MENU_MARKS = ("|", "/", ">", "»", "·", "•", "›", "::", "||")

FENCE = r"^\s*(?:```|~~~)"
CODE = r"(?:[;{}]|\*/)\s*$|^\s*(?://|/\*|#include\b|</?\w+[^<>]*>\s*$|[)\]}]+[;,]?\s*$)|[\pL\pN_]\(.*\)\s*[:;,{]?\s*$"
INDENTED = r"^(?:\t| {2,})\s*\S"
SEPARATOR_ROW = r"^[\s|:+=-]*-{2,}[\s|:+=-]*$"
OUTER_MARKS = r"^\s*\|.*\|\s*$"

_CHARS = (WORDS > 0) & ((np.arange(256) & 0xC0) != 0x80)  # first byte of each character in a word
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "words_removed long, base_failed boolean, kept boolean"
)


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags are set between each edge and the next."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[edges])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    _, first, back, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return counts[back] > 1, again


def _marks() -> np.ndarray:
    data, bounds = utf8(pa.array(MENU_MARKS))
    return span_hashes(data, bounds[:-1], bounds[1:])


def _in_runs(member: np.ndarray, text: np.ndarray, accept: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Members of those runs of neighbouring member lines that ``accept`` takes by their first line and size."""
    if not len(member):
        return member
    first = np.flatnonzero(np.concatenate(([True], (member[1:] != member[:-1]) | (text[1:] != text[:-1]))))
    sizes = np.diff(np.append(first, len(member)))
    return member & np.repeat(accept(first, sizes), sizes)


def whole_blocks(lines: pa.Array, text: np.ndarray) -> np.ndarray:
    """Which lines belong to program code or a table; ``text`` tells the text of each line. Blank lines are left out before."""

    def has(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    fences = has(FENCE)
    before = np.cumsum(fences) - fences
    start, back = np.unique(text, return_index=True, return_inverse=True)[1:]
    fenced = fences | ((before - before[start][back]) % 2 == 1)
    fenced &= np.bincount(back, fences)[back] % 2 == 0  # an unclosed fence opens nothing
    code = has(CODE)
    runs = _in_runs(code | has(INDENTED), text, lambda first, n: (n > 1) & (2 * np.add.reduceat(code.astype(np.int64), first) >= n))
    marks = pc.count_substring(lines, "|").to_numpy(zero_copy_only=False)
    separator, outer = has(SEPARATOR_ROW), has(OUTER_MARKS)

    def is_table(first: np.ndarray, n: np.ndarray) -> np.ndarray:
        same = np.maximum.reduceat(marks, first) == np.minimum.reduceat(marks, first)
        return (n > 1) & (np.logical_or.reduceat(separator, first) | np.logical_and.reduceat(outer, first) | (same & (n > 2)))

    return fenced | runs | _in_runs(marks > 0, text, is_table)


def screen_texts(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The measures and verdict of each text, and the texts without their failed lines."""
    data, bounds = utf8(texts)
    starts, ends = word_spans(data, bounds)
    first = rows_of(starts, bounds)
    n_words = np.diff(first)
    hashes = span_hashes(data, starts, ends)
    row = np.repeat(np.arange(len(texts)), n_words).astype(np.uint64)

    # Three-word windows inside one text that occur twice or more, and the words they cover.
    if len(hashes) > 2:
        windows = mix(mix(mix(hashes[:-2] + row[:-2]) + hashes[1:-1]) + hashes[2:])
        repeated = np.zeros(len(hashes), bool)
        inside = np.flatnonzero(row[:-2] == row[2:])
        found = inside[_repeats(windows[inside])[0]]
        for i in range(3):
            repeated[found + i] = True
    else:
        repeated = np.zeros(len(hashes), bool)
    n_repeat = _sums(repeated, first)

    line_starts, line_ends = word_spans(data, bounds, LINES)
    from_word, to_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    words = to_word - from_word
    line_row = np.searchsorted(bounds, line_starts, "right") - 1
    line_keys = mix(span_hashes(data, line_starts, line_ends) + line_row.astype(np.uint64))
    seen = np.zeros(len(words), bool)
    seen[words > 0] = _repeats(line_keys[words > 0])[1]

    def per_line(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[b] - sums[a]

    punctuation = per_line(_PUNCTUATION[data], line_starts, line_ends) > 1.5 * words
    marks = per_line(np.isin(hashes, _marks()), from_word, to_word)
    navigation = (words >= 5) & (5 * marks >= words)
    if len(line_starts):
        offsets = pa.py_buffer(np.append(line_starts, line_ends[-1]).astype(np.int64))
        lines = pa.Array.from_buffers(pa.large_string(), len(line_starts), [None, offsets, pa.py_buffer(data)])
        phrases = pc.count_substring_regex(lines, BOILERPLATE).to_numpy(zero_copy_only=False)
    else:
        phrases = np.empty(0, np.int64)
    boilerplate = (phrases > 0) & (words <= WORDS_PER_PHRASE * phrases)
    failed = (words > 0) & (punctuation | navigation | boilerplate | seen)
    if failed.any():
        near = np.flatnonzero((words > 0) & np.isin(line_row, line_row[failed]))
        failed[near[whole_blocks(lines.take(pa.array(near)), line_row[near])]] = False
    removed = np.bincount(line_row[failed], words[failed], len(texts)).astype(np.int64)

    base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    measures = {
        "n_words": n_words,
        "word_chars": _sums(_CHARS[data], bounds),
        "n_symbols": _sums(_SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_row[seen], minlength=len(texts)),
        "n_repeat_words": n_repeat,
        "words_removed": removed,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed <= MAX_LOSS * n_words),
    }
    return measures, _without(texts, data, bounds, line_starts[failed], line_ends[failed])


def _without(texts: pa.Array, data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts without the given lines and their line breaks."""
    if not len(starts):
        return texts
    drop = np.zeros(len(data) + 1, np.int8)
    stop = np.minimum(ends + 1, bounds[np.searchsorted(bounds, starts, "right")])
    np.add.at(drop, starts, 1)
    np.add.at(drop, stop, -1)
    keep = np.cumsum(drop[:-1], dtype=np.int8) == 0
    offsets = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[bounds]
    cleaned = pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])]
    )
    return pc.if_else(texts.is_valid(), cleaned, pa.scalar(None, pa.large_string())).cast(texts.type)


def screen(docs: DataFrame, text_col: str = "text", cleaned: bool = False) -> DataFrame:
    """Measures and verdict of every row, beside the row itself as the struct ``row``.

    With ``cleaned`` the column ``cleaned`` has the text without its failed
    lines. Columns of ``docs`` may have any names, as they stay inside ``row``.
    A null text has no words, is not kept and stays null. Repeated rows are
    judged alike; an empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if cleaned or c != text_col])
    source = docs.select(row.alias("row"), F.col(text_col).alias("text"))
    schema = f"row {source.schema['row'].dataType.simpleString()}, {MEASURES}" + ", cleaned string" * cleaned

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                measures, texts = screen_texts(rows.column("text"))
                columns = {"row": rows.column("row")} | {k: pa.array(v) for k, v in measures.items()}
                yield pa.RecordBatch.from_pydict(columns | ({"cleaned": texts} if cleaned else {}))

    return source.mapInArrow(run, schema)


def keep_clean(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The kept rows with their failed lines removed; ``length_col``, if any, is set to the new length."""
    row = F.col("row").withField(f"`{text_col}`", F.col("cleaned"))
    if length_col:
        row = row.withField(f"`{length_col}`", F.length("cleaned").cast(docs.schema[length_col].dataType))
    return screen(docs, text_col, cleaned=True).where("kept").select(row.alias("row")).select("row.*")
