"""Quality rules for texts that repeat themselves, from suffix arrays over their words.

The suffixes of a text's words are sorted by prefix doubling. Neighbours in that order share the
longest prefixes, so the longest common prefix with either neighbour is the longest run from a word
that the text holds twice: these runs are its maximal repeats. Their spans are united, and a text
fails if they cover too much of it or if one repeat is too long. Many texts are sorted at once;
words of different texts never compare equal.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sensorfield.llm.texts import keep_texts, measure_texts

MIN_WORDS = 50
#: Length of the word windows that the base rule counts, and the share of words in them that fails, in percent.
WINDOW, MAX_WINDOW_PERCENT = 3, 50
#: Repeats of so many words count for the method's limits: their covered share, and the longest one's.
MIN_REPEAT, MAX_COVERED, MAX_LONGEST = 5, 0.5, 0.3
BLANKS, SYMBOLS = " \t\n\v\f\r", "#*$%&|<>"

COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "covered_words", "longest_repeat")
SCHEMA = StructType([*(StructField(c, LongType()) for c in COLUMNS),
                     *(StructField(c, BooleanType()) for c in ("base_failed", "kept"))])


def _starts(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups start and how many members they have, from marks on their first members."""
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run from it that also starts elsewhere."""
    size = len(symbols)
    if size < 2:
        return np.zeros(size, np.int64)
    order = np.argsort(symbols, kind="stable")
    ordered = symbols[order]
    starts, sizes = _starts(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    rank = np.full(size + 1, -1, np.int32)
    rank[order] = np.repeat(starts, sizes)
    slots = np.flatnonzero(np.repeat(sizes > 1, sizes))
    paired = slots[rank[order[slots]] != slots]
    ranks, step = [rank], 1
    while len(slots):
        own = order[slots]
        after = rank[np.minimum(own + step, size)]
        again = np.lexsort((after, rank[own]))
        own, after = own[again], after[again]
        group = rank[own]
        starts, sizes = _starts(np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])]))
        order[slots] = own
        rank = rank.copy()
        rank[own] = np.repeat(slots[starts], sizes)
        slots = slots[np.repeat(sizes > 1, sizes)]
        ranks.append(rank)
        step *= 2
    left, right = order[paired - 1], order[paired]
    common = np.zeros(len(paired), np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][np.minimum(left + common, size)] == ranks[level][np.minimum(right + common, size)]
        common[same] += 1 << level
    longest = np.zeros(size, np.int64)
    longest[right] = common
    longest[left] = np.maximum(longest[left], common)
    return longest


def covered(longest: np.ndarray, least: int, most: int | None = None) -> np.ndarray:
    """Words inside the united spans of repeats of ``least`` words or more, each cut to ``most`` words."""
    at = np.flatnonzero(longest >= least)
    ends = at + (longest[at] if most is None else most)
    return np.cumsum(np.bincount(at, minlength=len(longest) + 1) - np.bincount(ends, minlength=len(longest) + 1))[:-1] > 0


def duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return len(lines) - len(set(lines))


def measure(texts: list[str]) -> list[list]:
    """Values of ``SCHEMA`` for every text."""
    words = [text.encode().split() for text in texts]
    sizes = np.array([*map(len, words)], np.int64)
    ends = np.cumsum(sizes)
    hashes = np.fromiter((hash(w) for own in words for w in own), np.int64, int(ends[-1]) if len(ends) else 0)
    text_mark = np.repeat(np.arange(len(texts), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), sizes)
    longest = longest_repeats(hashes.view(np.uint64) + text_mark)

    def total(marks: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[ends] - sums[ends - sizes]

    repeat_words = total(covered(longest, WINDOW, WINDOW))
    covered_words = total(covered(longest, MIN_REPEAT))
    most = np.array([longest[b - n:b].max(initial=0) for n, b in zip(sizes.tolist(), ends.tolist())], np.int64)
    failed = (sizes < MIN_WORDS) | (100 * repeat_words > MAX_WINDOW_PERCENT * sizes)
    kept = ~failed & (covered_words <= MAX_COVERED * sizes) & (most <= MAX_LONGEST * sizes)
    return [sizes, [len(t) - sum(map(t.count, BLANKS)) for t in texts], [sum(map(t.count, SYMBOLS)) for t in texts],
            [*map(duplicate_lines, texts)], repeat_words, covered_words, most, failed, kept]


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and the columns of ``SCHEMA`` over its whole text.

    Null and empty texts have no words and fail. Repeated rows stay; a null id is kept.
    """
    return measure_texts(docs, id_col, text_col, SCHEMA, lambda: measure)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged."""
    return keep_texts(docs, text_col, lambda: lambda texts: measure(texts)[-1])
