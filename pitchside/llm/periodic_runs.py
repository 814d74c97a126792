"""Finding stretches of a text that say the same words over and over.

The suffixes of a text's words are sorted.  Suffixes that share a long
beginning are united first, then those that share less and less, as in
Kruskal's algorithm, and each class keeps its positions in order.  Two
positions that become neighbours in a class while they share more words than
lie between them mark a repetition with their distance as its period.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts

LEAST_WORDS = 6
LEAST_TIMES = 4


def shared_beginnings(words: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of the suffixes of each text, with the number of words they share, if at least ``least``.

    ``words`` numbers the words of some texts, and ``ends`` tells for each
    where its text ends.  Suffixes are ordered by twice as many words in each
    step; only those still alike take part.
    """
    size = len(words)
    rank, levels, width = np.zeros(size, np.int64), [], 1
    # All suffixes begin as one class; the first step tells them apart by text and first word.
    alike, second = np.arange(size), ends * (words.max(initial=0) + 1) + words
    while len(alike):
        key = np.argsort(rank[alike] * (second.max() + 2) + second)
        alike, second = alike[key], second[key]
        old = np.concatenate([[True], np.diff(rank[alike]) != 0])
        new = old | np.concatenate([[True], np.diff(second) != 0])
        place = np.arange(len(alike))
        first = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[alike] += first - np.maximum.accumulate(np.where(old, place, 0))
        levels.append(rank)
        alike = alike[~(new & np.append(new[1:], True))]
        after = alike + width
        second = np.where(after < ends[alike], rank[np.minimum(after, size - 1)], -1)
        width *= 2
    order = np.argsort(rank)
    left, right = order[:-1], order[1:]
    # Only neighbours that share the longest power of two up to ``least`` can share ``least``.
    near = levels[min(least.bit_length(), len(levels)) - 1] if levels else rank
    same = near[left] == near[right]
    left, right = left[same], right[same]
    shared = np.zeros(len(left), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left + shared, right + shared
        inside = (a < ends[left]) & (b < ends[right])
        same = inside & (levels[level][np.where(inside, a, 0)] == levels[level][np.where(inside, b, 0)])
        shared += same << level
    enough = shared >= least
    return left[enough], right[enough], shared[enough]


def repetitions(words: np.ndarray, ends: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch that repeats its first ``period`` words, sorted.

    It has at least ``least_words`` words and ``least_times`` (two or more)
    times its period, the smallest one it has.
    """
    # A stretch of n words with period p shares n - p words with itself p words on.
    least = max(1, -(-least_words * (least_times - 1) // least_times))
    left, right, shared = shared_beginnings(words, ends, least)
    order = np.argsort(-shared, kind="stable")
    known = words.tolist()
    own: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    found = []
    for i, j, length in zip(left[order].tolist(), right[order].tolist(), shared[order].tolist(), strict=True):
        a, b = own.setdefault(i, i), own.setdefault(j, j)
        large, small = classes.setdefault(a, [i]), classes.setdefault(b, [j])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        if len(small) < 16:
            for x in small:
                insort(large, x)
        else:
            large.extend(small)
            large.sort()
        for x in small:
            at = bisect_left(large, x)
            for y in large[max(at - 1, 0):at + 2]:
                low, period = min(x, y), abs(x - y)
                # Neighbours of one class were so before.
                if own[y] == b or length < (least_times - 1) * period or length + period < least_words:
                    continue
                # Only the leftmost start of a stretch counts; those after it mark the same one.
                if low == 0 or ends[low - 1] != ends[low] or known[low - 1] != known[low + period - 1]:
                    found.append((low, length + period, period))
        for x in small:
            own[x] = a
        del classes[b]
    return sorted(found)


def _collapse(least_words: int, least_times: int):
    def collapse(texts):
        words = [(text or b"").split() for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        lasts = np.cumsum(sizes)
        known: dict[bytes, int] = {}
        numbers = np.array([known.setdefault(w, len(known)) for text in words for w in text], np.int64)
        runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for start, length, period in repetitions(numbers, np.repeat(lasts, sizes), least_words, least_times):
            text = int(np.searchsorted(lasts, start, "right"))
            runs[text].append((start - int(lasts[text] - sizes[text]), length, period))
        kept = []
        for text, found in zip(words, runs, strict=True):
            if found:
                said = np.zeros(len(text), bool)
                for start, length, period in found:
                    said[start + period:start + length] = True
                text = [text[i] for i in np.flatnonzero(~said).tolist()]
            kept.append(b" ".join(text).decode("utf-8", "replace"))
        return [
            sizes.tolist(), [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs], kept,
        ]

    return lambda: collapse


def collapse_repetitions(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Each document's repetitive stretches, and its text with each of them said once.

    ``runs`` lists start (in words, from 0), length and period of every longest
    stretch of at least ``least_words`` words that says its first ``period``
    words ``least_times`` times or more, the last time perhaps in part.
    ``collapsed`` has the other words and the first ``period`` of each stretch,
    with single spaces.  White space parts words.  A null text counts as empty:
    no runs and an empty text.  Repeated rows stay, and an empty table gives no row.
    """
    columns = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_texts(docs, columns, _collapse(least_words, least_times))


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of repetitive stretches, the longest one, and checksums of all and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repetitions(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        "n_words",
    )
