"""Keeping documents that look like ordinary text.

Simple rules reject very short and very repetitive texts.  Beyond them, an
isolation forest over each text's rule statistics measures how few random
splits set a document apart; the length that marks a reject is calibrated on
labelled documents.  Every labelled document counts for the trees and for that
length: each level of all trees is one pass over their statistics, and only the
ranges of the nodes reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts, stored
from pitchside.sources.tables import read_table

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

TREES = 100
TREE_DEPTH = 8
# Anomalies are rounded to so many decimals, so that those of any number of documents can be counted by value.
ANOMALY_DECIMALS = 4
# Bad documents, as a share of them, that must be caught for each share of good ones lost.
GOOD_WEIGHT = 20
DAMPING_WORDS = 50

SPACE = b" \t\n\x0b\x0c\r"
UPPER = bytes(range(0x41, 0x5B))
MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
CONTINUATION = bytes(range(0x80, 0xC0))
MIX = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes]) -> int:
    """Words in runs of ``WINDOW`` words that occur at least twice in the text."""
    runs = len(words) - WINDOW + 1
    if runs < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    ids = ids ^ (ids >> np.uint64(29))
    keys = np.zeros(runs, np.uint64)
    for k in range(WINDOW):
        keys += ids[k:k + runs] * MIX[k]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[tuple[int, ...], tuple[float, ...]]:
    """The counts reported for a text, and the statistics that the forest splits on."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, size = len(words), len(text)
    chars = len(text.translate(None, SPACE + CONTINUATION))
    symbols = size - len(text.translate(None, SYMBOLS))
    dup_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    # Repeated lines and runs are left to the simple rules.  Shares are damped, so that a short text with one odd line or word does not look extreme.
    some, full = n + DAMPING_WORDS, chars + 5 * DAMPING_WORDS
    stats = (
        (chars + 5 * DAMPING_WORDS) / some,
        symbols / some,
        sum(map(eq, words, words[1:])) / some,
        (size - len(text.translate(None, UPPER))) / full,
        (size - len(text.translate(None, MARKS))) / full,
    )
    return (n, chars, symbols, dup_lines, repeated), stats


def fails_rules(counts: tuple[int, ...]) -> bool:
    """Whether a text is too short or repeats itself too much."""
    return counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_PERCENT * counts[0]


def expected_path(n: int) -> float:
    """Mean depth at which a random search tree of ``n`` rows ends."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class IsolationForest:
    """Trees of random splits, stored as arrays with one row per tree.

    The children of node ``n`` are ``2 n + 1`` and ``2 n + 2``; a leaf leads to itself.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    length: np.ndarray
    depth: int = 0
    usual: float = 1.0

    @classmethod
    def grow(
        cls, measure: Callable[[IsolationForest], np.ndarray], trees: int = TREES, depth: int = TREE_DEPTH, seed: int = 11
    ) -> IsolationForest | None:
        """Grow all trees level by level; None without rows.

        ``measure`` returns the ``node_ranges`` of all rows for the forest so far.
        """
        rng = np.random.default_rng(seed)
        shape = trees, 2 ** (depth + 1) - 1
        leaves = np.broadcast_to(np.arange(shape[1]), shape)
        forest = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), leaves.copy(), np.zeros(shape))
        for level in range(depth + 1):
            forest.depth = level
            nodes = measure(forest)
            if not level:
                if not len(nodes):
                    return None
                forest.usual = expected_path(int(nodes[0, 2])) or 1.0
            for tree, node, rows, *ranges in nodes[np.lexsort((nodes[:, 1], nodes[:, 0]))]:
                at = int(tree), int(node)
                low, high = np.split(np.array(ranges), 2)
                open_features = np.flatnonzero(high > low)
                if level == depth or not len(open_features):
                    forest.length[at] = level + expected_path(int(rows))
                    continue
                f = int(rng.choice(open_features))
                forest.feature[at], forest.cut[at], forest.left[at] = f, rng.uniform(low[f], high[f]), 2 * at[1] + 1
        return forest

    @classmethod
    def fit(cls, rows: np.ndarray) -> IsolationForest | None:
        """A forest of rows at hand."""
        return cls.grow(lambda forest: forest.node_ranges(rows))

    def leaves(self, tree: int, rows: np.ndarray) -> np.ndarray:
        """The node of a tree at which each row ends."""
        at, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(self.depth):
            at = self.left[tree][at] + (rows[every, self.feature[tree][at]] > self.cut[tree][at])
        return at

    def node_ranges(self, rows: np.ndarray) -> np.ndarray:
        """Tree, node, number of rows, lowest and highest values of each node on the deepest level that has rows."""
        found = [np.empty((0, 3 + 2 * rows.shape[1]))]
        for tree in range(len(self.feature)):
            at = self.leaves(tree, rows)
            order = np.argsort(at, kind="stable")
            order = order[np.searchsorted(at[order], 2**self.depth - 1):]
            if len(order):
                nodes, starts, counts = np.unique(at[order], return_index=True, return_counts=True)
                low, high = (end.reduceat(rows[order], starts) for end in (np.minimum, np.maximum))
                found.append(np.column_stack([np.full(len(nodes), tree), nodes, counts, low, high]))
        return np.concatenate(found)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; the shorter its paths, the higher."""
        total = sum(self.length[tree][self.leaves(tree, rows)] for tree in range(len(self.feature)))
        return np.round(2.0 ** (-total / len(self.feature) / self.usual), ANOMALY_DECIMALS)


@dataclass
class QualityModel:
    forest: IsolationForest | None
    threshold: float


def calibrate(scores: np.ndarray, good: np.ndarray, times: np.ndarray | None = None, good_weight: float = GOOD_WEIGHT) -> float:
    """The score above which documents are rejected: best for the bad ones caught less the good ones lost, weighted.

    ``times`` says how many documents each score stands for; one, if not given.
    """
    if not good.any() or good.all():
        return 1.0
    times = np.ones(len(scores)) if times is None else times
    values, place = np.unique(scores, return_inverse=True)
    cuts = np.append(values, 1.0)

    def above(part: np.ndarray) -> np.ndarray:
        counts = np.bincount(place[part], times[part], len(cuts))
        return 1 - np.cumsum(counts) / counts.sum()

    return float(cuts[np.argmax(above(~good) - good_weight * above(good))])


def _map_stats(measured: DataFrame, columns: str, compute: Callable[[np.ndarray], np.ndarray], *keep: str) -> DataFrame:
    """What ``compute`` makes of the statistics of some documents at a time, as columns of doubles beside the ``keep`` columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in columns.split(", ")]
        for batch in batches:
            if batch.num_rows:
                stats = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(batch.num_rows, -1)
                made = [pa.array(c) for c in compute(stats).T]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*keep, *names])

    kept = "".join(f"{name} {kind}, " for name, kind in measured.select(*keep).dtypes)
    return measured.select(*keep, "stats").mapInArrow(run, kept + columns)


def grow_forest(measured: DataFrame) -> IsolationForest | None:
    """An isolation forest of all documents in ``measured``, by their ``stats``."""
    size = measured.select(F.max(F.size("stats"))).first()[0] or 0
    low, high = ([f"{end}_{k}" for k in range(size)] for end in ("low", "high"))
    columns = ["tree", "node", "rows", *low, *high]

    def measure(forest: IsolationForest) -> np.ndarray:
        parts = _map_stats(measured, ", ".join(f"{c} double" for c in columns), forest.node_ranges)
        nodes = parts.groupBy("tree", "node").agg(F.sum("rows"), *map(F.min, low), *map(F.max, high)).collect()
        return np.array(nodes, float).reshape(-1, len(columns))

    return IsolationForest.grow(measure)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Forest and threshold from all labelled documents.

    Only those that pass the simple rules count, as the forest judges no others.  Without labels of both kinds nothing can be calibrated, and the model rejects nothing.
    """
    def make():
        def measure(texts):
            measured = [text_counts(t or b"") for t in texts]
            return [[stats for _, stats in measured], [fails_rules(counts) for counts, _ in measured]]

        return measure

    # Texts are measured before the join, which then moves a few numbers for each.
    measured = map_texts(docs, "stats array<double>, failed boolean", make).filter("not failed")
    measured = stored(measured.join(labels.select("doc_id", "quality").dropna().distinct(), "doc_id").select("quality", "stats"), "quality_stats")
    forest = grow_forest(measured)
    if forest is None:
        return QualityModel(None, 1.0)
    scored = _map_stats(measured, "score double", lambda stats: forest.anomaly(stats)[:, None], "quality")
    counts = scored.groupBy("score", (F.col("quality") == 1).alias("good")).agg(F.count(F.lit(1)).alias("times")).collect()
    scores, good, times = map(np.array, zip(*counts, strict=True))
    return QualityModel(forest, calibrate(scores, good, times))


def judge_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts, the verdict of the simple rules and the final verdict for every document.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    windows of eight.  ``kept``: neither that nor an anomaly beyond the
    calibrated threshold.  A null text counts as empty and is not kept.
    """
    def make():
        def judge(texts):
            counts, stats = zip(*(text_counts(t or b"") for t in texts), strict=True)
            anomaly = model.forest.anomaly(np.array(stats)) if model.forest else np.zeros(len(texts))
            failed = [fails_rules(c) for c in counts]
            kept = [not f and a <= model.threshold for f, a in zip(failed, anomaly.tolist(), strict=True)]
            return [*zip(*counts, strict=True), failed, kept, anomaly]

        return judge

    return map_texts(docs, f"{COUNTS}, base_failed boolean, kept boolean, anomaly double", make, keep)


def keep_ordinary_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that the rules and the forest keep; all columns stay."""
    texts = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return judge_quality(texts, model, keep=("_row",)).filter("kept").select("_row.*")


def run_quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    return judge_quality(docs, fit_quality_model(docs, read_table(spark, tables, "labels")))
