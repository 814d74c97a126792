"""Scoring texts for toxicity with two word models, one of toxic and one of ordinary texts.

Both are Kneser-Ney bigram models.  A word pair's probability backs off to the
class's own word probabilities, and these back off to word probabilities that
both classes share, so that a rare word tells the classes apart only as far as
its counts allow.  The shared ones come from every document of the corpus,
labelled or not.  A text's score comes from the difference of its two
log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import WORD_TABLE, ascii_lower_words, held_out, map_texts, sample_ids, stored
from pitchside.llm.hashing import word_hashes
from pitchside.sources.tables import read_table

# Labelled documents of each class that the models learn from, at most.
FIT_DOCUMENTS = 3_000
# Every so many of them only calibrate the score.
CALIBRATION_SHARE = 4
DISCOUNT = 0.75
# Words and word pairs seen less often than this are left to the model below.
LEAST_SEEN = 5
TOXIC_FROM = 0.7
# Words per text by which a mean over its words is damped.
DAMPING_WORDS = 30
# What one word can add to or take from a text's difference, so that a passage known from one class alone stays bounded.
MOST_PER_WORD = 4.0
# Words that a task holds before it adds up equal ones and passes them on.
WORDS_HELD = 4_000_000


@dataclass
class ToxicityModel:
    """Log-likelihood differences per word and word pair, and the logistic curve that turns them into scores."""

    words: dict[bytes, int]
    backoff: np.ndarray  # class x word: share of a word's continuations left to the class's word model
    single: np.ndarray  # class x word: probability of the word in the class's word model
    pairs: np.ndarray  # sorted keys first * len(words) + second
    pair: np.ndarray  # class x pair: discounted probability of the second word after the first
    curve: np.ndarray

    def features(self, texts: list[list[bytes]]) -> np.ndarray:
        """Per text: the damped difference per 100 words, and that of its most toxic words alone."""
        sizes = np.array([len(t) for t in texts])
        ids = np.fromiter((self.words.get(w, 0) for t in texts for w in t), np.int64, sizes.sum())
        ends = np.cumsum(sizes)
        before = np.roll(ids, 1)
        before[(ends - sizes)[sizes > 0]] = 0
        probability = self.backoff[:, before] * self.single[:, ids]
        if len(self.pairs):
            key = before * len(self.backoff[0]) + ids
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            probability += np.where(self.pairs[at] == key, self.pair[:, at], 0.0)
        gain = np.clip(np.log(probability[1] / probability[0]), -MOST_PER_WORD, MOST_PER_WORD)
        total = lambda v: np.diff(np.concatenate([[0.0], np.cumsum(v)])[np.concatenate([[0], ends])])
        damped = (sizes + DAMPING_WORDS) / 100
        return np.stack([total(gain) / damped, total(np.maximum(gain - 2.0, 0.0)) / damped], axis=1)

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        return logistic(self.features(texts) @ self.curve[1:] + self.curve[0])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_curve(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights, ridge = np.zeros(x.shape[1]), np.diag([1e-6] + [1e-3] * features.shape[1])
    for _ in range(50):
        p = logistic(x @ weights)
        slope = x.T @ (toxic - p) - ridge @ weights
        weights = weights + np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, slope)
    return weights


def document_counts(docs: DataFrame) -> DataFrame:
    """(word, documents): in how many documents each word of the corpus stands, words given as hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added_up() -> pa.RecordBatch:
            words, times = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], names=["word", "documents"])

        for batch in batches:
            for text in batch.column(0):
                held.append(np.unique(word_hashes(text.as_py().translate(WORD_TABLE))))
                size += len(held[-1])
                if size >= WORDS_HELD:
                    yield added_up()
                    held, size = [], 0
        if held:
            yield added_up()

    texts = docs.filter("text is not null").select(F.col("text").cast("binary"))
    return texts.mapInArrow(count, "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))


def corpus_shares(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """Each word's share of all documents' distinct words, after that of a word never seen.

    Counted over the whole corpus; only the counts of ``vocabulary``, which is
    bounded by the labelled sample, reach the driver.
    """
    counts = stored(document_counts(docs), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.count("word")).first()
    hashes = word_hashes(b" ".join(vocabulary)).view(np.int64)
    wanted = docs.sparkSession.createDataFrame(pa.table({"word": hashes}))
    known = {r.word: r.documents for r in counts.join(F.broadcast(wanted), "word").collect()}
    seen = np.array([0, *(known.get(h, 0) for h in hashes.tolist())], np.float64)
    return (seen + 0.5) / (total + 0.5 * (distinct + 1))


def kneser_ney(texts: list[list[bytes]], toxic: np.ndarray, vocabulary: list[bytes], shared: np.ndarray) -> ToxicityModel:
    """Class models without a calibrated curve; ``shared`` has the word probabilities that both back off to."""
    classes = [[t for t, mark in zip(texts, toxic, strict=True) if mark == c] for c in (0, 1)]
    words = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0 stands for unknown words and the start of a text
    size = len(words) + 1
    counts = []
    for part in classes:
        found = []
        for text in part:
            ids = np.fromiter(map(words.__getitem__, text), np.int64, len(text))
            found.append(np.unique(np.concatenate([[0], ids[:-1]]) * size + ids if len(ids) else ids))  # once a text: a text may repeat itself
        keys, times = np.unique(np.concatenate(found), return_counts=True)
        counts.append((keys, times.astype(np.float64)))
    pairs, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    pairs = pairs[np.bincount(at, np.concatenate([t for _, t in counts])) >= LEAST_SEEN]
    # A word's continuation count is the number of different words before it.
    follows = np.array([np.bincount(k % size, minlength=size) for k, _ in counts], np.float64)
    single, backoff, pair = np.zeros((2, size)), np.ones((2, size)), np.zeros((2, len(pairs)))
    for c, (keys, times) in enumerate(counts):
        total = max(follows[c].sum(), 1.0)
        kept = np.where(follows.sum(axis=0) >= LEAST_SEEN, np.maximum(follows[c] - DISCOUNT, 0), 0) / total
        single[c] = kept + (1 - kept.sum()) * shared
        seen = np.maximum(np.bincount(keys // size, times, minlength=size), 1.0)
        known = np.isin(keys, pairs)
        keys, times = keys[known], times[known]
        first, times = keys // size, np.maximum(times - DISCOUNT, 0)
        pair[c, np.searchsorted(pairs, keys)] = times / seen[first]
        backoff[c] = 1 - np.bincount(first, times, minlength=size) / seen
    return ToxicityModel(words, backoff, single, pairs, pair, np.array([0.0, 1.0, 1.0]))


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel | None:
    """Models from at most ``fit_documents`` labelled documents of each class, none of them held out.

    The word counts that both classes share cover all of ``docs``, without labels.
    Returns None when the labels lack one of the classes.
    """
    ids = sample_ids(labels.filter(~held_out()), "toxic", fit_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter("text is not null").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text))
    one_object: dict[bytes, bytes] = {}  # equal words share memory
    texts = [[one_object.setdefault(w, w) for w in ascii_lower_words(r.text.encode("utf-8", "replace"))] for r in rows]
    toxic = np.array([r.toxic == 1 for r in rows])
    del rows
    fits = np.arange(len(texts)) % CALIBRATION_SHARE > 0
    if any(len(set(toxic[part])) < 2 for part in (fits, ~fits)):
        return None
    fitted = [t for t, f in zip(texts, fits, strict=True) if f]
    vocabulary = sorted({w for t in fitted for w in t})
    model = kneser_ney(fitted, toxic[fits], vocabulary, corpus_shares(docs, vocabulary))
    model.curve = fit_curve(model.features([t for t, f in zip(texts, fits, strict=True) if not f]), toxic[~fits])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Every document's toxicity from 0 to 1 over its whole text, and whether that is ``TOXIC_FROM`` or more.

    A null text is scored as an empty one.  Without a model every score is 0.
    """
    def make():
        def score(texts):
            words = [ascii_lower_words(t or b"") for t in texts]
            scores = model.score(words) if model else np.zeros(len(texts))
            return [scores, (scores >= TOXIC_FROM).astype(np.int32)]

        return score

    return map_texts(docs, "score double, predicted int", make)


def run_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    scored = score_toxicity(docs, fit_toxicity_model(docs, read_table(spark, tables, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
