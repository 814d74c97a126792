"""Repetitive stretches against trying every period at every place, on made-up texts."""

import hashlib
import random

import numpy as np

from pitchside.llm.periodic_runs import collapse_repetitions, repetition_report, repetitions


def every_run(words, least_words, least_times):
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            long = end > start and length >= max(least_words, least_times * period)
            if long and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def repetitive(rng, letters):
    words = []
    while rng.random() < 0.8:
        unit = [rng.choice(letters) for _ in range(rng.randint(1, 4))]
        words += unit * rng.randint(1, 7) + unit[:rng.randint(0, len(unit))]
    return words


def test_repetitions_against_every_period():
    rng = random.Random(1)
    for _ in range(500):
        texts = [repetitive(rng, range(3)) for _ in range(rng.randint(1, 4))]
        least = rng.choice([(6, 4), (4, 2), (6, 3), (2, 2)])
        sizes = [len(t) for t in texts]
        ends = np.cumsum(sizes)
        found = repetitions(np.array([w for t in texts for w in t], np.int64), np.repeat(ends, sizes), *least)
        assert found == sorted((s + int(e) - len(t), n, p) for t, e in zip(texts, ends, strict=True) for s, n, p in every_run(t, *least))


def test_collapsed_texts_and_report(spark):
    rng = random.Random(2)
    texts = [" ".join(repetitive(rng, ["a", "b", "é"])) for _ in range(60)]
    texts += [None, "", " \n", "x\ty z", "no " * 5, "no " * 6, "one two three " * 30_000, texts[0]]
    docs = spark.createDataFrame([(k % 66, t, 1, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_words int, runs string")
    want_texts, want_rows = [], []
    for k, text in enumerate(texts):
        words = (text or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = every_run(words, 6, 4) if len(words) < 1000 else [(0, 90_000, 3)]
        again = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in again)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digest = hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        want_texts.append((k % 66, len(words), runs, kept))
        want_rows.append((k % 66, len(runs), start, length, period, length and 1000 * length // period, digest, hashlib.sha256(kept.encode()).hexdigest(), len(words)))
    assert sorted((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_repetitions(docs).collect()) == sorted(want_texts)
    assert sorted(map(repr, map(tuple, repetition_report(docs).collect()))) == sorted(map(repr, want_rows))
    assert collapse_repetitions(docs.limit(0)).count() == 0
