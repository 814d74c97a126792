"""Fingerprints: alike parses of shared passages, and likeness near the true share, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitchside.llm.fingerprints import fingerprint_texts, likeness, parse


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def phrases_of(text, level):
    """Starts and contents of a text's phrases."""
    starts = parse([text])[level][1].tolist()
    return [(a, text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]


def test_phrases_cover_each_text_and_end_in_one():
    texts = [b"", b"a", b"aaaaaa", b"abababab", prose(300, 1).encode(), b"\x00\xff" * 9]
    levels = parse(texts)
    for k, text in enumerate(texts):
        own = [starts[number == k] - sum(map(len, texts[:k])) for number, starts, _ in levels]
        own = [s for s in own if len(s)]
        assert all(s[0] == 0 and (np.diff(s) > 0).all() for s in own)
        assert all(set(b) <= set(a) and len(b) <= (len(a) + 1) // 2 for a, b in zip(own, own[1:], strict=False))
        assert (len(own[-1]) == 1) if text else not own


def test_a_passage_is_parsed_alike_at_every_place():
    passage = prose(200, 2).encode()
    for level, edge in ((1, 40), (2, 120), (3, 320)):
        inner = [{(a - len(before), p) for a, p in phrases_of(before + passage + after, level) if edge <= a - len(before) <= len(passage) - edge}
                 for before, after in ((b"", b""), (b"x", b"yy"), (prose(40, 3).encode(), prose(9, 4).encode()))]
        assert inner[0] and inner[0] == inner[1] == inner[2]


def test_likeness_of_fingerprints(spark):
    base, other = prose(800, 5), prose(800, 6)
    half = len(base) // 2
    texts = {
        "same": base, "shifted": "more " + base, "half": base[:half] + other[half:], "other": other, "null": None, "empty": "",
        "short": "x", "two": "x", "long": "é" + base * 200,
    }
    docs = spark.createDataFrame([(0, "base", base, "clash")] + [(k, n, t, "clash") for k, (n, t) in enumerate(texts.items(), 1)], "doc_id long, name string, text string, fingerprint string")
    found = fingerprint_texts(docs, keep=("name",))
    prints = {r.name: r.fingerprint for r in found.collect()}
    assert prints["base"] == prints["same"] and prints["null"] == prints["empty"] and prints["short"] == prints["two"]
    assert len(set(prints.values())) == len(prints) - 3
    first = found.filter("name = 'base'").select(F.col("fingerprint").alias("base"))
    near = {r.name: r.near for r in found.crossJoin(first).select("name", likeness(F.col("base"), F.col("fingerprint")).alias("near")).collect()}
    assert near["same"] == 1 and near["shifted"] > 0.95 and near["long"] > 0.9
    assert abs(near["half"] - 1 / 3) < 0.15 and near["other"] < 0.1 and near["empty"] == near["short"] == 0
    assert fingerprint_texts(docs.limit(0)).count() == 0
