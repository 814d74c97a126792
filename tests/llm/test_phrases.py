"""Collocations against a count of every phrase in plain Python, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pitchside.llm import phrases

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def counted(rows):
    """Phrases of one to four words, and the number of words, of each language."""
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            w = [x for x in re.split("[ \t]+", piece) if x]
            words[lang] += len(w)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(w[a:a + size]) for a in range(len(w) - size + 1))
    return counts, words


def best_phrases(rows, least, top):
    out = []
    counts, words = counted(rows)
    for lang, times in counts.items():
        long = {p: a for p, a in times.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in long.items():
            for size in range(2, len(p)):
                for b in range(len(p) - size + 1):
                    inside[p[b:b + size]] = max(inside[p[b:b + size]], a)
        found = []
        for p, a in long.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = ["ab", "Cd", "é", "É", "x\x1fy", "of", "the", "new", "york"]
    texts = [
        "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60)))
        for _ in range(120)
    ]
    odd = [None, "", " .. ", "new york " * 500, "one two three four five"]
    return [(rng.choice(["en", "fr", None]), t) for t in texts + odd]


@pytest.mark.parametrize("room", [phrases.TASK_PHRASES, 100])
def test_collocations_against_counting_every_phrase(spark, rows, monkeypatch, room):
    monkeypatch.setattr(phrases.count_phrases, "__defaults__", (phrases.LEAST_COUNT, room))
    docs = spark.createDataFrame([(k, lang, text, "clash", 1) for k, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string, phrase string, words int")
    for least, top in ((5, 2000), (12, 7)):
        found = phrases.find_collocations(docs.repartition(3), least, top).collect()
        assert sorted(map(tuple, found)) == best_phrases(rows, least, top)
    assert phrases.find_collocations(docs.limit(0)).count() == 0


def test_trie_bursts_and_spills_whole_subtrees():
    trie = phrases.PhraseTrie(container_phrases=20)
    rng = random.Random(4)
    words = [rng.choice([b"a", b"b", b"c%d" % rng.randint(0, 30)]) for _ in range(3000)]
    linked = np.array([rng.random() < 0.8 for _ in words[1:]])
    want = Counter((w,) for w in words)
    for a in range(len(words)):
        for size in (2, 3, 4):
            if a + size <= len(words) and linked[a:a + size - 1].all():
                want[tuple(words[a:a + size])] += 1
    starts = lambda size: np.array([a for a in range(len(words) - size + 1) if linked[a:a + size - 1].all()])
    trie.add(words, [(size, starts(size)) for size in (2, 3, 4)])
    assert trie.burst.any() and max(map(len, trie.containers.values())) < len(want) / 3
    part = trie.spill(len(trie) // 2)
    rest = trie.spill(0)
    assert part == sorted(part) and rest == sorted(rest) and not {p for p, _, _ in part} & {p for p, _, _ in rest}
    assert {tuple(p.split()): n for p, _, n in part + rest} == want
    assert all(len(p.split()) == size for p, size, _ in part + rest)


def test_filter_keeps_every_key_put_in(spark):
    keys = np.random.default_rng(5).integers(-2**63, 2**63, 3000)
    held = phrases.PhraseFilter(1 << 16).fill(spark.createDataFrame([(int(k),) for k in keys[:1000]], "key long"), longest=2)
    found = held.has(keys.view(np.uint64))
    assert found[:1000].all() and found[1000:].mean() < 0.05
