"""Telling a text's language by how few known phrases it can be cut into.

For each language a suffix automaton holds sample texts.  A word is cut from
left to right into the longest strings that occur in the sample.  The language
that needs the fewest phrases per letter over the whole text wins.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.common import held_out, map_texts, sample_ids
from pitchside.sources.tables import read_table

# Sample texts per language, and the letters of them that the automaton holds.
SAMPLE_TEXTS = 60
SAMPLE_LETTERS = 60_000
# Characters that a text gives to the sample at most.
SAMPLE_TEXT_CHARS = 20_000
# Words whose phrase counts a task remembers.
REMEMBERED_WORDS = 400_000

# Letters and other characters of words, such as fractions.
NEARLY_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    words = NEARLY_LETTERS.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    return "".join(ch if ch.isalpha() else " " for ch in " ".join(words)).split()


class SuffixAutomaton:
    """All substrings of a text, as a minimal automaton."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for ch in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and ch not in self.next[at]:
                self.next[at][ch] = new
                at = link[at]
            if at >= 0:
                target = self.next[at][ch]
                if length[at] + 1 != length[target]:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(ch) == target:
                        self.next[at][ch] = copy
                        at = link[at]
                    link[target] = copy
                    target = copy
                link[new] = target
            last = new

    def phrases(self, text: str) -> int:
        """Phrases needed to cut ``text`` greedily; a character not in the sample is one of its own."""
        count, at, n = 0, 0, len(text)
        while at < n:
            count += 1
            state, start = 0, at
            while at < n and (nxt := self.next[state].get(text[at])) is not None:
                state = nxt
                at += 1
            if at == start:
                at += 1
        return count


def sample_texts(docs: DataFrame, texts: int = SAMPLE_TEXTS, letters: int = SAMPLE_LETTERS) -> dict[str, str]:
    """Training text per language, from documents that are not held out; bounded by both parameters."""
    usable = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    ids = sample_ids(usable, "lang", texts)
    part = F.substring("text", 1, SAMPLE_TEXT_CHARS).alias("text")
    rows = usable.select("doc_id", "lang", part).join(F.broadcast(ids), ["doc_id", "lang"]).collect()
    sample: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.doc_id, r.text)):
        words = " ".join(letter_words(row.text))
        sample[row.lang] = (sample.get(row.lang, " ") + words + " ")[:letters]
    return {lang: text for lang, text in sample.items() if text.strip()}


def _identifier(sample: dict[str, str]):
    langs = sorted(sample)

    def make():
        automata = [SuffixAutomaton(sample[lang]) for lang in langs]
        known: dict[str, tuple[int, ...]] = {}

        def costs(word: str) -> tuple[int, ...]:
            if (found := known.get(word)) is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                found = known[word] = tuple(a.phrases(f" {word} ") for a in automata)
            return found

        def identify(texts):
            out = []
            for text in texts:
                words = Counter(letter_words((text or b"").decode("utf-8", "replace")))
                if not words or not langs:
                    out.append(("und", 0.0))
                    continue
                total = [0] * len(langs)
                for word, times in words.items():
                    for k, cost in enumerate(costs(word)):
                        total[k] += cost * times
                best, *rest = sorted(zip(total, langs, strict=True))
                out.append((best[1], 1.0 - best[0] / rest[0][0] if rest else 1.0))
            return list(zip(*out, strict=True))

        return identify

    return make


def identify_languages(docs: DataFrame, sample: dict[str, str]) -> DataFrame:
    """The language of every document's whole text, among those of ``sample``.

    ``score`` is the share of phrases saved against the second-best language
    (0 for a tie, which the first language in alphabetical order wins; 1 when
    only one language is known).  A text without letters, a null one, or any
    text when there is no sample is ``und`` with score 0.
    """
    return map_texts(docs, "lang_pred string, score double", _identifier(sample))


def run_language_id(spark: SparkSession, tables: str) -> DataFrame:
    docs = read_table(spark, tables, "documents")
    found = identify_languages(docs, sample_texts(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
