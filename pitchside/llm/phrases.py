"""Fixed phrases of each language: words that stand together far more often than apart.

Phrases of up to four words are counted in a burst trie.  Its upper level is
keyed by a phrase's first word; below hang hash containers with the counts of
what follows.  A container that has grown large bursts into one for each second
word.  When a task holds too many phrases, its largest subtrees are written out
as sorted runs and forgotten.  The runs of all tasks are then merged, each
range of phrases in one task.

Most phrases are rare and can't become candidates.  Two passes with hashes find
the word pairs, then the longer phrases, that may be frequent; the trie takes
only those and tells their true counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.common import stored
from pitchside.llm.hashing import mixed, part_hashes, running_hash
from pitchside.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
# A phrase goes if a longer one around it is at least this share (in percent) as frequent.
SAME_USE_PERCENT = 80
SCORE_SCALE = 2_000_000
PHRASES_PER_LANGUAGE = 2000

# Size of the filter of phrases in bits.  A fuller one lets more rare phrases through to be counted, never fewer.
FILTER_BITS = 1 << 26
# Hashed phrases that a task counts together before it passes them on.
KEYS_AT_ONCE = 2_000_000
TEXTS_AT_ONCE = 500
# Rows that a task hands over together.
ROWS_AT_ONCE = 50_000

# A container with more phrases than this bursts; a task with more spills.
CONTAINER_PHRASES = 5_000
TASK_PHRASES = 1_000_000
ID_BITS = 21

SPACES, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
# A-Z in lower case and every break as a line end.
EVEN = bytes(10 if b in BREAKS else b + 32 if chr(b).isascii() and chr(b).isupper() else b for b in range(256))
IS_GAP = np.isin(np.arange(256), list(SPACES + b"\n"))


class PieceWords:
    """The words of some texts of one language, in order, and which of them follow each other within a piece."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.text = b"\n".join(texts).translate(EVEN)
        data = np.frombuffer(self.text, np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_GAP[data], [True]])))
        starts = edges[::2]
        self.hashes = part_hashes(running_hash(data), starts, edges[1::2])
        piece = np.cumsum(data == 10)[starts] if len(starts) else starts
        self.pairs = np.flatnonzero(piece[1:] == piece[:-1])
        self.salt = part_hashes(running_hash(np.frombuffer(lang.encode(), np.uint8)), np.array([0]), np.array([len(lang.encode())]))

    def phrases(self, likely: PhraseFilter) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The starts and keys of the phrases of each size, from two words up, that are likely or whose parts are."""
        at = self.pairs
        keys = mixed(self.hashes[at] * np.uint64(3) + self.hashes[at + 1] + self.salt)
        for size in range(2, LONGEST + 1):
            if size <= likely.longest:
                found = likely.has(keys)
                at, keys = at[found], keys[found]
            yield size, at, keys
            follows = np.flatnonzero(np.diff(at) == 1)
            at = at[follows]
            keys = mixed(keys[follows] * np.uint64(5) + self.hashes[at + size])

    def words(self) -> list[bytes]:
        return self.text.split()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[PieceWords | str]:
    """Some texts at a time, those of one language together; rows are (lang, text)."""
    for batch in batches:
        for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = defaultdict(list)
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(first, TEXTS_AT_ONCE).columns), strict=True):
                texts[lang].append(text)
            yield from ((lang, PieceWords(lang, found)) for lang, found in texts.items())


def _count_keys(likely, sizes: range):
    """Counts the keys of the phrases of some sizes."""
    def counted(held):
        keys, times = np.unique(np.concatenate(held), return_counts=True)
        for first in range(0, len(keys), ROWS_AT_ONCE):
            part = slice(first, first + ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays([pa.array(keys[part].view(np.int64)), pa.array(times[part])], names=["key", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, piece_words in _by_language(batches):
            held += [keys for size, _, keys in piece_words.phrases(likely.value) if size in sizes]
            if sum(map(len, held)) >= KEYS_AT_ONCE:
                yield from counted(held)
                held = []
        if held:
            yield from counted(held)

    return run


class PhraseFilter:
    """A Bloom filter of phrases of up to ``longest`` words: has every key put in, and a few others."""

    def __init__(self, bits: int = FILTER_BITS):
        self.bits, self.longest = bits, 1
        self.words = np.zeros(bits // 64, np.int64)

    def spots(self, key) -> tuple:
        """The two places of a key, which may be a column or an array."""
        if isinstance(key, np.ndarray):
            return key & np.uint64(self.bits - 1), (key >> np.uint64(32)) & np.uint64(self.bits - 1)
        return key.bitwiseAND(self.bits - 1), F.shiftrightunsigned(key, 32).bitwiseAND(self.bits - 1)

    def fill(self, keys: DataFrame, longest: int) -> PhraseFilter:
        """Puts in the column ``key``; what reaches the driver is no larger than the filter."""
        spot = F.explode(F.array(*self.spots(F.col("key")))).alias("spot")
        marks = keys.select(spot).groupBy(F.expr("spot div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("marks")
        ).toArrow()
        self.words[marks["word"].to_numpy()] |= marks["marks"].to_numpy()
        self.longest = longest
        return self

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for spot in self.spots(keys):
            found &= (self.words.view(np.uint64)[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) > 0
        return found


class PhraseTrie:
    """Counts of phrases of two words and more, and of single words, in one language."""

    def __init__(self, container_phrases: int = CONTAINER_PHRASES):
        self.limit = container_phrases
        self.clear()

    def clear(self) -> None:
        self.ids: dict[bytes, int] = {b"": 0}
        self.singles = np.zeros(1, np.int64)
        self.burst = np.zeros(1, bool)
        self.containers: dict[int, dict[int, int]] = defaultdict(lambda: defaultdict(int))

    def __len__(self) -> int:
        return len(self.ids) + sum(map(len, self.containers.values()))

    def add(self, words: list[bytes], phrases: Iterator[tuple[int, np.ndarray]]) -> None:
        """Counts each word, and the phrases of each size that start at the given words."""
        known = self.ids
        ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
        more = len(known) - len(self.singles)
        self.singles = np.concatenate([self.singles, np.zeros(more, np.int64)]) + np.bincount(ids, minlength=len(known))
        self.burst = np.concatenate([self.burst, np.zeros(more, bool)])
        for size, at in phrases:
            first, second = ids[at], ids[at + 1]
            path = np.where(self.burst[first], first | second << ID_BITS, first)
            rest = sum(ids[at + k] << (ID_BITS * (LONGEST - 1 - k)) for k in range(1, size))
            for p, r in zip(path.tolist(), rest.tolist(), strict=True):
                self.containers[p][r] += 1
        for path in [p for p, held in self.containers.items() if len(held) > self.limit and p < 1 << ID_BITS]:
            self.burst[path] = True
            for r, times in self.containers.pop(path).items():
                self.containers[path | r >> ID_BITS * (LONGEST - 2) << ID_BITS][r] = times

    def full(self, phrases: int) -> bool:
        return len(self) > phrases or len(self.ids) >= 1 << (ID_BITS - 1)

    def spill(self, keep: int) -> list[tuple[bytes, int, int]]:
        """Takes out the largest subtrees until at most ``keep`` phrases stay: a sorted run of (phrase, words, times).

        With 0 the single words go too, and the trie starts afresh.
        """
        words, mask, run = list(self.ids), (1 << ID_BITS) - 1, []
        size = len(self)
        for path in sorted(self.containers, key=lambda p: -len(self.containers[p])):
            if keep and size <= keep:
                break
            held = self.containers.pop(path)
            size -= len(held)
            for rest, times in held.items():
                ids = [path & mask, *(i for k in range(LONGEST - 2, -1, -1) if (i := rest >> ID_BITS * k & mask))]
                run.append((b" ".join([words[i] for i in ids]), len(ids), times))
        if not keep:
            run += [(word, 1, times) for word, times in zip(words, self.singles.tolist(), strict=True) if times]
            self.clear()
        return sorted(run)


def _count_phrases(likely, task_phrases: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(lang, found):
            for first in range(0, len(found), ROWS_AT_ONCE):
                phrases, sizes, times = zip(*found[first:first + ROWS_AT_ONCE], strict=True)
                columns = [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()), pa.array(sizes, pa.int32()), pa.array(times, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "times"])

        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        for lang, piece_words in _by_language(batches):
            tries[lang].add(piece_words.words(), ((size, at) for size, at, _ in piece_words.phrases(likely.value)))
            if tries[lang].full(1 << (ID_BITS - 1)):
                yield from rows(lang, tries[lang].spill(0))
            while sum(map(len, tries.values())) > task_phrases:
                largest = max(tries, key=lambda x: len(tries[x]))
                # Single words alone may fill the room; then everything goes.
                keep = len(tries[largest]) // 2
                yield from rows(largest, tries[largest].spill(keep if keep > len(tries[largest].ids) else 0))
        for lang, trie in tries.items():
            yield from rows(lang, trie.spill(0))

    return run


def count_phrases(docs: DataFrame, least_count: int = LEAST_COUNT, task_phrases: int = TASK_PHRASES) -> DataFrame:
    """(lang, phrase, words, times): every phrase of one to four words that occurs ``least_count`` times in its language.

    The empty phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    phrase_filter = PhraseFilter()
    for sizes in (range(2, 3), range(3, LONGEST + 1)):
        keys = texts.mapInArrow(_count_keys(share(phrase_filter), sizes), "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
        phrase_filter.fill(keys.filter(F.col("times") >= least_count), longest=sizes[-1])
    runs = stored(texts.mapInArrow(_count_phrases(share(phrase_filter), task_phrases), "lang string, phrase binary, words int, times long"), "phrase_runs")
    merged = runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.first("words").alias("words"), F.sum("times").alias("times"))
    totals = runs.filter("words = 1").groupBy("lang").agg(F.sum("times").alias("times"))
    counted = merged.filter(F.col("times") >= least_count).union(
        totals.select("lang", F.lit(b"").alias("phrase"), F.lit(0).alias("words"), "times")
    )
    return stored(counted.withColumn("phrase", F.col("phrase").cast("string")), "phrases")


def _part(first, size):
    """Some words of a phrase, as a phrase."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def find_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The strongest phrases of two to four words of each language, best first.

    A phrase of ``a`` occurrences is cut in two where that makes it look
    weakest; ``l`` and ``r`` count its parts, and the score is high when they
    seldom occur apart.  A phrase that nearly always stands inside a longer one
    is left out.  ``n`` counts the language's words.  A null language is
    ``und``; null and empty texts have no words, so an empty table gives no row.
    """
    counts = count_phrases(docs, least_count)
    long = counts.filter("words >= 2")
    cuts = long.select("lang", "phrase", "words", F.col("times").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    parts = cuts.withColumn("left", _part(F.lit(1), F.col("cut"))).withColumn("right", _part(F.col("cut") + 1, F.col("words")))
    of = lambda side, times: counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(times))
    # Decimals hold products that pass 64 bits.
    wide = lambda c: f"cast({c} as decimal(20, 0))"
    scored = parts.join(of("left", "l"), ["lang", "left"]).join(of("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr(f"({SCORE_SCALE} * {wide('a')}) div ({wide('l')} + {wide('r')})")
    )
    weakest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    inner = F.explode(F.flatten(F.transform(
        F.expr("sequence(2, words - 1)"), lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda first: _part(first, size))
    )))
    around = long.filter("words > 2").select("lang", inner.alias("phrase"), "times").groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    alone = weakest.join(around, ["lang", "phrase"], "left").filter(
        F.expr(f"longer is null or 100 * {wide('longer')} < {SAME_USE_PERCENT} * {wide('a')}")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_language)
    totals = counts.filter("words = 0").select("lang", F.col("times").alias("n"))
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def run_collocations(spark: SparkSession, tables: str) -> DataFrame:
    return find_collocations(read_table(spark, tables, "documents"))
