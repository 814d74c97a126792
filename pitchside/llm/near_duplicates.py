"""Groups of documents whose sets of word shingles are nearly the same.

Min-hash signatures, cut into bands, bring candidates together.  In each band
the most widely shared text serves as the hub that the others are compared
with, so that a large group of copies costs one comparison per copy.  What the
hubs leave apart meets again only where two texts share one of their rarest
shingles, as similar sets must.  A comparison reads the signatures a batch at
a time and stops once the similarity is all but surely too low; survivors are
confirmed on their full sets.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts, stored
from pitchside.llm.hashing import mixed, word_hashes
from pitchside.sources.tables import read_table

SIMILAR_PERCENT = 80
# 32 bands of 6 hashes miss fewer than 1 in 10,000 pairs at a similarity of 0.8.
BANDS, BAND_HASHES = 32, 6
HASHES = BANDS * BAND_HASHES
BATCH_HASHES = 32
# Chance at which a similar pair may be given up early.
MISS_CHANCE = 1e-6
SHINGLES_AT_ONCE = 4096

_random = np.random.default_rng(10)
FACTORS = _random.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(1, 2**63, HASHES, dtype=np.uint64)
PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of words, A-Z in lower case; a shorter text is one run."""
    words = word_hashes(text.lower())
    if not len(words):
        return words
    size = min(shingle_words, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for k in range(size):
        total += words[k:k + runs] * PLACES[k]
    return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    lows = [
        (shingles[at:at + SHINGLES_AT_ONCE, None] * FACTORS + SHIFTS).min(axis=0)
        for at in range(0, len(shingles), SHINGLES_AT_ONCE)
    ]
    return np.min(lows, axis=0) >> np.uint64(32)


def _profile(shingle_words: int):
    def make():
        def profile(texts):
            rows = []
            for text in texts:
                shingles = shingle_set(text or b"", shingle_words)
                if not len(shingles):
                    rows.append((None, 0, None, None))
                    continue
                lows = signature(shingles)
                bands = mixed(lows.reshape(BANDS, BAND_HASHES) @ PLACES[:BAND_HASHES] + np.arange(BANDS, dtype=np.uint64))
                set_id = int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
                rows.append((set_id, len(shingles), lows.astype(np.uint16).tobytes(), bands.view(np.int64)))
            return list(zip(*rows, strict=True))

        return profile

    return make


def least_agreements(similar_percent: int) -> list[int]:
    """For each number of batches read, the agreements below which a pair is given up.

    With every similarity equally likely beforehand, the chance that it is at
    least t after m of n hashes agree is that of at most m hits in n + 1 draws.
    """
    t, least = similar_percent / 100, []
    for n in range(BATCH_HASHES, HASHES + 1, BATCH_HASHES):
        chance, m = 0.0, -1
        while chance < MISS_CHANCE and m < n:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


def likely_similar(pairs: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """Pairs (a, b) of set ids that their signatures don't rule out."""
    least = least_agreements(similar_percent)

    def compare(batches):
        for batch in batches:
            left, right = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, HASHES) for k in (2, 3)
            )
            open_pairs, agreed = np.arange(len(left)), np.zeros(len(left), np.int64)
            for k, enough in enumerate(least):
                part = slice(k * BATCH_HASHES, (k + 1) * BATCH_HASHES)
                agreed = agreed + (left[open_pairs, part] == right[open_pairs, part]).sum(axis=1)
                open_pairs, agreed = open_pairs[agreed >= enough], agreed[agreed >= enough]
            yield batch.select([0, 1]).take(pa.array(open_pairs))

    known = sets.select("set_id", "signature")
    both = (
        pairs.join(known.toDF("a", "_left"), "a")
        .join(known.toDF("b", "_right"), "b")
        .select("a", "b", "_left", "_right")
    )
    return both.mapInArrow(compare, "a long, b long")


def confirmed(pairs: DataFrame, shingles: DataFrame, similar_percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    both = pairs.join(shingles.toDF("a", "_left"), "a").join(shingles.toDF("b", "_right"), "b")
    shared = F.size(F.array_intersect("_left", "_right"))
    union = F.size("_left") + F.size("_right") - shared
    return both.filter(100 * shared >= similar_percent * union).select("a", "b")


def still_possible(grouped: DataFrame, shingles: DataFrame, similar_percent: int) -> DataFrame:
    """Pairs (a, b) of sets (set_id, group) in different groups; no similar pair is missing.

    With all shingles ordered from rare to common, two similar sets share one
    among the first few of each: a set can lack only so many of its shingles
    in the other.  The smaller set can lack fewer than the larger one.
    """
    size, percent = F.col("size"), similar_percent
    parts = shingles.join(grouped, "set_id").select("set_id", "group", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"), (F.min("group") < F.max("group")).alias("mixed")).filter("times > 1")
    whole_set = Window.partitionBy("set_id")
    # Shingles of one set alone come first in the order, but can't be shared and needn't be kept.
    alone = size - F.count(F.lit(1)).over(whole_set)
    placed = parts.join(common, "shingle").withColumn("place", alone + F.row_number().over(whole_set.orderBy("times", "shingle")))
    first = stored(
        placed.filter(F.col("mixed") & (F.col("place") <= size - F.ceil(percent * size / 100) + 1)).select("shingle", "set_id", "group", "size", "place"),
        "rare_shingles",
    )
    smaller = first.filter(F.col("place") <= size - F.ceil(2 * percent * size / (100 + percent)) + 1)
    larger = first.toDF("shingle", "_other", "_group", "_size", "_place")
    # From the first shingle that two similar sets share, enough must follow in both to make up what they share.
    least_shared = percent * (size + F.col("_size"))
    enough = lambda n, place: (100 + percent) * (n - F.col(place) + 1) >= least_shared
    fits = (
        (F.col("group") != F.col("_group"))
        & (F.struct("size", "set_id") < F.struct(F.col("_size").alias("size"), F.col("_other").alias("set_id")))
        & enough(size, "place")
        & enough(F.col("_size"), "_place")
    )
    return smaller.join(larger, "shingle").filter(fits).select(
        F.least("set_id", "_other").alias("a"), F.greatest("set_id", "_other").alias("b")
    ).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, group) for every node of the links (a, b); a group is named by its smallest node.

    Every round a node takes the smallest name among its neighbours' and then
    that name's own name, so chains shorten quickly.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    names = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("group")), "groups")
    while True:
        near = (
            edges.join(names.toDF("b", "_name"), "b").groupBy(F.col("a").alias("node")).agg(F.min("_name").alias("_near"))
        )
        lower = names.join(near, "node").select("node", "group", F.least("group", "_near").alias("_low"))
        named = names.toDF("_low", "_next")
        following = stored(
            lower.join(named, "_low").select("node", F.least("_low", "_next").alias("group"), F.col("group").alias("_old")),
            "groups",
        )
        names = following.select("node", "group")
        if following.filter(F.col("group") != F.col("_old")).isEmpty():
            return names


def find_near_duplicates(docs: DataFrame, shingle_words: int, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents whose shingle sets share at least ``similar_percent`` of their
    union are linked, and a group is everything reachable by links.
    ``component_id`` is its smallest doc_id, ``kept`` marks the document with
    that id, and ``text_key`` is a hash of the text.  A text without words is
    linked with nothing.  Repeated rows of one document are kept or not
    together; a document without an id is kept if its group has no id at all.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    profiles = stored(
        map_texts(
            texts, "set_id long, n_shingles long, signature binary, bands array<long>",
            _profile(shingle_words), keep=("doc_id", "text_key"),
        ),
        "profiles",
    )
    sets = profiles.filter("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"), F.first("bands").alias("bands"), F.min("text_key").alias("text_key")
    )
    sets = stored(sets, "profiles")

    members = sets.select(F.explode("bands").alias("band"), "set_id")
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    members = stored(members.join(shared, "band"), "bands")
    shingles = _shingles(texts, sets.join(members.select("set_id").distinct(), "set_id"), shingle_words)

    spread = members.groupBy("set_id").agg(F.sum("size").alias("_spread"))
    hubs = members.join(spread, "set_id").groupBy("band").agg(
        F.max(F.struct("_spread", "set_id"))["set_id"].alias("_hub")
    )
    pairs = members.join(hubs, "band").filter("set_id != _hub").select(
        F.least("set_id", "_hub").alias("a"), F.greatest("set_id", "_hub").alias("b")
    ).distinct()
    tested = stored(pairs, "pairs")
    links = stored(confirmed(likely_similar(tested, sets, similar_percent), shingles, similar_percent), "links")

    # Bands that still hold several groups: compare texts of different groups.
    grouped = members.join(connected(links).withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "set_id", F.coalesce("group", "set_id").alias("group")
    )
    mixed_bands = grouped.groupBy("band").agg(F.min("group").alias("_low"), F.max("group").alias("_high")).filter("_low < _high")
    grouped = grouped.join(mixed_bands.select("band"), "band").select("set_id", "group").distinct()
    rest = still_possible(grouped, shingles, similar_percent).join(tested, ["a", "b"], "left_anti")
    more = stored(confirmed(likely_similar(rest, sets, similar_percent), shingles, similar_percent), "links")
    groups = connected(links.union(more)).withColumnRenamed("node", "set_id")

    named = profiles.select("doc_id", "text_key", "n_shingles", "set_id").join(groups, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group", "set_id").alias("_group")
    )
    first = named.filter("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    component = F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("_first"))
    return named.join(first, "_group", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"
    )


def _shingles(texts: DataFrame, sets: DataFrame, shingle_words: int) -> DataFrame:
    """The full shingle set of each of ``sets``, from one document that has it."""
    def make():
        return lambda found: [[shingle_set(t or b"", shingle_words).view(np.int64) for t in found]]

    one_each = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    wanted = one_each.join(sets.select("text_key", "set_id"), "text_key")
    return stored(map_texts(wanted, "shingles array<long>", make, keep=("set_id",)), "shingles")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; all columns stay."""
    found = find_near_duplicates(docs, shingle_words)
    wordless = F.when(F.coalesce(F.trim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), F.lit("")) == "", F.col("doc_id"))
    row = F.struct(*[F.col(c) for c in docs.columns])
    one_each = docs.groupBy(F.xxhash64("text").alias("_key"), wordless.alias("_wordless")).agg(
        F.min_by(row, F.struct(F.col("doc_id").isNull(), F.col("doc_id"))).alias("_row")
    )
    kept = found.filter("kept").select(F.col("text_key").alias("_key")).distinct()
    return one_each.join(kept, "_key", "left_semi").select("_row.*")


def run_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return find_near_duplicates(read_table(spark, tables, "documents"), shingle_words=2).drop("text_key")
