"""Removing long passages that occur more than once anywhere in the documents.

A passage is any run of ``LENGTH`` bytes (a window).  Sorting the suffixes of
all text at once would move many times its size, so the text is first cut so
that equal windows meet: each window belongs to the place of its smallest
short hash, its anchor, and consecutive windows with one anchor form a
segment.  Equal windows have equal anchors, hence only segments whose anchor
occurs again can hold a repeated window.  Each distinct one of these is sent
once to the task of its anchor.  There the suffixes are sorted by the
difference cover modulo 3, and neighbours in that order that share a whole
window are repeats.

A passage that stands in many documents gives its anchor a different segment
in each of them.  Segments of such crowded anchors are never brought together:
their windows are counted by hash, so no task holds the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts, stored
from pitchside.llm.hashing import part_hashes, running_hash
from pitchside.llm.suffix_order import suffix_ranks
from pitchside.operators.joins import broadcast_if_small
from pitchside.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 32
PLACE_BITS = np.uint64(28)
PLACE_MASK = np.uint64((1 << 28) - 1)

# Bytes whose suffixes are sorted together; small blocks stay in the processor's cache.
BLOCK_BYTES = 120_000
# The windows of anchors with more distinct segments than this are counted one by one.
CROWDED = 2_000

SEGMENTS = "text_key long, start long, windows long, anchor long, anchor_at long, content long"


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash, anchor's place in the segment and content hash of each segment."""
    data = np.frombuffer(text, np.uint8)
    count = len(data) - LENGTH + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 5
    sums = running_hash(data)
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    # The hash above and the place below: the minimum is the leftmost smallest hash.
    low = (part_hashes(sums, at, at + ANCHOR_BYTES) & ~PLACE_MASK) | at.astype(np.uint64)
    width, reach = LENGTH - ANCHOR_BYTES + 1, 1
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if width > reach:
        low = np.minimum(low[:reach - width], low[width - reach:])
    place = (low & PLACE_MASK).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    windows = np.diff(np.append(starts, count))
    anchors = place[starts]
    return (
        starts, windows,
        part_hashes(sums, anchors, anchors + ANCHOR_BYTES).view(np.int64), anchors - starts,
        part_hashes(sums, starts, starts + windows - 1 + LENGTH).view(np.int64),
    )


def _find_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in SEGMENTS.split(", ")]
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for first in range(0, batch.num_rows, 500):
            found = [segments(text or b"") for text in batch.column(1).slice(first, 500).to_pylist()]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            columns.insert(0, np.repeat(keys[first:first + 500], [len(f[0]) for f in found]))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def repeated_windows(pieces: list[bytes]) -> list[np.ndarray]:
    """For each piece, whether the window at each of its starts occurs again in any piece."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    # Each piece ends with a symbol smaller than any byte.
    spots = np.arange(len(text)) + np.repeat(np.arange(len(pieces)), sizes)
    joined = np.ones(len(text) + len(pieces), np.int64)
    joined[spots] = text + np.int64(2)
    firsts = np.cumsum(np.concatenate([[0], sizes[:-1] + 1]))
    room = np.zeros(len(joined), bool)
    counts = sizes - LENGTH + 1
    for first, count in zip(firsts, counts, strict=True):
        room[first:first + count] = True
    order = np.argsort(suffix_ranks(joined))
    order = order[room[order]]
    sums = running_hash(joined.clip(1, 256).astype(np.uint8))
    windows = part_hashes(sums, order, order + LENGTH)
    same = windows[1:] == windows[:-1]
    again = np.zeros(len(joined), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return [again[first:first + count] for first, count in zip(firsts, counts, strict=True)]


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (meet, content, shift, piece), sorted by ``meet``: ranges of windows that occur again."""
    held: list[tuple[int, int, bytes]] = []
    size, last = 0, None

    def compared() -> pa.RecordBatch:
        found = repeated_windows([piece for _, _, piece in held])
        rows = [(c, shift + a, shift + b) for (c, shift, _), flags in zip(held, found, strict=True) for a, b in runs(flags)]
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["content", "low", "high"])

    for batch in batches:
        for meet, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if meet != last and size >= BLOCK_BYTES:
                yield compared()
                held, size = [], 0
            last = meet
            held.append(tuple(row))
            size += len(row[2])
    if held:
        yield compared()


def _cut_pieces(texts, wanted):
    """What each text's list of segments asks for.

    Segments of crowded anchors give (content, hashes of all windows), the others (meet, content, shift, piece).
    """
    pieces, hashed = [], []
    for text, asked in zip(texts, wanted, strict=True):
        few, crowded = [s for s in asked if not s["crowded"]], [s for s in asked if s["crowded"]]
        pieces.append([(s["anchor"], s["content"], 0, text[s["start"]:s["start"] + s["windows"] - 1 + LENGTH]) for s in few])
        sums = running_hash(np.frombuffer(text, np.uint8)) if crowded else None
        starts = [np.arange(s["start"], s["start"] + s["windows"]) for s in crowded]
        hashed.append([(s["content"], part_hashes(sums, at, at + LENGTH).view(np.int64).tolist()) for s, at in zip(crowded, starts, strict=True)])
    return [pieces, hashed]


def _asked_of(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Each text that holds any of the segments, once, with the list of them."""
    asked = segments.groupBy("text_key").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "crowded")).alias("asked"))
    return texts.groupBy("text_key").agg(F.first("text").alias("text")).join(asked, "text_key")


def _count_windows(hashed: DataFrame) -> DataFrame:
    """(content, low, high): ranges of windows that occur again in any of the segments, found by counting hashes."""
    windows = stored(hashed.select(F.inline("hashed")).select("content", F.posexplode("hashes").alias("shift", "window")), "windows")
    again = stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("window"), "windows")
    marked = windows.join(broadcast_if_small(again), "window")
    # Consecutive windows have the same distance between their shift and their rank.
    rank = F.row_number().over(Window.partitionBy("content").orderBy("shift"))
    return marked.select("content", "shift", (F.col("shift") - rank).alias("run")).groupBy("content", "run").agg(
        F.min("shift").cast("long").alias("low"), (F.max("shift") + 1).cast("long").alias("high")
    ).drop("run")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_key, spans): for each text with repeated windows, the ranges of their starts in bytes."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").filter(F.octet_length("text") >= LENGTH)
    found = stored(texts.select("text_key", F.col("text").cast("binary")).mapInArrow(_find_segments, SEGMENTS), "segments")
    again = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).filter("times > 1").select("anchor")
    found = stored(found.join(again, "anchor"), "segments")

    distinct = stored(
        found.groupBy("content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("text_key", "start", "windows", "anchor", "anchor_at")).alias("at"),
        ).select("content", "copies", "at.*"),
        "segments",
    )
    rivals = stored(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("rivals")).filter("rivals > 1"), "segments")
    crowded = F.col("rivals") > CROWDED
    cut = map_texts(
        _asked_of(texts, distinct.join(rivals.withColumn("crowded", crowded), "anchor")),
        "pieces array<struct<meet long, content long, shift long, piece binary>>, hashed array<struct<content long, hashes array<long>>>",
        lambda: _cut_pieces, keep=(), given=("asked",),
    )
    any_crowded = not rivals.filter(crowded).isEmpty()
    if any_crowded:
        # Both kinds of segments are read from one table, since finding their texts shuffles all text.
        cut = stored(cut, "pieces")
    meeting = cut.select(F.inline("pieces")).repartition("meet").sortWithinPartitions("meet", "content", "shift")
    compared = stored(meeting.mapInArrow(_compare, "content long, low long, high long"), "repeats")
    if any_crowded:
        compared = compared.union(_count_windows(cut))

    # A segment that occurs twice is repeated from end to end.
    whole = distinct.filter("copies > 1").select("content", F.lit(0).cast("long").alias("low"), F.col("windows").alias("high"))
    places = found.groupBy("text_key", "start").agg(F.first("content").alias("content"))
    spans = places.join(whole.union(compared), "content")
    return spans.groupBy("text_key").agg(
        F.collect_list(F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))).alias("spans")
    )


def _remove(texts, spans):
    rows = []
    for text, found in zip(texts, spans, strict=True):
        text = text or b""
        kept, at, removed = [], 0, []
        for low, high in sorted((s["low"], s["high"] - 1 + LENGTH) for s in found or ()):
            if removed and low <= removed[-1][1]:
                removed[-1][1] = max(removed[-1][1], high)
            else:
                removed.append([low, high])
        for low, high in removed:
            kept.append(text[at:low])
            at = high
        kept.append(text[at:])
        rows.append((len(text), sum(b - a for a, b in removed), len(removed), hashlib.sha256(b"".join(kept)).hexdigest(), b"".join(kept)))
    return list(zip(*rows, strict=True))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of any 200-byte passage that also starts anywhere else.

    ``kept`` has the remaining bytes and ``kept_sha256`` their checksum.
    Passages never cross documents, and all occurrences go, the first one
    too.  A null text counts as empty; repeated rows repeat each other.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    marked = keyed.join(repeated_spans(docs), "text_key", "left")
    return map_texts(
        marked, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary", lambda: _remove, given=("spans",)
    )


def run_repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    return remove_repeated_text(read_table(spark, tables, "documents")).drop("kept")
