"""Packing documents into token sequences of a fixed length with little room left over.

Each task packs its own documents, the best-fitting sequence first.  Nearly
full sequences are done.  The others are packed again as whole items, in fewer
and larger groups each time, until one group is left or nothing more fits.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from pitchside.llm.common import stored
from pitchside.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
# A sequence with at most this share of its tokens free is done.
SPARE_SHARE = 0.005
# Items that one task packs together.
ITEMS_AT_ONCE = 100_000
ITEMS_PER_MERGE = 15_000
REMEMBERED_WORDS = 600_000

# The vocabulary's split into words, numbers, marks and white space; pairs are merged only within these.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens that the vocabulary adds to its merges; they stand for themselves wherever they occur in a text.
ADDED_TOKENS = {"<|endoftext|>": 50256}

MEMBER = pa.struct([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64()),
])
SEQUENCES = (
    "sequence_id long, filled long, members array<struct<doc_id long, piece int, start long, "
    "length long, ids_crc32 long, offset long>>"
)


class WordIds(dict):
    """Token ids of single words as packed 32-bit integers, computed when first asked for."""

    def __init__(self, encode, before: str = ""):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        found = self[word] = array("I", self.encode(self.before + word)).tobytes()
        return found


class Tokenizer:
    """Byte-level BPE ids of a text, from a file of ranks."""

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=ADDED_TOKENS)
        self.encode = partial(encoding.encode, allowed_special="all")
        self.after_space, self.at_start = WordIds(self.encode, " "), WordIds(self.encode)
        self.line_end = array("I", self.encode("\n")).tobytes()

    def ids(self, text: str) -> bytes:
        """Packed 32-bit ids.  Where single spaces and line ends part all words, each word is encoded once."""
        if text.replace("\n", " ").split(" ") != text.split():
            return array("I", self.encode(text)).tobytes()
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.at_start[first] + b"".join(map(self.after_space.__getitem__, rest)))
        return self.line_end.join(lines)


def cut(ids: bytes, size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int]]:
    """(start, length, checksum) of each piece of a document; only the first may be shorter than ``size``."""
    total = len(ids) // 4
    pieces, start, length = [], 0, total % size or min(size, total)
    while start < total:
        pieces.append((start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
        start, length = start + length, size
    return pieces


def best_fit(sizes: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room r
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def _sequences(members: pa.StructArray, counts: np.ndarray, first_id: int) -> pa.RecordBatch:
    """Rows of ``SEQUENCES``: consecutive runs of ``counts`` members, with the offset of each computed anew."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    ends = np.concatenate([[0], np.cumsum(members.field("length").to_numpy())])
    offset = ends[:-1] - np.repeat(ends[bounds[:-1]], counts)
    fields = [members.field(f.name) if f.name != "offset" else pa.array(offset, pa.int64()) for f in MEMBER]
    placed = pa.StructArray.from_arrays(fields, fields=list(MEMBER))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(first_id + np.arange(len(counts)), pa.int64()),
            pa.array(ends[bounds[1:]] - ends[bounds[:-1]], pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), placed),
        ],
        names=["sequence_id", "filled", "members"],
    )


def _first_id(level: int) -> int:
    """Sequence ids count up from here: unique for each level and task, and the same when a task runs again."""
    return (level << 56) + (TaskContext.get().partitionId() << 32)


def _pack_documents(ranks_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, made = Tokenizer(ranks_file), _first_id(0)
        end = array("I", [END_TOKEN]).tobytes()
        rows: list[tuple] = []

        def pack():
            nonlocal made
            bins = best_fit([r[3] for r in rows])
            columns = zip(*(rows[i] for b in bins for i in b), strict=True)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, MEMBER, strict=True)]
            batch = _sequences(pa.StructArray.from_arrays(arrays, fields=list(MEMBER)), np.array([len(b) for b in bins]), made)
            made += len(bins)
            rows.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = tokenizer.ids(text.as_py() or "") + end
                rows += [(doc_id.as_py(), k, *piece, 0) for k, piece in enumerate(cut(ids))]
                if len(rows) >= ITEMS_AT_ONCE:
                    yield pack()
        if rows:
            yield pack()

    return run


def _pack_again(level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        # Rows arrive in any order; sorting makes a repeated task pack the same way.
        table = pa.Table.from_batches(held).combine_chunks().sort_by("sequence_id")
        lists = table.column("members").chunk(0)
        bins = best_fit(table.column("filled").to_pylist())
        order = np.array([i for b in bins for i in b])
        each = np.diff(lists.offsets.to_numpy())[order]
        at = np.cumsum([0, *(len(b) for b in bins)])
        counts = np.add.reduceat(each, at[:-1])
        yield _sequences(lists.take(pa.array(order)).flatten(), counts, _first_id(level))

    return run


def pack_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Where each piece of each document stands: one row per piece.

    A document is its token ids and an end token, so a null or empty text is
    the end token alone.  Only documents longer than a sequence are cut.
    Repeated rows are packed as documents of their own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    made = stored(texts.mapInArrow(_pack_documents(ranks_file), SEQUENCES), "packing")
    nearly_full = F.col("filled") >= int(SEQUENCE_TOKENS * (1 - SPARE_SHARE))
    done, level = [], 0
    while True:
        level += 1
        rest = made.filter(~nearly_full)
        left = rest.count()
        groups = -(-left // ITEMS_PER_MERGE)
        if not left or level > 1 and (merged_alone or left > 0.95 * before):
            return reduce(DataFrame.union, [*done, made]).select("sequence_id", F.explode("members").alias("m")).select(
                "m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset"
            )
        done.append(made.filter(nearly_full))
        spread = rest.repartition(groups, F.xxhash64("sequence_id", F.lit(level)))
        made = stored(spread.mapInArrow(_pack_again(level), SEQUENCES), "packing")
        merged_alone, before = groups == 1, left


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's file of ranks in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packing(spark: SparkSession, tables: str) -> DataFrame:
    return pack_documents(read_table(spark, tables, "documents"), ranks_path())
