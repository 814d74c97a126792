"""Fingerprints that tell how much two texts have in common, wherever it stands.

A text is parsed into phrases, these into longer ones, and so on up to the
whole text.  Where a phrase ends depends on the few phrases beside it alone
(deterministic coin tossing), so a passage is parsed alike in every text and at
every place, but for its edges.  A phrase's name is a hash of what it says.
The fingerprint sketches the set of all names from the second level up.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.common import map_texts
from pitchside.llm.hashing import mixed, part_hashes, running_hash

# Each toss shortens a label: from 64 bits to 128 values, 14, 8 and 6; from a byte to 16, 8 and 6.
TOSSES = 3
FIRST_LEVEL = 2
SLOTS = 128
# Hex digits of the whole text's name, which come first.
NAME_DIGITS = 32
# Texts of about this many bytes are parsed together.
BYTES_AT_ONCE = 500_000


def _toss(labels: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Number and value of the lowest bit in which labels differ from those before them; neighbours still differ then."""
    differ = labels ^ before
    spot = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.uint64)
    return (spot * np.uint64(2) + ((labels >> (spot & np.uint64(63))) & np.uint64(1))).astype(np.uint8)


# The result for each pair of bytes.
TOSSED = _toss(*(x.ravel().astype(np.uint64) for x in np.divmod(np.arange(1 << 16), 256)))


def _before(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    before = np.empty_like(labels)
    before[1:] = labels[:-1]
    before[first] = ~labels[first]
    return before


def _labels(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A label from 0 to 5 for each name; neighbours of one text, whose names differ, have different labels."""
    labels = names if names.dtype == np.uint8 else _toss(names, _before(names, first))
    for _ in range(TOSSES):
        labels = TOSSED.take(labels.astype(np.uint16) << np.uint16(8) | _before(labels, first))
    return labels


def parse(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of each level, from single bytes to whole texts: their texts' numbers, starts and names.

    Starts count bytes of the joined texts.  Empty texts have no phrases, and a text
    that is one phrase on some level has none on the next.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    sums = running_hash(data)
    text, starts, names, levels = np.repeat(np.arange(len(texts), dtype=np.int32), sizes), np.arange(len(data)), data, []
    while len(starts):
        levels.append((text, starts, names))
        # Of equal neighbours only the first counts; the others go with it.
        first = np.append(True, text[1:] != text[:-1])
        keep = first.copy()
        keep[1:] |= names[1:] != names[:-1]
        # A text of one phrase is done.
        keep = np.flatnonzero(keep & ~(first & np.append(first[1:], True)))
        text, starts, names = text[keep], starts[keep], names[keep]
        first = np.append(True, text[1:] != text[:-1])[:len(text)]
        # A phrase begins at each label higher than those beside it, but never right after a text's first.
        label = _labels(names, first) + np.uint8(1)
        after = np.append(label[1:], np.uint8(0))[:len(label)]
        after[np.append(first[1:], True)[:len(label)]] = 0
        begins = first.copy()
        begins[1:] |= (label[1:] > label[:-1]) & (label[1:] >= after[1:]) & ~first[:-1]
        begins = np.flatnonzero(begins)
        text, starts = text[begins], starts[begins]
        names = part_hashes(sums, starts, np.minimum(np.append(starts[1:], len(data)), ends[text]))
    return levels


def sketch(texts: list[bytes]) -> np.ndarray:
    """One row of ``SLOTS`` bytes for each text: in each slot the smallest name that falls there, shortened; 0 for none."""
    least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    levels = parse(texts)
    done = np.zeros(len(texts), bool)
    for k in range(len(levels) - 1, -1, -1):
        text, _, names = levels[k]
        if k < FIRST_LEVEL:
            # Texts too short for the higher levels are known by what they have.
            use = ~done[text]
            text, names = text[use], names[use]
        names = mixed(names.astype(np.uint64))
        np.minimum.at(least, text.astype(np.int64) * SLOTS + (names % np.uint64(SLOTS)).astype(np.int64), names)
        done[text] = True
    short = (least >> np.uint64(32)) % np.uint64(255) + np.uint64(1)
    short[least == np.iinfo(np.uint64).max] = 0
    return short.astype(np.uint8).reshape(len(texts), SLOTS)


def _fingerprint(texts):
    import hashlib

    found, held, size = [], [], 0
    for k, text in enumerate(texts):
        held.append(text or b"")
        size += len(held[-1])
        if size >= BYTES_AT_ONCE or k == len(texts) - 1:
            found += [hashlib.md5(t).hexdigest() + row.tobytes().hex() for t, row in zip(held, sketch(held), strict=True)]
            held, size = [], 0
    return [found]


def fingerprint_texts(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``fingerprint``, next to the columns to ``keep``.

    Equal texts have equal fingerprints and different texts different ones.  A
    null text counts as empty.  Repeated rows stay; an empty table gives no row.
    """
    return map_texts(docs, "fingerprint string", lambda: _fingerprint, keep=keep)


def likeness(left: Column, right: Column) -> Column:
    """The share of phrases that two texts have in common, from 0 to 1, estimated from their fingerprints; null without both."""
    slots = F.sequence(F.lit(NAME_DIGITS + 1), F.lit(NAME_DIGITS + 2 * SLOTS - 1), F.lit(2))
    at = lambda side, slot: F.substring(side, slot, F.lit(2))
    used = F.size(F.filter(slots, lambda slot: (at(left, slot) != "00") | (at(right, slot) != "00")))
    same = F.size(F.filter(slots, lambda slot: (at(left, slot) != "00") & (at(left, slot) == at(right, slot))))
    # Two empty texts are alike.
    return F.when(left.isNotNull() & right.isNotNull(), F.when(used > 0, same / used).otherwise(1.0))
