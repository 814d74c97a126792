"""Sorting all suffixes of a block of bytes by the difference cover modulo 3."""

from __future__ import annotations

import numpy as np


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """The place of each suffix of ``text`` (positive integers, under 3 million) among all its suffixes in order.

    Suffixes that start at a place not divisible by 3 are the sample.  They are
    named by the order of their first three symbols; where names repeat, the
    string of names is sorted the same way.  The remaining suffixes are ordered
    by their first symbol and the sample suffix behind it, and merged in.
    """
    n = len(text)
    if n < 3:
        return np.argsort(sorted(range(n), key=lambda i: text[i:].tolist())).astype(np.int64)
    s = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    # One more sample suffix after the end keeps the two halves of the names apart.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    width = int(s.max()) + 1
    names = _names(s, sample, width)
    if names.max() < len(sample):
        order = suffix_ranks(names) + 1
    else:
        order = names
    rank = np.zeros(n + 3, np.int64)  # 1 for the smallest sample suffix, 0 past the end
    rank[sample] = order

    rest = np.arange(0, n, 3)
    span = len(sample) + 1
    rest = rest[np.argsort(s[rest] * span + rank[rest + 1], kind="stable")]
    sample = sample[np.argsort(order)]
    sample = sample[sample < n]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    # Both sides of each merge have a sample suffix behind one symbol, or behind two.
    one = lambda at: s[at] * span + rank[at + 1]
    two = lambda at: (s[at] * width + s[at + 1]) * span + rank[at + 2]
    place = np.zeros(n, np.int64)
    place[rest] = np.arange(len(rest)) + np.searchsorted(one(ones), one(rest)) + np.searchsorted(two(twos), two(rest))
    place[sample] = np.arange(len(sample))
    place[ones] += np.searchsorted(one(rest), one(ones))
    place[twos] += np.searchsorted(two(rest), two(twos))
    return place


def _names(s: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """1 for the smallest triple of symbols at the places ``at``, equal triples alike."""
    if width < 1 << 21:
        return np.unique((s[at] * width + s[at + 1]) * width + s[at + 2], return_inverse=True)[1] + 1
    pairs = np.unique(s[at] * width + s[at + 1], return_inverse=True)[1]
    return np.unique(pairs * width + s[at + 2], return_inverse=True)[1] + 1
