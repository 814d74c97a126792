"""Fast 64-bit hashes of many parts of a text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
# A random value for each byte, the same in every process.
BYTE_VALUES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64)

# Powers of the base and of its inverse modulo 2**64, grown to the longest text seen.
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _grown(which: str, base: int, size: int) -> np.ndarray:
    if len(_powers[which]) < size:
        steps = np.full(max(size, 1 << 17), base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums from which ``part_hashes`` takes the hash of any part; one longer than the data (bytes)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _grown("up", BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts from ``starts`` to ``ends``; equal parts have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _grown("down", INVERSE, len(sums))[starts])


IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a text; words are parted by ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], IS_SPACE[data], [True]])))
    return part_hashes(running_hash(data), edges[::2], edges[1::2])
