"""Hashing the words of a text with array arithmetic."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Each byte's value in a hash: A-Z as a-z, 0 for bytes that part words. Bytes beyond ASCII are letters.
_VALUE = np.array(
    [b if chr(b).isalnum() or b >= 128 else 0 for b in bytes(range(256)).lower()], np.uint64
)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2^64, at least ``count`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit hashes with their bits spread out."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def rolling(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the runs of ``values`` between given starts and ends."""
    powers = _powers_of(_BASE, len(values))[: len(values)]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers)))
    back = _powers_of(_INVERSE, len(values) + 1)
    return lambda starts, ends: mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of ``text`` in order, the same in every process.

    A word is a run of ASCII letters and digits, case aside, and of characters beyond ASCII.
    """
    values = _VALUE[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = np.concatenate(([False], values != 0, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return rolling(values)(starts, ends)


def grams(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words; one for the whole text if it has fewer, but not none."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + words[i : i + count]
    return mixed(total)
