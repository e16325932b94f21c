"""Vectorised word splitting and hashing over UTF-8 bytes.

A word is a run of ASCII letters and digits and of any characters beyond ASCII, after the
letters A-Z are lower-cased. Words get 64-bit hashes from one running sum over a slice of
text, so a task does a few array operations for each slice instead of a Python step for
each word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[:0x30] = IN_WORD[0x3A:0x61] = IN_WORD[0x7B:0x80] = False

_BASE = 0x9E3779B97F4A7C15 | 1
_SEGMENT = 1 << 20
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for positions below ``n``."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(n, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        if n > 2 * _SEGMENT:
            return tables[0], tables[1]
        _powers = tables[0], tables[1]
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a slice of rows, in order: byte span, hash and row of each."""

    low: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray

    def text(self, first: int, last: int) -> str:
        """Words ``first`` to ``last - 1``, joined by spaces."""
        return " ".join(self.low[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")
                        for i in range(first, last))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split rows (bytes and row offsets) into hashed words; a word never spans two rows."""
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(data, none, none, np.empty(0, np.uint64), none)
    low = LOWER[data]
    inside = IN_WORD[low]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    end = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hashes = np.empty(len(start), np.uint64)
    for at in range(0, n, _SEGMENT):
        a, b = np.searchsorted(start, (at, at + _SEGMENT))
        if a < b:
            lo, hi = int(start[a]), int(end[b - 1])
            up, down = _power_tables(max(hi - lo, _SEGMENT))
            total = np.zeros(hi - lo + 1, np.uint64)
            np.cumsum((low[lo:hi].astype(np.uint64) + np.uint64(1)) * up[:hi - lo], out=total[1:])
            hashes[a:b] = (total[end[a:b] - lo] - total[start[a:b] - lo]) * down[start[a:b] - lo]
    return Words(low, start, end, mix(hashes), np.searchsorted(offsets, start, "right") - 1)


def shingles(hashes: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``size`` words that stay inside one ``group``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    at = np.flatnonzero(group[:n] == group[size - 1:])
    return at, mix(total[at])
