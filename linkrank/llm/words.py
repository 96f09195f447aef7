"""Words of many texts at once, as NumPy arrays over an Arrow column.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All functions work on whole Arrow batches,
in slices of a few megabytes, so memory stays bounded whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[list(b" \t\n\x0b\x0c\r")] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_codes(lower: bool) -> np.ndarray:
    codes = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
    if lower:
        codes[65:91] = codes[97:123]
    codes[_WHITE] = 0
    return codes


_ALL_CODES = np.random.default_rng(20240608).integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES = {lower: _byte_codes(lower) for lower in (False, True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(factors)
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of the texts ``row .. row + len(first) - 2``; word i is ``data[start[i]:end[i]]``."""

    row: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, then the number of words
    offsets: np.ndarray  # byte position of each text, then the end

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of every word; ``lower`` takes A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        values = _CODES[lower][self.data] * _powers(_BASE, len(self.data))[: len(self.data)]
        return mix(np.add.reduceat(values, self.start) * _powers(_INVERSE, len(self.data))[self.start])


def split_words(texts: pa.Array) -> Iterator[Words]:
    """The words of a string column, slice by slice; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        own = offsets[row : stop + 1] - offsets[row]
        part = data[offsets[row] : offsets[stop]]
        solid = np.zeros(len(part) + 1, bool)
        solid[:-1] = ~_WHITE[part]
        edge = np.zeros(len(part) + 1, bool)
        edge[own] = True
        before = np.concatenate([[False], solid[:-1]])
        start = np.flatnonzero(solid & (edge | ~before))
        end = np.flatnonzero(before & (edge | ~solid))
        yield Words(row, part, start, end, np.searchsorted(start, own), own)
        row = stop


def hash_spans(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of ``data`` from one start to the next (or the end)."""
    if not len(start):
        return np.zeros(0, np.uint64)
    values = _ALL_CODES[data] * _powers(_BASE, len(data))[: len(data)]
    return mix(np.add.reduceat(values, start) * _powers(_INVERSE, len(data))[start])


def hash_runs(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of words (given by their ``hashes``) from one begin to the next (or the end)."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    values = hashes * _powers(_BASE, len(hashes))[: len(hashes)]
    return mix(np.add.reduceat(values, begin) * _powers(_INVERSE, len(hashes))[begin])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each text's first run.

    A text with fewer words gives its whole sequence as one run, and none if it has no word.
    """
    counts = np.diff(first)
    total = np.zeros(len(hashes), np.uint64)
    factors = _powers(_INVERSE, size + 1)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))
    for i in range(size):
        there = hashes[i:] * factors[i + 1]
        there[left[: len(there)] <= i] = 0
        total[: len(there)] += there
    is_start = (left >= size) | ((np.arange(len(hashes)) == np.repeat(first[:-1], counts)))
    kept = np.concatenate([[0], np.cumsum(is_start)])
    return mix(total[is_start]), kept[first]
