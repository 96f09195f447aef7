"""A table of distinct words and what a tokenizer makes of them.

Byte-pair merges never cross a word, so a word is encoded once and its ids are
put back wherever it stands.  Each Python worker keeps its table from batch to
batch and starts anew at ``MOST`` words, which bounds its memory.  The tables are
not shared between workers: sending every word of a corpus to a common table and
back would move several times the corpus itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa

MOST = 1_500_000
#: Words given to the tokenizer at once; what it returns takes about a kilobyte a word.
AT_ONCE = 5_000


@cache
def tokenizer(definition: str):
    """The tokenizer with this JSON definition; its truncation and padding are off."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(definition)
    own.no_truncation()
    own.no_padding()
    return own


class WordTable:
    """Ids of every word seen so far, as little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]) -> None:
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int64)
        self._ids = pa.array([], pa.large_binary())

    def ids(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words ``data[start[i]:end[i]]`` in a row, and where each word's begin (then the end)."""
        if len(self._keys) > MOST:
            self._clear()
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        known[at < len(self._keys)] = self._keys[at[at < len(self._keys)]] == distinct[at < len(self._keys)]
        new = np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
            rows = len(self._ids) + np.arange(len(new))
            self._ids = pa.concat_arrays([self._ids, pa.array(self._encode(words), pa.large_binary())])
            self._keys = np.insert(self._keys, at[new], distinct[new])
            self._rows = np.insert(self._rows, at[new], rows)
            at = np.searchsorted(self._keys, distinct)
        found = self._ids.take(pa.array(self._rows[at][back]))
        _, offsets, values = found.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(found) + 1]
        return np.frombuffer(values, np.uint32)[: offsets[-1] // 4] if values is not None else np.zeros(0, np.uint32), offsets // 4


@cache
def word_table(definition: str) -> WordTable:
    """This worker's table for the tokenizer with this JSON definition."""

    def encode(words: list[str]) -> list[bytes]:
        own = tokenizer(definition)
        parts = (words[i : i + AT_ONCE] for i in range(0, len(words), AT_ONCE))
        return [np.array(x.ids, "<u4").tobytes() for part in parts for x in own.encode_batch_fast(part, add_special_tokens=False)]

    return WordTable(encode)
