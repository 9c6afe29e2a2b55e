"""Words of Arrow string batches as numpy arrays of 64-bit hashes.

A word is a run of bytes that are neither a space nor one of the control
characters 0x09-0x0D; A-Z count as a-z. All words of a batch are found and
hashed at once, so a task spends its time in numpy and not in a Python loop.
A hash is a polynomial over random byte values modulo 2**64, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
PIECE_BYTES = 1 << 21

_is_word = np.ones(256, bool)
_is_word[[0x20, *range(0x09, 0x0E)]] = False
_value = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_value[65:91] = _value[97:123]
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, U64), np.ones(1, U64))


@dataclass
class Words:
    """Words of some texts. Text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray  # byte offsets into data
    end: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # byte offsets of the texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``most`` bytes of text, one row at least.

    This bounds the memory of the numpy arrays whatever the session's batch size is.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = raw_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1)
        up, down = np.full(size, _BASE, U64), np.full(size, _INVERSE, U64)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def find_words(texts: pa.Array) -> Words:
    """Find and hash every word of the texts."""
    data, offsets = raw_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), np.zeros(len(texts) + 1, np.int64), none, none, data, offsets)
    word = _is_word[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    full = offsets[1:] > offsets[:-1]
    starts[offsets[:-1][full]] |= word[offsets[:-1][full]]
    ends[offsets[1:][full] - 1] |= word[offsets[1:][full] - 1]
    begin, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    up, down = _power_table(n)
    sums = np.zeros(n + 1, U64)
    np.cumsum(_value[data] * up[:n], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin])
    return Words(hashes, np.searchsorted(begin, offsets), begin, end, data, offsets)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's runs start.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    h, first = words.hashes, words.first
    count = np.diff(first)
    if not len(h):
        return np.zeros(0, U64), np.zeros(len(first), np.int64)
    padded = np.concatenate([h, np.zeros(size - 1, U64)])
    own_end = np.repeat(first[1:], count)
    at = np.arange(len(h))
    total = np.zeros(len(h), U64)
    for k in range(size):
        part = mix(padded[k:k + len(h)] + U64(k + 1))
        total += np.where(at + k < own_end, part, U64(0)) if k else part
    keep = (at + size <= own_end) | (at == np.repeat(first[:-1], count))
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(runs)])
