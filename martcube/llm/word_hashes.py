"""Hashes of words and word shingles, computed for many texts at once with numpy.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
punctuation and white space only separate words.  Callers lower-case the text
first where case should not matter.  Texts come straight from Arrow string
buffers, so no Python string is made per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IN_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a slice of rows: ``hashes[first[i]:first[i + 1]]`` belong to row ``row0 + i``."""

    row0: int
    first: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.first) - 1


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), at


def words_of(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Word hashes of a text column, in slices of about ``slice_bytes`` so memory stays flat."""
    data, at = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + slice_bytes, side="right")) - 1)
        yield _hash_words(data[at[row] : at[end]], at[row : end + 1] - at[row], row)
        row = end


def _hash_words(data: np.ndarray, at: np.ndarray, row0: int) -> Words:
    solid = _IN_WORD[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = at[:-1][at[:-1] < at[1:]]
    begins[inner] |= solid[inner]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(row0, np.zeros(len(at), np.int64), np.zeros(0, np.uint64))
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    np.multiply.accumulate(powers, out=powers)
    terms = (data[starts[0] :].astype(np.uint64) + np.uint64(1)) * powers[place]
    terms[~solid[starts[0] :]] = 0
    hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    return Words(row0, np.searchsorted(starts, at), hashes)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the slice row of each.

    A row with fewer words (but at least one) has one shingle of all its words.
    """
    h, first = words.hashes, words.first
    counts = np.diff(first)
    row = np.repeat(np.arange(words.rows), counts)
    left = first[1:][row] - np.arange(len(h))
    out = np.zeros(len(h), np.uint64)
    for k in range(size):
        part = np.zeros(len(h), np.uint64)
        part[: max(len(h) - k, 0)] = h[k:]
        part[left <= k] = 0
        out = out * _BASE + part
    keep = (left >= size) | ((left == counts[row]) & (left < size))
    return mix(out[keep]), row[keep]
