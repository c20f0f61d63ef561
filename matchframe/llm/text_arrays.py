"""Texts of an Arrow column as NumPy arrays: bytes, words and word hashes.

Bytes have classes, and a word is a run of bytes of one class.  Class 0, ASCII
white space (0x20 and 0x09-0x0D), separates words and is part of none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
HASHED_BYTES = 1 << 20

WORDS = np.ones(256, dtype=np.uint8)
"""Everything between white space is one word."""
WORDS[[0x20, *range(0x09, 0x0E)]] = 0

PIECES = WORDS * 4
"""Small letters (and all that is not ASCII), capitals, digits and signs are words of their own."""
PIECES[0x80:] = PIECES[ord("a") : ord("z") + 1] = 1
PIECES[ord("A") : ord("Z") + 1] = 2
PIECES[ord("0") : ord("9") + 1] = 3

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """``hashes`` of all words in order; the words of text i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that any of their bits can be used."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``slice_bytes`` each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    row = 0
    while row < len(ends):
        done = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, done + slice_bytes, side="right")))
        yield row, stop
        row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text begins; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z turned into a-z."""
    return _LOWER[data]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def find_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends; no word reaches into the next text."""
    kind = classes[data]
    change = np.ones(len(data) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    return np.flatnonzero(change[:-1] & (kind > 0)), np.flatnonzero(change[1:] & (kind > 0)) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray = WORDS, lower: bool = True) -> Words:
    """Words and their 64-bit hashes; ``lower`` first turns A-Z into a-z."""
    starts, ends = find_words(data, offsets, classes)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), starts, ends)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):  # a part of the bytes at a time, as each takes 16 bytes of its own here
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASHED_BYTES, side="right")))
        begin = starts[first]
        part = data[begin : ends[last - 1]]
        powers = _powers(_BASE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(powers * ((_LOWER[part] if lower else part) + np.uint64(1)), out=sums[1:])
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(part))
        hashes[first:last] = (sums[ends[first:last] - begin] - sums[starts[first:last] - begin]) * inverse[starts[first:last] - begin]
        first = last
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends)
