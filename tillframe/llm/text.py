"""Reading whole text columns inside Arrow batches with numpy.

Texts stay the UTF-8 bytes that Spark hands over; no Python string is made.
Long columns are worked through in slices of a few megabytes, so that memory
does not grow with the batch.  A text is never cut: one longer than a slice
is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# A-Z become a-z; every other byte stays.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Words are runs of anything but a space and the bytes 9 to 13 (tab to carriage return).
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Texts(NamedTuple):
    """Some consecutive rows of a text column."""

    first: int  # row number of the first text in the column
    data: np.ndarray  # their bytes
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]


class Words(NamedTuple):
    """The lower-cased words of :class:`Texts`."""

    hashes: np.ndarray  # 64 bits for each word
    bounds: np.ndarray  # text i has words bounds[i] to bounds[i + 1]
    starts: np.ndarray  # word j is data[starts[j]:ends[j]]
    ends: np.ndarray


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, a few megabytes at a time; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    size = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, where, content = column.buffers()
    offsets = np.frombuffer(where, size)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(max(n, SLICE_BYTES), base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving a 64-bit hash of each data[start:end], equal for equal bytes wherever they stand."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))

    return hashes


def words(texts: Texts) -> Words:
    """All words of the texts, lower-cased (A-Z only)."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none)
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    last = inside
    last[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(last) + 1
    return Words(span_hasher(lower(data))(starts, ends), np.searchsorted(starts, offsets), starts, ends)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and where each text's runs begin.

    A text with fewer words, but at least one, has one run: all its words.
    """
    count = np.diff(found.bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.repeat(found.bounds[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(count, size), runs)
    total = length.astype(np.uint64)
    for k in range(size):
        here = np.minimum(first + k, max(len(found.hashes) - 1, 0))
        word = found.hashes[here] if len(found.hashes) else np.zeros(0, np.uint64)
        total = mix(total * _BASE + np.where(k < length, word, np.uint64(0)))
    return total, bounds
