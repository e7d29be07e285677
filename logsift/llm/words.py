"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Everything here works on one slice of a batch at a time, so memory is bounded by
``SLICE_BYTES`` plus the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text classifiers take some 30 bytes of memory for each byte of a slice.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Everything in ASCII but letters and digits separates the words that classifiers look at.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no two values collide here)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offset where each text starts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64, n + 1, column.offset * 8)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text (one longer text stays whole)."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def word_hashes(column: pa.Array, lower: bool = False, between: np.ndarray = _SPACE,
                first_bytes: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the 64-bit hashes in reading order, the index of each text's first word (one entry
    more than texts), and the byte position where each word starts.  ``lower`` folds A-Z first,
    ``between`` marks the bytes that separate words, and ``first_bytes`` hashes only the start of
    each word.
    """
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), np.zeros(0, np.int64)
    space = between[data]
    first = np.empty(len(data), bool)
    first[0] = True
    first[1:] = space[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~space)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, starts
    spans = np.diff(np.append(starts, len(data)))
    powers = np.full(int(spans.max()), _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values = _BYTE_VALUES[_LOWER[data[starts[0]:]] if lower else data[starts[0]:]]
    values[space[starts[0]:]] = 0
    place = np.arange(len(values)) - np.repeat(starts - starts[0], spans)
    values *= powers[place]
    if first_bytes:
        values[place >= first_bytes] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), bounds, starts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by doubling; position i starts at word i.

    Runs that cross the end of the array are left out; those that cross from one text into the
    next are the caller's to ignore.
    """
    if len(words) < width:
        return np.zeros(0, np.uint64)
    total, done, power, block, size = None, 0, _STEP, words, 1
    while True:
        if width & size:
            part = block[done:]
            if total is None:
                total = part.copy()
            else:
                n = min(len(total), len(part))
                total = total[:n] + part[:n] * _power(done)
            done += size
        if done == width:
            return mix(total[:len(words) - width + 1])
        block = block[:-size] + block[size:] * power
        power, size = power * power, size * 2


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(_STEP), n, 2**64))
