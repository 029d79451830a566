"""Hash the words and word shingles of whole Arrow text columns with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return, with A-Z lower-cased; all other bytes count as they
are.  Hashes are 64 bits wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose per-byte work arrays are in memory at once.
BLOCK_BYTES = 1 << 20
#: Bytes of text that one slice of a column holds, unless one text is longer.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _letters() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


_CODES = _letters()
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_POWERS = np.ones(1, dtype=np.uint64)
_INVERSE = np.ones(1, dtype=np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _POWERS, _INVERSE
    if len(_POWERS) < n:
        n = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        steps = np.full(n, _BASE, dtype=np.uint64)
        steps[0] = 1
        _POWERS = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = inverse
        _INVERSE = np.cumprod(steps, dtype=np.uint64)
    return _POWERS, _INVERSE


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's bounds in them; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def _cuts(column: pa.Array, limit: int) -> Iterator[tuple[int, int]]:
    _, bounds = text_buffer(column)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), len(column))
        yield start, end
        start = end


def cut(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows with at most ``limit`` bytes, or one row."""
    return (column.slice(start, end - start) for start, end in _cuts(column, limit))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, or one row."""
    return (batch.slice(start, end - start) for start, end in _cuts(batch.column(column), limit))


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and each text's bounds among them."""
    raw, bounds = text_buffer(column)
    begins = np.zeros(len(raw) + 1, dtype=bool)
    begins[bounds] = True
    found, at = [], []
    low, size = 0, BLOCK_BYTES
    while low < len(raw):
        high = min(low + size, len(raw))
        part = raw[low:high]
        blank = _BLANK[part]
        if high < len(raw):  # end the block where a word cannot go on
            cuts = np.flatnonzero(blank[1:] | begins[low + 1:high])
            if not len(cuts):
                size *= 2
                continue
            high = low + 1 + int(cuts[-1])
            part, blank = part[:high - low], blank[:high - low]
        size = BLOCK_BYTES
        fresh = begins[low:high].copy()
        fresh[0] = True
        first = ~blank
        first[1:] &= blank[:-1] | fresh[1:]
        last = ~blank
        last[:-1] &= blank[1:] | fresh[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last)
        powers, inverse = _powers(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_CODES[part] * powers[:len(part)], out=total[1:])
        found.append(mix((total[ends + 1] - total[starts]) * inverse[starts]))
        at.append(starts + low)
        low = high
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(at), bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words within a text, and each text's bounds among them.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    counts = np.diff(bounds)
    long = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        long = (long + words[k:k + len(long)]) * _BASE
    long = mix(long)
    amounts = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(amounts, out=out[1:])
    source = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], amounts)
    shingles = np.zeros(len(source), dtype=np.uint64)
    whole = np.repeat(counts >= size, amounts)
    shingles[whole] = long[source[whole]]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        value = np.zeros(1, dtype=np.uint64)
        for word in words[bounds[i]:bounds[i + 1]]:
            value = (value + word) * _BASE
        shingles[out[i]] = mix(value + np.uint64(counts[i]))[0]
    return shingles, out
