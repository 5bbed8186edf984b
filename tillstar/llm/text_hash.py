"""Word-shingle hashes of whole Arrow text columns, computed with array operations.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
A text's shingles are its runs of ``width`` words; a shorter text has its whole
word sequence as the only shingle, and a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
LOWER = _BYTE.copy()
LOWER[65:91] = _BYTE[97:123]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=U64)
    return _powers[base][:n]


class RangeHash:
    """Hashes of any byte ranges of one buffer, by prefix sums of a polynomial."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _BYTE) -> None:
        n = len(data)
        self.sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(table[data] * powers(_BASE, n), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 1 << 64), n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into (first row, UTF-8 bytes, row offsets) of about ``limit`` bytes.

    A null counts as an empty text; a single text is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column that has rows."""
    return next(text_chunks(column, 1 << 62))[1:]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that are no separators; runs never cross rows."""
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~separators[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    return np.flatnonzero(word[1:] & (~word[:-1] | first)), np.flatnonzero(word[:-1] & (~word[1:] | first))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and how many words come before each row (one more entry than rows)."""
    start, end = word_spans(data, offsets)
    return RangeHash(data, LOWER)(start, end), np.searchsorted(start, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order, and the row offsets into them."""
    words, bounds = word_hashes(data, offsets)
    n_words = np.diff(bounds)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], counts)
    size = np.repeat(np.minimum(n_words, width), counts)
    total = size.astype(U64)
    weights = powers(_BASE, width + 1)
    padded = np.concatenate([words, np.zeros(width, dtype=U64)])
    for j in range(width):
        part = padded[at + j] * weights[j + 1]
        total += part if len(words) >= width and (size > j).all() else np.where(size > j, part, U64(0))
    return mix(total), out_bounds


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and the row offsets into them."""
    return distinct_in_rows(*shingle_hashes(data, offsets, width))


def distinct_in_rows(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's hashes sorted and without repeats, and the row offsets into them; ``hashes`` is sorted in place."""
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = hashes[1:] != hashes[:-1]
    keep[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return hashes[keep], kept[bounds]


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values modulo 2**64; 0 for rows without values."""
    sums = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
