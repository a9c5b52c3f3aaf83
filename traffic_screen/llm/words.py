"""Whole texts as arrays: byte buffers, word boundaries and word hashes.

The operators that look at every word of a corpus work on Arrow batches.  The
text column's own buffer is read in place, so no Python string is made for a
word.  A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``;
hashes ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Bytes hashed at a time; bounds the memory of a batch whatever its texts' lengths.
BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix64, element by element."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_CODES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
_CODES[65:91] = _CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.cumprod(out, dtype=U64)


_UP = _powers(_BASE, BLOCK + 1)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and where each text starts (one more for the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, at, data = column.buffers()
    if at is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(at, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[starts[0] : starts[-1]], starts - starts[0]


def words(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word (one more for the end)."""
    n = len(data)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = texts[:-1][texts[:-1] < n]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = texts[1:][texts[1:] > 0] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, texts)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    out = np.empty(len(starts), U64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        piece = data[starts[i] : ends[j - 1]]
        long = len(piece) > BLOCK  # one word longer than a block
        up = _powers(_BASE, len(piece)) if long else _UP[: len(piece)]
        sums = np.zeros(len(piece) + 1, U64)
        np.cumsum(_CODES[piece] * up, out=sums[1:])
        s, e = starts[i:j] - starts[i], ends[i:j] - starts[i]
        out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbouring words; shorter input gives one run of all its words."""
    n = len(hashes)
    width = min(width, n)
    if not n:
        return hashes
    out = np.zeros(n - width + 1, U64)
    for k in range(width):
        out = out * U64(0xD6E8FEB86659FD93) + hashes[k : n - width + 1 + k]
    return mix(out ^ U64(width))


def slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of a few megabytes of text (or one row), so that memory doesn't follow the batch size."""
    for batch in batches:
        _, texts = buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(texts, texts[at] + 4 * BLOCK, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's sorted distinct runs of ``width`` words as hashes, end to end, and where each text's start.

    A text with fewer words has one run of all its words, a text without words none.
    """
    data, texts = buffers(column)
    starts, ends, first = words(data, texts)
    hashes = word_hashes(data, starts, ends)
    n, sizes = len(hashes), np.diff(first)
    runs, valid = np.zeros(n, U64), np.ones(n, bool)
    if n >= width:
        runs[: n - width + 1] = windows(hashes, width)
    for k in range(1, width):  # runs that would cross into the next text
        valid[first[1:][first[1:] >= k] - k] = False
    for i in np.flatnonzero((sizes > 0) & (sizes < width)):
        runs[first[i]], valid[first[i]] = windows(hashes[first[i] : first[i + 1]], width)[0], True
    bounds = np.concatenate([[0], np.cumsum(valid)])[first]
    runs = runs[valid]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        runs[a:b].sort()
    new = np.ones(len(runs), bool)
    new[1:] = runs[1:] != runs[:-1]
    new[bounds[:-1][bounds[:-1] < len(runs)]] = True
    return runs[new], np.concatenate([[0], np.cumsum(new)])[bounds]
