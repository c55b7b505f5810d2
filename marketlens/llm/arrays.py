"""NumPy views of Arrow text columns: word boundaries and position-independent hashes.

All helpers work on the UTF-8 bytes of a whole batch at once, so a task never makes
a Python object per word. Hashes are polynomials over the ring of 64-bit integers
with randomised symbol values: any span of a sequence is hashed in constant time from
one running sum, and equal spans hash equally wherever they stand. Long spans of few
symbols can be made to clash under any such polynomial, so long words get another hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SYMBOLS = np.random.default_rng(20250301).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_CHUNK_BYTES = 1 << 20
_LONG_WORD = 64

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = bytes([0x20, *range(0x09, 0x0E)])


class Words(NamedTuple):
    """Words of a batch, in reading order: their row, byte span in the batch and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return keys ^ (keys >> np.uint64(32))


class _Powers:
    up = down = np.ones(1, np.uint64)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_Powers.up) < n:
        size = max(n, 2 * len(_Powers.up))
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            values = np.full(size, base, np.uint64)
            values[0] = 1
            setattr(_Powers, name, np.multiply.accumulate(values))
    return _Powers.up[:n], _Powers.down[:n]


def span_keys(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)`` of a sequence of 64-bit symbols."""
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def chunks(offsets: np.ndarray, size: int = _CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with about ``size`` bytes; a longer row stands alone."""
    row, last = 0, len(offsets) - 1
    while row < last:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, stop
        row = stop


def pieces(batch: pa.RecordBatch, text_col: str = "text", size: int = _CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, so that what a task holds
    for its texts does not grow with their number or length; a longer text stands alone."""
    _, offsets = text_bytes(batch.column(text_col))
    for first, stop in chunks(offsets, size):
        yield batch.slice(first, stop - first)


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of bytes that ``letters`` (one symbol per byte value, zero between
    words) marks as parts of words. Runs end where their row ends."""
    found = [np.zeros((4, 0), np.int64)]
    for first, stop in chunks(offsets):
        low, high = offsets[first], offsets[stop]
        symbols = letters[data[low:high]]
        inside = np.zeros(high - low + 2, bool)
        inside[1:-1] = symbols != 0
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        edges = offsets[first : stop + 1] - low
        opens[edges] = inside[edges + 1]
        closes[edges] = inside[edges]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes)
        row = np.searchsorted(edges, start, "right") - 1 + first
        key = span_keys(symbols, start, end)
        for word in np.flatnonzero(end - start > _LONG_WORD).tolist():
            digest = blake2b(symbols[start[word] : end[word]], digest_size=8).digest()
            key[word] = int.from_bytes(digest, "little")
        found.append(np.stack([row, start + low, end + low, key.view(np.int64)]))
    row, start, end, key = np.concatenate(found, axis=1)
    return Words(row, start, end, key.view(np.uint64))


def letters(separators: bytes, lower: bool = False) -> np.ndarray:
    """Symbol of each byte value for :func:`find_words`; ``lower`` equates A-Z with a-z."""
    table = _SYMBOLS.copy()
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]


def row_windows(row: np.ndarray, width: int) -> np.ndarray:
    """Start index of every run of ``width`` consecutive items of one row."""
    n = len(row) - width + 1
    return np.flatnonzero(row[:n] == row[width - 1 :]) if n > 0 else np.zeros(0, np.int64)


def covered(start: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mark every position inside one of the windows ``[start, start + width)``."""
    change = np.bincount(start, minlength=length + 1) - np.bincount(start + width, minlength=length + 1)
    return np.cumsum(change[:-1]) > 0
