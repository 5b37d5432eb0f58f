"""Vectorised scans over the UTF-8 bytes of Arrow text columns.

Texts of a record batch lie back to back in one byte buffer.  A polynomial prefix hash over
that buffer gives the hash of any slice (a word, a character n-gram) in constant time, so a
scan costs a few numpy passes instead of a Python step per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_POWERS = {}


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` text bytes, so that scratch arrays stay small
    however many rows Spark puts into a batch.  A longer text gets a slice of its own."""
    ends = buffer_of(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def row_texts(batch: pa.RecordBatch, text_at: int) -> Iterator[pa.RecordBatch]:
    """Slices as above of a batch whose ``row`` holds whole rows, with the text at position
    ``text_at`` of the row as ``body``.  Spark so sends each text to Python once."""
    body = pc.struct_field(batch.column("row"), indices=[text_at]).cast(pa.string())
    yield from text_slices(batch.append_column("body", body), "body")


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the n + 1 offsets between them; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        known = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, b, np.uint64))])
                      for b in (base, pow(base, -1, 1 << 64)))
        if size <= 1 << 22:
            _POWERS[base] = known
    return known[0][:n], known[1][:n]


class SliceHash:
    """Hashes of arbitrary slices of a sequence of numbers."""

    def __init__(self, values: np.ndarray, base: int = _BASE):
        powers, self.inverse = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.inverse[start])

    def grams(self, n: int) -> np.ndarray:
        """The hash of every run of ``n`` values, by start."""
        if len(self.sums) <= n:
            return np.zeros(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:-n]) * self.inverse[:-n])


def lower(data: np.ndarray) -> np.ndarray:
    """ASCII letters in lower case; other bytes unchanged."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run without ASCII white space), and the n + 1 positions
    in these lists at which each text begins."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~cut[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~cut[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sums_between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Sum of values[start:stop] for every pair; an empty or reversed range gives 0, also when it
    lies behind the last value."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    start = np.minimum(start, len(values))
    return total[np.maximum(start, np.minimum(stop, len(values)))] - total[start]
