"""Whole columns of text as byte arrays, for numpy work inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once. Longer texts are taken in parts.
BLOCK = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_WHITE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes of words that white space ends. UTF-8 bytes from 0x80 on belong to words.
WORD_BYTES = ~_WHITE
#: A-Z as a-z, every other byte as it is.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_VALUES = mixed(LOWER.astype(np.uint64) + np.uint64(1))
_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each row begins and the last ends. Null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0]:bounds[-1]], bounds - bounds[0]


def parts(batch: pa.RecordBatch, column: str, size: int = 4 * BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, so that memory stays bounded."""
    bounds = text_bytes(batch.column(column))[1]
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of every row, as byte positions; no word crosses a row's bounds."""
    word = np.concatenate([[False], inside[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with A-Z as a-z, the same wherever the word stands.

    A word's hash is a polynomial in its bytes, taken from running sums over a
    block of text. Words longer than a block are summed in parts.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        stop = int(np.searchsorted(ends, first + BLOCK, "right"))
        if stop == at:
            total, scale = 0, 1
            for lo in range(first, int(ends[at]), BLOCK):
                piece = _VALUES[data[lo:min(lo + BLOCK, int(ends[at]))]]
                total += scale * int(np.sum(piece * _UP[:len(piece)], dtype=np.uint64))
                scale = scale * int(_UP[BLOCK]) % (1 << 64)
            out[at] = total % (1 << 64)
            at += 1
            continue
        values = _VALUES[data[first:int(ends[stop - 1])]]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _UP[:len(values)], dtype=np.uint64)])
        s, e = starts[at:stop] - first, ends[at:stop] - first
        out[at:stop] = (sums[e] - sums[s]) * _DOWN[s]
        at = stop
    return mixed(out)
