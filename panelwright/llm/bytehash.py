"""Vectorised hashing of UTF-8 text held in Arrow columns.

A polynomial prefix hash over a block of bytes gives the hash of any span in
constant time, so words, shingles and fixed-length strings are hashed with a few
array operations per block and no loop over words. Blocks hold about a
megabyte, which bounds a task's memory however long the texts are. Only a single
word, or sentence, longer than that makes a longer block: none is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64, 256, dtype=U)
_powers = {"up": np.ones(1, U), "down": np.ones(1, U)}

# White space as most text tools split on it: blank, tab, and the line ends.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, U)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


class SpanHasher:
    """Hashes of spans ``data[start:stop]``; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, U)
        np.cumsum(_BYTES[data] * _power("up", len(data)), out=self._sums[1:])

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        scale = _power("down", len(self._sums))
        return mix((self._sums[stop] - self._sums[start]) * scale[start] + (stop - start).astype(U))

    def every(self, length: int) -> np.ndarray:
        """Hash of each span of ``length`` bytes, by start position."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, U)
        return mix((self._sums[length:] - self._sums[:n]) * _power("down", n) + U(length))


def as_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as one byte array and row offsets; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows of about a block; a longer row is a run of its own."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), rows)
        yield row, stop
        row = stop


def _next_cut(data: np.ndarray, start: int, end: int, cuts: np.ndarray) -> int:
    """Where a piece that begins at ``start`` ends: after the last run of marked bytes in
    a block, or the first one beyond it."""
    at, chosen = start, -1
    while at + BLOCK_BYTES < end:
        marked = cuts[data[at:at + BLOCK_BYTES + 1]]
        runs = np.flatnonzero(marked[:-1] & ~marked[1:])
        if len(runs):
            return at + int(runs[chosen]) + 1
        at, chosen = at + BLOCK_BYTES, 0
    return end


def text_pieces(column: pa.Array, cuts: np.ndarray, beyond: int = 0) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of rows. A text of many blocks
    comes in several pieces, each one row, cut after runs of bytes marked in
    ``cuts``; the ``beyond`` next bytes of the text follow the last offset of such a
    piece."""
    data, offsets = as_bytes(column)
    for row, stop in row_blocks(offsets):
        start, end = int(offsets[row]), int(offsets[stop])
        if end - start <= 2 * BLOCK_BYTES:
            yield row, data[start:end], offsets[row:stop + 1] - start
            continue
        while start < end:
            reach = _next_cut(data, start, end, cuts)
            yield row, data[start:min(reach + beyond, end)], np.array([0, reach - start])
            start = reach


def _words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, U), np.zeros(len(offsets) - 1, np.int64)
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
    start, stop = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return SpanHasher(LOWER[data])(start, stop), np.diff(np.searchsorted(start, offsets))


def word_hashes(column: pa.Array, gaps: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of its words with A-Z lower-cased, words per row) for
    runs of rows; ``gaps`` marks the bytes between words."""
    last, parts = -1, []
    for row, data, offsets in text_pieces(column, gaps):
        words, counts = _words(data, offsets, gaps)
        if row != last and parts:
            yield last, np.concatenate([p[0] for p in parts]), _joined([p[1] for p in parts])
            parts = []
        last = row
        parts.append((words, counts))
    if parts:
        yield last, np.concatenate([p[0] for p in parts]), _joined([p[1] for p in parts])


def _joined(counts: list[np.ndarray]) -> np.ndarray:
    return counts[0] if len(counts) == 1 else np.array([sum(int(c[0]) for c in counts)])
