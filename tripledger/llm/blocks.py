"""Texts as byte blocks: words, word hashes and word windows computed for many documents at once.

A Spark task hands over Arrow batches. Each batch is cut into blocks of half a megabyte, since
the arrays made for a block take many times its size; a text longer than a block is a block of its own. Words are
hashed to 64 bits with a polynomial over their UTF-8 bytes, which needs a fixed number of array
operations per block instead of a Python step per word. The hash is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
EMPTY_WINDOW = np.uint64(0x9E3779B97F4A7C15)

_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalising step of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * EMPTY_WINDOW)
_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; the table for ordinary blocks is kept."""
    if n <= 2 * BLOCK_BYTES:
        n = 2 * BLOCK_BYTES
        if n in _powers:
            return _powers[n]
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if n == 2 * BLOCK_BYTES:
        _powers[n] = (tables[0], tables[1])
    return tables[0], tables[1]


class TextBlock:
    """Some documents' texts in one byte array; ``bounds[i]:bounds[i + 1]`` is text ``i``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower_ascii(self) -> TextBlock:
        return TextBlock(_LOWER[self.data], self.bounds)

    def text(self, i: int) -> str:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes().decode("utf-8", "replace")

    def runs(self, separators: np.ndarray = _ASCII_SPACE) -> Words:
        """Words: maximal runs of bytes that are not separators, never across two texts."""
        gap = separators[self.data]
        inside = ~gap
        first, last = inside.copy(), inside.copy()
        first[1:] &= gap[:-1]
        last[:-1] &= gap[1:]
        filled = self.bounds[:-1] < self.bounds[1:]
        heads, tails = self.bounds[:-1][filled], self.bounds[1:][filled] - 1
        first[heads] = inside[heads]
        last[tails] = inside[tails]
        starts = np.flatnonzero(first)
        return Words(self, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds))


class Words:
    """Words of a block; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    def __init__(self, block: TextBlock, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        self.block, self.starts, self.ends, self.bounds = block, starts, ends, bounds

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word; equal words have equal hashes in every process."""
        n = len(self.block.data)
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverse = _power_tables(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.block.data] * powers[:n], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * inverse[self.starts])


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words in a row and their bounds by text.

    A text with fewer words, but at least one, has one window: all its words.
    """
    counts = np.diff(bounds)
    full = np.maximum(counts - size + 1, 0)
    sums = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for k in range(size):
        sums += hashes[k:k + len(sums)] * (_BYTE_VALUES[k] | np.uint64(1))
    owned = np.minimum(counts, 1) + np.maximum(full - 1, 0)
    out_bounds = np.concatenate([[0], np.cumsum(owned)])
    out = np.zeros(out_bounds[-1], np.uint64)
    has = np.flatnonzero(full)
    take = np.arange(int(full.sum())) + np.repeat(bounds[:-1][has] - np.cumsum(full[has]) + full[has], full[has])
    put = np.arange(int(full.sum())) + np.repeat(out_bounds[:-1][has] - np.cumsum(full[has]) + full[has], full[has])
    out[put] = mix(sums[take])
    for i in np.flatnonzero((counts > 0) & (full == 0)):
        h = hashes[bounds[i]:bounds[i + 1]]
        whole = (h * (_BYTE_VALUES[:len(h)] | np.uint64(1))).sum(dtype=np.uint64) + np.uint64(len(h))
        out[out_bounds[i]] = mix(np.array([whole ^ EMPTY_WINDOW], np.uint64))[0]
    return out, out_bounds


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """The batch in slices with about ``block_bytes`` of text each; a NULL text counts as empty."""
    texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, n + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1
        to = min(max(to, at + 1), n)
        yield batch.slice(at, to - at), TextBlock(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
