"""Vectorised hashing of UTF-8 text held in Arrow columns.

Operators that compare substrings or word runs hash them with one polynomial
prefix sum per block of documents, so that the hash of any byte or word span
is two array look-ups.  Blocks are bounded in bytes and never split a
document: a task's memory follows its longest document, not its batch.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# One odd 64-bit code per byte value, from a fixed seed: hashes must agree on every executor.
_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) \
    + np.uint64(1)


@dataclass
class Block:
    """Rows [first, first + len(starts)) of a column: their bytes and where each row lies in them."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and row offsets; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)), bounds


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole documents of about `max_bytes` each."""
    data, bounds = utf8_column(column)
    rows, first = len(bounds) - 1, 0
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + max_bytes, side="right")) - 1
        last = min(rows, max(last, first + 1))
        base = bounds[first]
        yield Block(first, data[base:bounds[last]], bounds[first:last] - base, bounds[first + 1:last + 1] - base)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def grow(self, n: int) -> None:
        while len(self.up) <= n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_INVERSE, size, 1 << 64))])


_POWERS = _Powers()


class SpanHash:
    """Hashes of any span of a sequence of 64-bit codes, equal for equal spans wherever they lie."""

    def __init__(self, codes: np.ndarray) -> None:
        _POWERS.grow(len(codes))
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _POWERS.up[:len(codes)], out=self.prefix[1:])

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> SpanHash:
        return cls(_CODES[data])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of codes[starts:ends], element by element."""
        return mix((self.prefix[ends] - self.prefix[starts]) * _POWERS.down[starts])

    def grams(self, size: int) -> np.ndarray:
        """Hash of every run of `size` codes (empty if the sequence is shorter)."""
        n = len(self.prefix) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.prefix[size:] - self.prefix[:n]) * _POWERS.down[:n])


def word_spans(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of word bytes; runs never cross a document start."""
    inside = is_word[data]
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    cut[-1] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:-1]
    closes[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the least hash in every window of `width` hashes; the leftmost of equal ones.

    The choice depends only on what a window holds, so equal windows choose
    the same relative position wherever they lie.
    """
    if len(hashes) < width:
        return np.empty(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    key = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    least, size = key, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[:len(key) - width + 1], least[width - size:][:len(key) - width + 1])
    return (least & low).astype(np.int64)


def lower_ascii() -> np.ndarray:
    """Translation table that lower-cases A-Z and leaves every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def pack_rising(values: np.ndarray) -> bytes:
    """Rising 32-bit numbers as steps, all first bytes first: the upper bytes of small steps compress well."""
    return np.diff(values, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_rising(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(steps, dtype=np.uint32)
