"""Hashes of every window of a text, computed for many texts at once with NumPy.

Texts are laid end to end and hashed by prefix sums, so the hash of any byte
range costs one subtraction and one product.  Hashes depend on content only
and are equal on every machine.  Arrays take some 60 bytes per byte of text;
``groups`` hands out texts in bounded portions, a single long text at most
exceeding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 500_000
FACTOR = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
FIRST, SECOND = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole number."""
    x = (x ^ (x >> np.uint64(33))) * FIRST
    x = (x ^ (x >> np.uint64(33))) * SECOND
    return x ^ (x >> np.uint64(33))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[s:e]`` for each start and end."""
    up, down = np.full(len(data) + 1, FACTOR, np.uint64), np.full(len(data) + 1, pow(FACTOR, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * np.cumprod(up)[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * np.cumprod(down)[starts] + (ends - starts).astype(np.uint64))


def groups(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive texts of about ``BYTES_AT_ONCE`` together; null counts as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = done = 0
    while at < len(texts):
        end = max(int(np.searchsorted(ends, done + BYTES_AT_ONCE, side="right")), at + 1)
        part = b"".join(t.encode() for t in texts.slice(at, end - at).to_pylist() if t)
        yield at, np.frombuffer(part, np.uint8), np.concatenate([[0], ends[at:end] - done])
        at, done = end, int(ends[end - 1])


@dataclass
class Words:
    """The words of several texts: ``data[starts[i]:ends[i]]``, one space apart, and each word's text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        first = np.arange(max(len(self.starts) - size + 1, 0))
        first = first[self.text[first] == self.text[first + size - 1]]
        return first, range_hashes(self.data, self.starts[first], self.ends[first + size - 1])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split texts at white space (space and bytes 9 to 13); ``lower`` folds A to Z."""
    n = len(offsets) - 1
    # a separator after each text, so that words never join
    data = np.insert(data, offsets[1:], 32)
    offsets = offsets + np.arange(n + 1)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where(blank, np.uint8(32), data)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    keep = ~blank | ~np.concatenate([[True], blank[:-1]])
    moved = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep]
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    return Words(data, starts, ends, np.searchsorted(moved, starts, side="right") - 1)
