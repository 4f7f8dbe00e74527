"""Words of Arrow text columns as NumPy arrays.

The operators that read whole texts inside Spark tasks find word limits and
word hashes here, for many texts at once and without one Python object per
word. Arrow batches are cut into slices of bounded size first, so memory
follows the slice and not the batch; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

# Bytes that part words: space and 0x09 to 0x0D.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Bytes that part words of letters and digits: every other ASCII character.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_K1 = np.uint64(0x9E3779B97F4A7C15)
_K2 = np.uint64(0xC2B2AE3D27D4EB4F)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; no two values meet."""
    h = (h ^ (h >> np.uint64(32))) * _K1
    h = (h ^ (h >> np.uint64(29))) * _K2
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of a slice of texts.

    data: the bytes; start, end: each word's limits in data; first: for each
    text the index of its first word, with the number of all words at the end.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.per_text)

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of at most its first ``most_bytes`` bytes."""
        length = self.end - self.start
        if most_bytes is not None:
            length = np.minimum(length, most_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        h = mix(length.astype(np.uint64) + _K2)
        at, left, todo = self.start, length, slice(None)
        while len(at):
            keep = np.minimum(left, 8).astype(np.uint64) * np.uint64(8)
            full = left >= 8
            value = eights[at] & np.where(full, ~np.uint64(0), (np.uint64(1) << (keep % np.uint64(64))) - np.uint64(1))
            h[todo] = mix(h[todo] ^ value)
            more = np.flatnonzero(left > 8)
            todo = more if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
        return h


def texts_in_slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, text limits in them) for each slice; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    limits = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(limits, limits[low] + most_bytes, "right")) - 1)
        yield low, high, data[limits[low]:limits[high]], limits[low:high + 1] - limits[low]
        low = high


def find_words(data: np.ndarray, limits: np.ndarray, parting: np.ndarray = SPACES, lower: bool = False) -> Words:
    """The words of texts that lie one after another in ``data``; no word crosses a text's limit."""
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(parting[data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joint = limits[inside[limits] & inside[limits + 1]]
    begins[joint] = True
    ends[joint] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, limits))


def run_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours in ``h``, in constant time each."""
    if len(h) < width:
        return np.zeros(0, np.uint64)
    power = np.full(len(h) + 1, _BASE, np.uint64)
    power[0] = 1
    inverse = np.full(len(h) + 1, _BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.cumprod(power, out=power)
    np.cumprod(inverse, out=inverse)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * power[:-1], dtype=np.uint64)])
    return mix((total[width:] - total[:-width]) * inverse[:len(h) - width + 1])


def whole_runs(words: Words, width: int) -> np.ndarray:
    """The first word of every run of ``width`` words that lies inside one text."""
    n = words.first[-1]
    inside = np.ones(n, bool)
    for back in range(1, width):
        last = words.first[1:] - back
        inside[last[last >= words.first[:-1]]] = False
    return np.flatnonzero(inside)


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for each length, joined."""
    total = int(length.sum())
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)


def covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in any of the ranges [start, end)."""
    change = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
