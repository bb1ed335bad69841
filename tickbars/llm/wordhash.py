"""Words and rolling word-window hashes of whole Arrow text columns, vectorised with numpy.

Words are runs of bytes other than space and the control characters TAB to CR.  Hashes are
64-bit polynomial prefix sums modulo 2**64, so the hash of any run of words costs one
subtraction; equal word sequences have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, b, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of values[start:end] for every (start, end)."""
    size = 1 << max(16, int(len(values)).bit_length())
    up, down = _powers(base, size)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of consecutive texts: where they start and end, and which text holds them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        solid = np.zeros(len(data) + 2, dtype=bool)
        solid[1:-1] = ~_IS_SPACE[data]
        inner, edge = solid[1:-1], np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inner & (~solid[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inner & (~solid[2:] | edge[1:])) + 1
        #: The first word of each text, and the number of words at the end.
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return _run_hashes(_BYTE_VALUE[self.data], self.starts, self.ends, _BYTE_BASE)

    def text_of(self) -> np.ndarray:
        """The index of the text that holds each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))

    def words(self, text: int) -> list[bytes]:
        return self.data[self.offsets[text]:self.offsets[text + 1]].tobytes().split()


def spans_hash(word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequence [start, end) for every span of a hashed word list."""
    return _run_hashes(word_hashes, starts, ends, _WORD_BASE)


def windows_hash(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    starts = np.arange(max(0, len(word_hashes) - size + 1))
    return spans_hash(word_hashes, starts, starts + size)


def text_slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``max_bytes``: (first row, end row, bytes, offsets).

    A longer single text is one run of its own.  NULL counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
