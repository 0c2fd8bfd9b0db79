"""Sorted integers in little space, searched without unpacking them."""

from __future__ import annotations

import tempfile

import numpy as np


class Levels:
    """Arrays kept in one unnamed temporary file and mapped into memory; gone when the last user is."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()

    def keep(self, values: np.ndarray) -> np.ndarray:
        if not values.size:
            return values
        start = self._file.seek(0, 2)
        self._file.write(np.ascontiguousarray(values).tobytes())
        self._file.flush()
        return np.memmap(self._file, values.dtype, "r", start, values.shape)


class EliasFano:
    """A sorted sequence of integers below ``universe``.

    The low bytes of each value are stored as they are. The rest, its bucket,
    is stored in unary: one bit for each value and one for each bucket.
    """

    def __init__(self, values: np.ndarray, universe: int, levels: Levels):
        n = len(values)
        spread = max(int(universe) // max(n, 1), 1).bit_length()
        self._bytes = min(-(-spread // 8), 7)
        self._shift = np.uint64(8 * self._bytes)
        values = values.astype("<u8")
        self._low = levels.keep(values.view(np.uint8).reshape(n, 8)[:, : self._bytes])
        buckets = (int(universe) >> int(self._shift)) + 1
        unary = np.zeros(n + buckets, np.uint8)
        unary[(values >> self._shift).astype(np.int64) + np.arange(n)] = 1
        self._unary = levels.keep(np.packbits(unary))
        self._ends = np.flatnonzero(np.unpackbits(self._unary, count=n + buckets) == 0) - np.arange(buckets)

    def _low_at(self, index: np.ndarray) -> np.ndarray:
        parts = self._low[index]
        out = np.zeros(len(index), np.uint64)
        for i in range(self._bytes):
            out |= parts[:, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def values(self) -> np.ndarray:
        sizes = np.diff(self._ends, prepend=0)
        high = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        return (high << self._shift) | self._low_at(np.arange(len(high)))

    def find(self, wanted: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value not below each wanted one, from ``first`` to ``end``; and whether it is equal."""
        wanted = wanted.astype(np.uint64)
        bucket = (wanted >> self._shift).astype(np.int64)
        low = wanted & ((np.uint64(1) << self._shift) - np.uint64(1))
        lo = np.maximum(first, np.where(bucket > 0, self._ends[bucket - 1], 0))
        hi = np.maximum(np.minimum(end, self._ends[bucket]), lo)
        stop = hi.copy()
        open_ = np.flatnonzero(lo < hi)
        while len(open_):
            middle = (lo[open_] + hi[open_]) >> 1
            below = self._low_at(middle) < low[open_]
            lo[open_[below]] = middle[below] + 1
            hi[open_[~below]] = middle[~below]
            open_ = open_[lo[open_] < hi[open_]]
        equal = lo < stop
        equal[equal] = self._low_at(lo[equal]) == low[equal]
        return lo, equal
