"""Ascending whole numbers in little more than the space that their gaps need.

Each number is cut in two. Its low part is stored as it is, in whole bytes. The high parts are one
string of bits: a 1 for each number, and a 0 whenever the high part grows by one. Any number can
be read, and any value be looked for, without decoding the rest.
"""

from __future__ import annotations

import mmap
import tempfile
from collections.abc import Callable

import numpy as np

_HALVES = (32, 16, 8, 4, 2, 1)

#: Numbers that are read or looked for at a time; what that needs then stays in the cache.
AT_ONCE = 1 << 15


def mapped(array: np.ndarray) -> np.ndarray:
    """The same values in a nameless file that is mapped into memory, so that pages which aren't
    read can leave it; the file ends with the array."""
    if not array.size:
        return array
    with tempfile.TemporaryFile() as out:
        out.write(array.tobytes())
        out.flush()
        return np.frombuffer(mmap.mmap(out.fileno(), 0, access=mmap.ACCESS_READ), array.dtype).reshape(array.shape)


def _in_parts(function: Callable[[np.ndarray], np.ndarray], values: np.ndarray) -> np.ndarray:
    found = np.empty(len(values), np.int64)
    for at in range(0, len(values), AT_ONCE):
        found[at : at + AT_ONCE] = function(values[at : at + AT_ONCE])
    return found


class EliasFano:
    def __init__(self, values: np.ndarray):
        """``values`` ascend, from 0 on; they may repeat."""
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        # Eight more low bits cost a byte a number, and save the high parts' zeros.
        self.low_bits = min(range(0, 57, 8), key=lambda bits: bits * self.size + (top >> bits))
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        bits = np.zeros((self.size + (top >> self.low_bits) + 64) // 64 * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.high = np.packbits(bits, bitorder="little").view(np.uint64)
        low = values.astype("<u8").view(np.uint8).reshape(self.size, 8)[:, : self.low_bits // 8]
        self.low = np.ascontiguousarray(low)
        self._count()

    def _count(self) -> None:
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones = np.cumsum(ones) - ones
        self.zeros = np.arange(len(ones)) * 64 - self.ones

    def to_memory_map(self) -> EliasFano:
        self.high, self.low, self.ones, self.zeros = map(mapped, (self.high, self.low, self.ones, self.zeros))
        return self

    def to_bytes(self) -> bytes:
        return np.array([self.size, self.low_bits], np.int64).tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        new = cls.__new__(cls)
        new.size, new.low_bits = np.frombuffer(data, np.int64, 2).tolist()
        end = len(data) - new.size * (new.low_bits // 8)
        new.high = np.frombuffer(data[16:end], np.uint64)
        new.low = np.frombuffer(data[end:], np.uint8).reshape(new.size, -1) if new.low_bits else np.zeros((new.size, 0), np.uint8)
        new._count()
        return new

    def _select(self, which: np.ndarray, one: bool) -> np.ndarray:
        """Where in the high bits the 1 or 0 of each number in ``which`` stands."""
        before = self.ones if one else self.zeros
        word = np.searchsorted(before, which, side="right") - 1
        left = which - before[word]
        bits = self.high[word] if one else ~self.high[word]
        place = word * 64
        for half in _HALVES:
            count = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            up = left >= count
            left = left - count * up
            bits = bits >> (up * half).astype(np.uint64)
            place += up * half
        return place

    def _low(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.low.shape[1]] = self.low[at]
        return wide.view("<u8").ravel().astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return _in_parts(lambda some: (self._select(some, True) - some << self.low_bits) | self._low(some), at)

    def all(self) -> np.ndarray:
        at = np.arange(self.size)
        high = np.flatnonzero(np.unpackbits(self.high.view(np.uint8), bitorder="little")) - at
        return high << self.low_bits | self._low(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """The place of the first number that is not below each of ``values``. They may exceed
        the last number by less than a high part."""
        return _in_parts(self._successor, values)

    def _successor(self, values: np.ndarray) -> np.ndarray:
        high = values >> self.low_bits
        low = values & (1 << self.low_bits) - 1
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        last = self._select(high, False) - high
        while len(open_ := np.flatnonzero(first < last)):
            middle = (first[open_] + last[open_]) >> 1
            below = self._low(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
        return first
