"""Elias-Fano coding of ascending positions, such as where documents end.

``n`` positions up to ``u`` take about ``2 + log2(u / n)`` bits each: the low
bits are stored as they are, the high ones as gaps in unary.  A count of the
set bits before every 512th bit makes any position readable on its own.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQ")
_STRIDE = 64  # bytes of the unary part for each count


def encode(positions: np.ndarray) -> bytes:
    """``positions``: integers >= 0 that never fall."""
    positions = np.asarray(positions, np.uint64)
    n = len(positions)
    low = max(0, int(positions[-1]) // n).bit_length() - 1 if n and positions[-1] >= n else 0
    places = (positions >> np.uint64(low)).astype(np.int64) + np.arange(n)
    bits = np.zeros(int(places[-1]) + 1 if n else 0, bool)
    bits[places] = True
    unary = np.packbits(bits, bitorder="little")
    counts = np.add.reduceat(np.bitwise_count(unary), np.arange(0, len(unary), _STRIDE), dtype=np.uint32) \
        if n else np.zeros(0, np.uint32)
    before = np.concatenate(([0], np.cumsum(counts)[:-1])).astype("<u4") if n else counts
    lows = (positions[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    return (_HEAD.pack(n, low, len(unary)) + before.tobytes() + unary.tobytes()
            + np.packbits(lows.astype(bool).ravel(), bitorder="little").tobytes())


class Offsets:
    """Reads positions back, one by one or all at once."""

    def __init__(self, data: bytes):
        self.n, self.low, size = _HEAD.unpack_from(data)
        counts = -(-size // _STRIDE)
        at = _HEAD.size
        self.before = np.frombuffer(data, "<u4", counts, at)
        self.unary = np.frombuffer(data, np.uint8, size, at + 4 * counts)
        self.lows = np.frombuffer(data, np.uint8, -1, at + 4 * counts + size) if self.n * self.low else np.zeros(0, np.uint8)

    def __len__(self) -> int:
        return self.n

    def _low(self, begin: int, end: int) -> np.ndarray:
        first = begin * self.low
        bits = np.unpackbits(self.lows[first // 8:-(-end * self.low // 8)], bitorder="little")
        bits = bits[first % 8:first % 8 + (end - begin) * self.low].reshape(end - begin, self.low)
        return bits.astype(np.uint64) @ (np.uint64(1) << np.arange(self.low, dtype=np.uint64))

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        part = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.unary[part * _STRIDE:(part + 1) * _STRIDE], bitorder="little")
        place = part * _STRIDE * 8 + int(np.flatnonzero(bits)[i - int(self.before[part])])
        return (place - i << self.low) | (int(self._low(i, i + 1)[0]) if self.low else 0)

    def all(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.unary, bitorder="little"))
        high = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low)
        return (high | self._low(0, self.n) if self.low else high).astype(np.int64)
