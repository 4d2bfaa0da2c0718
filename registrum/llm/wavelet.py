"""Wavelet matrix: token ids as bit-planes that answer access, count and position queries."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

BLOCK_BYTES = 64
_ONES = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


class WaveletMatrix:
    """One plane per bit of an id, highest first.

    At each plane the ids are split, in order, into those with a 0 and those
    with a 1 bit; the next plane holds them in that new order.  ``ranks`` has
    the ones before every block of a plane, so any query reads one block per
    plane.
    """

    def __init__(self, size: int, planes: list[np.ndarray], zeros: list[int]):
        self.size, self.planes, self.zeros = size, planes, zeros
        self.ranks = []
        for plane in planes:
            ones = _ONES[plane]
            sums = np.add.reduceat(ones, np.arange(0, len(ones), BLOCK_BYTES), dtype=np.int64) if len(ones) else []
            self.ranks.append(np.concatenate([[0], np.cumsum(sums)]).astype(np.int64))

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        planes, zeros = [], []
        for level in range(levels - 1, -1, -1):
            bit = values & values.dtype.type(1 << level) != 0
            planes.append(np.packbits(bit))
            ones, rows = np.packbits(bit, bitorder="little"), pa.array(values)
            low, high = (rows.filter(pa.Array.from_buffers(pa.bool_(), len(ids), [None, pa.py_buffer(x)]))
                         for x in (~ones, ones))
            values = np.concatenate([low, high])
            zeros.append(len(low))
        return cls(len(ids), planes, zeros)

    def _ones_before(self, level: int, at: int) -> int:
        block = at // (8 * BLOCK_BYTES)
        start, stop = block * BLOCK_BYTES, at // 8
        plane = self.planes[level]
        ones = int(self.ranks[level][block]) + int(_ONES[plane[start:stop]].sum())
        return ones + (int(_ONES[plane[stop] >> (8 - at % 8)]) if at % 8 else 0)

    def access(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit = self.planes[level][at // 8] >> (7 - at % 8) & 1
            ones = self._ones_before(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _span(self, token: int, stop: int) -> tuple[int, int]:
        levels = len(self.planes)
        if token >> levels:
            return 0, 0
        low, high = 0, stop
        for level in range(levels):
            a, b = self._ones_before(level, low), self._ones_before(level, high)
            if token >> (levels - 1 - level) & 1:
                low, high = self.zeros[level] + a, self.zeros[level] + b
            else:
                low, high = low - a, high - b
        return low, high

    def rank(self, token: int, stop: int | None = None) -> int:
        """How often an id occurs before a position, or at all."""
        low, high = self._span(token, self.size if stop is None else stop)
        return high - low

    def select(self, token: int, nth: int) -> int:
        """The position of the ``nth`` occurrence (from 0) of an id."""
        if not 0 <= nth < self.rank(token):
            raise IndexError(nth)
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.rank(token, middle) <= nth else (low, middle)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the splits from the last plane up."""
        levels = len(self.planes)
        values = np.zeros(self.size, np.uint16 if levels <= 16 else np.uint32)
        for level in range(levels - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.size).view(bool)
            above = np.empty_like(values)
            above[~bit] = values[:self.zeros[level]]
            above[bit] = values[self.zeros[level]:] | values.dtype.type(1 << (levels - 1 - level))
            values = above
        return values.astype("<u4")

    def to_bytes(self) -> bytes:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        parts = [squeeze(x.tobytes()) for x in self.planes]
        head = struct.pack("<qq", self.size, len(parts))
        return head + b"".join(struct.pack("<qq", z, len(p)) + p for z, p in zip(self.zeros, parts, strict=True))

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> WaveletMatrix:
        size, levels = struct.unpack_from("<qq", data)
        at, planes, zeros = 16, [], []
        for _ in range(levels):
            zero, length = struct.unpack_from("<qq", data, at)
            plane = zstandard.ZstdDecompressor().decompress(data[at + 16:at + 16 + length])
            planes.append(np.frombuffer(plane, np.uint8))
            zeros.append(zero)
            at += 16 + length
        return cls(size, planes, zeros)
