"""Words, spans and their hashes for whole Arrow text columns at once.

Texts reach Python tasks as Arrow columns: one UTF-8 buffer and row offsets.
The helpers here find words and hash them on that buffer with numpy, without
making a Python string per word.  A missing text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 4 << 20
_LONG_SPAN = 64


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


NOT_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


@dataclass
class Slice:
    """Consecutive rows of a text column: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Slice:
        """The same rows with A-Z lowered; other letters stay."""
        return Slice(self.first, _LOWER[self.data], self.offsets)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """True bytes of ``mask`` in each row."""
        return self.tally(np.flatnonzero(mask))

    def tally(self, positions: np.ndarray) -> np.ndarray:
        """Ascending byte positions that fall in each row."""
        return np.diff(np.searchsorted(positions, self.offsets))


@dataclass
class Words:
    """Words of a slice in reading order, and the row each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Split a text column into runs of rows of about ``size`` bytes; a longer text is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    if len(column) == 0:
        return
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        low, high = offsets[row], offsets[stop]
        yield Slice(row, data[low:high], offsets[row:stop + 1] - low)
        row = stop


def find_words(part: Slice, members: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of member bytes within each row."""
    inside = members[part.data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = part.offsets[:-1][np.diff(part.offsets) > 0]
    first[filled] = inside[filled]
    final = part.offsets[1:][np.diff(part.offsets) > 0] - 1
    last[final] = inside[final]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, part.offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes anywhere."""
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    loads = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    long = lengths > _LONG_SPAN
    active, done = np.flatnonzero(~long), 0
    at, left, own = (starts, lengths, hashes) if not long.any() else (
        starts[active], lengths[active], hashes[active])
    while len(active):
        shift = np.uint64(64) - (np.clip(left, 1, 8) * 8).astype(np.uint64)
        own = mix(own ^ ((loads[at] << shift) >> shift))
        hashes[active] = own
        more, done = np.flatnonzero(left > 8), done + 8
        active = active[more]
        at, left, own = starts[active] + done, lengths[active] - done, own[more]
    view = memoryview(np.ascontiguousarray(data))
    for i in np.flatnonzero(long):
        hashes[i] = xxhash.xxh3_64_intdigest(view[starts[i]:ends[i]])
    return hashes


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive values, for every start that has as many."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    count = len(hashes) - length + 1
    out = hashes[:count].copy()
    for k in range(1, length):
        out *= np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
        out += hashes[k:k + count]
    return mix(out)


def run_starts(words: Words, length: int) -> np.ndarray:
    """Word numbers at which ``length`` words of one row begin."""
    rows = words.rows()
    if len(rows) < length:
        return np.zeros(0, np.int64)
    return np.flatnonzero(rows[:len(rows) - length + 1] == rows[length - 1:])
