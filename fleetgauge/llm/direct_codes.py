"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each id is split into as many bit chunks as it needs, least significant first. Level 0 stores the first chunk
of every id, level 1 the second chunk of those that have one, and so on. A continuation bitmap per level marks
the ids with more chunks, and the number of set bits before an id, its *rank*, is its index in the next level.
A rank directory makes that lookup constant-time, so an id can be read without decoding a block.

File layout (little-endian): ``MAGIC``; the number of levels (8 bytes); the chunk width and the count of
each level (8 bytes each); and then for each level its packed chunks and, for all but the last, its bitmap
and its rank directory, which has 4 bytes for every ``RANK_BITS`` bits.
"""

import struct
from collections.abc import Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DACIDS01"
RANK_BITS = 512
MAX_LEVELS = 3
VALUES_PER_STEP = 1 << 16


class Level(NamedTuple):
    """A level's chunk width, chunk count and the file offsets of its sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    ranks: int


def encode(ids: np.ndarray) -> Iterator[bytes]:
    """Encode uint32 ``ids`` and yield the file contents incrementally. Requires fewer than 2**32 ids."""
    levels = _choose_optimal_levels(ids)
    yield MAGIC + struct.pack("<Q", len(levels)) + b"".join(
        struct.pack("<QQ", *level) for level in levels
    )
    for level_number, (width, _) in enumerate(levels, 1):
        for start in range(0, len(ids), VALUES_PER_STEP):
            yield _pack_bits(ids[start : start + VALUES_PER_STEP], width)
        if level_number < len(levels):
            has_next_chunk = ids >= 1 << width
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            yield bitmap.tobytes()
            yield (np.cumsum(popcounts, dtype=np.uint32) - popcounts)[
                :: RANK_BITS // 8
            ].astype("<u4").tobytes()
            ids = ids.compress(has_next_chunk) >> width


class CodeFile:
    """Random-access reader that fetches an id or a range of ids from an open file with a few small reads."""

    def __init__(self, file: pa.NativeFile):
        self._read = file.read_at
        header = self._read(16, 0)
        if not header.startswith(MAGIC):
            raise ValueError("this is not a file of directly addressable codes")
        level_table = self._read(16 * int.from_bytes(header[8:], "little"), 16)
        self.levels = []
        offset = len(header) + len(level_table)
        for width, count in struct.iter_unpack("<QQ", level_table):
            bitmap_offset = offset + _ceil_div(count * width, 8)
            ranks_offset = bitmap_offset + _ceil_div(count, 8)
            self.levels.append(Level(width, count, offset, bitmap_offset, ranks_offset))
            offset = ranks_offset + 4 * _ceil_div(count, RANK_BITS)

    def __len__(self) -> int:
        return self.levels[0].count

    def __getitem__(self, position: int) -> int:
        return int(self.ids(position, 1)[0])

    def ids(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= len(self):
            raise IndexError(
                f"{count} ids from {start} on are not among the {len(self)} of this file"
            )
        return self._values(0, start, count)

    def _values(self, depth: int, start: int, count: int) -> np.ndarray:
        """Decode the remaining bits of ``count`` ids, starting at chunk index ``start`` of level ``depth``."""
        if not count:
            return np.empty(0, "<u4")
        level = self.levels[depth]
        values = self._chunks(level, start, count)
        if depth + 1 < len(self.levels):
            block, bit_offset = divmod(start, RANK_BITS)
            bitmap = self._read(
                _ceil_div(bit_offset + count, 8), level.bitmap + block * RANK_BITS // 8
            )
            bits = np.unpackbits(
                np.frombuffer(bitmap, np.uint8), bitorder="little"
            ).view(bool)
            rank = int.from_bytes(
                self._read(4, level.ranks + 4 * block), "little"
            ) + int(bits[:bit_offset].sum())
            continuation_idx = np.flatnonzero(bits[bit_offset : bit_offset + count])
            values[continuation_idx] |= (
                self._values(depth + 1, rank, len(continuation_idx)) << level.width
            )
        return values

    def _chunks(self, level: Level, start: int, count: int) -> np.ndarray:
        byte_offset, start_bit = divmod(start * level.width, 8)
        end_bit = start_bit + count * level.width
        data = self._read(_ceil_div(end_bit, 8), level.chunks + byte_offset)
        # The 64-bit word at each byte offset fully contains every chunk that starts in that byte.
        words = np.ndarray(len(data), "<i8", data + bytes(7), strides=(1,))
        bit_offsets = np.arange(start_bit, end_bit, level.width)
        return (
            words.take(bit_offsets >> 3) >> (bit_offsets & 7) & (1 << level.width) - 1
        ).astype("<u4")


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _choose_optimal_levels(ids: np.ndarray) -> list[tuple[int, int]]:
    """Return the chunk width and count of each level for the layout that minimizes file size."""
    max_bits = max(int(ids.max(initial=0)).bit_length(), 1)
    counts_by_bit = [
        len(ids),
        *(int(np.count_nonzero(ids >= 1 << bit)) for bit in range(1, max_bits)),
    ]
    layouts = (
        [
            (end - start, counts_by_bit[start])
            for start, end in pairwise([0, *split_points, max_bits])
        ]
        for num_splits in range(MAX_LEVELS)
        for split_points in combinations(range(1, max_bits), num_splits)
    )

    def estimate_size_bits(layout: list[tuple[int, int]]) -> float:
        bitmap_bits = sum(count for _, count in layout[:-1])
        return sum(width * count for width, count in layout) + bitmap_bits * (
            1 + 32 / RANK_BITS
        )

    return min(layouts, key=estimate_size_bits)


def _pack_bits(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest ``width`` bits of each value, with no padding between values."""
    bit_offsets = np.arange(len(values), dtype=np.uint64) * width
    shifted = (values & (1 << width) - 1).astype(np.uint64) << (bit_offsets & 31)
    words = np.bitwise_or.reduceat(
        shifted, _ceil_div(np.arange(0, int(bit_offsets[-1]) + 1, 32), width)
    )
    # Carry bits that overflow a 32-bit word into the next word.
    packed = np.append(words, np.uint64(0))
    packed[1:] |= words >> 32
    return packed.astype("<u4").tobytes()[: _ceil_div(len(values) * width, 8)]
