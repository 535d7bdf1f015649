"""Directly addressable codes (DACs), following Brisaboa, Ladra and Navarro (2013).

Each id is split into chunks, least significant first. Level 0 stores the first chunk of every id,
level 1 the second chunk of the ids that need one, and so on. Alongside its chunks, a level stores a
continuation bitmap and a rank directory that counts the set bits before each bitmap block. The rank
of an id's bit is its index in the next level, so any id can be read without decoding the others.

File layout (all integers are little-endian)::

    "LSDAC001", uint64 number of levels
    per level: uint64 chunk width in bits, uint64 number of chunks
    per level: chunks (low nibble first), bitmap (low bit first), uint64 rank per 512 bits
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from labstrata.llm.arrays import lengths_to_offsets

MAGIC = b"LSDAC001"
WIDTHS = (8, 4, 4, 8, 8)
BLOCK_BITS = 512


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    if width == 8:
        return chunks
    nibbles = np.append(chunks & 15, np.zeros(len(chunks) % 2, np.uint8))
    return nibbles[0::2] | nibbles[1::2] << 4


def encode(ids: np.ndarray, widths: Sequence[int] = WIDTHS) -> bytes:
    """Serialize unsigned 32-bit ``ids`` to the DAC file format, using chunks of 4 or 8 bits."""
    if set(widths) - {4, 8} or sum(widths) < 32:
        raise ValueError("chunks must have 4 or 8 bits, and 32 in all")
    level_headers, sections = [], []
    for width in widths:
        level_headers += [width, len(ids)]
        sections.append(_pack_chunks(ids.astype(np.uint8), width))
        high_bits = ids >> width
        has_next_chunk = high_bits != 0
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        ranks = lengths_to_offsets(np.bitwise_count(bitmap))[: -1 : BLOCK_BITS // 8]
        sections += [bitmap, ranks.astype("<u8")]
        ids = high_bits.compress(has_next_chunk)
    header = np.array([len(level_headers) // 2, *level_headers], "<u8")
    return b"".join([MAGIC, header, *sections])


class _Level(NamedTuple):
    width: int
    count: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class CodeReader:
    """Random-access DAC file reader that reads only the bytes needed for the requested ids."""

    def __init__(self, file: pa.NativeFile):
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        self._file = file
        (n_levels,) = self._integers(len(MAGIC), 1)
        level_headers = self._integers(len(MAGIC) + 8, 2 * n_levels)
        self._levels = []
        chunks_offset = len(MAGIC) + 8 + 16 * n_levels
        for width, count in zip(level_headers[0::2], level_headers[1::2]):
            bitmap_offset = chunks_offset + -(-count * width // 8)
            ranks_offset = bitmap_offset + -(-count // 8)
            self._levels.append(
                _Level(width, count, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + 8 * -(-count // BLOCK_BITS)

    def __len__(self) -> int:
        return self._levels[0].count

    def __getitem__(self, index: int) -> int:
        return int(self.read(index, index + 1)[0])

    def _bytes(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(stop - start, start), np.uint8, stop - start
        )

    def _integers(self, start: int, count: int) -> list[int]:
        return self._bytes(start, start + 8 * count).view("<u8").tolist()

    def _chunks(self, level: _Level, start: int, stop: int) -> np.ndarray:
        if level.width == 8:
            return self._bytes(level.chunks_at + start, level.chunks_at + stop)
        packed = self._bytes(
            level.chunks_at + start // 2, level.chunks_at + (stop + 1) // 2
        )
        return np.column_stack([packed & 15, packed >> 4]).ravel()[start % 2 :][
            : stop - start
        ]

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        level = self._levels[depth]
        ids = self._chunks(level, start, stop).astype("<u4")
        if depth == len(self._levels) - 1:
            return ids
        block_index, bit_offset = divmod(start, BLOCK_BITS)
        block_offset = level.bitmap_at + block_index * BLOCK_BITS // 8
        bitmap = self._bytes(block_offset, level.bitmap_at + -(-stop // 8))
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        if len(
            continued_indices := np.flatnonzero(
                bits[bit_offset : bit_offset + stop - start]
            )
        ):
            rank = self._integers(level.ranks_at + 8 * block_index, 1)[0] + int(
                bits[:bit_offset].sum()
            )
            ids[continued_indices] |= (
                self._from_level(depth + 1, rank, rank + len(continued_indices))
                << level.width
            )
        return ids

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids from index ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"{start}:{stop} is not within {len(self)} ids")
        return self._from_level(0, start, stop)
