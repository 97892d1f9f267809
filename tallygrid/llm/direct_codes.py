"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first
chunk, level 1 the second chunk of values that have one, and so on. A bitmap per level marks which
values continue, and the number of set bits before a value is its index in the next level.

All numbers are little-endian. The header stores the number of levels and each level's chunk width
and chunk count as 32-bit integers. It is followed by each level's bit-packed chunks and, except for
the last level, its bitmap and rank directory. The directory stores the number of set bits before
every 512th bit as 32-bit integers.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallygrid.llm.arrays import lengths_to_offsets

_RANK_BITS = 512
_RANK_BYTES = _RANK_BITS // 8

# Per-value overhead on a level: one continuation bit plus the amortized rank directory entry.
_CONTINUATION_BITS = 1 + 32 / _RANK_BITS


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming from the top bit."""
    n_bits = max(1, int(values.max(initial=0)).bit_length())
    n_values_at_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    best_by_bit: dict[int, tuple[float, list[int]]] = {}
    for low in reversed(range(n_bits)):
        candidates = [(n_values_at_bit[low] * (n_bits - low), [n_bits - low])]
        for high, (cost, widths) in best_by_bit.items():
            level_cost = n_values_at_bit[low] * (high - low + _CONTINUATION_BITS)
            candidates.append((level_cost + cost, [high - low, *widths]))
        best_by_bit[low] = min(candidates)
    return best_by_bit[0][1]


def _pack_chunks(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the low ``width`` bits of each value. Each group of eight takes ``width`` bytes."""
    groups = np.pad(values & (2**width - 1), (0, -len(values) % 8)).reshape(-1, 8)
    packed = np.zeros((width, len(groups)), np.uint8)
    for slot, chunks in enumerate(groups.T):
        first_byte, shift = divmod(slot * width, 8)
        shifted = chunks.astype(np.uint64) << shift
        for byte in range((shift + width + 7) // 8):
            packed[first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.T.tobytes()


def _unpack_chunks(data: bytes, width: int) -> np.ndarray:
    padded = data + bytes(16)
    n_groups = len(data) // width
    groups = np.empty((n_groups, 8), np.uint32)
    for slot in range(8 if n_groups else 0):
        first_byte, shift = divmod(slot * width, 8)
        words = np.ndarray(n_groups, "<u8", padded, first_byte, (width,))
        groups[:, slot] = (words >> shift) & (2**width - 1)
    return groups.ravel()


def encode(values: np.ndarray, widths: list[int] | None = None) -> bytes:
    """Encode ``values``. Chunk ``widths`` must cover all bits and default to the optimal ones."""
    values = values.astype(np.uint32, copy=False)
    widths = widths or optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections.append(_pack_chunks(values, width))
        if level < len(widths):
            values = values >> width
            bitmap = np.packbits(values > 0, bitorder="little")
            ranks = lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_RANK_BYTES]
            sections += [bitmap.tobytes(), ranks.astype("<u4").tobytes()]
            values = values.compress(values > 0)
    return b"".join([np.array(header, "<u4").tobytes(), *sections])


@dataclass(frozen=True)
class _Level:
    """A level's chunk width and the byte offsets of its sections."""

    width: int
    chunks: int
    bitmap: int
    ranks: int


class DirectCode:
    """Random-access reader for encoded data at ``offset``, using ``read_at(n_bytes, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at = read_at
        n_levels = int.from_bytes(read_at(4, offset), "little")
        header = np.frombuffer(read_at(8 * n_levels, offset + 4), "<u4").reshape(-1, 2)
        offset += 4 + header.nbytes
        self._levels = []
        for width, n_chunks in header.tolist():
            n_groups = -(-n_chunks // 8)
            bitmap_offset = offset + n_groups * width
            self._levels.append(
                _Level(width, offset, bitmap_offset, bitmap_offset + n_groups)
            )
            offset = bitmap_offset + n_groups + 4 * -(-n_chunks // _RANK_BITS)

    def values(self, start: int, stop: int, level_index: int = 0) -> np.ndarray:
        """Decode the non-empty range ``[start, stop)``, reading under 100 extra bytes per level."""
        level = self._levels[level_index]
        start_group, end_group = start // 8, -(-stop // 8)
        data = self._read_at(
            (end_group - start_group) * level.width,
            level.chunks + start_group * level.width,
        )
        values = _unpack_chunks(data, level.width)[start % 8 :][: stop - start]
        if level is self._levels[-1]:
            return values

        rank_block, bit_offset = divmod(start, _RANK_BITS)
        bitmap = self._read_at(
            end_group - rank_block * _RANK_BYTES,
            level.bitmap + rank_block * _RANK_BYTES,
        )
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(
            bool
        )
        continuation_indices = np.flatnonzero(bits[bit_offset:][: stop - start])
        if len(continuation_indices):
            rank = int.from_bytes(
                self._read_at(4, level.ranks + 4 * rank_block), "little"
            )
            rank += int(np.count_nonzero(bits[:bit_offset]))
            higher_bits = self.values(
                rank, rank + len(continuation_indices), level_index + 1
            )
            values[continuation_indices] |= higher_bits << level.width
        return values
