"""A wavelet matrix: integers stored as bit planes that support access, rank and select (Claude and Navarro, 2012).

Plane 0 holds the most significant bit of every value. Before each subsequent plane the values are stably partitioned by
their bit in the previous plane, zeros first, so equal values end up contiguous. All queries are vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

from lakeferry.llm.arrays import lengths_to_offsets

BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS
# Planes are reordered in batches of this many values, so that each batch fits in the CPU cache.
VALUES_PER_BATCH = 1 << 15

_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """A bit vector in 512-bit blocks. One count per block (12.5% overhead) gives O(1) rank and O(log n) select."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self._blocks = packed.view("<u8").reshape(-1, BLOCK_WORDS)

    @staticmethod
    def bytes_for(size: int) -> int:
        """Return the bytes needed for ``size`` bits, padded to whole blocks so that a rank at ``size`` is in bounds."""
        return (size // BLOCK_BITS + 1) * BLOCK_BITS // 8

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, cls.bytes_for(len(bits)) - len(packed))), len(bits)
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        return self.size - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block, bit_offset = np.divmod(positions, BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(bit_offset[..., None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        return self._ones_before[block] + np.bitwise_count(
            self._blocks[block] & masks
        ).sum(axis=-1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else BLOCK_BITS * np.arange(len(self._ones_before)) - self._ones_before
        )
        block = block_ranks.searchsorted(ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        remaining = ranks - block_ranks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        is_skipped = counts.cumsum(axis=1) <= remaining[:, None]
        word_index = is_skipped.sum(axis=1)
        remaining = remaining - (counts * is_skipped).sum(axis=1)
        word = words[np.arange(len(words)), word_index]
        bit_offset = np.zeros(len(words), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(word & _LOW_BIT_MASKS[bit_offset + step]) <= remaining
            )
        return BLOCK_BITS * block + 64 * word_index + bit_offset

    def below(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its position in the next plane, given its bit in this one."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the permutation to the next plane in batches of (source slice, indices within it, target slice)."""
        offsets = [0, self.zeros]
        for start in range(0, self.size, VALUES_PER_BATCH):
            count = min(VALUES_PER_BATCH, self.size - start)
            packed = self.packed[start // 8 : (start + VALUES_PER_BATCH) // 8]
            bits = np.unpackbits(packed, count=count, bitorder="little").view(bool)
            for bit, indices in enumerate(
                (np.flatnonzero(~bits), np.flatnonzero(bits))
            ):
                yield slice(start, start + count), indices, slice(
                    offsets[bit], offsets[bit] + len(indices)
                )
                offsets[bit] += len(indices)


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane]):
        self.planes, self.size = planes, planes[0].size

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        """Build a matrix from unsigned integers, with one plane per bit of the largest value."""
        planes, values, reordered = [], values.copy(), np.empty_like(values)
        for shift in reversed(range(int(values.max(initial=1)).bit_length())):
            planes.append(
                BitPlane.of(np.bitwise_and(values, 1 << shift, out=reordered) != 0)
            )
            for source, indices, target in planes[-1].moves() if shift else ():
                values[source].take(indices, out=reordered[target], mode="clip")
            values, reordered = reordered, values
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Reconstruct all values by inverting each plane's permutation, from the last plane to the first."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        restored = np.empty_like(values)
        for shift, plane in enumerate(reversed(self.planes)):
            values[plane.zeros :] |= 1 << shift
            for source, indices, target in plane.moves():
                restored[source][indices] = values[target]
            values, restored = restored, values
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the value at each position."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.below(bits, positions)
        return values

    def count(
        self, values: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> np.ndarray:
        """Count the occurrences of each value in its half-open range ``[start, end)``."""
        lower, upper = self._final_range(values, starts, ends)
        return upper - lower

    def occurrences(
        self, value: int, at_once: int = VALUES_PER_BATCH
    ) -> Iterator[np.ndarray]:
        """Yield the positions of a value in ascending order, in batches of up to ``at_once``."""
        (lower,), (upper,) = self._final_range(np.array([value]), 0, self.size)
        for start in range(lower, upper, at_once):
            positions = np.arange(start, min(start + at_once, upper))
            for shift, plane in enumerate(reversed(self.planes)):
                bit = value >> shift & 1
                positions = plane.select(bit, positions - bit * plane.zeros)
            yield positions

    def _final_range(
        self, values: np.ndarray, starts: np.ndarray | int, ends: np.ndarray | int
    ) -> np.ndarray:
        """Return each value's range after the last permutation; empty if the value does not fit in the planes."""
        ranges = np.stack(np.broadcast_arrays(starts, ends, values)[:2])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            ranges = plane.below(values >> shift & 1, ranges)
        return ranges * (values >> len(self.planes) == 0)
