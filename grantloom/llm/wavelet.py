"""Wavelet matrix: a sequence of ids stored as bit planes and searchable without decoding.

Plane 0 holds the most significant bit of every id. The ids are then stably sorted by that bit,
plane 1 holds their next bit in the new order, and so on. Rank queries map a position from one
plane to the next (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015).
"""

from functools import cached_property

import numpy as np

from grantloom.llm.arrays import lengths_to_offsets

# Planes are padded to blocks of this many 64-bit words, with one cumulative popcount per block.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)


class BitPlane:
    """A packed bit vector of ``length`` bits with vectorized rank and select."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed = packed
        self.length = length
        self._blocks = packed.view("<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        """Build a plane from an array of bits."""
        packed = np.zeros((len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return cls(packed, len(bits))

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before_block[-1])

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            (bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS)).clip(0, 64)
        ]
        ones_in_block = np.bitwise_count(self._blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before_block[block] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each 0-based rank."""
        ones = self._ones_before_block[:-1]
        block_ranks = ones if bit else _BLOCK_BITS * np.arange(len(ones)) - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self.zeros


class WaveletMatrix:
    """A sequence of non-negative ids, stored as one plane per bit of the largest id."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes

    def __len__(self) -> int:
        return self.planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from an array of ids."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = (ids & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def decode(self) -> np.ndarray:
        """Return all ids in their original order by inverting each plane's sort."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            sorted_ids = ids
            ids = np.empty_like(ids)
            zero_positions = np.flatnonzero(~bits)
            ids[zero_positions] = sorted_ids[: len(zero_positions)]
            ids[np.flatnonzero(bits)] = sorted_ids[len(zero_positions) :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bit = plane.get(positions)
            ids = ids << 1 | bit
            positions = plane.descend(bit, positions)
        return ids

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in ``[start, end)``."""
        low, high = self._narrow(token, start, len(self) if end is None else end)
        return int(high - low)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        positions = np.arange(*self._narrow(token, 0, len(self)))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (token >> shift) & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _narrow(self, token: int, start: int, end: int) -> np.ndarray:
        """Map occurrences of ``token`` in ``[start, end)`` to their range after the final sort."""
        if token >> len(self.planes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, end])
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend((token >> shift) & 1, bounds)
        return bounds
