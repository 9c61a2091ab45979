"""Wavelet matrix: a sequence of numbers as bit planes that answer queries without being decoded."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 512  # bits between two stored ranks


@dataclass
class WaveletMatrix:
    """``planes[0]`` holds the highest bit of every number in order; each further plane
    holds the next bit, after moving the numbers whose last bit was 0 before the others.
    ``ranks`` counts a plane's ones before every block of ``BLOCK`` bits.
    """

    length: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        planes, ranks, zeros = [], [], []
        for level in reversed(range(bits)):
            plane = (numbers >> level & 1).astype(bool)
            packed = np.packbits(plane, bitorder="little")
            planes.append(packed)
            ranks.append(block_ranks(packed))
            low = np.flatnonzero(~plane)
            zeros.append(len(low))
            numbers = numbers[np.concatenate([low, np.flatnonzero(plane)])]
        return cls(len(numbers), planes, ranks, zeros)

    def decode(self) -> np.ndarray:
        """All numbers in order, undoing the moves from the last plane to the first."""
        numbers = np.zeros(self.length, np.uint32)
        for level, (packed, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            plane = np.unpackbits(packed, count=self.length, bitorder="little").astype(bool)
            merged = np.empty_like(numbers)
            merged[np.flatnonzero(~plane)] = numbers[:zeros]
            merged[np.flatnonzero(plane)] = numbers[zeros:] | np.uint32(1 << level)
            numbers = merged
        return numbers

    def access(self, at: int) -> int:
        """The number at position ``at``."""
        number = 0
        for plane, ranks, zeros in zip(self.planes, self.ranks, self.zeros):
            bit = int(plane[at >> 3]) >> (at & 7) & 1
            ones = _ones_before(plane, ranks, at)
            number, at = number << 1 | bit, zeros + ones if bit else at - ones
        return number

    def count(self, number: int, end: int | None = None) -> int:
        """How often ``number`` occurs before position ``end`` (default: anywhere)."""
        start, stop = self._range(number, self.length if end is None else end)
        return stop - start

    def locate(self, number: int) -> list[int]:
        """All positions of ``number`` in order, each followed back up through the planes."""
        start, stop = self._range(number, self.length)
        at = np.arange(start, stop)
        for level in reversed(range(len(self.planes))):
            plane = np.unpackbits(self.planes[level], count=self.length, bitorder="little")
            ones = number >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(plane == ones)[at - (self.zeros[level] if ones else 0)] if len(at) else at
        return at.tolist()

    def _range(self, number: int, end: int) -> tuple[int, int]:
        if number >> len(self.planes) or number < 0:
            return 0, 0
        start = 0
        for level, (plane, ranks, zeros) in enumerate(zip(self.planes, self.ranks, self.zeros)):
            before, upto = _ones_before(plane, ranks, start), _ones_before(plane, ranks, end)
            if number >> (len(self.planes) - 1 - level) & 1:
                start, end = zeros + before, zeros + upto
            else:
                start, end = start - before, end - upto
        return start, end


def block_ranks(packed: np.ndarray) -> np.ndarray:
    ones = np.bitwise_count(packed).astype(np.uint32)
    return np.concatenate([[0], np.add.reduceat(ones, np.arange(0, len(ones), BLOCK // 8)).cumsum()]).astype(np.uint32) if len(ones) else np.zeros(1, np.uint32)


def _ones_before(plane: np.ndarray, ranks: np.ndarray, at: int) -> int:
    block = at // BLOCK
    part = plane[block * BLOCK // 8:(at + 7) // 8]
    ones = int(ranks[block]) + int(np.bitwise_count(part).sum())
    return ones - (int(part[-1]) >> (at & 7)).bit_count() if at & 7 else ones
