"""Elias-Fano coding of a sorted integer sequence.

The low bits of each value are bit-packed. The high bits are stored as a bitmap in which value ``i`` sets bit
``high + i``: ones represent values, and each zero terminates a bucket of values with the same high bits.
The low bits, which take most of the space, are searched in place; the bitmap is indexed on first use.
"""

from functools import cached_property
from typing import Self

import numpy as np

from tillscope.llm.arrays import sliding_uint64_view, pad_bytes


class EliasFano:
    """A non-empty, non-decreasing sequence of non-negative integers. The two byte arrays may be memory-mapped."""

    def __init__(self, low_width: int, low_bits: np.ndarray, high_bits: np.ndarray):
        self.low_width = low_width
        self.low_bits = low_bits
        self.high_bits = high_bits

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode the values using about ``2 + log2(max_value / count)`` bits each."""
        values = np.ascontiguousarray(values, "<i8")
        width = min(56, max(0, int(values[-1] // len(values)).bit_length() - 1))
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        high = np.zeros((values[-1] >> width) + len(values) + 1, bool)
        high[(values >> width) + np.arange(len(values))] = True
        return cls(
            width,
            pad_bytes(np.packbits(low, bitorder="little")),
            np.packbits(high, bitorder="little"),
        )

    def __len__(self) -> int:
        return len(self._ones)

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        return (self._ones[indexes] - indexes) << self.low_width | self._low(indexes)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``len(self)`` if none) and an exact-match mask."""
        high = targets >> self.low_width
        indexes = self._bucket_starts.take(high, mode="clip")
        is_match = np.zeros(len(targets), bool)
        upper = self._bucket_starts.take(high + 1, mode="clip")
        active = np.flatnonzero(indexes < upper)
        lower, upper, target_low = (
            indexes[active],
            upper[active],
            targets[active] & ((1 << self.low_width) - 1),
        )
        while len(active):
            middle = (lower + upper) >> 1
            diff = self._low(middle) - target_low
            is_match[np.compress(diff == 0, active)] = True
            lower += (diff < 0) * (middle + 1 - lower)
            upper -= (diff >= 0) * (upper - middle)
            indexes[active] = lower
            remaining = np.flatnonzero(lower < upper)
            active, lower, upper, target_low = (
                values[remaining] for values in (active, lower, upper, target_low)
            )
        return indexes, is_match

    def _low(self, indexes: np.ndarray) -> np.ndarray:
        bits = indexes * self.low_width
        return sliding_uint64_view(self.low_bits)[bits >> 3].view(np.int64) >> (
            bits & 7
        ) & ((1 << self.low_width) - 1)

    @cached_property
    def _ones(self) -> np.ndarray:
        return _set_bit_positions(self.high_bits)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zero_positions = _set_bit_positions(~self.high_bits)
        return np.append(0, zero_positions - np.arange(len(zero_positions)))


def _set_bit_positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
