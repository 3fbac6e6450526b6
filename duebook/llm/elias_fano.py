"""Elias-Fano encoding of a non-decreasing sequence, with vectorized queries directly on the encoded data.

The low bits of each value are bit-packed. The high bits are unary-coded: each possible high part starts
with a zero, followed by a one for every value in that bucket. A rank directory stores the number of ones
and zeros preceding each 64-bit word (Vigna, "Quasi-succinct indices", 2013).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from duebook.llm.arrays import lengths_to_offsets

ARRAY_NAMES = ("shape", "low", "high", "ones", "zeros")
# Lookup table for the position of a byte's nth set bit, indexed by 8 * byte + n.
SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()
BYTE_LSB_MASK = 0x0101010101010101


def encode_sequence(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode sorted, non-negative `values` as named arrays readable by `EliasFano(arrays, name)`."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = max(0, (max_value // max(count, 1)).bit_length() - 1)
    low_part = (values & (1 << width) - 1).astype(np.uint64)
    bit_offsets = np.arange(count) * width
    low = np.zeros(count * width // 64 + 2, np.uint64)
    shift = (bit_offsets & 63).astype(np.uint8)
    np.add.at(low, bit_offsets >> 6, low_part << shift)
    np.add.at(low, (bit_offsets >> 6) + 1, low_part >> 1 >> 63 - shift)
    unary = np.zeros(((max_value >> width) + count + 3) // 64 * 64 + 64, bool)
    unary[(values >> width) + np.arange(1, count + 1)] = True
    high = np.packbits(unary, bitorder="little").view(np.uint64)
    ones, zeros = (
        lengths_to_offsets(np.bitwise_count(bits))[:-1].astype(np.uint32)
        for bits in (high, ~high)
    )
    arrays = np.array([count, max_value, width]), low, high, ones, zeros
    return {f"{name}.{suffix}": array for suffix, array in zip(ARRAY_NAMES, arrays)}


class EliasFano:
    """A view of the encoded sequence stored under `name` in `arrays`."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        shape, self._low, self._high, self._ones, self._zeros = (
            arrays[f"{name}.{suffix}"] for suffix in ARRAY_NAMES
        )
        self.count, self._largest, self._width = shape.tolist()

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._value(indices, self._select(indices, ones=True)[0])

    def with_next(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values at `indices` and `indices + 1`, at little more than the cost of one lookup."""
        bit_pos, next_pos = self._select_with_next(indices, ones=True)
        return self._value(indices, bit_pos), self._value(indices + 1, next_pos)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each of `values`, and whether it is an exact match."""
        high = np.minimum(values >> self._width, (self._largest >> self._width) + 1)
        start_bit, end_bit = self._select_with_next(high, ones=False)
        start = start_bit - high
        end = end_bit - high - 1
        low = values & (1 << self._width) - 1
        # The first element with the same high part is usually the successor. Otherwise, use binary search.
        candidate_low = self._low_parts(start)
        unresolved = np.flatnonzero((candidate_low < low) & (start < end))
        left = start[unresolved]
        right = end[unresolved] - 1
        targets = low[unresolved]
        for power in reversed(range(int((right - left).max(initial=0)).bit_length())):
            in_range = np.flatnonzero(left + (1 << power) <= right)
            left[
                in_range[
                    self._low_parts(left[in_range] + (1 << power)) < targets[in_range]
                ]
            ] += (1 << power)
        start[unresolved], candidate_low[unresolved] = left + 1, self._low_parts(
            left + 1
        )
        return start, (candidate_low == low) & (start < end)

    def _value(self, indices: np.ndarray, bit_pos: np.ndarray) -> np.ndarray:
        high = bit_pos - indices - 1
        return high << self._width | self._low_parts(indices) if self._width else high

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_idx = bit_offsets >> 6
        shift = (bit_offsets & 63).view(np.uint64)
        bits = (
            self._low.take(word_idx) >> shift
            | self._low[1:].take(word_idx) << 1 << 63 - shift
        )
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select_with_next(
        self, ranks: np.ndarray, ones: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        bit_pos, word = self._select(ranks, ones)
        remaining = word >> (bit_pos & 63).view(np.uint64) >> 1
        next_pos = bit_pos + np.bitwise_count(remaining ^ remaining - 1)
        in_later_word = np.flatnonzero(remaining == 0)
        next_pos[in_later_word] = self._select(ranks[in_later_word] + 1, ones)[0]
        return bit_pos, next_pos

    def _select(self, ranks: np.ndarray, ones: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the nth (from 0) one or zero in the high bits, and its word, inverted for zeros."""
        directory = self._ones if ones else self._zeros
        ranks = ranks.astype(np.uint32)
        word_idx = directory.searchsorted(ranks, "right") - 1
        word = self._high[word_idx] if ones else ~self._high[word_idx]
        local_rank = (ranks - directory[word_idx]).astype(np.uint64)
        # Each byte of `prefix_counts` holds an inclusive cumulative popcount. Skip the bytes before the target bit.
        prefix_counts = (
            np.bitwise_count(word.view(np.uint8)).view(np.uint64) * BYTE_LSB_MASK
        )
        skip_mask = (
            (local_rank | 0x80) * BYTE_LSB_MASK - prefix_counts
        ) & 0x80 * BYTE_LSB_MASK
        skipped_bits = (skip_mask >> 4) * BYTE_LSB_MASK >> 56
        local_rank -= prefix_counts << 8 >> skipped_bits & 0xFF
        pos_in_byte = SET_BIT_POSITIONS.take(
            ((word >> skipped_bits & 0xFF) << 3 | local_rank).view(np.int64)
        )
        return (word_idx << 6) + skipped_bits.view(np.int64) + pos_in_byte, word
