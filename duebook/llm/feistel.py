"""A stateless, seeded permutation of an integer range of any size, with no lookup table or sort.

A balanced Feistel network permutes the range rounded up to a power of four. Cycle walking reapplies it
to any out-of-range result (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import combine_hashes, mix64

ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of `range(size)`, determined by `seed`."""

    size: int
    seed: int = 0

    def apply(self, indices: np.ndarray) -> np.ndarray:
        """Map `indices` to their permuted positions."""
        return self._walk(indices, self._round_keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted `positions` back to their original indices."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return combine_hashes(
            mix64(np.full(ROUNDS, self.seed, np.int64)), np.arange(ROUNDS)
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64, ndmin=1)
        if ((values < 0) | (values >= self.size)).any():
            raise ValueError(
                f"a permutation of size {self.size} takes numbers from 0 to {self.size - 1}"
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            # Swap the halves at the end so that running the rounds in reverse order gives the inverse.
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values
