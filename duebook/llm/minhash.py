"""Compute shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch flips one bit for each MinHash sample. Samples shared by two sets cancel in the XOR of
their sketches, so its population count measures only their differences. This makes a 64-byte sketch
accurate at the high similarities that matter here (Mitzenmacher, Pagh and Pham, "Efficient estimation
for high similarities using odd sketches", 2014).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from duebook.llm.words import Words

NUM_SAMPLES = 288
SKETCH_BITS = 512
# Probability of missing a pair exactly at the threshold. Applies separately to banding and to the sketch filter.
FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class LshParams:
    """The number of samples per band and the maximum Hamming distance between a candidate pair's sketches."""

    band_size: int
    differing_bits: int

    @classmethod
    def for_threshold(cls, threshold: float) -> LshParams:
        """Return the most selective parameters that stay within `FALSE_NEGATIVE_RATE` at this Jaccard threshold."""
        sizes = [
            size
            for size in range(1, 17)
            if (1 - threshold**size) ** (NUM_SAMPLES // size) <= FALSE_NEGATIVE_RATE
        ]
        return cls(
            max(sizes, default=1),
            int(
                np.argmax(
                    _hamming_distance_pmf(threshold).cumsum() >= 1 - FALSE_NEGATIVE_RATE
                )
            ),
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the number of hashes per text.

    A text with fewer than `shingle_size` words forms a single shingle. A text with no words has no shingles.
    """
    words = Words(texts, lower=True)
    full_counts = np.maximum(words.counts - shingle_size + 1, 0)
    short_rows = np.flatnonzero((words.counts > 0) & (full_counts == 0))
    lengths = words.counts[short_rows]
    positional_hashes = combine_hashes(
        words.hashes[concat_ranges(words.offsets[short_rows], lengths)],
        concat_ranges(0, lengths),
    )
    shingles = np.insert(
        words.shingles(shingle_size)[1],
        lengths_to_offsets(full_counts)[short_rows],
        segment_sums(positional_hashes, lengths_to_offsets(lengths)),
    )
    offsets = lengths_to_offsets(np.maximum(full_counts, words.counts > 0))
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles)
    distinct_mask[offsets[:-1][words.counts > 0]] = True
    return shingles[distinct_mask], segment_sums(distinct_mask, offsets)


def min_hashes(shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
    """Compute `NUM_SAMPLES` MinHash samples per set, each hashed with its index. Samples of empty sets are meaningless."""
    non_empty = np.flatnonzero(set_sizes)
    values = shingles.astype(np.uint32) | 1
    starts = lengths_to_offsets(set_sizes)[non_empty]
    minima = np.zeros((NUM_SAMPLES, len(set_sizes)), np.int64)
    permuted = np.empty_like(values)
    seeds = mix64(np.arange(NUM_SAMPLES))
    # The values are already hashed, so multiplying by an odd number is a sufficient permutation.
    for sample, multiplier in zip(minima, seeds.astype(np.uint32) | 1):
        sample[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    return combine_hashes(seeds, np.ascontiguousarray(minima.T))


def band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Compute one LSH key per band of each MinHash signature."""
    n_bands = NUM_SAMPLES // band_size
    return (
        signatures[:, : n_bands * band_size].reshape(-1, n_bands, band_size).sum(axis=2)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build a packed bitmap per signature, where each bit is the parity of the number of samples hashed to it."""
    bit_idx = (signatures & SKETCH_BITS - 1) + SKETCH_BITS * np.arange(len(signatures))[
        :, None
    ]
    parity = np.bincount(bit_idx.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    return np.packbits(parity.reshape(-1, SKETCH_BITS), axis=1)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between two arrays of sketches."""
    return np.bitwise_count(a.view(np.uint64) ^ b.view(np.uint64)).sum(axis=1)


def estimated_similarity(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distances returned by `differing_bits`."""
    agreement = np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * NUM_SAMPLES) * np.log(agreement), 0)


def _hamming_distance_pmf(similarity: float) -> np.ndarray:
    """Return the probability of each Hamming distance. Each mismatched sample flips two random bits."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    conditional_pmf = (set_bit_fraction == 0).astype(float)
    pmf = np.zeros(SKETCH_BITS + 1)
    for n_mismatches in range(NUM_SAMPLES + 1):
        weight = (
            comb(NUM_SAMPLES, n_mismatches)
            * (1 - similarity) ** n_mismatches
            * similarity ** (NUM_SAMPLES - n_mismatches)
        )
        pmf += weight * conditional_pmf
        for _ in range(2):
            conditional_pmf = np.roll(
                conditional_pmf * (1 - set_bit_fraction), 1
            ) + np.roll(conditional_pmf * set_bit_fraction, -1)
    return pmf
