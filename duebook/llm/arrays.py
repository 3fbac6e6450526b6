"""NumPy and Arrow helpers shared by the task functions. Hashes are 64-bit signed integers, as in Spark."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The SplitMix64 increment and its two multipliers (all odd), as signed integers.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15 - (1 << 64)
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9 - (1 << 64), 0x94D049BB133111EB - (1 << 64))


def top_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Return the highest `bits` bits of each value as a non-negative integer."""
    return (values.view(np.uint64) >> np.uint64(64 - bits)).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on every input bit."""
    mixed = values + GOLDEN_GAMMA
    for bits, multiplier in zip((34, 37), MIX_MULTIPLIERS):
        mixed ^= top_bits(mixed, bits)
        mixed *= multiplier
    mixed ^= top_bits(mixed, 33)
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash an ordered pair whose first item is already a hash."""
    return mix64(first * GOLDEN_GAMMA + second)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of `window_size` hashes, ordered by start index, in O(log window_size) passes."""
    if len(hashes) < window_size:
        return hashes[:0]
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size exceeds `limit` by at most one item."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and one representative of each distinct key."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(~run_start_mask(keys[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_representative = np.ones(len(keys), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    is_representative[order[repeat_indices]] = False
    return is_duplicate, is_representative


def sorted_distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of non-negative `keys` in lexicographic order, and the inverse indices."""
    if len(keys) == 1:
        # Most words in a text are duplicates, and a hash table deduplicates faster than a sort.
        encoded = pa.array(keys[0]).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return distinct[None], inverse.take(encoded.indices.to_numpy())
    order = lexicographic_argsort(keys)
    sorted_keys = keys.take(order, axis=1)
    inverse = np.empty_like(order)
    is_run_start = run_start_mask(*sorted_keys)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_keys.compress(is_run_start, axis=1), inverse


def lexicographic_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the columns of non-negative `keys` lexicographically.

    Packing each column's leading bits and index into one integer and sorting directly is much faster
    than an indirect sort. Only short runs of ties are left, which are broken using the remaining bits.
    """
    index_bits = keys.shape[1].bit_length()
    leading_digit, *remaining_digits = _split_radix_digits(keys, 63 - index_bits)
    packed = np.sort(leading_digit << index_bits | np.arange(len(leading_digit)))
    order = packed & (1 << index_bits) - 1
    prefix_keys = packed >> index_bits
    tied = np.arange(len(order))
    for digit in remaining_digits:
        is_run_start = run_start_mask(prefix_keys)
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied.take(still_tied)
        prefix_keys = np.cumsum(
            is_run_start.take(still_tied)
        ) << 63 - index_bits | digit.take(order.take(tied))
        tie_order = np.argsort(prefix_keys, kind="stable")
        order[tied], prefix_keys = order.take(tied.take(tie_order)), prefix_keys.take(
            tie_order
        )
    return order


def _split_radix_digits(keys: np.ndarray, width: int) -> list[np.ndarray]:
    """Concatenate the significant bits of all fields and split them into digits of at most `width` bits."""
    digits = [np.zeros(keys.shape[1], np.int64)]
    free_bits = width
    for field in keys:
        remaining_bits = int(field.max(initial=0)).bit_length()
        while remaining_bits:
            if not free_bits:
                digits, free_bits = [*digits, 0], width
            n_bits = min(remaining_bits, free_bits)
            remaining_bits = remaining_bits - n_bits
            free_bits = free_bits - n_bits
            digits[-1] = (
                digits[-1] << n_bits | field >> remaining_bits & (1 << n_bits) - 1
            )
    return digits


def argsort_by_group(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of small non-negative group ids, and the offsets of the non-empty groups."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    return order, np.append(
        np.flatnonzero(run_start_mask(group_ids[order])), len(order)
    )


def merge_spans(
    group_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group, and sort them by group and start."""
    distinct_ids, rank = np.unique(group_ids, return_inverse=True)
    stride = end.max(initial=0) + 1
    start = np.sort(rank * stride + start)
    end = np.sort(rank * stride + end)
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = start[1:] > end[:-1]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    return distinct_ids[start // stride], start % stride, end % stride


def build_span_lists(
    lengths: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    """Build lists of `(start, end)` structs with the given lengths."""
    return to_list_array(
        lengths, pa.StructArray.from_arrays([start, end], ["start", "end"])
    )


def flatten_span_lists(
    spans: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten lists of `(start, end)` structs into row index, start and end arrays. Null lists count as empty."""
    start, end = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy()),
        start,
        end,
    )


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each segment of `values` delimited by `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class KeySet:
    """Sorted set of hashes with a bitmap prefilter that rejects most non-members before the binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self._bits = min(24, len(self.keys).bit_length() + 6)
        self._possible = np.zeros(1 << self._bits, bool)
        self._possible[top_bits(self.keys, self._bits)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `hashes` that are in the set, and their indices in `keys`."""
        candidates = np.flatnonzero(self._possible[top_bits(hashes, self._bits)])
        key_indices = np.searchsorted(self.keys, hashes[candidates])
        is_match = self.keys.take(key_indices, mode="clip") == hashes[candidates]
        return candidates[is_match], key_indices[is_match]
