"""Join texts to the benchmark windows they contain, using prefix filtering.

A window is a set of word shingles, ordered by ascending frequency. A text that contains the whole set
must contain its first shingle, so that prefix alone is the join key. The shingle's position determines
where the window would start, a length filter checks that it fits, and the few remaining candidates
are verified word by word (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection", 2008).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import (
    KeySet,
    combine_hashes,
    slice_by_size,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from duebook.llm.words import ALPHANUMERIC, Words

SHINGLE_SIZE = 3
CANDIDATES_PER_BATCH = 1 << 20


def words_of(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, lower=True)


class Windows:
    """The distinct sliding windows of benchmark `items` and their `shingles`. `start` and `length` index into `words`.

    An item shorter than `size` forms a single window, and a window shorter than a shingle forms a single shingle.
    """

    def __init__(self, items: pa.Table, size: int):
        words = words_of(items["text"].combine_chunks())
        self.size = size
        self.words = words.hashes
        self._item_ids = items["item_id"].combine_chunks()
        window_sizes = np.minimum(words.counts, size)
        window_counts = np.where(window_sizes > 0, words.counts - window_sizes + 1, 0)
        item_idx = lengths_to_segment_ids(window_counts)
        start = concat_ranges(words.offsets[:-1], window_counts)
        window_hashes = np.zeros_like(start)
        for offset in range(size):
            window_hashes = np.where(
                offset < window_sizes[item_idx],
                combine_hashes(
                    window_hashes, self.words.take(start + offset, mode="clip")
                ),
                window_hashes,
            )
        order = np.argsort(window_hashes)
        run_starts = np.flatnonzero(run_start_mask(window_hashes[order]))
        self._items = item_idx[order]
        self._item_offsets = np.append(run_starts, len(order))
        self.start, self.length = (
            start[order[run_starts]],
            window_sizes[self._items[run_starts]],
        )

        widths = np.minimum(window_sizes, SHINGLE_SIZE)[words.rows]
        self._widths = np.unique(widths).tolist() or [SHINGLE_SIZE]
        self._shingle_at = np.zeros_like(self.words)
        for width in self._widths:
            positions, hashes = words.shingles(width)
            self._shingle_at[positions[widths[positions] == width]] = hashes[
                widths[positions] == width
            ]
        self.shingles = KeySet(self._shingle_at)

    def shingles_in(self, words: Words) -> np.ndarray:
        """Find benchmark shingles in `words`. Return two rows: the start position and the index into `shingles`."""
        matches = []
        for width in self._widths:
            positions, hashes = words.shingles(width)
            match_idx, shingle_ids = self.shingles.find(hashes)
            matches.append([positions[match_idx], shingle_ids])
        return np.hstack(matches)

    def rarest_shingles(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's lowest-`frequency` shingle and its offset, breaking ties by lowest benchmark frequency."""
        shingle_ids = np.searchsorted(self.shingles.keys, self._shingle_at)
        ranks = np.argsort(np.lexsort([np.bincount(shingle_ids), frequency]))[
            shingle_ids
        ]
        last_pos = self.start + np.maximum(self.length - SHINGLE_SIZE, 0)
        best_pos = self.start
        for offset in range(1, self.size):
            candidate_pos = np.minimum(self.start + offset, last_pos)
            best_pos = np.where(
                ranks[candidate_pos] < ranks[best_pos], candidate_pos, best_pos
            )
        return shingle_ids[best_pos], best_pos - self.start

    def items_of(
        self, row: np.ndarray, window: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Expand (row, window) matches into one (row, item id) pair per matched item, sorted by row."""
        row, window = _distinct_pairs(row, window)
        item_counts = self._item_offsets[window + 1] - self._item_offsets[window]
        row, item_idx = _distinct_pairs(
            np.repeat(row, item_counts),
            self._items[concat_ranges(self._item_offsets[window], item_counts)],
        )
        return row, self._item_ids.take(item_idx)


class PrefixIndex:
    """An inverted index from each shingle to the `windows` in which it has the lowest `frequency`."""

    def __init__(self, windows: Windows, frequency: np.ndarray):
        prefix, self._prefix_offset = windows.rarest_shingles(frequency)
        self.windows = windows
        self._postings = np.argsort(prefix)
        self._posting_offsets = lengths_to_offsets(
            np.bincount(prefix, minlength=len(frequency))
        )

    def occurrences(self, words: Words) -> np.ndarray:
        """Find all window occurrences. Return three rows: text index, word offset within the text and window index."""
        positions, shingle_ids = self.windows.shingles_in(words)
        posting_starts = self._posting_offsets[shingle_ids]
        posting_counts = self._posting_offsets[shingle_ids + 1] - posting_starts
        matches = [np.empty((3, 0), np.int64)]
        for chunk in slice_by_size(posting_counts, CANDIDATES_PER_BATCH):
            candidates = (
                np.repeat(positions[chunk], posting_counts[chunk]),
                self._postings[
                    concat_ranges(posting_starts[chunk], posting_counts[chunk])
                ],
            )
            matches.append(self._verified(words, *candidates))
        return np.hstack(matches)

    def _verified(
        self, words: Words, positions: np.ndarray, window: np.ndarray
    ) -> np.ndarray:
        row = words.rows[positions]
        start = positions - self._prefix_offset[window]
        length = self.windows.length[window]
        match_idx = np.flatnonzero(
            (start >= words.offsets[row]) & (start + length <= words.offsets[row + 1])
        )
        for offset in range(self.windows.size):
            clipped_offset = np.minimum(offset, length[match_idx] - 1)
            expected = self.windows.words[
                self.windows.start[window[match_idx]] + clipped_offset
            ]
            match_idx = match_idx[
                words.hashes[start[match_idx] + clipped_offset] == expected
            ]
        return np.stack([row, start - words.offsets[row], window])[:, match_idx]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 1 << 32)
