"""Build a locally consistent parse of words into progressively longer symbols.

Two steps alternate: run compression replaces each run of equal symbols with a new symbol, and pair
compression partitions the symbols into left and right sets and replaces each left-right pair
(Jeż, "Recompression", 2016). A symbol's name is a hash of its children, and one bit of that hash
determines its side. All tasks therefore agree on names and sides without sharing a dictionary, and
any number of rounds can run in a single Spark stage.

Near its boundaries, the parse of a passage depends on the surrounding text. Each symbol therefore tracks
its context, the span of words that determined it. A symbol whose context lies inside a window is an
interior symbol of that window: it occurs at the same offset in every window with the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np

from duebook.llm.arrays import GOLDEN_GAMMA, combine_hashes

# Approximate fraction of symbols that remain after one round of pair compression.
SHRINK_FACTOR = 3 / 4
INDEX_BITS = 36


class Symbols(NamedTuple):
    """Parallel arrays of symbols: hash (`name`), word span (`start` to `end`) and context span (`left` to `right`)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(field[indices] for field in self))


def generate_symbols(word_hashes: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the new symbols from each run compression and pair compression step over `word_hashes`."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions, positions + 1, positions - 1, positions + 2
    )
    for round_idx in range(n_rounds):
        symbols, new_idx = _compress_runs(symbols, word_hashes)
        yield symbols.take(new_idx)
        symbols, new_idx = _compress_pairs(symbols, round_idx)
        yield symbols.take(new_idx)


def window_anchors(
    word_hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return symbol hashes and, for the window starting at each word, the index of its anchor among them.

    The anchor is the window's longest interior symbol, or its first word if it has none (e.g. inside
    a long run). Identical windows have the same anchor hash, and adjacent windows usually share an anchor.
    """
    # Symbols longer than a quarter of the window rarely fit inside it together with their context.
    n_rounds = max(1, ceil(log(4 / window_size, SHRINK_FACTOR)))
    symbols = Symbols(
        *map(np.concatenate, zip(*generate_symbols(word_hashes, n_rounds)))
    )
    first_window = np.maximum(symbols.right - window_size, 0)
    interior_idx = np.flatnonzero(first_window <= symbols.left)
    symbols = symbols.take(interior_idx)
    first_window = first_window[interior_idx]
    priority = (symbols.end - symbols.start).astype(np.int64) << INDEX_BITS | len(
        word_hashes
    ) + np.arange(len(first_window))
    max_priority = np.maximum(
        _max_covering_value(len(word_hashes), first_window, symbols.left + 1, priority),
        np.arange(len(word_hashes)),
    )
    return (
        np.concatenate([word_hashes, symbols.name]),
        max_priority & (1 << INDEX_BITS) - 1,
    )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    first, last = _group_bounds(symbols.name[1:] == symbols.name[:-1])
    # The adjacent word usually determines a run boundary. Otherwise the context must cover the whole adjacent symbol.
    first_words = word_hashes[symbols.start]
    last_words = word_hashes[symbols.end - 1]
    needs_left = np.append(False, last_words[:-1] == last_words[1:])[first]
    needs_right = np.append(first_words[1:] == first_words[:-1], False)[last]
    merged, new_idx = _merge_symbols(symbols, first, last, needs_left, needs_right)
    merged.name[new_idx] = combine_hashes(
        merged.name[new_idx], last[new_idx] - first[new_idx]
    )
    return merged, new_idx


def _compress_pairs(symbols: Symbols, round_idx: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.name * GOLDEN_GAMMA << round_idx % 48) < 0
    first, last = _group_bounds(is_left[:-1] > is_left[1:])
    # An unpaired symbol depends only on the neighbour it could have paired with, so extend its context on that side.
    merged, new_idx = _merge_symbols(
        symbols, first, last, ~is_left[first], is_left[last]
    )
    merged.name[new_idx] = combine_hashes(
        merged.name[new_idx], symbols.name[last[new_idx]]
    )
    return merged, new_idx


def _group_bounds(merges_with_next: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.flatnonzero(np.append(~merges_with_next, True))
    return np.append(0, last[:-1] + 1), last


def _merge_symbols(
    symbols: Symbols,
    first: np.ndarray,
    last: np.ndarray,
    needs_left: np.ndarray,
    needs_right: np.ndarray,
) -> tuple[Symbols, np.ndarray]:
    """Return one symbol per group, still with its first member's hash, and the indices of multi-member groups."""
    left = symbols.left.take(first - needs_left, mode="clip")
    right = symbols.right.take(last + needs_right, mode="clip")
    merged = Symbols(
        symbols.name[first], symbols.start[first], symbols.end[last], left, right
    )
    return merged, np.flatnonzero(first != last)


def _max_covering_value(
    length: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each position below `length`, return the maximum value of the spans covering it, or 0 if there are none.

    Uses a reverse sparse table: two power-of-two blocks cover each span, and each block propagates its value to its halves.
    """
    level = np.frexp(ends - starts)[1] - 1
    max_values = np.zeros(length, np.int64)
    for power in range(level.max(initial=0), -1, -1):
        block_size = 1 << power
        spans = np.flatnonzero(level == power)
        max_values[block_size:] = np.maximum(
            max_values[block_size:], max_values[:-block_size]
        )
        np.maximum.at(max_values, starts[spans], values[spans])
        np.maximum.at(max_values, ends[spans] - block_size, values[spans])
    return max_values
