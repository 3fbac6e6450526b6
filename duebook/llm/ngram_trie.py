"""Storage for an n-gram model: a sharded vocabulary and a sharded Elias-Fano trie.

Each trie level lists the successors of each context, sorted by id. Ids are offset by the last value of
the previous context, which makes the whole level one monotone sequence. Monotone pointers mark where
each context starts (Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
2017). Probabilities and backoff weights are quantised to one byte each.

N-grams are sharded by their first two words. This spreads the successors of a frequent word across
all shards, while every longer context stays within one shard and can be smoothed locally.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from duebook.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    segment_sums,
)
from duebook.llm.elias_fano import EliasFano, encode_sequence
from duebook.llm.exchange import hash_to_bucket
from duebook.llm.files import read_arrays, write_arrays
from duebook.llm.lookups import SearchFn

DISCOUNT = 0.75
# Sentinel id for out-of-vocabulary words and for padding past the end of a text.
NO_WORD = 0
# Code c represents 2 ** (-c / 8), with at most 4.4% quantisation error. The last code represents zero.
STEPS_PER_BIT, ZERO = 8, 255
WEIGHTS = np.append(np.exp2(-np.arange(ZERO) / STEPS_PER_BIT), 0)


def quantise(weights: np.ndarray) -> np.ndarray:
    """Quantise weights in (0, 1] to their nearest codes, which index into `WEIGHTS`."""
    return np.minimum(np.rint(-STEPS_PER_BIT * np.log2(weights)), ZERO - 1).astype(
        np.uint8
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps a word's non-negative hash to its id, its exact count and, if `smoothed`, its backoff code."""

    folder: str
    shards: int
    smoothed: bool = False
    key_fields = 1
    value_fields = 3

    def route(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_bucket(mix64(keys[0]), self.shards)

    def shard_of(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids % self.shards

    def write_words(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's sorted, distinct word hashes and their counts."""
        arrays = encode_sequence("hashes", hashes) | encode_sequence(
            "counts", lengths_to_offsets(counts)
        )
        write_arrays(self._file("words", shard), arrays)

    def write_backoffs(
        self, shard: int, word_ids: np.ndarray, successor_counts: np.ndarray
    ) -> None:
        """Write each word's backoff weight, computed from partial counts of its distinct successors."""
        cumulative_counts = EliasFano(read_arrays(self._file("words", shard)), "counts")
        counts = np.diff(cumulative_counts[np.arange(cumulative_counts.count)])
        n_successors = np.bincount(
            word_ids // self.shards - 1, successor_counts, len(counts)
        )
        write_arrays(
            self._file("backoffs", shard),
            {"codes": quantise(DISCOUNT * n_successors / counts)},
        )

    def open(self, shard: int) -> SearchFn:
        arrays = read_arrays(self._file("words", shard))
        hashes = EliasFano(arrays, "hashes")
        cumulative_counts = EliasFano(arrays, "counts")
        backoffs = (
            read_arrays(self._file("backoffs", shard))["codes"]
            if self.smoothed
            else np.zeros(hashes.count, int)
        )

        def search(keys: np.ndarray) -> np.ndarray:
            idx, found = hashes.successor(keys[0])
            idx = idx[found]
            values = np.zeros((self.value_fields, len(found)), np.int64)
            count_start, count_end = cumulative_counts.with_next(idx)
            values[:, found] = (
                (idx + 1) * self.shards + shard,
                count_end - count_start,
                backoffs[idx],
            )
            return values

        return search

    def paths(self) -> list[str]:
        kinds = ("words", "backoffs") if self.smoothed else ("words",)
        return [
            self._file(kind, shard) for kind in kinds for shard in range(self.shards)
        ]

    def _file(self, kind: str, shard: int) -> str:
        return f"{self.folder}/{kind}-{shard:06d}.arrow"


@dataclass(frozen=True)
class Trie:
    """Maps an n-gram of `order` word ids to two codes for each prefix of at least two words.

    The low byte encodes the discounted probability of the prefix's last word given the preceding words.
    The next byte encodes the backoff weight of the whole prefix as a context.
    """

    folder: str
    shards: int
    order: int

    @property
    def key_fields(self) -> int:
        return self.order

    @property
    def value_fields(self) -> int:
        return self.order - 1

    def route(self, keys: np.ndarray) -> np.ndarray:
        return hash_to_bucket(combine_hashes(mix64(keys[0]), keys[1]), self.shards)

    def write(
        self,
        shard: int,
        ngrams: np.ndarray,
        counts: np.ndarray,
        first_word_counts: np.ndarray,
    ) -> np.ndarray:
        """Build and write a shard from its `ngrams`, their partial `counts` and the count of each one's first word.

        Returns two rows: the first words, and the number of distinct successors each has in this shard.
        """
        arrays = {}
        node = np.zeros_like(counts)
        n_nodes = 1
        stride = int(ngrams.max(initial=0)) + 1
        active_idx = np.arange(len(counts))
        for depth, words in enumerate(ngrams):
            has_word = words[active_idx] != NO_WORD
            active_idx = active_idx[has_word]
            edges, node = np.unique(
                node[has_word] * stride + words[active_idx], return_inverse=True
            )
            context, word = np.divmod(edges, stride)
            pointers = lengths_to_offsets(np.bincount(context, minlength=n_nodes))
            arrays |= _encode_level(depth, pointers, context, word)
            n_nodes = len(edges)
            node_counts = np.bincount(node, counts[active_idx])
            if depth == 0:
                first_words = word
                context_counts = np.zeros(n_nodes)
                context_counts[node] = first_word_counts[active_idx]
                continue
            if depth == 1:
                successor_counts = np.stack([first_words, np.diff(pointers)])
            else:
                context_counts = segment_sums(node_counts, pointers)
                backoffs = np.divide(
                    DISCOUNT * np.diff(pointers),
                    context_counts,
                    out=np.ones(len(context_counts)),
                    where=context_counts > 0,
                )
                arrays[f"backoffs{depth - 1}"] = quantise(backoffs)
            arrays[f"probabilities{depth}"] = quantise(
                (node_counts - DISCOUNT) / context_counts[context]
            )
        write_arrays(self._file(shard), arrays)
        return successor_counts

    def open(self, shard: int) -> SearchFn:
        arrays = read_arrays(self._file(shard))
        levels = [_Level(arrays, depth) for depth in range(self.order)]

        def search(keys: np.ndarray) -> np.ndarray:
            codes = np.full((self.value_fields, keys.shape[1]), ZERO)
            query_idx = np.arange(keys.shape[1])
            node = np.zeros(keys.shape[1], np.int64)
            for depth, level in enumerate(levels):
                node, found = level.find(node, keys[depth][query_idx])
                query_idx = query_idx.compress(found)
                node = node.compress(found)
                if depth > 0:
                    backoff = (
                        arrays[f"backoffs{depth}"][node].astype(np.int64)
                        if depth < self.order - 1
                        else 0
                    )
                    codes[depth - 1][query_idx] = (
                        backoff << 8 | arrays[f"probabilities{depth}"][node]
                    )
            return codes

        return search

    def paths(self) -> list[str]:
        return [self._file(shard) for shard in range(self.shards)]

    def _file(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:06d}.arrow"


def _encode_level(
    depth: int, pointers: np.ndarray, context: np.ndarray, word: np.ndarray
) -> dict[str, np.ndarray]:
    gaps = np.where(run_start_mask(context), word, np.diff(word, prepend=0))
    return encode_sequence(f"pointers{depth}", pointers) | encode_sequence(
        f"words{depth}", lengths_to_offsets(gaps)
    )


class _Level:
    """A single trie level. The word sequence has a leading zero, so node n is stored at index n + 1."""

    def __init__(self, arrays: Mapping[str, np.ndarray], depth: int):
        self._pointers = EliasFano(arrays, f"pointers{depth}")
        self._words = EliasFano(arrays, f"words{depth}")

    def find(
        self, context: np.ndarray, word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node for each (context, word) pair and whether it exists. Consecutive duplicates share a lookup."""
        (context, word), pair_idx = _deduplicate_consecutive(context, word)
        (context,), context_idx = _deduplicate_consecutive(context)
        start, end = self._pointers.with_next(context)
        idx, is_match = self._words.successor(self._words[start][context_idx] + word)
        return (
            idx[pair_idx] - 1,
            (is_match & (idx > start[context_idx]) & (idx <= end[context_idx]))[
                pair_idx
            ],
        )


def _deduplicate_consecutive(
    *columns: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Drop consecutive duplicate rows. Return the deduplicated columns and each input row's index into them."""
    is_run_start = run_start_mask(*columns)
    return [column.compress(is_run_start) for column in columns], np.cumsum(
        is_run_start
    ) - 1
