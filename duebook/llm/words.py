"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    slice_by_size,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)

# Limit the text per batch so that a task's arrays fit in the CPU cache.
BATCH_BYTES = 1 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds at most `limit` bytes of `column`, plus one extra row."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), limit
        ):
            yield batch[row_slice]


class Words:
    """The words (maximal runs of `word_class` bytes) in `texts`, indexed across the batch. A null text has none.

    `starts` and `ends` are byte offsets into `data`; row r has the word indices `offsets[r]:offsets[r + 1]`.
    `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_class: bytes = NON_SPACE, lower: bool = False
    ):
        data, self.text_offsets = flatten_bytes(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        is_word_byte = self.bytes_in(word_class)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word."""
        return lengths_to_segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def bytes_in(self, class_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that belong to the given `byte_class`."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every `size`-word window that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every `size`-word shingle within each text."""
        starts = self.window_starts(size)
        return starts, window_hashes(self.hashes, size)[starts]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of `data`, processing eight bytes at a time."""
    int64_view = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (int64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = concat_ranges(1, n_extra_chunks) << 3
    chunks = (
        int64_view[starts[span_indices] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + mix64(chunk_offsets)), lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes
