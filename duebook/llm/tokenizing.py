"""Shared utilities for byte-level tokenizers: rank files, pre-tokenization and cached encoding."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from duebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    top_bits,
)
from duebook.llm.words import byte_class, hash_spans

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokens, each encoded independently: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPACE = byte_class(rb"[\x20\x09-\x0D]")
LETTER = byte_class(rb"[A-Za-z]")
NON_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")
# Matches the second-to-last byte of every non-ASCII whitespace character.
MULTIBYTE_SPACE_MARKER = byte_class(rb"[\x80\x81\x9A\xC2]")


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from a `.tiktoken` file, by default the multilingual one in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{file} is no byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8, which Spark strings may contain, replaced by U+FFFD."""
    return make_valid_utf8("text").alias("text")


def chunk_bounds(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of pre-token boundaries detectable from a three-byte window.

    `SPLIT_PATTERN` splits each chunk the same way in isolation as in context. Most chunks are a single pre-token.
    """
    class_masks = map(
        data.translate, (SPACE, LETTER, NON_LETTER, MULTIBYTE_SPACE_MARKER)
    )
    is_space, is_letter, is_non_letter, is_space_marker = (
        np.frombuffer(mask, bool) for mask in class_masks
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_space[2:] > (is_space[1:-1] | is_space_marker[:-2])) | (
        is_non_letter[2:] & is_letter[1:-1]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Encodes batches of texts, calling `encode_chunks` only on cache misses.

    `encode_chunks` returns the concatenated token ids and the token count of each chunk. Chunks are
    cached by 64-bit hash in a linear-probing hash table that is cleared when full.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        table_bits: int = 21,
    ):
        self._encode_chunks = encode_chunks
        self._least_bits = table_bits
        self._forget(table_bits)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. A null text has no tokens."""
        starts, lengths, offsets = self._look_up(texts)
        return self._ids[concat_ranges(starts, lengths)], segment_sums(lengths, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return segment_sums(*self._look_up(texts)[1:])

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode uncached chunks, then return each chunk's start and length in `_ids` and each text's chunk offset."""
        byte_array, text_offsets = flatten_bytes(texts)
        bounds = chunk_bounds(data := byte_array.tobytes(), text_offsets)
        slots = self._slots(hash_spans(data, bounds[:-1], bounds[1:]) | 1)
        cache_misses = np.flatnonzero(self._spans[slots, 1] == 0)
        if len(cache_misses):
            new_slots, first_indices = np.unique(slots[cache_misses], return_index=True)
            chunks = (
                to_binary_array(bounds, byte_array)
                .view(pa.string())
                .take(cache_misses[first_indices])
            )
            token_ids, lengths = self._encode_chunks(
                chunks.to_numpy(zero_copy_only=False).tolist()
            )
            self._spans[new_slots] = np.column_stack(
                [len(self._ids) + lengths_to_offsets(lengths)[:-1], lengths]
            )
            self._ids, self._filled = np.append(
                self._ids, token_ids.astype("<u4")
            ), self._filled + len(new_slots)
        return *self._spans.take(slots, axis=0).T, np.searchsorted(bounds, text_offsets)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the table slot of each hash, inserting new hashes into free slots. Hashes must be non-zero."""
        if self._filled + len(hashes) > 0.9 * len(self._hashes) or len(
            self._ids
        ) > 4 * len(self._hashes):
            self._forget(max(self._least_bits, len(hashes).bit_length() + 1))
        slots = top_bits(hashes, self._bits)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending):
            to_insert = pending[self._hashes[slots[pending]] == 0]
            self._hashes[slots[to_insert]] = hashes[to_insert]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = (slots[pending] + 1) & len(self._hashes) - 1
        return slots

    def _forget(self, bits: int) -> None:
        self._bits, self._filled, self._ids = bits, 0, np.empty(0, "<u4")
        self._hashes, self._spans = np.zeros(1 << bits, np.int64), np.zeros(
            (1 << bits, 2), np.int32
        )
