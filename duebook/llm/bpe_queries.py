"""Byte-level BPE implemented as DuckDB queries over the rows of one Spark task.

Each pre-tokenized piece starts as one row per byte. Each iteration of a recursive CTE joins the rows
to the merge table and merges every piece's leftmost lowest-ranked pair, until no mergeable pair
remains. Decoding joins ids to their bytes and aggregates them in order.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from duebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    slice_by_size,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from duebook.llm.tokenizing import SPLIT_PATTERN, TextEncoder

# Each row also stores the next token, which avoids a window function or positional self-join per iteration.
MERGE_UNTIL_FIXPOINT_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, position, token, next_token, false AS done FROM letters
    UNION ALL
    SELECT piece, if(position > place, position - 1, position),
        if(position = place + 1, merged, token), if(position = place - 1, merged, next_token), place IS NULL
    FROM state LEFT JOIN (
        SELECT piece, (choice >> 16)::INTEGER AS merged, (choice & 65535)::INTEGER AS place
        FROM (
            SELECT piece, min(rank * 65536 + position) AS choice
            FROM state JOIN merges USING (token, next_token) WHERE NOT done GROUP BY piece
        )
    ) USING (piece)
    WHERE NOT done AND position IS DISTINCT FROM place
)
SELECT piece, position, token FROM state WHERE done
"""
DECODE_SQL = """
SELECT text, count(*) AS n_tokens, list(bytes ORDER BY position) AS parts
FROM ids JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""
ROWS_PER_QUERY = 1 << 18
# The query runs one iteration per merge, so it takes quadratic time. Longer pieces use an equivalent heap-based merge.
MAX_SQL_PIECE_BYTES = 256


class BpeQueries:
    """A tiktoken-compatible encoder and decoder for `ranks`, backed by a private, single-threaded, in-memory database."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._vocabulary = pa.table(
            {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(self._vocabulary).create("vocabulary")
        self._database.from_arrow(build_merge_table(ranks)).create("merges")
        self._encoder = TextEncoder(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return self._encoder.encode(texts)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        """Decode concatenated `ids` into the bytes of each text, given the per-text token `counts`."""
        text_ids = lengths_to_segment_ids(counts)
        sizes = np.zeros(len(counts), np.int64)
        decoded_chunks = [np.empty(0, np.uint8)]
        for start in range(0, len(ids), ROWS_PER_QUERY):
            position = np.arange(
                start, min(start + ROWS_PER_QUERY, len(ids)), dtype=np.int32
            )
            columns = {
                "text": text_ids[position],
                "position": position,
                "token": ids[position].astype(np.int32),
            }
            result = self._query(DECODE_SQL, "ids", columns)
            if result["n_tokens"].to_numpy().sum() != len(position):
                raise ValueError("some ids are not in the vocabulary")
            data, offsets = flatten_bytes(result["parts"].combine_chunks().flatten())
            sizes[result["text"].to_numpy()] += np.diff(
                offsets[lengths_to_offsets(result["n_tokens"].to_numpy())]
            )
            decoded_chunks.append(data)
        return to_binary_array(
            lengths_to_offsets(sizes), np.concatenate(decoded_chunks)
        )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces_by_chunk = list(map(self._split, chunks))
        pieces = pa.array(list(chain.from_iterable(pieces_by_chunk)), pa.string()).cast(
            pa.binary()
        )
        piece_ids, position, token = self._token_rows(pieces)
        lengths = np.bincount(piece_ids, minlength=len(pieces))
        ids = np.empty_like(token)
        ids[lengths_to_offsets(lengths)[piece_ids] + position] = token
        return ids, segment_sums(
            lengths, lengths_to_offsets(list(map(len, pieces_by_chunk)))
        )

    def _token_rows(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Return the piece index, position and id of every token. Pieces already in the vocabulary are not split."""
        sizes = pc.binary_length(pieces).to_numpy()
        vocab_ids = (
            self._vocabulary["token"]
            .take(pc.index_in(pieces, self._vocabulary["bytes"]))
            .fill_null(-1)
            .to_numpy()
        )
        matched_piece_ids = np.flatnonzero(vocab_ids >= 0)
        token_batches = [
            [
                matched_piece_ids,
                np.zeros_like(matched_piece_ids),
                vocab_ids[matched_piece_ids],
            ]
        ]
        short_piece_ids = np.flatnonzero(
            (vocab_ids < 0) & (sizes <= MAX_SQL_PIECE_BYTES)
        )
        for batch_slice in slice_by_size(sizes[short_piece_ids], ROWS_PER_QUERY):
            result = self._query(
                MERGE_UNTIL_FIXPOINT_SQL,
                "letters",
                self._letters(pieces, short_piece_ids[batch_slice]),
            )
            token_batches.append([column.to_numpy() for column in result.columns])
        for piece_id in np.flatnonzero((vocab_ids < 0) & (sizes > MAX_SQL_PIECE_BYTES)):
            tokens = _merge_long_piece(pieces[piece_id].as_py(), self._ranks)
            token_batches.append(
                [np.full(len(tokens), piece_id), np.arange(len(tokens)), tokens]
            )
        return np.hstack(token_batches)

    def _letters(
        self, pieces: pa.BinaryArray, indices: np.ndarray
    ) -> dict[str, np.ndarray]:
        data, offsets = flatten_bytes(pieces.take(indices))
        token = self._byte_tokens[data]
        sizes = np.diff(offsets)
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        piece_ids = np.repeat(indices, sizes).astype(np.int32)
        position = concat_ranges(0, sizes).astype(np.int32)
        return {
            "piece": piece_ids,
            "position": position,
            "token": token,
            "next_token": next_token,
        }

    def _query(
        self, statement: str, view_name: str, columns: dict[str, np.ndarray]
    ) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return self._database.sql(statement).to_arrow_table()


def build_merge_table(ranks: Mapping[bytes, int]) -> pa.Table:
    """Build a table of all token pairs that concatenate to another token, whose id is the merge `rank`."""
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    token, next_token, rank = np.array(merges, np.int32).reshape(-1, 3).T
    return pa.table(
        {"token": token, "next_token": next_token, "rank": rank.astype(np.int64)}
    )


def _merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges with a min-heap. `ends` maps each token's start offset to its end, or to 0 once merged away."""
    ends = list(range(1, len(piece) + 1))
    previous_starts = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and ends[start] < len(piece):
            middle, end = ends[start], ends[ends[start]]
            if (rank := ranks.get(piece[start:end])) is not None:
                heappush(heap, (rank, start, middle, end))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], previous_starts[end] = end, 0, start
            push_candidate(previous_starts[start])
            push_candidate(start)
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]
