"""Encode and decode documents with byte-level BPE, running DuckDB in each task (see `bpe_queries`).

The binary `token_ids` column stores ids as little-endian unsigned 32-bit integers. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from duebook.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from duebook.llm.bpe_queries import BpeQueries
from duebook.llm.corpus import with_batch_columns, cache_per_worker, read_table
from duebook.llm.tokenizing import read_ranks, valid_utf8_text

ENCODED_SCHEMA = "n_tokens long, token_ids binary"
DECODED = "decoded binary"
BATCH_BYTES = 2 << 20


def encode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add `n_tokens` and `token_ids` for each full `text`, matching tiktoken without special tokens.

    Null and empty texts produce no ids. Rows are not deduplicated, and empty input gives empty output.
    Existing columns with the same names are replaced.
    """
    return _apply_bpe_step(
        docs, _encode_batch, ENCODED_SCHEMA, rank_file, text=valid_utf8_text()
    )


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add or replace `decoded`, the bytes decoded from `token_ids`. Nulls give empty bytes; unknown ids raise."""
    return _apply_bpe_step(
        encoded, _decode_batch, DECODED, rank_file, token_ids=col("token_ids")
    )


def encode_and_decode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Compute `decode(encode(docs))` in one Python process per task instead of two."""
    return _apply_bpe_step(
        docs,
        _encode_and_decode_batch,
        f"{ENCODED_SCHEMA}, {DECODED}",
        rank_file,
        text=valid_utf8_text(),
    )


def with_digests(decoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of the token ids and the decoded bytes."""
    return decoded.withColumns(
        {"ids_sha256": sha2("token_ids", 256), "decoded_sha256": sha2("decoded", 256)}
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    decoded = encode_and_decode(read_table(spark, sf_dir, "documents"))
    return with_digests(decoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def _apply_bpe_step(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, BpeQueries], pa.RecordBatch],
    schema: str,
    rank_file: str | None,
    **inputs: Column,
) -> DataFrame:
    queries = cache_per_worker(df.sparkSession, BpeQueries, read_ranks(rank_file))
    return with_batch_columns(
        df,
        lambda batches: (batch_fn(batch, queries()) for batch in batches),
        schema,
        BATCH_BYTES,
        **inputs,
    )


def _encode_batch(batch: pa.RecordBatch, queries: BpeQueries) -> pa.RecordBatch:
    ids, counts = queries.encode(batch["text"])
    return pa.record_batch(
        {
            "n_tokens": counts,
            "token_ids": to_binary_array(lengths_to_offsets(counts), ids),
        }
    )


def _decode_batch(batch: pa.RecordBatch, queries: BpeQueries) -> pa.RecordBatch:
    return pa.record_batch({"decoded": _decode_token_ids(batch["token_ids"], queries)})


def _encode_and_decode_batch(
    batch: pa.RecordBatch, queries: BpeQueries
) -> pa.RecordBatch:
    encoded = _encode_batch(batch, queries)
    return encoded.append_column(
        "decoded", _decode_token_ids(encoded["token_ids"], queries)
    )


def _decode_token_ids(token_ids: pa.Array, queries: BpeQueries) -> pa.Array:
    data, offsets = flatten_bytes(token_ids)
    if (offsets % 4).any():
        raise ValueError("token ids must be whole 32-bit integers")
    return queries.decode(data.view("<u4"), np.diff(offsets) // 4)
