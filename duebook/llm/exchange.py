"""Pack large numbers of small integer records into a few rows for efficient shuffling.

With one row per word, Spark's per-row overhead would exceed the size of the data. Instead, tasks call
`pack_records` to build one compressed row per bucket, Spark groups the rows by `bucket`, and the
receiving task calls `unpack_records`. The number of buckets scales with the input size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from duebook.llm.arrays import argsort_by_group, top_bits

PACKED_SCHEMA = "bucket long, n_records long, records binary"
MIN_BUFFERED_RECORDS = 1 << 19


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return top_bits(hashes, 31) * buckets >> 31


def buffer_records(
    chunks: Iterable[np.ndarray], limit: int = MIN_BUFFERED_RECORDS
) -> Iterator[np.ndarray]:
    """Concatenate `chunks` (one row per field) into batches of at least `limit` records. The last may be smaller."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= limit:
            batch = np.hstack(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.hstack(buffer)


def summed(records: np.ndarray) -> np.ndarray:
    """Group records by the first field and sum the remaining fields. The result is sorted by key."""
    keys, inverse = np.unique(records[0], return_inverse=True)
    return np.stack(
        [
            keys,
            *(np.bincount(inverse, counts).astype(np.int64) for counts in records[1:]),
        ]
    )


def pack_records(bucket_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
    """Compress `records`, a 64-bit array with one row per field, into one `PACKED_SCHEMA` row per bucket."""
    order, offsets = argsort_by_group(bucket_ids)
    starts = offsets[:-1]
    counts = np.diff(offsets)
    codec = pa.Codec("zstd")
    # Split values into byte planes so that the unused high-order bytes compress to almost nothing.
    planes = (
        records.take(order, axis=1)
        .view(np.uint8)
        .reshape(*records.shape, 8)
        .transpose(0, 2, 1)
    )
    packed = [
        codec.compress(planes[:, :, pos : pos + n].copy(), asbytes=True)
        for pos, n in zip(starts, counts)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]],
            "n_records": counts,
            "records": pa.array(packed, pa.binary()),
        }
    )


def unpack_records(table: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress `PACKED_SCHEMA` rows into an array of records with one row per field."""
    counts = table["n_records"].to_pylist()
    codec = pa.Codec("zstd")
    pos = 0
    planes = np.empty((num_fields, 8, sum(counts)), np.uint8)
    for n, packed in zip(counts, table["records"]):
        unpacked = codec.decompress(packed.as_buffer(), num_fields * 8 * n)
        planes[:, :, pos : pos + n] = np.frombuffer(unpacked, np.uint8).reshape(
            num_fields, 8, n
        )
        pos += n
    return np.stack(list(planes.transpose(1, 0, 2)), axis=2).view(np.int64)[:, :, 0]
