"""Remove passages that occur more than once in a corpus, using recompression to find candidates.

1. Find candidates: each window is assigned a high-level interior symbol as its anchor (`recompression`).
   Only anchors are shuffled, about one per seven words. A window whose anchor occurs only once is unique.
2. Verify: the windows around shared anchors are hashed in full and shuffled by that fingerprint.
3. Remove: the repeated windows are joined back to their documents as word spans.

Each task deduplicates its own records by fingerprint before the shuffle, so even a passage found in
a third of all documents does not become a hot key. Fingerprints are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2

from duebook.functions.names import unique_column_name
from duebook.llm.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_span_lists,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    duplicate_masks,
    run_start_mask,
    segment_sums,
    build_span_lists,
    window_hashes,
)
from duebook.llm.corpus import (
    ROW_KEY_TYPE,
    SPANS_TYPE,
    Batches,
    with_batch_columns,
    apply_preserving_columns,
    parts_for,
    read_table,
    row_key,
)
from duebook.llm.exchange import (
    PACKED_SCHEMA,
    hash_to_bucket,
    unpack_records,
    buffer_records,
    pack_records,
)
from duebook.llm.recompression import window_anchors
from duebook.llm.words import NON_SPACE, Words, hash_spans, split_batches

# About a million words per bucket, and therefore at most that many records.
BYTES_PER_BUCKET = 4 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, keep_layout: bool = True
) -> DataFrame:
    """Remove from each `text` every run of `window` consecutive words that also occurs at another position.

    Words are delimited by ASCII whitespace and compared without normalization. All occurrences are removed,
    even within one document, so duplicate rows lose every word unless they are shorter than a window.
    Adds or replaces `n_words`, `n_removed`, `removed` (zero-based, end-exclusive word spans) and
    `kept_text`. With `keep_layout`, the whitespace around the remaining words is preserved; otherwise
    they are joined by single spaces. A null text has no words and stays null.
    Null or duplicate ids do not affect the result. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    keyed_df = docs.withColumn(key_col, row_key())
    buckets = parts_for(docs, BYTES_PER_BUCKET)
    candidate_spans_df = _find_repeated_spans(
        keyed_df.select(key_col, "text"),
        partial(_anchor_records, key=key_col, window=window),
        buckets,
    )
    # Both joins keep all document columns so that Spark can reuse a single shuffle.
    candidates_df = keyed_df.join(candidate_spans_df.toDF(key_col, spans_col), key_col)
    verified_spans_df = _find_repeated_spans(
        candidates_df,
        partial(_window_records, key=key_col, spans=spans_col, window=window),
        buckets,
    )
    cleaned_df = with_batch_columns(
        keyed_df.join(verified_spans_df.toDF(key_col, spans_col), key_col, "left"),
        partial(_remove_spans, window=window, keep_layout=keep_layout),
        f"n_words long, n_removed long, removed {SPANS_TYPE}, kept_text string",
        text=col("text"),
        spans=col(spans_col),
    )
    return cleaned_df.drop(key_col, spans_col)


def cut_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Replace `text` with the `kept_text` from `remove_repeated_passages`, preserving all input rows and columns."""
    kept_text = col("kept_text")
    return apply_preserving_columns(
        docs,
        lambda rows: remove_repeated_passages(rows, window).withColumn(
            "text", kept_text
        ),
    )


def passage_removal_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per document, the number of words in repeated passages of 35+ words and a digest of the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, window=35, keep_layout=False).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256"),
    )


def _find_repeated_spans(
    texts_df: DataFrame,
    records_of: Callable[[pa.RecordBatch], np.ndarray],
    buckets: int,
) -> DataFrame:
    """Return, per document, the spans of `(fingerprint, id, hash, start, length)` records with a duplicate fingerprint."""
    by_fingerprint_df = texts_df.mapInArrow(
        partial(_partition_records, records_of=records_of, buckets=buckets),
        PACKED_SCHEMA,
    )
    by_document_df = by_fingerprint_df.groupBy("bucket").applyInArrow(
        lambda rows: _route_repeated_spans(rows, buckets), PACKED_SCHEMA
    )
    return by_document_df.groupBy("bucket").applyInArrow(
        _collect_spans, f"key {ROW_KEY_TYPE}, spans {SPANS_TYPE}"
    )


def _anchor_records(batch: pa.RecordBatch, key: str, window: int) -> np.ndarray:
    """Build one record per anchor, spanning from the first to the last window assigned to it."""
    words = Words(batch["text"])
    starts = words.window_starts(window)
    if not len(starts):
        return np.empty((5, 0), np.int64)
    fingerprints, anchors = window_anchors(words.hashes, window)
    run_starts = np.flatnonzero(run_start_mask(anchors[starts]))
    reversed_run_ends = np.append(run_starts[1:], len(starts))[::-1] - 1
    unique_anchors, first = np.unique(anchors[starts[run_starts]], return_index=True)
    _, last = np.unique(anchors[starts[reversed_run_ends]], return_index=True)
    first = starts[run_starts[first]]
    last = starts[reversed_run_ends[last]]
    row = words.rows[first]
    return _build_records(
        batch[key],
        fingerprints[unique_anchors],
        row,
        first - words.offsets[row],
        last - first + 1,
    )


def _window_records(
    batch: pa.RecordBatch, key: str, spans: str, window: int
) -> np.ndarray:
    """Build one record for each window that starts within the candidate `spans`."""
    words = Words(batch["text"])
    row, start, end = flatten_span_lists(batch[spans])
    n_windows = end - start
    word_indices = concat_ranges(words.offsets[row] + start, n_windows + window - 1)
    fingerprints = window_hashes(
        hash_spans(words.data, words.starts[word_indices], words.ends[word_indices]),
        window,
    )
    fingerprints = fingerprints[
        concat_ranges(lengths_to_offsets(n_windows + window - 1)[:-1], n_windows)
    ]
    return _build_records(
        batch[key],
        fingerprints,
        np.repeat(row, n_windows),
        concat_ranges(start, n_windows),
        np.ones_like(fingerprints),
    )


def _build_records(
    keys: pa.StructArray,
    fingerprints: np.ndarray,
    row: np.ndarray,
    *span_fields: np.ndarray,
) -> np.ndarray:
    return np.stack(
        [
            fingerprints,
            *(field.to_numpy()[row] for field in keys.flatten()),
            *span_fields,
        ]
    )


def _partition_records(
    batches: Batches, records_of: Callable[[pa.RecordBatch], np.ndarray], buckets: int
) -> Batches:
    """Deduplicate and bucket records by fingerprint. Spans already known to repeat get the sentinel fingerprint 0."""
    for records in buffer_records(map(records_of, split_batches(batches))):
        is_repeated, is_representative = duplicate_masks(records[0])
        distinct_records = records[:, is_representative]
        repeated_spans = _merge_document_spans(records[1:, is_repeated])
        partition_keys = np.concatenate(
            [distinct_records[0], combine_hashes(repeated_spans[1], repeated_spans[0])]
        )
        yield pack_records(
            hash_to_bucket(partition_keys, buckets),
            np.hstack([distinct_records, np.pad(repeated_spans, ((1, 0), (0, 0)))]),
        )


def _route_repeated_spans(rows: pa.Table, buckets: int) -> pa.Table:
    records = unpack_records(rows, 5)
    spans = records[1:, duplicate_masks(records[0])[0] | (records[0] == 0)]
    return pa.table(
        pack_records(hash_to_bucket(combine_hashes(spans[1], spans[0]), buckets), spans)
    )


def _collect_spans(rows: pa.Table) -> pa.Table:
    doc_id, doc_hash, start, length = _merge_document_spans(unpack_records(rows, 4))
    doc_offsets = np.flatnonzero(run_start_mask(doc_id, doc_hash))
    key = pa.StructArray.from_arrays(
        [doc_id[doc_offsets], doc_hash[doc_offsets]], ["id", "hash"]
    )
    return pa.table(
        {
            "key": key,
            "spans": build_span_lists(
                np.diff(doc_offsets, append=len(start)), start, start + length
            ),
        }
    )


def _merge_document_spans(spans: np.ndarray) -> np.ndarray:
    """Sort `(id, hash, start, length)` spans and merge overlapping or adjacent ones within each document."""
    doc_id, doc_hash, start, length = spans
    _, first_indices, doc_indices = np.unique(
        combine_hashes(doc_hash, doc_id), return_index=True, return_inverse=True
    )
    doc_indices, start, end = merge_spans(doc_indices, start, start + length)
    return np.stack(
        [
            doc_id[first_indices[doc_indices]],
            doc_hash[first_indices[doc_indices]],
            start,
            end - start,
        ]
    )


def _remove_spans(batches: Batches, window: int, keep_layout: bool) -> Batches:
    for batch in batches:
        words = Words(batch["text"])
        row, start, end = flatten_span_lists(batch["spans"])
        row, start, end = merge_spans(row, start, end + window - 1)
        keep_mask = np.ones(len(words.starts), bool)
        keep_mask[concat_ranges(words.offsets[row] + start, end - start)] = False
        text = _rebuild_texts(words, keep_mask, keep_layout)
        yield pa.record_batch(
            {
                "n_words": words.counts,
                "n_removed": segment_sums(~keep_mask, words.offsets),
                "removed": build_span_lists(
                    np.bincount(row, minlength=len(batch)), start, end
                ),
                "kept_text": pc.if_else(batch["text"].is_valid(), text, None),
            }
        )


def _rebuild_texts(words: Words, keep_mask: np.ndarray, keep_layout: bool) -> pa.Array:
    """Rebuild each text from the words selected by `keep_mask`."""
    data = np.frombuffer(words.data, np.uint8).copy()
    removed = np.flatnonzero(~keep_mask)
    next_word_starts = np.append(words.starts[1:], len(data))[removed]
    # Remove each word together with its trailing whitespace.
    lengths = (
        np.minimum(next_word_starts, words.text_offsets[words.rows[removed] + 1])
        - words.starts[removed]
    )
    byte_mask = (
        np.ones(len(data), bool) if keep_layout else words.bytes_in(NON_SPACE).copy()
    )
    byte_mask[concat_ranges(words.starts[removed], lengths)] = False
    if not keep_layout:
        rows = words.rows[keep_mask]
        separator_offsets = words.ends[keep_mask][:-1][rows[:-1] == rows[1:]]
        data[separator_offsets], byte_mask[separator_offsets] = ord(" "), True
    return to_binary_array(
        lengths_to_offsets(segment_sums(byte_mask, words.text_offsets)), data[byte_mask]
    ).view(pa.string())
