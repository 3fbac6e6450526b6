"""Test tokenization, hashing, span merging and record packing against plain Python references."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import KeySet, merge_spans, mix64, sorted_distinct
from duebook.llm.exchange import unpack_records, pack_records
from duebook.llm.words import Words, split_batches
from tests.llm.support import split_words, windows

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(st.none() | st.text("aAé \n\x00 ", max_size=40), max_size=6)


@hypothesis_settings
@given(texts, st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(batch, size):
    words = Words(pa.array(["not in the slice", *batch], pa.string())[1:], lower=True)
    expected = [
        window
        for text in batch
        for window in windows(split_words(text, lower=True), size)
    ]
    hashes = words.shingles(size)[1].tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


@hypothesis_settings
@given(texts, st.integers(1, 30))
def test_split_batches_preserves_rows(batch, limit):
    rows = pa.record_batch({"text": pa.array(batch, pa.string())})
    assert [
        text
        for chunk in split_batches([rows], limit)
        for text in chunk["text"].to_pylist()
    ] == batch


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((doc_id, end) in covered for doc_id, _, end in merged)


def test_packed_records_round_trip_per_bucket():
    records = np.stack([mix64(np.arange(1000)), np.arange(1000) - 500])
    packed = pack_records(np.arange(1000) % 7, records)
    assert all(
        (unpack_records(packed.slice(bucket, 1), 2) == records[:, bucket::7]).all()
        for bucket in range(7)
    )


def test_sorted_distinct_handles_composite_key_overflow():
    keys = np.random.default_rng(0).integers(0, 3, (4, 500)) << 38
    distinct, inverse = sorted_distinct(keys)
    assert (distinct == np.unique(keys, axis=1)).all() and (
        distinct[:, inverse] == keys
    ).all()


def test_key_set_finds_only_members():
    hashes = mix64(np.arange(3000))
    assert KeySet(hashes[::3]).find(hashes)[0].tolist() == list(range(0, 3000, 3))
    assert not len(KeySet(hashes[:0]).find(hashes)[0])


@pytest.mark.parametrize("bits", [(62,), (0, 0), (22, 22, 22), (62, 1, 62, 40)])
@pytest.mark.parametrize("n_keys", [0, 1, 1024, 5000])
def test_sorted_distinct_distinguishes_keys_differing_only_in_low_bits(bits, n_keys):
    rng = np.random.default_rng(0)
    keys = np.stack(
        [rng.choice([0, 1, 2, -1, -2, -3], n_keys) & (1 << width) - 1 for width in bits]
    )
    distinct, inverse = sorted_distinct(keys)
    assert list(map(tuple, distinct.T)) == sorted(set(map(tuple, keys.T)))
    assert np.array_equal(distinct[:, inverse], keys)
