from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from duebook.llm.arrays import mix64
from duebook.llm.recompression import window_anchors
from duebook.llm.repeated_passages import (
    cut_repeated_passages,
    passage_removal_digests,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_matches_sql,
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    generate_text,
    split_words,
    windows,
    with_dummy_columns,
)


def brute_force(docs: list, size: int) -> Counter:
    window_counts = Counter(
        window for _, text in docs for window in windows(split_words(text), size)
    )
    expected = Counter()
    for doc_id, text in docs:
        words = split_words(text)
        removed_positions = {
            start + n
            for start, window in enumerate(windows(words, size))
            if window_counts[window] > 1
            for n in range(size)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected[
            doc_id,
            len(words),
            len(removed_positions),
            None if text is None else kept_text,
        ] += 1
    return expected


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("size", [1, 4, 12, 35])
def test_identical_windows_share_anchor_regardless_of_context(alphabet, size):
    rng = np.random.default_rng(size)
    passages = [
        np.tile(rng.integers(alphabet, size=length), 60 // length)
        for length in (1, 2, 5, 40, 50, 60)
    ]
    fragments = [
        passages[n][rng.integers(9) : -rng.integers(1, 9)]
        for n in rng.integers(6, size=300)
    ]
    word_hashes = mix64(np.concatenate(fragments))
    fingerprints, anchor_indices = window_anchors(word_hashes, size)
    anchors_by_window = defaultdict(set)
    for start, window in enumerate(windows(word_hashes.tolist(), size)):
        anchors_by_window[window].add(fingerprints[anchor_indices[start]])
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_anchors_are_sparse_and_rarely_collide():
    fingerprints, anchor_indices = window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 50_000)), 35
    )
    unique_indices = np.unique(anchor_indices[:-34])
    assert len(unique_indices) < 50_000 / 6
    assert len(np.unique(fingerprints[unique_indices])) > 0.9 * len(unique_indices)


@pytest.mark.parametrize("size", [3, 35])
def test_removal_matches_brute_force(at_scale, size):
    shared_passage_docs = [
        (
            100 + n,
            f"{generate_text(10 + n, n)} {generate_text(9, length)}\n{generate_text(50 + n, 20)}",
        )
        for n, length in enumerate([34, 35, 36, 80, 80])
    ]
    self_repeating_doc = (200, f"{generate_text(7, 40)} between {generate_text(7, 40)}")
    small_vocabulary_docs = [
        (300 + n, generate_text(n, 300, vocabulary=2)) for n in range(5)
    ]
    docs = [
        *generate_edge_case_documents(),
        *shared_passage_docs,
        self_repeating_doc,
        *small_vocabulary_docs,
    ]
    result = remove_repeated_passages(
        create_df(at_scale, docs), size, keep_layout=False
    )
    assert to_row_counts(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    ) == brute_force(docs, size)


def test_preserves_whitespace_and_other_columns(spark):
    rows = [(1, " a\tb\nx y z\nc  d\n"), (2, "x y  z"), (3, None)]
    docs = with_dummy_columns(create_df(spark, rows), "key", "Spans", "removed")
    assert to_row_counts(cut_repeated_passages(docs, window=3)) == Counter(
        (doc_id, text, "key", "Spans", "removed")
        for doc_id, text in [(1, " a\tb\nc  d\n"), (2, ""), (3, None)]
    )
    assert remove_repeated_passages(docs, window=3).filter(
        "doc_id = 1"
    ).first().removed == [(2, 5)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_digests_match_reference_sql(spark, sample):
    assert_matches_sql(
        passage_removal_digests(spark, sample), "passage_removal_digests", sample
    )
