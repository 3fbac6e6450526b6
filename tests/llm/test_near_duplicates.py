from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.llm import minhash
from duebook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
    near_duplicate_groups,
)
from tests.llm.support import (
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    generate_text,
    split_words,
    windows,
    with_dummy_columns,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def brute_force(docs: list, shingle_size: int) -> Counter:
    word_lists = [split_words(text, lower=True) for _, text in docs]
    shingle_sets = [
        set(windows(words, min(shingle_size, len(words)))) if words else set()
        for words in word_lists
    ]
    components = list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        min_size, max_size = sorted([len(shingle_sets[a]), len(shingle_sets[b])])
        if 5 * min_size >= 4 * max_size > 0 and 9 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= 4 * (min_size + max_size):
            components = [
                components[a] if component == components[b] else component
                for component in components
            ]
    expected = Counter()
    for (doc_id, _), shingles, component in zip(docs, shingle_sets, components):
        min_doc_id = min(
            (
                n
                for (n, _), other in zip(docs, components)
                if other == component and n is not None
            ),
            default=None,
        )
        expected[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1
    return expected


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    base_text = generate_text(0, 2000)
    shingles, sizes = minhash.shingle_sets(
        pa.array([apply_random_edits(base_text, n, n) for n in range(110)]), 2
    )
    shingle_sets = [
        set(part.tolist()) for part in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    exact_jaccard = np.array(
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ]
    )
    sketches = minhash.odd_sketches(minhash.min_hashes(shingles, sizes))
    hamming_distances = minhash.differing_bits(sketches[:1], sketches)
    assert (
        np.abs(minhash.estimated_similarity(hamming_distances) - exact_jaccard).mean()
        < 0.02
    )
    assert (
        hamming_distances.max() <= minhash.LshParams.for_threshold(0.8).differing_bits
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    words = [f"w{n}" for n in range(101)]
    docs = [
        (1, " ".join(words)),
        (2, " ".join(words[:81]).upper()),
        (3, " ".join(words[21:])),
    ]
    result = near_duplicate_groups(create_df(spark, docs), shingle_size=2)
    assert to_row_counts(result, *RESULT_COLUMNS) == Counter(
        [(1, 100, 1, True), (2, 80, 1, False), (3, 79, 3, True)]
    )


@pytest.mark.parametrize("block_size", [2000, 6])
def test_groups_match_brute_force_across_block_sizes(spark, block_size):
    cluster_docs = [
        (100 + n, apply_random_edits(generate_text(5, 100), n, n % 5))
        for n in range(150)
    ]
    chain_words = generate_text(6, 500).split()
    chain_docs = [
        (900 - n, " ".join(chain_words[8 * n : 8 * n + 100])) for n in range(50)
    ]
    docs = [
        *generate_edge_case_documents(),
        *cluster_docs,
        *chain_docs,
        (20, "one"),
        (21, generate_text(1, 60)),
        (22, "a b"),
        (23, "b a"),
    ]
    result = near_duplicate_groups(create_df(spark, docs), block_size=block_size)
    assert to_row_counts(result, *RESULT_COLUMNS) == brute_force(docs, 5)


def test_keeps_one_row_per_group_and_preserves_columns(at_scale):
    rows = [
        (3, generate_text(1, 200)),
        (2, apply_random_edits(generate_text(1, 200), 0, 1)),
        (5, "twice"),
        (5, "twice"),
        (6, None),
        (7, None),
    ]
    docs = with_dummy_columns(create_df(at_scale, rows), "key", "kept", "node")
    assert to_row_counts(drop_near_duplicates(docs).drop("text")) == Counter(
        (doc_id, "key", "kept", "node") for doc_id in (2, 5, 6, 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_df(spark, [])).collect() == []


def test_sample_components_match_brute_force(spark, sample):
    docs = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert to_row_counts(near_duplicate_components(spark, sample)) == brute_force(
        docs, 2
    )
