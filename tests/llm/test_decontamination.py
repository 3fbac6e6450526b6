from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join

from duebook.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    mark_contamination,
)
from duebook.llm.prefix_join import Windows, words_of
from tests.llm.support import (
    BENCHMARK_SCHEMA,
    assert_matches_sql,
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    generate_text,
    split_words,
    windows,
    with_dummy_columns,
)

BENCHMARK_ITEMS = [
    (9, generate_text(20, 30)),
    (10, generate_text(20, 14)),
    (10, generate_text(20, 14)),
    (11, "Tick, tock!"),
    (12, "ONE"),
    (13, "ha " * 15),
    (14, generate_text(21, 12)),
    (None, generate_text(3, 13)),
    (15, None),
    (16, "?!"),
]


def split_normalised_words(text: str | None) -> list[str]:
    return split_words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(docs: list, items: list) -> Counter:
    item_ids_by_window = defaultdict(set)
    expected = Counter()
    for item_id, text in items:
        for window in windows(
            words := split_normalised_words(text), min(13, len(words)) or 1
        ):
            item_ids_by_window[window].add(item_id)
    for doc_id, text in docs:
        words = split_normalised_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_window)):
            for start, window in enumerate(windows(words, size)):
                if window in item_ids_by_window:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        item_ids_csv = ",".join(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(words),
            len(matched_positions),
            item_ids_csv,
            20 * len(matched_positions) >= max(len(words), 1),
        ] += 1
    return expected


@pytest.mark.parametrize(
    ("items", "block_bytes"),
    [(BENCHMARK_ITEMS, 1 << 20), (BENCHMARK_ITEMS, 300), ([], 1 << 20)],
)
def test_contamination_matches_brute_force_across_block_sizes(
    spark, items, block_bytes
):
    item_words = generate_text(20, 30).split()
    docs = [
        *generate_edge_case_documents(),
        (30, " ".join(item_words[:6])),
        (31, " ".join(item_words[6:18])),
        (32, f"{generate_text(22, 247)} {'_'.join(item_words[17:]).upper()}"),
        (33, f"{' '.join(item_words[17:])} {generate_text(22, 248)}"),
        (
            34,
            " ".join(
                [*item_words[:14], "other", *item_words[15:], generate_text(21, 12)]
            ),
        ),
        (34, " ".join(reversed(item_words))),
    ]
    marked_df = mark_contamination(
        create_df(spark, docs),
        create_df(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    item_ids_csv = array_join("item_ids", ",")
    assert to_row_counts(
        marked_df, "doc_id", "n_words", "n_hit", item_ids_csv, "contaminated"
    ) == brute_force(docs, items)


def test_window_uses_rarest_shingle_as_join_key():
    item_windows = Windows(
        pa.table({"item_id": ["1"], "text": ["it is a rare bird it is a"]}), 13
    )
    _, shingle_ids = item_windows.shingles_in(
        words_of(pa.array(["it is a rare", "rare bird it is a"]))
    )
    assert item_windows.rarest_shingles(
        np.bincount(shingle_ids, minlength=len(item_windows.shingles.keys))
    )[1].tolist() == [2]


@pytest.mark.parametrize("rows", [[], [(1, "tick tock"), (2, "clean"), (3, None)]])
def test_preserves_clean_documents_and_their_columns(spark, rows):
    docs = with_dummy_columns(create_df(spark, rows), "contaminated", "key", "item_id")
    benchmark = with_dummy_columns(
        create_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA), "doc_id", "start"
    )
    assert to_row_counts(drop_contaminated(docs, benchmark)) == to_row_counts(
        docs.filter("doc_id > 1")
    )


def test_overlap_matches_reference_sql(spark, sample):
    assert_matches_sql(benchmark_overlap(spark, sample), "benchmark_overlap", sample)
