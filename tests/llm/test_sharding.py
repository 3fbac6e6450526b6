from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.llm.feistel import Permutation
from duebook.llm.sharding import (
    assign_shards,
    document_shards,
    slots_to_row_numbers,
    write_shards,
)
from tests.llm.support import (
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    with_dummy_columns,
)


def expected_shard_positions(n_rows: int, n_shards: int) -> Counter:
    return Counter(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=5)
    indices = np.arange(size)
    assert sorted(permutation.apply(indices)) == list(indices)
    assert (permutation.invert(permutation.apply(indices)) == indices).all()


def test_large_permutation_is_uncorrelated_with_input_and_across_seeds():
    indices = np.arange(10_000)
    first, second = (Permutation(3 * 10**12, seed).apply(indices) for seed in (1, 2))
    assert abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    with pytest.raises(ValueError):
        Permutation(10).apply([10])


def test_shard_slots_map_back_to_row_numbers(spark, tmp_path):
    sharded_df = assign_shards(
        create_df(spark, [(10 * n, "text") for n in range(103)]).repartition(5),
        shards=4,
        seed=9,
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard in range(4):
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(len(shard_table)))
        assert (
            shard_table["doc_id"].to_numpy()
            == 10
            * slots_to_row_numbers(shard, shard_table["slot"], 103, shards=4, seed=9)
        ).all()


def test_edge_case_and_duplicate_rows_get_unique_slots_independent_of_partitioning(
    spark,
):
    rows = generate_edge_case_documents() + [(9, "the same row")] * 40
    first_df, second_df = (
        assign_shards(
            with_dummy_columns(docs, "shard", "part", "number", "a.b"), shards=16
        )
        for docs in (
            create_df(spark, rows),
            create_df(spark, rows[::-1]).repartition(3),
        )
    )
    assert first_df.columns == [
        "doc_id",
        "text",
        "part",
        "number",
        "a.b",
        "shard",
        "slot",
    ]
    assert to_row_counts(first_df, "shard", "slot") == expected_shard_positions(
        len(rows), 16
    )
    assert to_row_counts(first_df) == to_row_counts(second_df)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_df(spark, []), shards=3).collect() == []


def test_every_document_gets_slot_size_and_checksum(spark, sample):
    result = document_shards(spark, sample)
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    encoded = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    expected = Counter((doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded)
    assert to_row_counts(result, "doc_id", "size", "text_crc32") == expected
    assert to_row_counts(result, "shard", "slot") == expected_shard_positions(
        len(docs), 16
    )
