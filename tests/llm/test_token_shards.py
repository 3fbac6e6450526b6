from __future__ import annotations

from itertools import chain
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from duebook.llm.token_shards import (
    ShardLayout,
    read_sequences,
    shard_path,
    training_shard_index,
    write_token_shards,
)
from tests.llm.support import (
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    build_tiktoken_encoding,
    with_dummy_columns,
)

SHARD_OPTIONS = {"sequence_length": 500, "sequences_per_shard": 300, "seed": 3}


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("tokens"))
    write_token_shards(
        with_dummy_columns(
            create_df(spark, generate_edge_case_documents()), "key", "slot", "tokens"
        ),
        output_dir,
        **SHARD_OPTIONS,
    )
    return output_dir


def test_inverting_shuffle_restores_all_documents_in_id_order(dataset):
    layout = ShardLayout.read(dataset)
    encoding = build_tiktoken_encoding()
    slots = layout.order.apply(np.arange(layout.n_sequences))
    token_stream = np.stack(list(read_sequences(dataset)))[slots].ravel()
    end_offsets = (
        np.flatnonzero(token_stream[: layout.n_tokens] == layout.end_of_text) + 1
    )
    texts = [
        encoding.decode(ids[:-1].tolist())
        for ids in np.split(token_stream, end_offsets)[:-1]
    ]
    docs = dict(generate_edge_case_documents())
    assert sorted(texts) == sorted(
        text or "" for _, text in generate_edge_case_documents()
    )
    assert [texts[0], *texts[-4:]] == [docs[doc_id] for doc_id in (-5, 6, 7, 8, 2**62)]
    assert (token_stream[layout.n_tokens :] == layout.end_of_text).all() and (
        np.diff(slots) == 1
    ).mean() < 0.05


def test_reading_resumes_at_any_slot(dataset):
    sequences = list(read_sequences(dataset))
    for slot in (1, 299, 300, len(sequences) - 1, len(sequences)):
        assert np.array_equal(list(read_sequences(dataset, slot)), sequences[slot:])


def test_index_offsets_locate_document_tokens(dataset):
    index_entries = (
        pq.read_table(f"{dataset}/index", filters=[("doc_id", "=", 8)])
        .sort_by("first_token")
        .to_pylist()
    )
    shard_bytes = [
        Path(shard_path(dataset, shard)).read_bytes()
        for shard in range(ShardLayout.read(dataset).n_shards)
    ]
    segments = [
        shard_bytes[entry["shard"]][entry["byte_offset"] :][: 2 * entry["n_tokens"]]
        for entry in index_entries
    ]
    assert [crc32(segment) for segment in segments] == [
        entry["tokens_crc32"] for entry in index_entries
    ]
    tokens = np.frombuffer(b"".join(segments), "<u2").tolist()
    assert tokens[:-1] == build_tiktoken_encoding().encode_ordinary(
        dict(generate_edge_case_documents())[8]
    )


def test_output_is_independent_of_row_order_and_partitioning(spark, dataset, tmp_path):
    write_token_shards(
        create_df(spark, generate_edge_case_documents()[::-1]).repartition(3),
        tmp_path.as_uri(),
        **SHARD_OPTIONS,
    )
    assert np.array_equal(
        list(read_sequences(str(tmp_path))), list(read_sequences(dataset))
    )


def test_does_not_overwrite_existing_dataset(spark, dataset):
    with pytest.raises(FileExistsError):
        write_token_shards(create_df(spark, []), dataset)


def test_empty_input_writes_dataset_without_shards(spark, tmp_path):
    assert write_token_shards(create_df(spark, []), str(tmp_path)).collect() == []
    assert list(chain(read_sequences(str(tmp_path)), tmp_path.glob("*.bin"))) == []


def test_sample_index_token_counts_match_tiktoken(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    encoding = build_tiktoken_encoding()
    token_counts = training_shard_index(spark, sample).groupBy("doc_id").sum("n_tokens")
    assert set(to_row_counts(token_counts)) == {
        (doc["doc_id"], len(encoding.encode_ordinary(doc["text"] or "")) + 1)
        for doc in docs
    }
