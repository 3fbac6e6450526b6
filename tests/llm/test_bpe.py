from __future__ import annotations

from base64 import b64encode
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.bpe import decode, encode, encode_and_decode, token_digests
from duebook.llm.bpe_queries import BpeQueries
from duebook.llm.tokenizing import TextEncoder, read_ranks
from tests.llm.support import (
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    build_tiktoken_encoding,
    generate_text,
    with_dummy_columns,
)

EDGE_CASE_CHARS = " \n\t\x1c\x85\u00a0\u1680\u2003\u205f\u3000'stlea1٣.!éà日🙂"


@pytest.fixture(scope="module")
def queries() -> BpeQueries:
    return BpeQueries(read_ranks())


@pytest.fixture(scope="module")
def packed_ids():
    encoding = build_tiktoken_encoding()
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=30))
def test_encoding_matches_tiktoken_and_round_trips(queries, packed_ids, texts):
    ids, counts = queries.encode(pa.array(texts, pa.string()))
    assert ids.tobytes() == b"".join(map(packed_ids, texts))
    assert queries.decode(ids, counts).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [255, 256, 257, 5001])
def test_long_pieces_match_tiktoken(queries, packed_ids, length):
    texts = [
        "a" * length,
        " " * length,
        "=-" * length,
        generate_text(0, length).replace(" ", "")[:length],
    ]
    assert queries.encode(pa.array(texts))[0].tobytes() == b"".join(
        map(packed_ids, texts)
    )


def test_merges_leftmost_lowest_rank_pair_first(tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"aa", b"ab"]
    (tmp_path / "ranks").write_bytes(
        b"".join(
            b"%s %d\n" % (b64encode(token), rank) for rank, token in enumerate(tokens)
        )
    )
    ids, _ = BpeQueries(read_ranks(str(tmp_path / "ranks"))).encode(pa.array(["aaabc"]))
    assert [tokens[token_id] for token_id in ids] == [b"aa", b"a", b"bc"]


def test_chunk_cache_eviction_preserves_output():
    def encode_as_bytes(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer("".join(chunks).encode(), np.uint8), np.array(
            [len(chunk) for chunk in chunks]
        )

    encoder = TextEncoder(encode_as_bytes, table_bits=5)
    for text in (generate_text(seed, 3 * seed) for seed in range(30)):
        assert bytes(encoder.encode(pa.array([text]))[0].tolist()).decode() == text


def test_decode_raises_on_unknown_token_ids(queries):
    with pytest.raises(ValueError, match="vocabulary"):
        queries.decode(np.array([5, 60_000]), np.array([2]))


def test_edge_case_documents_round_trip(spark, packed_ids):
    docs = generate_edge_case_documents()
    result = decode(
        encode(
            with_dummy_columns(create_df(spark, docs), "added", "token_ids", "DECODED")
        )
    )
    assert to_row_counts(result, "doc_id", "added", "token_ids", "decoded") == Counter(
        (doc_id, "added", packed_ids(text), (text or "").encode())
        for doc_id, text in docs
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Deliberately corrupted for the test.
    malformed_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode_and_decode(malformed_df).first().decoded == "a\ufffdb".encode()


def test_empty_input_returns_no_rows(spark):
    assert encode_and_decode(create_df(spark, [])).collect() == []


def test_digests_match_tiktoken(spark, sample, packed_ids):
    expected = Counter()
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        ids = packed_ids(doc["text"])
        text = (doc["text"] or "").encode()
        expected[
            doc["doc_id"],
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text).hexdigest(),
        ] += 1
    assert to_row_counts(token_digests(spark, sample)) == expected
