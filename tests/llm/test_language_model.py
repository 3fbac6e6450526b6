from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from os.path import getsize
from unittest.mock import Mock
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import language_model, lookups
from duebook.llm.elias_fano import EliasFano, encode_sequence
from duebook.llm.exchange import pack_records
from duebook.llm.language_model import (
    LanguageModel,
    language_model_scores,
    score_documents,
    train_language_model,
)
from duebook.llm.ngram_trie import DISCOUNT, WEIGHTS, Vocabulary, quantise
from tests.llm.support import (
    generate_edge_case_documents,
    create_df,
    generate_text,
    split_words,
    windows,
    with_dummy_columns,
)

END_TOKEN = " "


class ReferenceModel:
    """Dictionary-based reference implementation of the n-gram language model."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.successors = defaultdict(Counter)
        for text in texts:
            tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
            self.successors[()].update(tokens[1:])
            for *context, word in (
                ngram for size in range(2, order + 1) for ngram in windows(tokens, size)
            ):
                self.successors[tuple(context)][word] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.successors.items()}
        )

    def probability(self, history: list[str], word: str) -> float:
        prob = (self.successors[()][word] + 1) / (
            self.totals[()] + len(self.successors[()]) + 1
        )
        for context in (tuple(history[-size:]) for size in range(1, len(history) + 1)):
            if total := self.totals[context]:
                counts = self.successors[context]
                discounted_prob = (
                    WEIGHTS[quantise((counts[word] - DISCOUNT) / total)]
                    if word in counts
                    else 0
                )
                prob = (
                    discounted_prob
                    + WEIGHTS[quantise(DISCOUNT * len(counts) / total)] * prob
                )
        return min(prob, 1)

    def scores(self, text: str | None) -> tuple:
        tokens = [END_TOKEN, *split_words(text, lower=True), END_TOKEN]
        n_known = sum(word in self.successors[()] for word in tokens[1:])
        base_score = sum(log10(self.probability([], word)) for word in tokens[1:])
        histories = [
            tokens[max(0, position - self.order + 1) : position]
            for position in range(1, len(tokens))
        ]
        return (
            len(tokens) - 1,
            n_known,
            base_score,
            sum(map(log10, map(self.probability, histories, tokens[1:]))),
        )


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([3, 1000, 2**40, 2**62 - 1]))
def test_elias_fano_round_trips_and_finds_successors(data, max_value):
    values, extra_probes = (
        np.sort(np.array(data.draw(st.lists(st.integers(0, max_value))), np.int64))
        for _ in range(2)
    )
    encoded = EliasFano(encode_sequence("test", values), "test")
    probes = np.concatenate([values, extra_probes])
    indices, is_match = encoded.successor(probes)
    assert (encoded[np.arange(len(values))] == values).all()
    assert (indices == np.searchsorted(values, probes)).all() and (
        is_match == np.isin(probes, values)
    ).all()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 100_000))
    arrays = encode_sequence("test", values)
    assert 8 * sum(array.nbytes for array in arrays.values()) < 16 * len(values)
    assert (EliasFano(arrays, "test")[np.arange(len(values))] == values).all()


@pytest.mark.parametrize(
    ("order", "mapped_bytes"), [(2, 1 << 30), (3, 1 << 30), (3, 0), (5, 1 << 30)]
)
def test_scores_match_reference_with_mmap_or_shuffle_lookups(
    spark, tmp_path, order, mapped_bytes
):
    train_rows = [doc for doc in generate_edge_case_documents() if doc[0] != 8] + [
        (n, generate_text(n, 3 * n, 12)) for n in range(10, 40)
    ]
    eval_rows = train_rows + [(n, generate_text(n, 50, 15)) for n in range(40, 50)]
    train_language_model(
        with_dummy_columns(create_df(spark, train_rows), "bucket"),
        str(tmp_path),
        order,
        mapped_bytes,
    )
    docs = with_dummy_columns(create_df(spark, eval_rows), "score")
    reference = ReferenceModel([text for _, text in train_rows], order)
    result = (
        score_documents(docs, LanguageModel.read(str(tmp_path)), mapped_bytes)
        .fillna(-1)
        .collect()
    )
    expected = [
        (-1 if doc_id is None else doc_id, *reference.scores(text))
        for doc_id, text in eval_rows
    ]
    np.testing.assert_allclose(sorted(result), sorted(expected), atol=1e-9)


def test_trie_over_mmap_limit_is_queried_in_batches_that_checkpoint_only_their_texts(
    spark, tmp_path, monkeypatch
):
    rows = [(n % 50, generate_text(n, 3 * n, 12)) for n in range(60)]
    docs = create_df(spark, rows)
    model = train_language_model(docs.filter("doc_id < 40"), str(tmp_path))
    vocabulary_bytes = sum(
        map(
            getsize,
            Vocabulary(str(tmp_path), model.vocabulary_shards, smoothed=True).paths(),
        )
    )
    monkeypatch.setattr(
        lookups, "parts_for", lambda *_: 2 * spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(
        lookups, "checkpoint", checkpoint_spy := Mock(wraps=lookups.checkpoint)
    )
    assert sorted(score_documents(docs, model, vocabulary_bytes).collect()) == sorted(
        score_documents(docs, model).collect()
    )
    first_batch, second_batch = (
        call.args[0].drop("block").collect() for call in checkpoint_spy.call_args_list
    )
    assert (
        first_batch
        and second_batch
        and sorted(first_batch + second_batch) == sorted(rows)
    )


def test_ngrams_shared_across_blocks_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(language_model, "UNMERGED_RECORDS", 10)
    packed_records = pack_records(
        np.zeros(2, np.int64), np.array([[1, 1], [2, 2], [3, 4], [1, 5], [9, 9]])
    )
    merge_spy = Mock(wraps=language_model._sum_ngram_counts)
    assert language_model._merge_records(
        [packed_records] * 100, 5, merge_spy
    ).T.tolist() == [[1, 2, 3, 100, 9], [1, 2, 4, 500, 9]]
    assert max(call.args[0].shape[1] for call in merge_spy.call_args_list) <= 20


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceModel([generate_text(n, 200, 30) for n in range(20)], order=3)
    for history in windows(generate_text(99, 20, 32).split(), 2):
        probs = [
            reference.probability(list(history), word)
            for word in [*reference.successors[()], "unknown"]
        ]
        assert sum(probs) == pytest.approx(1, abs=0.06)


def test_long_text_is_not_truncated_in_training_or_scoring(spark, tmp_path):
    docs = create_df(spark, [(1, generate_text(1, 500_000))])
    row = score_documents(docs, train_language_model(docs, str(tmp_path))).first()
    assert row.n_tokens == row.n_known == 500_001 and row.base_score < row.score < 0


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = train_language_model(create_df(spark, []), str(tmp_path))
    assert score_documents(create_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]
    assert score_documents(create_df(spark, []), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    }
    reference = ReferenceModel(
        [
            text
            for doc_id, text in texts.items()
            if crc32(str(doc_id).encode()) % 7 != 2
        ],
        order=1,
    )
    held_out = language_model_scores(spark, sample).filter("held_out").collect()
    assert {row.train_tokens for row in held_out} == {reference.totals[()]}
    expected = [reference.scores(texts[row.doc_id])[:3] for row in held_out]
    np.testing.assert_allclose(
        [(row.n_tokens, row.n_known, row.base_score) for row in held_out], expected
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
