from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from duebook.llm.corpus import assign_fold, read_table
from duebook.llm.isolation_forest import IsolationForest
from duebook.llm.quality import fit_quality, score_quality, quality_verdicts
from duebook.llm.rule_statistics import rule_statistics
from duebook.session import checkpoint
from tests.llm.support import (
    LABELS_SCHEMA,
    assert_matches_sql,
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    split_words,
    windows,
    with_dummy_columns,
)

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def compute_expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_isolation_forest_scores_outliers_highest():
    features = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 0, 0], [0, -7, 7]]]
    )
    scores = IsolationForest.fit(features, trees=50).anomaly(features)
    assert set(np.argsort(scores)[-2:]) == {500, 501} and np.median(scores) < 0.5


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_isolation_forest_fit_on_empty_or_constant_data_returns_neutral_scores(n_rows):
    forest = IsolationForest.fit(np.ones((n_rows, 2)), trees=3)
    assert forest.anomaly(np.array([[1.0, 1], [5, 5]])).tolist() == [0.5, 0.5]


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, 0), (4, 0, 0), (8, None, 0), (None, 0, 0), (1, 0, 0)]]
)
def test_edge_case_documents_have_exact_counts_and_are_rejected_only_by_rules(
    spark, labels
):
    docs = [*generate_edge_case_documents(), (9, "a #\n\n \n \na #\na # \n<b>\na #")]
    statistics = rule_statistics(
        with_dummy_columns(
            create_df(spark, docs), "n_words", "kept", "label", "quality"
        )
    )
    scored_df = score_quality(
        statistics, fit_quality(statistics, create_df(spark, labels, LABELS_SCHEMA))
    )
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text in docs]
    assert to_row_counts(scored_df, "doc_id", *COUNT_COLUMNS, "kept") == Counter(
        (*row, row[1] >= 50 and 2 * row[-1] <= row[1]) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    statistics = rule_statistics(create_df(spark, []))
    assert (
        score_quality(
            statistics, fit_quality(statistics, create_df(spark, [], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_held_out_predictions_agree_with_labels(spark, sample):
    statistics = checkpoint(rule_statistics(read_table(spark, sample, "documents")))
    labels = read_table(spark, sample, "labels")
    scored_df = score_quality(
        statistics, fit_quality(statistics, labels.filter(assign_fold(2) == 0))
    ).filter("NOT base_failed")
    retention_df = (
        scored_df.join(labels.filter(assign_fold(2) == 1), "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
    )
    retention_by_label = dict(retention_df.collect())
    assert retention_by_label[1] > 0.97 and retention_by_label[0] < 0.15


def test_counts_match_reference_sql(spark, sample):
    assert_matches_sql(quality_verdicts(spark, sample), "quality_rule_counts", sample)
