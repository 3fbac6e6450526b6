from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from duebook.llm.corpus import read_table
from duebook.llm.toxicity import (
    drop_toxic,
    score_toxicity,
    toxicity_scores,
    train_toxicity,
)
from tests.llm.support import (
    LABELS_SCHEMA,
    generate_edge_case_documents,
    to_row_counts,
    create_df,
    generate_text,
    with_dummy_columns,
)

# Made-up words. Each insult is toxic for only one target group, so no single word predicts the label.
PHRASES = {
    "grubnik zorvian": 1,
    "snarfle quellish": 1,
    "grubnik quellish": 0,
    "snarfle zorvian": 0,
}


@pytest.fixture(scope="module")
def paired(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {phrase}", label)
        for n, (phrase, label) in enumerate([*PHRASES.items()] * 150)
    ]
    return create_df(spark, [row[:2] for row in rows]), create_df(
        spark, [(n, 1, label) for n, _, label in rows], LABELS_SCHEMA
    )


@pytest.mark.parametrize(("factors", "least", "most"), [(4, 0.98, 1), (0, 0, 0.8)])
def test_latent_factors_learn_term_interactions_that_linear_model_misses(
    paired, factors, least, most
):
    held_out = [
        (f"{generate_text(9000 + n, 40)} {phrase}", label)
        for n, (phrase, label) in enumerate([*PHRASES.items()] * 50)
    ]
    texts, labels = zip(*held_out)
    scores = train_toxicity(*paired, factors=factors).score(pa.array(texts))
    assert least <= ((scores >= 0.5) == labels).mean() <= most


def test_training_sample_is_bounded_and_independent_of_partitioning(paired):
    (docs, labels), texts = paired, pa.array(PHRASES)
    first_model, second_model = (
        train_toxicity(df, labels, sample_size=2) for df in (docs, docs.repartition(7))
    )
    assert first_model.score(texts).tolist() == second_model.score(texts).tolist()
    assert len(first_model.features.terms.keys) <= 2 * 42 * 3


def test_scoring_handles_edge_case_documents_and_labels(spark):
    docs = with_dummy_columns(
        create_df(spark, generate_edge_case_documents()), "score", "label", "toxic"
    )
    labels = create_df(
        spark,
        [
            (4, 1, 1),
            (4, 1, 0),
            (1, 1, 0),
            (8, 1, 0),
            (6, 1, None),
            (None, 1, 1),
            (77, 1, 1),
        ],
        LABELS_SCHEMA,
    )
    scored_rows = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        generate_edge_case_documents()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_model_trained_without_labels_drops_no_rows(spark, rows):
    docs = with_dummy_columns(create_df(spark, rows), "predicted")
    assert to_row_counts(
        drop_toxic(docs, train_toxicity(docs, create_df(spark, [], LABELS_SCHEMA)))
    ) == to_row_counts(docs)


def test_held_out_predictions_agree_with_labels(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).filter("held_out")
    confusion_matrix = to_row_counts(
        scored_df.join(read_table(spark, large_sample, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] > 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
