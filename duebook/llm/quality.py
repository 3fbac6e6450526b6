"""Filter documents by quality, using two fixed rules and an isolation forest over the rule statistics.

The forest is trained unsupervised on a bounded sample of labelled documents. Labels are used only to
tune the threshold: the anomaly score that minimises misclassifications over all labelled documents.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, floor, struct

from duebook.llm.corpus import (
    binary_labels,
    bounded_sample,
    apply_preserving_columns,
    read_table,
)
from duebook.llm.files import (
    qualify_path,
    read_arrays,
    require_unused_folder,
    write_arrays,
)
from duebook.llm.isolation_forest import IsolationForest
from duebook.llm.rule_statistics import STATISTICS, rule_statistics
from duebook.session import checkpoint, temporary_steps

BASE_FAILED_EXPR = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Use ratios as features so that length alone does not make a document an outlier. A fixed rule covers repetition.
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
)
# Keep subsamples small: low-quality documents form clusters, which causes anomaly masking in larger trees.
ROWS_PER_TREE = 64
THRESHOLD_STEPS = 1000
ROWS_PER_BATCH = 256
MODEL_FILE = "quality.arrow"


@dataclass(frozen=True)
class QualityModel:
    """A model that rejects documents with an anomaly score at or above `threshold`."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> QualityModel:
        arrays = read_arrays(f"{qualify_path(spark, folder)}/{MODEL_FILE}")
        shape = arrays.pop("shape")
        threshold = arrays.pop("rejected_from").item()
        return cls(
            IsolationForest(
                **{name: nodes.reshape(shape) for name, nodes in arrays.items()}
            ),
            threshold,
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model for other corpora and later runs. Fails if `folder` already contains a model."""
        arrays = {name: nodes.ravel() for name, nodes in asdict(self.forest).items()}
        arrays |= {
            "shape": np.array(self.forest.feature.shape),
            "rejected_from": np.array([self.threshold]),
        }
        write_arrays(
            f"{require_unused_folder(spark, folder, MODEL_FILE)}/{MODEL_FILE}", arrays
        )


def fit_quality(
    statistics: DataFrame, labels: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit a model to materialised `rule_statistics` and to `labels`, where `quality` is 1 for a good document.

    Documents that fail the fixed rules are excluded, as are null ids and labels. An id counts as good if
    any of its labels is good. If no document is labelled bad, the model rejects nothing.
    """
    eligible = statistics.select("doc_id", *STATISTICS).filter(
        f"NOT ({BASE_FAILED_EXPR})"
    )
    with temporary_steps(statistics.sparkSession):
        labelled = checkpoint(eligible.join(binary_labels(labels, "quality"), "doc_id"))
        features = _compute_ratios(bounded_sample(labelled, sample_size).toArrow())
        forest = IsolationForest.fit(features, rows_per_tree=ROWS_PER_TREE, seed=seed)
        histogram = labelled.groupBy(
            floor(_anomaly_score(forest) * THRESHOLD_STEPS).alias("step"), "label"
        ).count()
        return QualityModel(forest, _find_best_threshold(histogram.toArrow()))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `base_failed`, `anomaly` and `kept` in the result of `rule_statistics`.

    A document fails the fixed rules if it has fewer than 50 words (including null and empty texts) or if
    more than half of its words are repeated. It is kept if it passes both the rules and the model.
    Duplicate rows get identical results, and empty input gives empty output.
    """
    scored = statistics.withColumns(
        {"base_failed": expr(BASE_FAILED_EXPR), "anomaly": _anomaly_score(model.forest)}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("anomaly") < model.threshold)
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of `docs` that `score_quality` marks `kept`, with the input schema."""
    return apply_preserving_columns(
        docs, lambda df: score_quality(rule_statistics(df), model).filter("kept")
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and `kept` flag."""
    statistics = checkpoint(
        rule_statistics(read_table(spark, sf_dir, "documents")).select(
            "doc_id", *STATISTICS
        )
    )
    scored = score_quality(
        statistics, fit_quality(statistics, read_table(spark, sf_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly")


def _compute_ratios(statistics: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [
            np.divide(statistics[numerator], np.maximum(statistics[denominator], 1))
            for numerator, denominator in RATIOS
        ]
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def anomaly(statistics: pa.Array) -> pa.Array:
        features = _compute_ratios(pa.RecordBatch.from_struct_array(statistics))
        batches = np.array_split(features, len(features) // ROWS_PER_BATCH + 1)
        return pa.array(np.concatenate([forest.anomaly(batch) for batch in batches]))

    return anomaly(struct(*STATISTICS))


def _find_best_threshold(histogram: pa.Table) -> float:
    """Return the threshold with the fewest errors, given a `count` per score `step` and `label`. Ties use the middle one."""
    bad_counts, good_counts = counts = np.zeros((2, THRESHOLD_STEPS + 1), np.int64)
    counts[histogram["label"].to_numpy(), histogram["step"].to_numpy() + 1] = histogram[
        "count"
    ].to_numpy()
    if not bad_counts.any():
        return 1.0
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_steps = np.flatnonzero(errors == errors.min())
    return int(best_steps[len(best_steps) // 2]) / THRESHOLD_STEPS
