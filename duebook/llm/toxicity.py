"""Score documents for toxicity with a factorization machine over hashed terms.

A term is a word or a short byte prefix of one, which acts as a stem shared by its inflections. Spark
counts terms in a bounded sample of labelled documents and selects those most predictive of the label,
plus the most frequent, which may matter only in pairwise interactions. The model is fitted on these
features and then scores full texts without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, desc

from duebook.llm.arrays import (
    KeySet,
    combine_hashes,
    to_list_array,
    lengths_to_offsets,
    duplicate_masks,
)
from duebook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    with_batch_columns,
    binary_labels,
    bounded_sample,
    assign_fold,
    apply_preserving_columns,
    parts_for,
    read_table,
)
from duebook.llm.exchange import (
    PACKED_SCHEMA,
    hash_to_bucket,
    unpack_records,
    buffer_records,
    pack_records,
    summed,
)
from duebook.llm.factorization_machine import FactorizationMachine, SparseRows
from duebook.llm.files import (
    qualify_path,
    read_arrays,
    require_unused_folder,
    write_arrays,
)
from duebook.llm.words import ALPHANUMERIC, Words, hash_spans, split_batches
from duebook.session import checkpoint, temporary_defaults, temporary_steps

STEM_BYTES = (5, 7)
TELLING_TERMS, COMMON_TERMS = 2048, 256
# Significance threshold: about one term in 10,000 reaches this G statistic by chance.
MIN_G_STATISTIC = 15
MIN_SCALE = 0.3
# BM25 parameters: saturation (k1), length normalization (b) and reference document length in words (avgdl).
SATURATION = 1.2
LENGTH_WEIGHT = 0.75
TYPICAL_WORDS = 200
BYTES_PER_BUCKET = 4 << 20
MODEL_FILE = "toxicity.arrow"


@dataclass(frozen=True)
class Features:
    """The selected `terms` and the `scale` factor applied to each one's BM25 term frequency."""

    terms: KeySet
    scale: np.ndarray

    def of(self, texts: pa.Array) -> SparseRows:
        words = Words(texts, ALPHANUMERIC, lower=True)
        rows, hashes = _extract_terms(words)
        match_indices, feature_ids = self.terms.find(hashes)
        packed_keys, term_freq = np.unique(
            rows[match_indices] << 32 | feature_ids, return_counts=True
        )
        row, feature_ids = np.divmod(packed_keys, 1 << 32)
        length_norm = SATURATION * (
            1 - LENGTH_WEIGHT + LENGTH_WEIGHT * words.counts / TYPICAL_WORDS
        )
        values = (
            self.scale[feature_ids]
            * term_freq
            * (SATURATION + 1)
            / (term_freq + length_norm[row])
        )
        return SparseRows(
            lengths_to_offsets(np.bincount(row, minlength=len(texts))),
            feature_ids,
            values,
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    machine: FactorizationMachine

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        arrays = read_arrays(f"{qualify_path(spark, folder)}/{MODEL_FILE}")
        machine = FactorizationMachine(
            arrays["bias"],
            arrays["weights"],
            arrays["vectors"].reshape(arrays["shape"]),
        )
        return cls(Features(KeySet(arrays["terms"]), arrays["scale"]), machine)

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model for other corpora and later runs. Fails if `folder` already contains a model."""
        features, machine = self.features, self.machine
        arrays = {
            "terms": features.terms.keys,
            "scale": features.scale,
            "bias": machine.bias,
            "weights": machine.weights,
            "vectors": machine.vectors.ravel(),
            "shape": np.array(machine.vectors.shape),
        }
        write_arrays(
            f"{require_unused_folder(spark, folder, MODEL_FILE)}/{MODEL_FILE}", arrays
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probability(self.features.of(texts))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 30_000, factors: int = 4
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the texts of at most `sample_size` labelled documents.

    Null ids and labels are ignored. Documents are deduplicated by id, keeping the minimum text, and an id
    is toxic if any of its labels is positive. With no labelled documents, every text scores 1/3.
    """
    spark = docs.sparkSession
    with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF), temporary_steps(spark):
        matched_labels_df = binary_labels(labels, "toxic").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels_df = checkpoint(bounded_sample(matched_labels_df, sample_size))
        sampled_docs_df = docs.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        train_df = checkpoint(
            sampled_docs_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        features = _select_features(train_df)
        schema = "doc_id long, label int, feature array<short>, value array<float>"
        table = (
            train_df.mapInArrow(partial(_featurize_batches, features=features), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    feature_ids = table["feature"].combine_chunks()
    values = table["value"].combine_chunks()
    feature_matrix = SparseRows(
        lengths_to_offsets(feature_ids.value_lengths()),
        feature_ids.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    machine = FactorizationMachine.fit(
        feature_matrix, table["label"].to_numpy(), len(features.scale), factors
    )
    return ToxicityModel(features, machine)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full `text`, so duplicate rows get the same score. A null or empty
    text is scored as having no known terms. Empty input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        return (
            pa.record_batch({"score": model.score(batch["text"])}) for batch in batches
        )

    return with_batch_columns(docs, score_batches, "score double").withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that `model` predicts to be toxic, keeping only the input columns."""
    return apply_preserving_columns(
        docs, lambda df: score_toxicity(df, model).filter("predicted = 0")
    )


def train_corpus_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a model on the corpus's labels, holding out one fifth for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with the model from `train_corpus_model`, and flag those in the holdout set."""
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), train_corpus_model(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def _is_held_out() -> Column:
    return assign_fold(5).eqNullSafe(0)


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and stem."""
    rows, hashes = [words.rows], [words.hashes]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts >= stem_length)
        rows.append(words.rows[long_words])
        hashes.append(
            ~hash_spans(
                words.data,
                words.starts[long_words],
                words.starts[long_words] + stem_length,
            )
        )
    return np.concatenate(rows), np.concatenate(hashes)


def _featurize_batches(batches: Batches, features: Features) -> Batches:
    for batch in split_batches(batches):
        offsets, feature_ids, values = features.of(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "label": batch["label"],
                "feature": to_list_array(
                    np.diff(offsets), feature_ids.astype(np.int16)
                ),
                "value": to_list_array(np.diff(offsets), values.astype(np.float32)),
            }
        )


def _select_features(train_df: DataFrame) -> Features:
    n_docs, n_toxic = train_df.agg(F.count("*"), count_if(col("label") == 1)).first()
    buckets = parts_for(train_df, BYTES_PER_BUCKET)

    def partition_term_counts(batches: Batches) -> Batches:
        for records in map(
            summed,
            buffer_records(map(_term_records, split_batches(batches)), limit=1 << 20),
        ):
            yield pack_records(hash_to_bucket(records[0], buckets), records)

    def select_candidates(rows: pa.Table) -> pa.Table:
        term_hashes, doc_freq, toxic_freq = summed(unpack_records(rows, 3))
        g_stat = _g_statistic(doc_freq, toxic_freq, n_docs, n_toxic)
        scale = _term_scale(doc_freq, toxic_freq, (n_toxic + 1) / (n_docs + 2))
        candidate_indices = np.union1d(
            np.flatnonzero(g_stat >= MIN_G_STATISTIC),
            np.argsort(-doc_freq, kind="stable")[:COMMON_TERMS],
        )
        return pa.table(
            {"term": term_hashes, "docs": doc_freq, "evidence": g_stat, "scale": scale}
        ).take(candidate_indices)

    grouped_counts = train_df.mapInArrow(partition_term_counts, PACKED_SCHEMA).groupBy(
        "bucket"
    )
    candidates_df = checkpoint(
        grouped_counts.applyInArrow(
            select_candidates, "term long, docs long, evidence double, scale double"
        )
    )
    predictive_df = candidates_df.filter(col("evidence") >= MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    frequent_df = candidates_df.orderBy(desc("docs"), "term")
    selected = (
        predictive_df.limit(TELLING_TERMS)
        .union(frequent_df.limit(COMMON_TERMS))
        .toArrow()
    )
    terms, first_indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return Features(KeySet(terms), selected["scale"].to_numpy()[first_indices])


def _term_records(batch: pa.RecordBatch) -> np.ndarray:
    """Build a `(term hash, 1, label)` record for each distinct term in each text."""
    rows, hashes = _extract_terms(Words(batch["text"], ALPHANUMERIC, lower=True))
    _, is_representative = duplicate_masks(combine_hashes(hashes, rows))
    return np.stack(
        [
            hashes[is_representative],
            np.ones_like(rows[is_representative]),
            batch["label"].to_numpy()[rows[is_representative]],
        ]
    )


def _term_scale(
    doc_freq: np.ndarray, toxic_freq: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Compute term weights from squared log odds ratios, so small training sets do not overfit to common words."""
    log_odds_ratio = np.log(
        (toxic_freq / toxic_prior + 1)
        / ((doc_freq - toxic_freq) / (1 - toxic_prior) + 1)
    )
    return np.maximum((log_odds_ratio / 2) ** 2, MIN_SCALE)


def _g_statistic(
    doc_freq: np.ndarray, toxic_freq: np.ndarray, n_docs: int, n_toxic: int
) -> np.ndarray:
    """Compute the G-test statistic for independence of term and label from document frequencies."""

    def sum_xlogx(*counts: np.ndarray | int) -> np.ndarray:
        return sum(count * np.log(np.maximum(count, 1)) for count in counts)

    cell_sum = sum_xlogx(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n_docs - n_toxic - doc_freq + toxic_freq,
    )
    return 2 * (
        cell_sum
        - sum_xlogx(doc_freq, n_docs - doc_freq)
        - sum_xlogx(n_toxic, n_docs - n_toxic)
        + sum_xlogx(n_docs)
    )
