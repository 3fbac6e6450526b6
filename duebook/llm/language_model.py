"""Score documents with an n-gram model of the corpus, stored as an Elias-Fano trie (`ngram_trie`).

Text is tokenized on ASCII whitespace, with A-Z lowercased, and terminated by an end token that also
serves as the context of the first word. All training n-grams are counted, with no pruning. The model
uses interpolated absolute discounting, backing off to add-one smoothed unigrams in which all
out-of-vocabulary words share a single entry.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duebook.llm.arrays import concat_ranges, segment_sums, sorted_distinct, top_bits
from duebook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    assign_fold,
    parts_for,
    read_table,
)
from duebook.llm.exchange import (
    PACKED_SCHEMA,
    unpack_records,
    buffer_records,
    pack_records,
    summed,
)
from duebook.llm.files import read_file, require_unused_folder, write_file
from duebook.llm.lookups import TokenJob, run_lookups
from duebook.llm.ngram_trie import NO_WORD, WEIGHTS, Trie, Vocabulary
from duebook.llm.words import Words, split_batches
from duebook.session import temporary_defaults, create_temp_dir

# Token field indices. The vocabulary lookup adds ID, COUNT and BACKOFF; the trie adds its codes starting at NGRAMS.
WORD, TOKENS_AFTER, ID, COUNT, BACKOFF, NGRAMS = range(6)
END_TOKEN = 0
# Bytes of stored source documents per model shard.
BYTES_PER_VOCABULARY_SHARD = 32 << 20
BYTES_PER_TRIE_SHARD = 6 << 20
# Each block of texts does random reads on the memory-mapped files, so they must fit in RAM alongside the executor heap.
MAX_MAPPED_BYTES = 1 << 30
# Number of records a shard buffers before merging its partial counts.
UNMERGED_RECORDS = 1 << 21
SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model in `folder`, trained on `n_tokens` tokens with `n_distinct` unique tokens and `n_pairs` unique bigrams."""

    folder: str
    order: int
    vocabulary_shards: int
    trie_shards: int
    n_tokens: int
    n_distinct: int
    n_pairs: int

    @classmethod
    def read(cls, folder: str) -> LanguageModel:
        return cls(
            **json.loads(read_file(f"{folder}/model.json").to_pybytes())
            | {"folder": folder}
        )


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Count all n-grams in `docs` up to length `order` and write the model to a new `folder` on shared storage.

    Null text is treated as empty, and rows are not deduplicated. Empty input yields a model in which every token
    is unknown and has probability 1. Each task memory-maps the files if they total at most `max_mapped_bytes`.
    """
    if order < 2:
        raise ValueError("the model needs n-grams of at least two words")
    spark = docs.sparkSession
    folder = require_unused_folder(spark, folder, "model.json")
    vocabulary = Vocabulary(folder, parts_for(docs, BYTES_PER_VOCABULARY_SHARD))
    trie = Trie(folder, parts_for(docs, BYTES_PER_TRIE_SHARD), order)
    with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF):
        n_tokens, n_distinct = _build_vocabulary(docs, vocabulary)
        count_job = TokenJob(
            _tokenize,
            ID,
            [(_word_keys, vocabulary)],
            partial(_count_ngrams, trie=trie),
            PACKED_SCHEMA,
        )
        ngram_counts = run_lookups(count_job, docs, max_mapped_bytes)
        n_pairs = _build_trie(ngram_counts, vocabulary, trie)
    model = LanguageModel(
        folder, order, vocabulary.shards, trie.shards, n_tokens, n_distinct, n_pairs
    )
    write_file(f"{folder}/model.json", json.dumps(asdict(model), indent=2).encode())
    return model


def score_documents(
    docs: DataFrame, model: LanguageModel, max_mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known` and its log10 probability as `score`.

    `base_score` uses unigrams only. Null or empty text is scored as a single end token. Duplicate rows
    and rows with a null id are scored normally. Other columns are ignored. Empty input yields empty output.
    """
    lookups = [
        (_word_keys, Vocabulary(model.folder, model.vocabulary_shards, smoothed=True)),
        (
            partial(_ngram_keys, order=model.order),
            Trie(model.folder, model.trie_shards, model.order),
        ),
    ]
    score_job = TokenJob(
        _tokenize, ID, lookups, partial(_score_block, model=model), SCORES_SCHEMA
    )
    return run_lookups(score_job, docs, max_mapped_bytes)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six of the corpus's seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = assign_fold(7).eqNullSafe(2)
    model = train_language_model(
        docs.filter(~held_out), create_temp_dir(spark, "ngrams")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _tokenize(texts: pa.Array) -> np.ndarray:
    """Tokenize each text and pad it with an end token on both sides. The leading one only provides context."""
    words = Words(texts, lower=True)
    hashes = np.insert(
        top_bits(words.hashes, 62), np.repeat(words.offsets, 2)[1:-1], END_TOKEN
    )
    return np.stack([hashes, -concat_ranges(-1 - words.counts, words.counts + 2)])


def _word_keys(tokens: np.ndarray) -> np.ndarray:
    return tokens[[WORD]]


def _ngram_keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the `order` token ids starting at each token, padded with `NO_WORD` past the end of its text."""
    return np.stack(
        [
            np.where(tokens[TOKENS_AFTER] >= n, np.roll(tokens[ID], -n), NO_WORD)
            for n in range(order)
        ]
    )


def _map_shards(
    packed_df: DataFrame,
    shards: int,
    shard_fn: Callable[[int, Batches], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Stream each shard's rows through `shard_fn` in a separate task, including shards with no records."""

    def map_shard(batches: Batches) -> Batches:
        first = next(batches)
        yield shard_fn(
            first["bucket"][0].as_py(),
            split_batches(chain([first], batches), column="records"),
        )

    placeholders = packed_df.sparkSession.range(shards, numPartitions=1).selectExpr(
        "id", "0L", "X''"
    )
    return (
        packed_df.union(placeholders)
        .repartitionById(shards, col("bucket").cast("int"))
        .mapInArrow(map_shard, schema)
    )


def _merge_records(
    batches: Batches, num_fields: int, merge_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Unpack `batches`, merging records incrementally to avoid holding one copy of a hot key per block."""
    merged = np.empty((num_fields, 0), np.int64)
    for chunk in buffer_records(
        (unpack_records(batch, num_fields) for batch in batches), UNMERGED_RECORDS
    ):
        merged = merge_fn(np.hstack([merged, chunk])) if merged.size else chunk
    return merged


def _build_vocabulary(docs: DataFrame, vocabulary: Vocabulary) -> tuple[int, int]:
    """Write the vocabulary shards and return the total and distinct token counts."""

    def count_words(batch: pa.RecordBatch) -> np.ndarray:
        tokens = _tokenize(batch["text"])
        return np.stack(np.unique_counts(tokens[WORD, tokens[TOKENS_AFTER] > 0]))

    def pack_word_counts(batches: Batches) -> Batches:
        for records in map(
            summed,
            buffer_records(map(count_words, split_batches(batches)), limit=1 << 20),
        ):
            yield pack_records(vocabulary.route(records), records)

    def write_shard(shard: int, batches: Batches) -> pa.RecordBatch:
        hashes, counts = summed(_merge_records(batches, 2, summed))
        vocabulary.write_words(shard, hashes, counts)
        return pa.record_batch(
            {"n_tokens": [counts.sum()], "n_distinct": [len(hashes)]}
        )

    packed_df = docs.select("text").mapInArrow(pack_word_counts, PACKED_SCHEMA)
    totals = _map_shards(
        packed_df, vocabulary.shards, write_shard, "n_tokens long, n_distinct long"
    )
    return tuple(totals.groupBy().sum().first())


def _count_ngrams(_doc_ids: pa.Array, tokens: np.ndarray, trie: Trie) -> pa.RecordBatch:
    """Pack one record per distinct n-gram: its token ids, its count in this block and its first word's count."""
    is_ngram_start = tokens[TOKENS_AFTER] > 0
    ngrams, inverse = sorted_distinct(
        _ngram_keys(tokens, trie.order).compress(is_ngram_start, axis=1)
    )
    first_word_counts = np.empty(ngrams.shape[1], np.int64)
    first_word_counts[inverse] = tokens[COUNT, is_ngram_start]
    return pack_records(
        trie.route(ngrams), np.vstack([ngrams, np.bincount(inverse), first_word_counts])
    )


def _sum_ngram_counts(records: np.ndarray) -> np.ndarray:
    """Aggregate partial counts from `_count_ngrams` into one record per n-gram."""
    ngrams, inverse = sorted_distinct(records[:-2])
    first_word_counts = np.empty(ngrams.shape[1], np.int64)
    first_word_counts[inverse] = records[-1]
    return np.vstack(
        [ngrams, np.bincount(inverse, records[-2]).astype(np.int64), first_word_counts]
    )


def _build_trie(ngram_counts: DataFrame, vocabulary: Vocabulary, trie: Trie) -> int:
    """Write the trie, then the word backoff weights, which need all trie shards. Return the distinct bigram count."""

    def write_ngrams(shard: int, batches: Batches) -> pa.RecordBatch:
        records = _merge_records(batches, trie.order + 2, _sum_ngram_counts)
        successors = trie.write(shard, records[:-2], *records[-2:])
        return pack_records(vocabulary.shard_of(successors[0]), successors)

    def write_backoffs(shard: int, batches: Batches) -> pa.RecordBatch:
        ids, successors = _merge_records(batches, 2, summed)
        vocabulary.write_backoffs(shard, ids, successors)
        return pa.record_batch({"n_pairs": [successors.sum()]})

    partial_counts = _map_shards(ngram_counts, trie.shards, write_ngrams, PACKED_SCHEMA)
    return (
        _map_shards(partial_counts, vocabulary.shards, write_backoffs, "n_pairs long")
        .groupBy()
        .sum()
        .first()[0]
    )


def _score_block(
    doc_ids: pa.Array, tokens: np.ndarray, model: LanguageModel
) -> pa.RecordBatch:
    unigram = (tokens[COUNT] + 1) / (model.n_tokens + model.n_distinct + 1)
    probability, backoff = unigram, tokens[BACKOFF]
    for distance, codes in enumerate(tokens[NGRAMS:], start=1):
        # N-gram codes are stored at the first token but apply to the last. They have no effect across documents.
        weight = np.where(tokens[TOKENS_AFTER] >= distance, WEIGHTS[backoff], 1)
        probability = (
            np.roll(WEIGHTS[codes & 0xFF], distance)
            + np.roll(weight, distance) * probability
        )
        backoff = codes >> 8
    offsets = np.append(0, np.flatnonzero(tokens[TOKENS_AFTER] == 0) + 1)

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        values[offsets[:-1]] = 0
        return segment_sums(values, offsets)

    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(offsets) - 1,
            "n_known": sum_per_document(tokens[COUNT] > 0),
            "base_score": sum_per_document(np.log10(unigram)),
            "score": sum_per_document(np.log10(np.minimum(probability, 1))),
        }
    )
