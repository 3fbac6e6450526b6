"""Cluster near-duplicate documents by their word shingles, using MinHash LSH and odd sketches.

1. Compute each document's band keys and odd sketch in one pass. Deduplicate identical sets into one node.
2. Treat nodes that share a band key as candidate pairs. Keep only pairs with highly similar sketches,
   which leaves small connected components.
3. Fetch only the texts in those components and link them by exact Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit, monotonically_increasing_id

from duebook.functions.names import unique_column_name
from duebook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    segment_sums,
)
from duebook.llm.corpus import (
    SHUFFLE_CLEANUP_CONF,
    Batches,
    with_batch_columns,
    read_table,
    row_key,
)
from duebook.llm.linking import PairPredicateFactory, link_within_groups
from duebook.llm.minhash import (
    LshParams,
    band_keys,
    differing_bits,
    min_hashes,
    odd_sketches,
    shingle_sets,
)
from duebook.llm.words import split_batches
from duebook.operators.joins import attach
from duebook.session import checkpoint, temporary_defaults, temporary_steps

SET_DIGEST_COLUMNS = ["digest_high", "digest_low"]
SIGNATURE_SCHEMA = "n_shingles long, digest_high long, digest_low long, bands array<long>, sketch binary"
# A long document counts as several documents towards the block size.
TEXT_WEIGHT_EXPR = "1 + n_shingles div 1000"


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_size: int = 2000,
) -> DataFrame:
    """Cluster near-duplicates, returning `key`, `doc_id`, `n_shingles`, `component_id` and `kept` per document.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least `threshold`. There are no false positives, and a pair
    exactly at the threshold is missed with a probability of about one in a million. `component_id` is the
    smallest id in the document's connected component, and `kept` is true if that is the document's own id.
    `block_size` is the number of documents a task compares at a time and does not affect the result.

    Null and blank texts are never linked. Duplicate rows get identical results. A row with a null id is
    kept unless its component has a non-null id. Other columns are ignored. Empty input gives empty output.
    """
    if shingle_size < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    lsh_params = LshParams.for_threshold(threshold)
    texts = docs.select(row_key().alias("key"), "doc_id", "text")
    sketch_filter = partial(_make_sketch_predicate, limit=lsh_params.differing_bits)
    jaccard_filter = partial(
        _make_jaccard_predicate,
        close=sketch_filter,
        shingle_size=shingle_size,
        threshold=Fraction(str(threshold)),
    )
    signature_fn = partial(
        _compute_signatures, shingle_size=shingle_size, band_size=lsh_params.band_size
    )
    with temporary_defaults(spark, SHUFFLE_CLEANUP_CONF), temporary_steps(
        spark
    ) as keep:
        signatures = checkpoint(
            with_batch_columns(texts, signature_fn, SIGNATURE_SCHEMA).drop("text")
        )
        nodes = _deduplicate_shingle_sets(signatures)
        band_members = nodes.select(
            explode("bands").alias("group"), "node", lit(1).alias("weight")
        )
        candidate_components = link_within_groups(
            band_members, nodes.select("node", "sketch"), sketch_filter, block_size
        )
        candidates = nodes.select("node", "key", "n_shingles", "sketch").join(
            candidate_components, "node"
        )
        candidate_texts = checkpoint(
            texts.join(candidates, "key").drop("key", "doc_id").dropDuplicates(["node"])
        )
        members = candidate_texts.selectExpr(
            "component AS group", "node", f"{TEXT_WEIGHT_EXPR} AS weight"
        )
        components = link_within_groups(
            members,
            candidate_texts.select("node", "sketch", "text"),
            jaccard_filter,
            block_size,
        )
        return keep(_label_documents(signatures, nodes, components))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks `kept`, with the input schema, deduplicated by id and text."""
    key_col = unique_column_name(docs, "key")
    duplicate_keys = (
        near_duplicate_groups(docs, shingle_size, threshold)
        .filter("NOT kept")
        .select(col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col)
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component and `kept` flag, using two-word shingles and an 80% similarity threshold."""
    return near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_size=2, threshold=0.8
    ).drop("key")


def _compute_signatures(batches: Batches, shingle_size: int, band_size: int) -> Batches:
    for batch in batches:
        shingles, set_sizes = shingle_sets(batch["text"], shingle_size)
        signatures = min_hashes(shingles, set_sizes)
        offsets = lengths_to_offsets(set_sizes)
        bands = band_keys(signatures, band_size)
        sketches = odd_sketches(signatures)
        yield pa.record_batch(
            {
                "n_shingles": set_sizes,
                "digest_high": segment_sums(shingles, offsets),
                "digest_low": segment_sums(mix64(shingles), offsets),
                "bands": to_list_array(
                    np.full(len(batch), bands.shape[1]), bands.ravel()
                ),
                "sketch": to_binary_array(
                    np.arange(len(batch) + 1) * sketches.shape[1], sketches.ravel()
                ),
            }
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Assign a `node` id to each distinct shingle set, keeping its smallest document id and any one document's key."""
    first_aggs = [
        first(name).alias(name) for name in ("key", "n_shingles", "bands", "sketch")
    ]
    distinct_sets = (
        signatures.filter("n_shingles > 0")
        .groupBy(SET_DIGEST_COLUMNS)
        .agg(F.min("doc_id").alias("least_id"), *first_aggs)
    )
    return checkpoint(distinct_sets.withColumn("node", monotonically_increasing_id()))


def _label_documents(
    signatures: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = nodes.select("node", "least_id", *SET_DIGEST_COLUMNS)
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("least_id").alias("reached_id"))
    )
    labels = nodes.join(
        attach(components, min_ids, "component", "inner"), "node", "left"
    )
    return attach(signatures, labels, SET_DIGEST_COLUMNS).selectExpr(
        "key",
        "doc_id",
        "n_shingles",
        "coalesce(reached_id, least_id, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def _make_sketch_predicate(
    rows: pa.Table, limit: int
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sketches = flatten_bytes(rows["sketch"].combine_chunks())[0].reshape(len(rows), -1)
    return (
        lambda a, b: differing_bits(sketches.take(a, axis=0), sketches.take(b, axis=0))
        <= limit
    )


def _make_jaccard_predicate(
    rows: pa.Table, close: PairPredicateFactory, shingle_size: int, threshold: Fraction
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    sets, sketch_predicate = [], close(rows)
    for batch in split_batches(rows.to_batches()):
        shingles, set_sizes = shingle_sets(batch["text"], shingle_size)
        sets += np.split(shingles, np.cumsum(set_sizes)[:-1])

    def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = int(
            np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
        )
        return intersection_size * threshold.denominator >= threshold.numerator * (
            len(a) + len(b) - intersection_size
        )

    def jaccard_predicate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        is_match = sketch_predicate(a, b)
        is_match[is_match] = [
            meets_threshold(sets[i], sets[j]) for i, j in zip(a[is_match], b[is_match])
        ]
        return is_match

    return jaccard_predicate
