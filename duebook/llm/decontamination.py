"""Detect benchmark contamination in documents using a prefix-filtered join on shingle sets.

The first pass computes the corpus frequency of each benchmark shingle. The second joins documents on
the rarest shingle of each benchmark window and verifies the candidate matches (`prefix_join`).
The benchmark is split into size-bounded blocks, each of which is broadcast. If it fits in one block,
the documents are not shuffled.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from duebook.functions.names import unique_column_name
from duebook.llm.arrays import (
    flatten_span_lists,
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_sums,
    build_span_lists,
)
from duebook.llm.corpus import (
    SPANS_TYPE,
    Batches,
    with_batch_columns,
    apply_preserving_columns,
    read_table,
    row_key,
)
from duebook.llm.prefix_join import PrefixIndex, Windows, words_of
from duebook.llm.words import split_batches
from duebook.operators.numbering import with_offsets
from duebook.session import checkpoint

CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>"
)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_words_per_hit: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Mark spans in `docs` that match `window` consecutive words of a `benchmark` item, or all of a shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds `n_words`,
    the matched word count `n_hit`, the matched spans `hits` (zero-based, end-exclusive), the distinct
    `item_ids` as sorted strings, and `contaminated`, true if at least one in `max_words_per_hit` words matches.
    Existing columns with these names are replaced. A block may exceed `block_bytes` by at most one item.

    Null text is treated as empty in both inputs. Items with a null `item_id` match but are not listed.
    Duplicate documents are each marked, and duplicate items count once. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    texts = docs.select(row_key().alias("key"), "text")
    key_col = unique_column_name(docs, "key")
    prior_col = unique_column_name(docs, "earlier")
    *prior_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    inputs = {"text": col("text")}
    item_ids = col("item_ids")
    if prior_blocks:
        marked_dfs = (
            _mark_matches(texts, _build_prefix_index(texts, block, window))
            for block in prior_blocks
        )
        matched_dfs = [
            checkpoint(df.filter("n_hit > 0").select("key", "hits", "item_ids"))
            for df in marked_dfs
        ]
        agg_exprs = [
            flatten(collect_set(name)).alias(name) for name in ("hits", "item_ids")
        ]
        prior_matches = (
            reduce(DataFrame.union, matched_dfs).groupBy("key").agg(struct(*agg_exprs))
        )
        docs = docs.withColumn(key_col, row_key()).join(
            prior_matches.toDF(key_col, prior_col), key_col, "left"
        )
        inputs["earlier_hits"] = col(prior_col).hits
        item_ids = concat(item_ids, coalesce(col(prior_col).item_ids, array()))
    outputs = {
        "item_ids": sort_array(array_distinct(array_compact(item_ids))),
        "contaminated": expr(f"n_hit > 0 AND {max_words_per_hit} * n_hit >= n_words"),
    }
    return (
        _mark_matches(docs, _build_prefix_index(texts, last_block, window), **inputs)
        .withColumns(outputs)
        .drop(key_col, prior_col)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by `mark_contamination`, preserving the original columns of `docs`."""
    return apply_preserving_columns(
        docs, lambda df: mark_contamination(df, benchmark).filter("NOT contaminated")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and whether it covers at least 5% of its words."""
    marked_df = mark_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), "text")
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        return [items]
    offsets_df, total = with_offsets(items, "start", ["item_id", "text"], item_bytes)
    return [
        offsets_df.filter(col("start").between(pos, pos + block_bytes - 1))
        for pos in range(0, total, block_bytes)
    ]


def _build_prefix_index(texts: DataFrame, block: DataFrame, window: int) -> PrefixIndex:
    """Index each window of a benchmark block by its least frequent shingle across `texts`."""
    windows = Windows(block.toArrow(), window)
    counts = texts.select("text").mapInArrow(
        partial(_count_shingles, windows=windows), "shingle long, n long"
    )
    totals = counts.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(windows.shingles.keys), np.int64)
    frequency[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return PrefixIndex(windows, frequency)


def _count_shingles(batches: Batches, windows: Windows) -> Batches:
    counts = np.zeros(len(windows.shingles.keys), np.int64)
    for batch in split_batches(batches):
        np.add.at(counts, windows.shingles_in(words_of(batch["text"]))[1], 1)
    yield pa.record_batch({"shingle": np.flatnonzero(counts), "n": counts[counts > 0]})


def _mark_matches(docs: DataFrame, index: PrefixIndex, **inputs: Column) -> DataFrame:
    return with_batch_columns(
        docs, partial(_mark_batches, index=index), CONTAMINATION_SCHEMA, **inputs
    )


def _mark_batches(batches: Batches, index: PrefixIndex) -> Batches:
    for batch in batches:
        words = words_of(batch["text"])
        row, start, window = index.occurrences(words)
        item_row, item_ids = index.windows.items_of(row, window)
        spans = row, start, start + index.windows.length[window]
        if "earlier_hits" in batch.column_names:
            spans = np.hstack([spans, flatten_span_lists(batch["earlier_hits"])])
        row, start, end = merge_spans(*spans)
        n_spans = np.bincount(row, minlength=len(batch))
        yield pa.record_batch(
            {
                "n_words": words.counts,
                "n_hit": segment_sums(end - start, lengths_to_offsets(n_spans)),
                "hits": build_span_lists(n_spans, start, end),
                "item_ids": to_list_array(
                    np.bincount(item_row, minlength=len(batch)), item_ids
                ),
            }
        )
