"""Utilities for reading corpus tables and adding operator output columns to documents.

A document is a row with an integer `doc_id` and a string `text`. Both are nullable, and duplicate rows
are allowed. Operators pass other columns through, unless they add a column with the same name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from duebook.functions.names import unique_column_name
from duebook.llm.words import BATCH_BYTES, split_batches
from duebook.operators.sizes import estimate_source_bytes

# Delete a step's shuffle files as soon as its result is materialized, rather than waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
UNKNOWN_SIZE = 1 << 62
ROW_KEY_TYPE = "struct<id: long, hash: long>"
SPANS_TYPE = "array<struct<start: long, end: long>>"

Batches = Iterator[pa.RecordBatch]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table (`documents`, `labels`, `benchmark` or `conversations`) from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fingerprint_table_files(spark: SparkSession, folder: str, name: str) -> int:
    """Hash the paths, sizes and modification times of a table's non-empty files without reading data columns."""
    metadata_df = read_table(spark, folder, name).select("_metadata.*")
    hashes_df = metadata_df.select(
        xxhash64("file_path", "file_size", "file_modification_time").alias("stamp")
    )
    return hashes_df.distinct().agg(bit_xor("stamp")).first()[0] or 0


def row_key() -> Column:
    """Return a join key shared only by duplicate rows, even when ids are null or not unique."""
    doc_id = col("doc_id").cast("long")
    # Match the stored key's type exactly, or a join would add a cast and an extra shuffle.
    return struct(coalesce(doc_id, lit(0)), xxhash64(doc_id, "text")).cast(ROW_KEY_TYPE)


def assign_fold(num_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its id string modulo `num_folds`, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return exactly the columns of `docs`, aliasing extra columns to avoid name collisions."""
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary `label` per `doc_id`: 1 if `column` is nonzero in any of its rows. Nulls are ignored."""
    non_null_df = labels.select(
        "doc_id", (col(column).cast("int") != 0).cast("int").alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, selected by row hash."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def parts_for(docs: DataFrame, bytes_per_partition: int) -> int:
    """Return a partition count that uses every core and averages at most `bytes_per_partition` of source data."""
    total_bytes = estimate_source_bytes(docs)
    if total_bytes >= UNKNOWN_SIZE:
        total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        ceil(total_bytes / bytes_per_partition),
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "made" not in broadcast.value:
            broadcast.value["made"] = factory(*broadcast.value["arguments"])
        return broadcast.value["made"]

    return get_or_create


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[Batches], Batches],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in `schema` using `batch_fn`, which yields one output batch per small batch of `inputs`.

    Batches are sized by the first input, `text` by default. Only the input columns are serialized to Python.
    """
    inputs = inputs or {"text": col("text")}
    names = list(inputs)
    output_schema = StructType.fromDDL(schema)
    result_col = unique_column_name(df, "added")

    def evaluate(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = split_batches(
            map(pa.RecordBatch.from_struct_array, structs), batch_bytes, names[0]
        )
        return (batch.to_struct_array() for batch in batch_fn(batches))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    batch_udf = arrow_udf(evaluate, output_schema).asNondeterministic()
    result_df = df.withColumn(
        result_col, batch_udf(struct(*(inputs[name].alias(name) for name in names)))
    )
    return (
        result_df.drop(*output_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )
