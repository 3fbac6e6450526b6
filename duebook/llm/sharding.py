"""Shuffle documents reproducibly into shards of equal row counts.

Rows are numbered in id order, and a Feistel permutation maps each row number to a shuffled position.
Shard and slot are the remainder and quotient of that position divided by the shard count, so they
can be computed from the row number alone, and vice versa.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from duebook.functions.names import unique_column_name
from duebook.llm.corpus import read_table
from duebook.llm.feistel import Permutation
from duebook.operators.numbering import with_row_numbers


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` within it. Shard sizes differ by at most one row.

    The result depends only on the rows and the `seed`, not on input order or partitioning. Null keys
    sort first, ties are broken by a hash of all columns, and duplicate rows each get their own slot.
    Empty input produces empty output. Existing `shard` and `slot` columns are replaced.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hash_col = unique_column_name(df, "content")
    index_col = unique_column_name(df, "number")
    hashed_df = df.drop("shard", "slot").withColumn(
        hash_col, xxhash64(struct("*").cast("string"))
    )
    numbered_df, n_rows = with_row_numbers(hashed_df, index_col, [key, hash_col])
    permutation = Permutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    shard_columns = {
        "shard": (col(index_col) % shards).cast("int"),
        "slot": expr(f"{index_col} div {shards}"),
    }
    return (
        numbered_df.withColumn(index_col, permute(index_col))
        .withColumns(shard_columns)
        .drop(hash_col, index_col)
    )


def slots_to_row_numbers(
    shard: int, slots: np.ndarray, n_rows: int, shards: int, seed: int = 0
) -> np.ndarray:
    """Map a shard's `slots` back to zero-based row numbers in key order, for a dataset of `n_rows` rows."""
    return Permutation(n_rows, seed).invert(np.asarray(slots) * shards + shard)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards and return each one's shard, slot, size and checksum."""
    text = coalesce("text", lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(docs, shards=16).withColumn(
        "grown_shard", lit(None).cast("int")
    )
