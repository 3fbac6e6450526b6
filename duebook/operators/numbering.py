"""Global row numbers and offsets without a single-partition window.

Rows are range-partitioned by the sort order and checkpointed to fix the boundaries. Large runs of ties
are split by input partition id. Only one total per partition is collected and broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from duebook.functions.names import unique_column_name
from duebook.session import checkpoint

# `monotonically_increasing_id` stores the row number within a partition in its lowest 33 bits.
IDS_PER_PARTITION = 1 << 33

Order = Sequence[str | Column]


def with_row_numbers(
    df: DataFrame, output_col: str, order: Order
) -> tuple[DataFrame, int]:
    """Return `df` with a 0-based global row number in `output_col`, and the total row count."""
    partition_col = unique_column_name(df, "part")
    sorted_df = _range_partition(df, order, partition_col).sortWithinPartitions(*order)
    checkpointed = checkpoint(
        sorted_df.withColumn(
            output_col, monotonically_increasing_id() % IDS_PER_PARTITION
        )
    )
    return _add_partition_offsets(
        checkpointed,
        output_col,
        partition_col,
        checkpointed.groupBy(partition_col).count(),
    )


def with_offsets(
    df: DataFrame, output_col: str, order: Order, size: Column
) -> tuple[DataFrame, int]:
    """Return `df` with the sum of `size` over all preceding rows in `output_col`, and the grand total.

    Only identical rows may tie on `order`.
    """
    partition_col = unique_column_name(df, "part")
    checkpointed = checkpoint(_range_partition(df, order, partition_col))
    window = (
        Window.partitionBy(partition_col)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = checkpointed.withColumn(output_col, F.sum(size).over(window) - size)
    return _add_partition_offsets(
        local_offsets,
        output_col,
        partition_col,
        checkpointed.groupBy(partition_col).agg(F.sum(size)),
    )


def _range_partition(df: DataFrame, order: Order, partition_col: str) -> DataFrame:
    partitioned = df.withColumn(partition_col, spark_partition_id()).repartitionByRange(
        *order, partition_col
    )
    return partitioned.withColumn(partition_col, spark_partition_id())


def _add_partition_offsets(
    df: DataFrame, output_col: str, partition_col: str, totals: DataFrame
) -> tuple[DataFrame, int]:
    """Add the `totals` of preceding partitions to the partition-local `output_col`. Also return the grand total."""
    offset_col = unique_column_name(df, "before")
    partition_totals = dict(sorted(totals.collect()))
    *offsets, total = accumulate(partition_totals.values(), initial=0)
    offset_table = pa.table(
        {
            partition_col: pa.array(partition_totals, pa.int32()),
            offset_col: pa.array(offsets, pa.int64()),
        }
    )
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(offset_table)), partition_col
    )
    return (
        joined.withColumn(output_col, col(offset_col) + col(output_col)).drop(
            partition_col, offset_col
        ),
        total,
    )
