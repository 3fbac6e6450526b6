"""Detect hot keys that have too many rows for one task, such as the case of a large group plan.

Detection affects only the query plan. Every row is processed either way, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, log2
from operator import and_
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, grouping_id, isnotnull, isnull, lit

from duebook.operators.sizes import estimate_source_bytes
from duebook.session import get_shuffle_partitions

ROWS_PER_TASK = "spark.duebook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000
# Skew detection is skipped when a table's source size is at most this value times the rows per task.
SKEW_CHECK_BYTES_PER_ROW = 32
# Keys sampled per task's worth of rows: enough to estimate a hot key's row count to within about 5%.
SAMPLED_KEYS = 400

_key_stats_cache: WeakKeyDictionary[
    DataFrame, dict[tuple[str, ...], tuple[float, list[tuple]]]
] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """Hot `values` of the key `columns`, each a tuple with one item per column. Null is a valid key value."""

    columns: tuple[str, ...]
    values: tuple[tuple, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.values)

    def match(self) -> Column:
        """Return a predicate for rows where every key column has a hot value. Supports Parquet pushdown."""
        predicates = []
        for name, values in zip(self.columns, zip(*self.values)):
            is_hot = col(name).isin([value for value in values if value is not None])
            predicates.append(
                is_hot | isnull(name) if None in values else is_hot & isnotnull(name)
            )
        return reduce(and_, predicates) if predicates else lit(False)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task, which should fit comfortably in memory."""
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def find_hot_keys(columns: Sequence[str], tables: Sequence[DataFrame]) -> HotKeys:
    """Return keys whose row count in any table exceeds both the per-task target and half an average partition.

    Counts are estimated from a sample of the key columns and cached per table and column list. Each
    table yields at most two hot keys per shuffle partition, so the result does not grow with the data.
    """
    values = dict.fromkeys(
        key
        for table in tables
        for key in _get_cached_key_stats(tuple(columns), table)[1]
    )
    return HotKeys(tuple(columns), tuple(values))


def estimate_num_partitions(
    columns: Sequence[str], tables: Sequence[DataFrame]
) -> int | None:
    """Estimate the partition count needed to keep the largest table within the per-task row target.

    Returns None if one partition per core is enough.

    Spark sizes partitions by compressed bytes, which can put millions of narrow rows into one sort.
    Row counts are estimated from the hot key sample. Rounding up to a power of two lets similarly sized
    tables share a shuffle. The session's shuffle partition count is the minimum, since a join would
    otherwise reshuffle.
    """
    spark = tables[0].sparkSession
    num_partitions = max(
        _get_cached_key_stats(tuple(columns), table)[0] for table in tables
    ) / get_rows_per_task(spark)
    return (
        max(get_shuffle_partitions(spark), 1 << ceil(log2(num_partitions)))
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def repartition_if_needed(
    df: DataFrame, columns: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition `df` by `columns` if `num_partitions` is set (see `estimate_num_partitions`)."""
    return df.repartition(num_partitions, *columns) if num_partitions else df


def _get_cached_key_stats(
    columns: tuple[str, ...], table: DataFrame
) -> tuple[float, list[tuple]]:
    table_stats = _key_stats_cache.setdefault(table, {})
    if columns not in table_stats:
        table_stats[columns] = _search(columns, table)
    return table_stats[columns]


def _search(columns: tuple[str, ...], table: DataFrame) -> tuple[float, list[tuple]]:
    """Return a table's estimated row count (0 if the table is small) and its hot keys."""
    rows_per_task = get_rows_per_task(table.sparkSession)
    if estimate_source_bytes(table) <= rows_per_task * SKEW_CHECK_BYTES_PER_ROW:
        return 0, []
    max_hot_keys = 2 * get_shuffle_partitions(table.sparkSession)
    fraction = min(1.0, SAMPLED_KEYS / rows_per_task)
    top_counts = (
        table.select(*columns)
        .sample(fraction, seed=0)
        .groupingSets([columns, []], *columns)
        .agg(count("*").alias("_rows"), grouping_id().alias("_is_total"))
        .filter(col("_rows") > rows_per_task * fraction)
        .orderBy(desc("_is_total"), desc("_rows"))
        .take(1 + max_hot_keys)
    )
    sample_size = top_counts[0]["_rows"] if top_counts else 0
    return sample_size / fraction, [
        row[: len(columns)]
        for row in top_counts[1:]
        if row["_rows"] * max_hot_keys > sample_size
    ]
