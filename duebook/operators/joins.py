"""Lookup joins for data with heavily skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from duebook.operators.sizes import fits_broadcast
from duebook.operators.skew import (
    repartition_if_needed,
    find_hot_keys,
    estimate_num_partitions,
)
from duebook.session import get_shuffle_partitions

# Day ranges are split into bins of about a month. Values before day 0 or beyond about five years are
# clamped to the outer bins, so a range is replicated at most `LAST_BIN + 2` times.
BIN_DAYS = 30
LAST_BIN = 61
MAX_PUSHDOWN_KEYS = 1000
# Maximum size of the `prefilter` bitmap in 64-bit words, regardless of key count.
BITMAP_WORDS = 1 << 19


class KeyFilter:
    """Filter stored rows to those matching a batch's non-null values of an integer `key`.

    Up to `MAX_PUSHDOWN_KEYS` values are pushed down as a predicate so Parquet can skip pages and row
    groups. Larger key sets use a semi join.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._key = key
        self._keys = _deduplicate(batch.select(key).dropna())
        self._listed = [
            str(value) for (value,) in self._keys.take(MAX_PUSHDOWN_KEYS + 1)
        ]

    def select(self, df: DataFrame) -> DataFrame:
        if len(self._listed) > MAX_PUSHDOWN_KEYS:
            return attach(df, self._keys, self._key, "left_semi", sized=True)
        return df.filter(f"{self._key} IN ({', '.join(self._listed) or 'NULL'})")


def attach(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, without shuffling a hot key to a single partition.

    A small lookup is broadcast. Otherwise hot keys are salted: their rows are spread across all
    partitions and their lookup rows are replicated per salt. The salt comes from the input partition
    id, which splits even identical rows and, unlike a random salt, is deterministic across task retries.

    how: any join type that drops unmatched lookup rows: 'left', 'inner', 'left_semi', 'left_anti'.
    null_safe: treat null keys as equal.
    skewed_like: the table to sample for hot keys when `df` is expensive to compute or is streaming.
        Keys that become hot later are left to adaptive query execution (AQE) skew join handling.
    sized: derive the partition count from the estimated row count instead of leaving it to AQE.
    """
    keys = [on] if isinstance(on, str) else list(on)
    stats_source = df if skewed_like is None else skewed_like
    if fits_broadcast(lookup):
        return _join(df, broadcast(lookup), keys, how, null_safe)
    num_partitions = (
        estimate_num_partitions(keys, [stats_source])
        if sized and not stats_source.isStreaming
        else None
    )
    if stats_source.isStreaming or not (
        hot_keys := find_hot_keys(keys, [stats_source])
    ):
        return _join(df, lookup, keys, how, null_safe, num_partitions)
    num_salts = when(
        hot_keys.match(), get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return _join(
        salted_df, salted_lookup, [*keys, "_salt"], how, null_safe, num_partitions
    ).drop("_salt")


def prefilter(
    df: DataFrame, lookup: DataFrame, key: str, also: Column | None = None
) -> DataFrame:
    """Drop most rows whose integer `key` is not in `lookup`, to reduce the shuffle in a later join.

    Uses a broadcast bitmap of hashed keys as a Bloom filter. Rows that match or satisfy `also` are
    always kept. False positives increase as the bitmap fills, so the join itself is still required.
    """
    if fits_broadcast(lookup):
        return df
    hash_expr = f"xxhash64(bigint({key}))"
    word_index = expr(f"pmod(shiftright({hash_expr}, 6), {BITMAP_WORDS})")
    bit_mask = f"shiftleft(1L, int({hash_expr} & 63))"
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = expr(f"(_bits & {bit_mask}) <> 0")
    return joined.filter(might_match if also is None else might_match | also).drop(
        "_word", "_bits"
    )


def join_null_safe(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join with null-safe equality. Has no skew handling, so use it only for keys that cannot be hot."""
    return _join(df, lookup, on, how, null_safe=True)


def attach_ranges(
    df: DataFrame,
    ranges: DataFrame,
    on: str,
    days: str,
    bounds: tuple[str, str],
    condition: Column | None = None,
    how: str = "left",
) -> DataFrame:
    """Join each row to the ranges with the same `on` key whose inclusive `bounds` contain its `days`.

    Overlapping ranges yield one row per match; null or reversed bounds match nothing. The range join
    runs as an equi-join on the bin of `days`, so each row is compared only with nearby ranges. Spark
    broadcasts the ranges if they are small and otherwise shuffles by join key and bin.
    """
    low, high = bounds
    binned = ranges.filter(f"{low} <= {high}").select(
        col(on).alias("_owner"),
        expr(f"explode(sequence({_bin(low)}, {_bin(high)}))").alias("_bin"),
        *(column for column in ranges.columns if column != on),
    )
    range_condition = expr(
        f"{on} = _owner AND {_bin(days)} = _bin AND {days} BETWEEN {low} AND {high}"
    )
    return df.join(
        binned,
        range_condition if condition is None else range_condition & condition,
        how,
    ).drop("_owner", "_bin")


def _deduplicate(df: DataFrame) -> DataFrame:
    """Deduplicate rows with bounded partition sizes. Hot rows are deduplicated map-side, before the shuffle."""
    if not (num_partitions := estimate_num_partitions(df.columns, [df])):
        return df.distinct()
    hot_keys = find_hot_keys(df.columns, [df])
    regular_df = repartition_if_needed(
        df.filter(~hot_keys.match()), df.columns, num_partitions
    ).distinct()
    return (
        regular_df.union(df.filter(hot_keys.match()).distinct())
        if hot_keys
        else regular_df
    )


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    num_partitions: int | None = None,
) -> DataFrame:
    df = repartition_if_needed(df, keys, num_partitions)
    lookup = repartition_if_needed(lookup, keys, num_partitions)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} {'<=>' if null_safe else '='} {alias}"
        for key, alias in key_aliases.items()
    )
    return df.join(
        lookup.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def _bin(days: str) -> str:
    return f"greatest(-1, least({LAST_BIN}, {days} div {BIN_DAYS}))"
