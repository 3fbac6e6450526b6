"""Skew-aware window functions.

A standard window sorts each group in a single task. That is the cheapest plan for typical cases, but
one group plan can hold a third of all invoices. `apply_per_group` detects such hot keys first, then
applies the same transformation twice: to the regular groups, which reuse one shuffle for all their
joins and windows, and to the hot groups, whose rows stay distributed across partitions. The result
does not depend on which keys are classified as hot.

    def add_positions(cases: Groups) -> DataFrame:
        return cases.number(cases.select(invoices), "position", ["invoice_number"])

    apply_per_group(["case_id"], [invoices], add_positions)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from duebook.operators.joins import attach, join_null_safe
from duebook.operators.sizes import fits_broadcast
from duebook.operators.skew import (
    HotKeys,
    repartition_if_needed,
    find_hot_keys,
    estimate_num_partitions,
)
from duebook.session import checkpoint, get_shuffle_partitions

Order = Sequence[str | Column]


def apply_per_group(
    keys: Sequence[str],
    tables: Sequence[DataFrame],
    transform: Callable[[Groups], DataFrame],
) -> DataFrame:
    """Apply `transform` separately to the regular and hot groups of `keys` in `tables`, and union the results."""
    hot_keys = find_hot_keys(keys, tables)
    regular_df = transform(Groups(hot_keys, estimate_num_partitions(keys, tables)))
    return (
        regular_df.unionByName(transform(HotGroups(hot_keys)))
        if hot_keys
        else regular_df
    )


@dataclass(frozen=True)
class Groups:
    """Window and join operations for groups that fit in a single task, i.e. all but the `hot` keys.

    `within` adds further grouping columns. Windows treat null as a regular key value. Sort order
    defaults to ascending with nulls first. For large tables, `tasks` sets an explicit partition
    count so that partition size stays bounded as the data grows.
    """

    hot: HotKeys
    tasks: int | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return self.hot.columns

    def select(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the rows that belong to these groups."""
        return df.filter(~self.hot.match()) if self.hot else df

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to a `lookup` that has at most one row per group."""
        return df.join(
            broadcast(lookup) if fits_broadcast(lookup) else lookup,
            [*self.keys, *within],
            how,
        )

    def arrange_with(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join to `lookup` and repartition by the group keys, shuffling `df` only once."""
        if not fits_broadcast(lookup):
            df = repartition_if_needed(df, self.keys, self.tasks)
            lookup = repartition_if_needed(lookup, self.keys, self.tasks)
        return self.arrange(self.attach(df, lookup, how))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the group keys so that subsequent windows and aggregations share one shuffle."""
        return (
            df.repartition(self.tasks, *self.keys)
            if self.tasks
            else df.repartition(*self.keys)
        )

    def number(
        self, df: DataFrame, output_col: str, order: Order, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add a 1-based row number within each group. Tied rows get distinct numbers."""
        return self.running_sum(df, order, within, **{output_col: lit(1)})

    def running_sum(
        self, df: DataFrame, order: Order, within: Sequence[str] = (), **values: Column
    ) -> DataFrame:
        """Add a per-group running sum of each of `values`, including the current row."""
        return self.running(df, order, within, sums=values, maxima={})

    def running_max(
        self, df: DataFrame, order: Order, within: Sequence[str] = (), **values: Column
    ) -> DataFrame:
        """Add a per-group running maximum of each of `values`, including the current row."""
        return self.running(df, order, within, sums={}, maxima=values)

    def running(
        self,
        df: DataFrame,
        order: Order,
        within: Sequence[str],
        sums: dict[str, Column],
        maxima: dict[str, Column],
    ) -> DataFrame:
        """Add running sums and maxima in one pass. Both ignore nulls."""
        window = (
            Window.partitionBy(*self.keys, *within)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumns(
            {
                name: value.over(window)
                for name, value in _build_aggregates(sums, maxima).items()
            }
        )

    def previous(
        self,
        df: DataFrame,
        output_col: str,
        order: Sequence[str],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add a struct of the previous row's `order` columns, or null for the first row in a group."""
        window = Window.partitionBy(*self.keys, *within).orderBy(*order)
        return df.withColumn(output_col, lag(struct(*order)).over(window))

    def overall(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        """Add `aggregates` computed over each row's entire group."""
        window = Window.partitionBy(*self.keys, *within)
        return df.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        """Return `df` as is. `HotGroups` checkpoints it, as its `overall` and subgroup `attach` read it twice."""
        return df


class HotGroups(Groups):
    """Operations for the few groups too large for one task. No step shuffles a whole group to one partition."""

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(self.hot.match())

    def attach(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "left",
        within: Sequence[str] = (),
    ) -> DataFrame:
        if within:
            return attach(df, lookup, [*self.keys, *within], how)
        # Safe to broadcast: one row per hot group, and at most two hot groups per shuffle partition.
        return df.join(broadcast(self.select(lookup)), list(self.keys), how)

    def arrange(self, df: DataFrame) -> DataFrame:
        return df

    def running(
        self,
        df: DataFrame,
        order: Order,
        within: Sequence[str],
        sums: dict[str, Column],
        maxima: dict[str, Column],
    ) -> DataFrame:
        """Compute running aggregates per range slice, then merge in the carry-over from preceding slices."""
        keys = [*self.keys, *within]
        sliced = _assign_range_slices(df, [*keys, *order])
        partial_df = super().running(sliced, order, [*within, "_slice"], sums, maxima)
        merged_cols = {name: greatest(name, f"_before_{name}") for name in maxima}
        for name in sums:
            data_type = partial_df.schema[name].dataType
            slice_sum = col(name)
            carry_over = col(f"_before_{name}").cast(data_type)
            merged_cols[name] = coalesce(
                slice_sum + carry_over, slice_sum, carry_over
            ).cast(data_type)
        joined = join_null_safe(
            partial_df,
            broadcast(_compute_carry_over(sliced, keys, sums, maxima)),
            [*keys, "_slice"],
        )
        return joined.withColumns(merged_cols).select(partial_df.columns).drop("_slice")

    def previous(
        self,
        df: DataFrame,
        output_col: str,
        order: Sequence[str],
        within: Sequence[str] = (),
    ) -> DataFrame:
        keys = [*self.keys, *within]
        sliced = _assign_range_slices(df, [*keys, *order])
        partial_df = super().previous(sliced, output_col, order, [*within, "_slice"])
        carry_over = _compute_carry_over(
            sliced, keys, sums={}, maxima={output_col: struct(*order)}
        )
        joined = join_null_safe(partial_df, broadcast(carry_over), [*keys, "_slice"])
        return (
            joined.withColumn(output_col, coalesce(output_col, f"_before_{output_col}"))
            .select(partial_df.columns)
            .drop("_slice")
        )

    def overall(
        self, df: DataFrame, within: Sequence[str] = (), **aggregates: Column
    ) -> DataFrame:
        keys = [*self.keys, *within]
        # Checkpointing gives the aggregates a known size, often small enough to broadcast and avoid shuffling `df`.
        return attach(
            df,
            checkpoint(df.groupBy(*keys).agg(*_alias_columns(aggregates))),
            keys,
            null_safe=True,
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        return checkpoint(df)


def _build_aggregates(
    sums: dict[str, Column], maxima: dict[str, Column]
) -> dict[str, Column]:
    return {name: F.sum(value) for name, value in sums.items()} | {
        name: F.max(value) for name, value in maxima.items()
    }


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _compute_carry_over(
    sliced: DataFrame,
    keys: Sequence[str],
    sums: dict[str, Column],
    maxima: dict[str, Column],
) -> DataFrame:
    """Return the sums and maxima over a group's preceding slices, for each slice after its first.

    Slices are consecutive ranges, so each continues at most one group. The result therefore has fewer
    rows than there are slices, regardless of data volume.
    """
    slice_aggregates = sliced.groupBy(*keys, "_slice").agg(
        *_alias_columns(_build_aggregates(sums, maxima))
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return slice_aggregates.select(
        *keys,
        "_slice",
        count("_slice").over(preceding_window).alias("_slices_before"),
        *(F.sum(name).over(preceding_window).alias(f"_before_{name}") for name in sums),
        *(
            F.max(name).over(preceding_window).alias(f"_before_{name}")
            for name in maxima
        ),
    ).filter("_slices_before > 0")


def _assign_range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition `df` evenly by `order` and add the partition id as `_slice`.

    The input partition id breaks ties. This also splits large runs of identical rows and, unlike a
    random salt, is deterministic across task retries. The checkpoint fixes the range boundaries,
    which Spark would otherwise resample for each consumer.
    """
    num_slices = 2 * get_shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        num_slices, *order, "_origin"
    )
    return checkpoint(
        partitioned.drop("_origin").withColumn("_slice", spark_partition_id())
    )
