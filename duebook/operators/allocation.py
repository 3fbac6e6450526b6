"""Allocate monetary amounts across rows without rounding loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc, expr, lit

from duebook.functions.money import MONEY_TYPE, to_money
from duebook.operators.groups import Groups


def allocate_fifo(supplies: DataFrame, demands: DataFrame, groups: Groups) -> DataFrame:
    """Allocate supplies to outstanding demands in FIFO order within each group.

    Both inputs need the group keys, an `id`, a positive `amount` and a `day`, and are ordered by day
    (nulls last), then id. The result has the keys, `supply_id`, `demand_id` and `amount`; unallocated
    supply has a null `demand_id`.

    Running totals map each side to consecutive intervals on the same axis. Each interval start begins
    at most one supply/demand overlap, so the number of overlaps never exceeds the input row count.
    """
    combined = supplies.withColumn("is_supply", lit(True)).unionByName(
        demands.withColumn("is_supply", lit(False))
    )
    # Demands sort first, so every supply row carries its group's total demand.
    running_totals = groups.running_sum(
        groups.select(combined),
        ["is_supply", asc_nulls_last("day"), "id"],
        supplied=expr("if(is_supply, amount, 0)"),
        demanded=expr("if(is_supply, 0, amount)"),
    )
    intervals = running_totals.withColumn(
        "end", expr("if(is_supply, supplied, demanded)")
    ).selectExpr(
        *groups.keys, "is_supply", "id", "demanded", "end - amount AS start", "end"
    )
    active_intervals = groups.running_max(
        intervals,
        ["start", "is_supply"],
        supply=expr("if(is_supply, struct(end, id), NULL)"),
        demand=expr("if(is_supply, NULL, struct(end, id))"),
    )
    overlap_expr = f"CAST(if(demand.end < supply.end, demand.end, supply.end) - start AS {MONEY_TYPE})"
    surplus_expr = f"CAST(end - greatest(start, demanded) AS {MONEY_TYPE})"
    allocations_expr = f"stack(2, demand.id, if(demand IS NULL, NULL, {overlap_expr}), NULL, if(is_supply, {surplus_expr}, NULL))"
    return active_intervals.selectExpr(
        *groups.keys,
        "supply.id AS supply_id",
        f"{allocations_expr} AS (demand_id, amount)",
    ).filter("amount > 0 AND supply_id IS NOT NULL")


def apportion(
    df: DataFrame,
    groups: Groups,
    within: Sequence[str],
    total: str,
    weight: str,
    tie_break: str,
) -> DataFrame:
    """Add each row's `share` of its group's `total`, in proportion to `weight`; both must be positive.

    Uses the largest remainder method: shares are rounded down to cents, and the remaining cents go
    to the rows with the largest remainders. Ties are broken by ascending `tie_break`.
    """
    total_cents = f"CAST(100 * {total} AS decimal(30,0))"
    with_total_weight = groups.overall(df, within, _weights=F.sum(weight))
    floored = with_total_weight.selectExpr(
        "*",
        f"({total_cents} * {weight}) div _weights AS _cents",
        f"({total_cents} * {weight}) % _weights AS _remainder",
    )
    ranked = groups.number(floored, "_place", [desc("_remainder"), tie_break], within)
    with_allocated = groups.overall(ranked, within, _given=F.sum("_cents"))
    return with_allocated.select(
        *df.columns,
        to_money(f"0.01 * (_cents + int(_place <= {total_cents} - _given))").alias(
            "share"
        ),
    )
