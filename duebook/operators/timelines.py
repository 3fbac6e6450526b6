"""As-of joins and date range sums, computed in one ordered pass to avoid a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, struct

from duebook.operators.groups import Groups


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    groups: Groups,
    date_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Join each row in `groups` to the `order_by` columns of its group's latest event on or before `date_col`.

    The first `order_by` column is the event date; the rest break ties in descending order, nulls last.
    Null keys and dates never match.
    """
    valid_events = events.dropna(subset=[*groups.keys, order_by[0]]).select(
        *groups.keys,
        col(order_by[0]).alias(date_col),
        struct(*order_by).alias("_event"),
    )
    timeline = df.unionByName(valid_events, allowMissingColumns=True).withColumn(
        "_is_row", isnull("_event")
    )
    latest = groups.running_max(
        groups.select(timeline), [date_col, "_is_row"], _latest=col("_event")
    )
    return latest.filter("_is_row").select(*df.columns, "_latest.*")


def sum_between(
    periods: DataFrame,
    events: DataFrame,
    groups: Groups,
    bounds: tuple[str, str],
    date_col: str,
    amount_col: str,
) -> DataFrame:
    """For each distinct period in `groups`, sum `amount_col` over its group's events within `bounds`, inclusive.

    The sum is the running total on the end date minus the running total on the day before the start date,
    or 0 if there are no events. The key and `bounds` columns of `periods` must not contain nulls.
    """
    start_col, end_col = bounds
    valid_events = events.dropna(
        subset=[*groups.keys, date_col, amount_col]
    ).selectExpr(*groups.keys, f"{date_col} AS _day", f"{amount_col} AS _amount")
    before_start = f"date_sub({start_col}, 1)"
    boundaries = periods.selectExpr(
        "*",
        f"stack(2, {before_start}, false, greatest({end_col}, {before_start}), true) AS (_day, _is_end)",
    )
    # `_is_end` is null for events, so they sort before period boundaries on the same day.
    timeline = groups.select(
        boundaries.unionByName(valid_events, allowMissingColumns=True)
    )
    running_totals = groups.running_sum(
        timeline, ["_day", "_is_end"], _total=expr("nvl(_amount, 0)")
    )
    period_sum = expr(
        "max(_total) FILTER (WHERE _is_end) - max(_total) FILTER (WHERE NOT _is_end)"
    )
    return (
        running_totals.filter("_is_end IS NOT NULL")
        .groupBy(*periods.columns)
        .agg(period_sum.alias(amount_col))
    )
