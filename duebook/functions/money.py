"""Exact monetary arithmetic. Amounts are never computed in floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(28,2)"


def to_money(amount: str) -> Column:
    """Cast a SQL expression to `MONEY_TYPE`, the type of all computed amounts."""
    return expr(f"CAST({amount} AS {MONEY_TYPE})")


def sum_money(amount: str) -> Column:
    """Sum a SQL expression as `MONEY_TYPE`, returning 0 if all values are null."""
    return to_money(f"coalesce(sum({amount}), 0)")


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents; null on 64-bit overflow, which no real payment reaches."""
    return expr(f"try_cast(100 * {amount} AS bigint)")


def prorate(amount: str, weight: str, total: str) -> Column:
    """Compute `amount * weight / total` to the nearest cent, rounding half away from zero.

    `weight` and `total` must be positive. Uses integer division to avoid double rounding: decimal
    division rounds to six places first, which would push some amounts over the half-cent boundary.
    """
    half_cents = f"CAST(200 * abs({amount}) AS decimal(30,0))"
    share_in_cents = f"({half_cents} * {weight} + {total}) div (2 * {total})"
    return to_money(f"if({amount} < 0, -0.01, 0.01) * ({share_in_cents})")


def apply_rate(amount: str, rate: str) -> Column:
    """Compute `amount * rate` to the nearest cent, rounding half away from zero."""
    return to_money(f"round({amount} * {rate}, 2)")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if `denominator` is 0."""
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )
