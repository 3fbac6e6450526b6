"""Forecast next month's cash collections per client.

A single client's monthly series is too noisy to show a trend, so the trend is estimated from the
agency total and allocated by each client's recent share. The trend damping factor and the decay
factor for older shares are chosen by a grid search, backtested on the latest observed months.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, months_between, trunc

from duebook.functions.money import sum_money
from duebook.plans.monthly.cases import select_cases, with_client
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings, month_start
from duebook.sources import Source, Sources

BASELINE_MONTHS = 3
# Damping is how much monthly growth is carried forward; decay is a month's weight relative to the next.
DAMPING_FACTORS = (0.0, 0.5, 0.8, 1.0)
DECAY_FACTORS = (0.3, 0.6, 0.9)


def collections_forecast(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    lookback_months: int = 7,
    backtest_months: int = 5,
) -> DataFrame:
    """Forecast each client's collections for the as-of month, with a moving-average baseline and the actual amount.

    The forecast weights the previous `lookback_months`, using the parameters that did best over `backtest_months`.
    """
    if lookback_months < 2 or backtest_months < 1:
        raise ValueError(
            "a trend needs two months to look back on, and one to be tested in"
        )
    lags = range(1, lookback_months + backtest_months + 1)
    client_cash = checkpoint(_cash_by_month(Sources(spark, source), settings, lags[-1]))
    totals = dict(
        zip(
            lags,
            client_cash.selectExpr(
                *(f"nvl(sum({_cash_received_expr(lag)}), 0)" for lag in lags)
            ).first(),
        )
    )

    def backtest_error_expr(damping: float, decay: float) -> str:
        test_lags = range(1, backtest_months + 1)
        errors = (
            f"abs({_forecast_expr(n, lookback_months, totals, damping, decay)} - cash_{n})"
            for n in test_lags
        )
        return f"nvl(sum({' + '.join(errors)}), 0)"

    grid = list(product(DAMPING_FACTORS, DECAY_FACTORS))
    _, best_params = min(
        zip(
            client_cash.selectExpr(
                *(backtest_error_expr(*params) for params in grid)
            ).first(),
            grid,
        )
    )
    baseline_sum = " + ".join(f"cash_{lag}" for lag in lags[:BASELINE_MONTHS])
    return client_cash.selectExpr(
        "client_id",
        "cash_0 AS actual",
        f"double({baseline_sum}) / {BASELINE_MONTHS} AS baseline",
        f"{_forecast_expr(0, lookback_months, totals, *best_params)} AS forecast",
    )


def _cash_by_month(sources: Sources, settings: Settings, max_lag: int) -> DataFrame:
    """Return one row per client with `cash_<n>`, its collections n months before the as-of month, up to `max_lag`."""
    cases = select_cases(sources, settings.for_all_clients())
    in_range = col("payment_date").between(
        month_start(settings.as_of, -max_lag), settings.month_end
    )
    lag = months_between(
        lit(settings.month_start), trunc("payment_date", "month")
    ).alias("back")
    cash = (
        with_client(sources["payment"].filter(in_range), cases, "inner")
        .groupBy("client_id", lag)
        .sum("payed_capital")
    )
    client_cash = cash.toDF("client_id", "back", "cash").unionByName(
        cases.select("client_id").distinct(), True
    )
    columns = (
        sum_money(f"if(back = {n}, cash, NULL)").alias(f"cash_{n}")
        for n in range(max_lag + 1)
    )
    return client_cash.groupBy("client_id").agg(*columns)


def _forecast_expr(
    target_lag: int,
    lookback: int,
    totals: dict[int, float],
    damping: float,
    decay: float,
) -> str:
    """Build a client's forecast for `target_lag` months before the as-of month as a weighted sum of earlier months."""
    lags = range(target_lag + 1, target_lag + lookback + 1)
    forecast_total = (
        totals[target_lag + 1]
        * _estimate_monthly_growth([totals[lag] for lag in lags]) ** damping
    )
    weighted_total = sum(decay**lag * totals[lag] for lag in lags)
    scale = forecast_total / weighted_total if weighted_total else 0.0
    return (
        "("
        + " + ".join(
            f"{scale * decay**lag:.12e} * {_cash_received_expr(lag)}" for lag in lags
        )
        + ")"
    )


def _estimate_monthly_growth(totals: Sequence[float]) -> float:
    """Estimate the month-over-month growth ratio, clamped to [0.5, 2]. `totals` is ordered latest first."""
    pairs = [
        (later, earlier) for later, earlier in zip(totals, totals[1:]) if earlier > 0
    ]
    growth = (
        sum(later for later, _ in pairs) / sum(earlier for _, earlier in pairs)
        if pairs
        else 1.0
    )
    return min(max(growth, 0.5), 2.0)


def _cash_received_expr(lag: int) -> str:
    return f"double(greatest(cash_{lag}, 0))"
