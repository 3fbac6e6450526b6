"""Aging of open debt and recovery rates by billing month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, percentile_approx, trunc

from duebook.functions.money import sum_money, safe_divide
from duebook.plans.monthly.rollup import (
    OPEN_FILTER,
    PAID_IN_FULL,
    PAID_IN_PART,
    build_invoice_rollup,
    with_age,
)
from duebook.settings import DEFAULTS, Settings, month_end
from duebook.sources import Source, Sources

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The rank error of a percentile is at most the client's invoice count divided by this value.
PERCENTILE_ACCURACY = 2000


def get_open_invoices(sources: Sources, settings: Settings) -> DataFrame:
    """Return the cleaned invoices with an outstanding balance, across all clients."""
    return build_invoice_rollup(sources, settings.for_all_clients(), OPEN_FILTER)


def portfolio_aging(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open debt by client and phase, with each phase's share and capital-weighted average days past due."""
    invoices = get_open_invoices(Sources(spark, source), settings)
    phase_totals = invoices.groupBy("client_id", "fase").agg(
        expr("count(*) AS invoices"),
        expr("count(DISTINCT case_id) AS cases"),
        sum_money("actual_capital_total").alias("open_capital"),
        expr("sum(actual_capital_total * dpd_final) AS capital_days"),
        expr("sum(if(dpd_final IS NULL, NULL, actual_capital_total)) AS dated_capital"),
    )
    return phase_totals.withColumn(
        "client_capital", F.sum("open_capital").over(Window.partitionBy("client_id"))
    ).select(
        "client_id",
        "fase",
        "invoices",
        "cases",
        "open_capital",
        safe_divide("open_capital", "client_capital").alias("share"),
        safe_divide("capital_days", "dated_capital").alias("weighted_dpd"),
    )


def phase_migration(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project how open debt moves between phases, and therefore rates, by the end of next month if nothing is paid."""
    current = get_open_invoices(Sources(spark, source), settings).withColumnRenamed(
        "fase", "from_fase"
    )
    projected = with_age(current, month_end(settings.as_of, 1)).withColumnRenamed(
        "fase", "to_fase"
    )
    return projected.groupBy("client_id", "from_fase", "to_fase").agg(
        expr("count(*) AS invoices"),
        sum_money("actual_capital_total").alias("open_capital"),
    )


def recovery_by_vintage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute billed and recovered amounts and the recovery rate by client and accrual month."""
    invoices = build_invoice_rollup(Sources(spark, source), settings.for_all_clients())
    vintages = invoices.groupBy(
        "client_id", trunc("competencia", "month").alias("accrual_month")
    ).agg(
        expr("count(*) AS invoices"),
        expr(f"count_if(status_pagamento = '{PAID_IN_FULL}') AS paid_in_full"),
        expr(f"count_if(status_pagamento = '{PAID_IN_PART}') AS paid_in_part"),
        sum_money("greatest(original_capital_total, 0)").alias("billed"),
        sum_money(
            "if(original_capital_total > 0, greatest(valor_pago, 0), NULL)"
        ).alias("recovered"),
    )
    return vintages.withColumn("recovery_rate", safe_divide("recovered", "billed"))


def approx_dpd_percentiles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate percentiles of days past due in each client's open debt, for negotiating rate bands."""
    invoices_by_client = get_open_invoices(Sources(spark, source), settings).groupBy(
        "client_id"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    client_percentiles = invoices_by_client.agg(
        count("dpd_final").alias("invoices"),
        lit(list(PERCENTILES)).alias("percentile"),
        percentile_approx("dpd_final", probabilities, PERCENTILE_ACCURACY).alias("dpd"),
    )
    exploded = client_percentiles.selectExpr(
        "client_id", "invoices", "inline(arrays_zip(percentile, dpd))"
    )
    return exploded.select("client_id", "percentile", "invoices", "dpd")
