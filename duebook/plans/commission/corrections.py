"""Corrections to billed commission for late postings, reversed payments and overcredited invoices.

See `billing` for the definitions of billed and earned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from duebook.functions.dates import in_month
from duebook.functions.money import to_money, sum_money
from duebook.operators.joins import attach
from duebook.plans.cash.ledger import match_reversals
from duebook.plans.commission.billing import (
    INVOICE_KEYS,
    get_billed_and_earned_postings,
    get_billed_postings,
    compute_monthly_credits,
)
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings, month_end, month_start
from duebook.sources import Source, Sources


def commission_true_up(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the change in each case's monthly commission caused by payments posted after the as-of date.

    A correction replaces the original posting. A late payment can shift other payments to different
    invoices, so the difference may not equal that payment's own commission and can be negative.
    """
    sources = Sources(spark, source)
    postings = get_billed_and_earned_postings(
        sources["payment"], settings.month_start, settings.as_of
    )
    credits = compute_monthly_credits(
        sources, settings, postings, affected=postings.filter("differs")
    )
    return _compare_billed_to_earned(credits, "client_id", "case_id").filter(
        "true_up <> 0"
    )


def commission_clawbacks(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    closed_months: int = 12,
) -> DataFrame:
    """List commission from the last `closed_months` months on payments reversed in the as-of month.

    `billed` is the amount billed on the payment by the `month_end` run, and `true_up` is the adjustment
    that only a true-up could have applied. A payment with multiple reversals is clawed back once,
    using the reversal with the lowest ID.
    """
    sources = Sources(spark, source)
    reversals = match_reversals(sources).filter(
        in_month("payment_date", settings.as_of) & col("earlier_month")
    )
    by_original_payment = reversals.groupBy(
        col("original_payment_id").alias("payment_id")
    )
    reversed_payments = checkpoint(
        by_original_payment.agg(F.min("payment_id").alias("reversal_id"))
    )
    closed_period = month_start(settings.as_of, -closed_months), month_end(
        settings.as_of, -1
    )
    postings = get_billed_and_earned_postings(sources["payment"], *closed_period)
    affected = attach(postings, reversed_payments, "payment_id", "left_semi")
    credits = compute_monthly_credits(
        sources, settings, postings, affected
    ).withColumnRenamed("billed_on", "month_end")
    reversed_credits = attach(
        credits, reversed_payments, "payment_id", "inner", skewed_like=postings
    )
    comparison = _compare_billed_to_earned(
        reversed_credits, *INVOICE_KEYS, "month_end", "payment_id", "reversal_id"
    )
    return comparison.filter("billed > 0 OR earned > 0").drop("earned")


def overcredited_invoices(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    closed_months: int = 12,
) -> DataFrame:
    """Find invoices whose total credit across monthly runs exceeds the highest paid amount in any of those runs.

    Positions reset each month, so a case's first paid invoice is matched to the first payment of every month.
    Covers the run for the as-of date and the preceding `closed_months` runs.
    """
    sources = Sources(spark, source)
    postings = get_billed_postings(
        sources["payment"], month_start(settings.as_of, -closed_months), settings.as_of
    )
    credits = compute_monthly_credits(
        sources, settings, postings, affected=postings
    ).filter("credited IS NOT NULL")
    invoice_totals = credits.groupBy(INVOICE_KEYS).agg(
        F.max("valor_pago").alias("valor_pago"),
        count("*").alias("months"),
        sum_money("credited").alias("credited"),
        sum_money("commission").alias("commission"),
    )
    return invoice_totals.withColumn(
        "excess", to_money("credited - valor_pago")
    ).filter("excess > 0")


def _compare_billed_to_earned(credits: DataFrame, *keys: str) -> DataFrame:
    totals = (
        sum_money(f"if(run = '{run}', commission, NULL)").alias(run)
        for run in ("billed", "earned")
    )
    return (
        credits.groupBy(*keys)
        .agg(*totals)
        .withColumn("true_up", to_money("earned - billed"))
    )
