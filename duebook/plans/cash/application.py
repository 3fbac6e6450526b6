"""Cash application: match payments to invoices by amount rather than by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from duebook.functions.money import to_cents, to_money
from duebook.operators.allocation import apportion, allocate_fifo
from duebook.operators.groups import Groups
from duebook.operators.pairing import match_nearest_by_date
from duebook.plans.cash.ledger import get_current_payments
from duebook.plans.monthly.cases import get_enriched_cases, apply_with_case_skew_split
from duebook.plans.monthly.rollup import (
    BILLED_FILTER,
    PAID_FILTER,
    parse_dedup_candidates,
    build_invoice_rollup,
    join_and_deduplicate_invoices,
    with_details,
)
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources

# Maximum number of days between a payment date and the matching invoice's update date.
MAX_GAP_DAYS = 5


def same_day_payment_split(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each case's daily cash pro rata to the invoices settled that day, preserving the total to the cent."""
    sources = Sources(spark, source)
    enriched_cases = get_enriched_cases(sources, settings.for_all_clients())
    parsed_invoices = parse_dedup_candidates(
        sources["invoice"], settings.markers, PAID_FILTER
    )
    daily_cash = (
        get_current_payments(sources["payment"])
        .groupBy("case_id", col("payment_date").alias("paid_on"))
        .agg(to_money("sum(payed_capital)").alias("day_cash"))
        .filter("day_cash > 0")
    )

    def allocate_daily_cash(groups: Groups) -> DataFrame:
        invoices = join_and_deduplicate_invoices(
            groups, parsed_invoices, enriched_cases
        )
        settled = groups.reusable(
            invoices.selectExpr(
                "invoice_id", "case_id", "update_date AS paid_on", "valor_pago"
            )
        )
        with_cash = groups.attach(
            settled,
            groups.reusable(groups.select(daily_cash)),
            "inner",
            within=["paid_on"],
        )
        return apportion(
            with_cash,
            groups,
            ["paid_on"],
            total="day_cash",
            weight="valor_pago",
            tie_break="invoice_id",
        )

    return apply_with_case_skew_split(sources, ["invoice"], allocate_daily_cash).select(
        "invoice_id", "case_id", "paid_on", "day_cash", "share"
    )


def oldest_first_allocation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each case's payment amounts to its invoices, FIFO by due date. Any surplus has a null `invoice_id`."""
    sources = Sources(spark, source)
    enriched_cases = get_enriched_cases(sources, settings.for_all_clients())
    parsed_invoices = parse_dedup_candidates(
        sources["invoice"], settings.markers, BILLED_FILTER
    )
    payments = (
        get_current_payments(sources["payment"])
        .filter(
            f"case_id IS NOT NULL AND payed_capital > 0 AND payment_date <= DATE'{settings.as_of}'"
        )
        .selectExpr(
            "case_id",
            "payment_id AS id",
            "payed_capital AS amount",
            "payment_date AS day",
        )
    )

    def allocate_payments(groups: Groups) -> DataFrame:
        debts = with_details(
            join_and_deduplicate_invoices(groups, parsed_invoices, enriched_cases),
            settings.as_of,
        ).selectExpr(
            "case_id",
            "invoice_id AS id",
            "original_capital_total AS amount",
            "data_vencimento AS day",
        )
        return allocate_fifo(payments, debts, groups)

    return apply_with_case_skew_split(
        sources, ["invoice", "payment"], allocate_payments
    ).toDF("case_id", "payment_id", "invoice_id", "amount")


def nearest_date_match(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Match each case's payments and invoices one-to-one by equal amount and nearest date."""
    sources = Sources(spark, source)
    invoices = build_invoice_rollup(
        sources, settings.for_all_clients(), PAID_FILTER
    ).select(
        "case_id",
        to_cents("valor_pago").alias("cents"),
        expr("invoice_id AS id"),
        expr("update_date AS day"),
    )
    return match_nearest_by_date(
        get_receipts(sources), invoices, ["case_id", "cents"], max_gap_days
    ).selectExpr(
        "left_id AS payment_id",
        "right_id AS invoice_id",
        "case_id",
        "CAST(cents * 0.01 AS decimal(18,2)) AS amount",
        "int(gap) AS gap_days",
    )


def get_receipts(sources: Sources) -> DataFrame:
    """Return the ledger's positive payments in the schema that `match_nearest_by_date` expects."""
    positive_payments = get_current_payments(sources["payment"]).filter(
        "payed_capital > 0"
    )
    return positive_payments.select(
        "case_id",
        to_cents("payed_capital").alias("cents"),
        expr("payment_id AS id"),
        expr("payment_date AS day"),
    )
