"""Match payments to invoices by position within each case, as payments reference a case but not an invoice."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last_day

from duebook.functions.dates import in_month, in_month_range
from duebook.functions.money import to_money
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach
from duebook.plans.monthly.cases import get_enriched_cases
from duebook.plans.monthly.rollup import (
    PAID_FILTER,
    parse_dedup_candidates,
    join_and_deduplicate_invoices,
    with_details,
)
from duebook.session import checkpoint
from duebook.settings import Markers, Settings
from duebook.sources import Sources

# Sort by every column so that only identical rows tie and matching is deterministic.
PAYMENT_ORDER = (
    "payment_date",
    "payment_id",
    "payed_capital",
    "payment_insert_date",
    "payment_insert_time",
    "pay_insert_filename",
    "payment_insert_user",
)
INVOICE_ORDER = ("invoice_number", "invoice_id")
POSITION_KEYS = ["case_id", "position"]


def get_month_payments(payments: DataFrame, cases: DataFrame, as_of: date) -> DataFrame:
    """Return the payments for `cases` in the as-of month, including duplicates and reversals."""
    return attach(
        payments.filter(in_month("payment_date", as_of)),
        cases.select("case_id"),
        "case_id",
        "left_semi",
    )


def sum_paid_per_day(invoices: DataFrame) -> DataFrame:
    """Sum the paid amounts by case and invoice update date."""
    grouped = invoices.filter("valor_pago > 0").groupBy(
        "case_id", col("update_date").alias("update_dia")
    )
    return grouped.agg(to_money("sum(valor_pago)").alias("valor_pago_total_dia"))


def match_by_position(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each case's nth payment to its nth paid invoice, dropping unmatched rows on either side."""
    paid_invoices = invoices.filter("valor_pago > 0").select("case_id", *INVOICE_ORDER)

    def join_on_position(case_groups: Groups) -> DataFrame:
        numbered_payments = case_groups.number(
            case_groups.select(payments), "position", PAYMENT_ORDER
        )
        return case_groups.number(
            case_groups.select(paid_invoices), "position", INVOICE_ORDER
        ).join(numbered_payments, POSITION_KEYS)

    return apply_per_group(["case_id"], [invoices, payments], join_on_position)


def number_paid_invoices(
    paid_invoices: DataFrame, case_groups: Groups, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add each paid invoice's `position` within its case and the case's total paid on the same update date."""
    numbered = case_groups.number(
        paid_invoices, "position", INVOICE_ORDER, partition_by
    )
    return case_groups.overall(
        numbered,
        [*partition_by, "update_date"],
        valor_pago_total_dia=F.sum("valor_pago"),
    )


def build_invoice_positions(
    case_groups: Groups, invoices: DataFrame, cases: DataFrame, markers: Markers
) -> DataFrame:
    """Return the fully or partly paid invoices for `cases` across all months, numbered within each case."""
    return number_paid_invoices(
        join_and_deduplicate_invoices(
            case_groups, parse_dedup_candidates(invoices, markers, PAID_FILTER), cases
        ),
        case_groups,
    )


def build_payment_positions(
    case_groups: Groups, payments: DataFrame, cases: DataFrame
) -> DataFrame:
    """Return the payments for `cases` with their `position` within each case and `month`."""
    case_payments = case_groups.attach(
        case_groups.select(payments), cases.select("case_id"), "left_semi"
    )
    return case_groups.number(
        case_payments.withColumn("month", last_day("payment_date")),
        "position",
        PAYMENT_ORDER,
        ["month"],
    )


def get_active_cases(
    sources: Sources, settings: Settings, since: date, paying_only: bool = False
) -> DataFrame:
    """Return enriched cases with a payment or paid invoice from the month of `since` through the as-of month.

    Only these cases can earn commission in that period. Most of a portfolio is inactive, so most invoices
    skip the sort, and also the parsing and shuffle if the active cases are small enough to broadcast.
    `postings` counts a case's payment rows in the period, so no higher position can match a payment.
    """
    payments = sources["payment"].filter(
        in_month_range("payment_date", since, settings.as_of)
    )
    activity = payments.selectExpr("case_id", "1 AS postings")
    if not paying_only:
        paid_invoices = (
            sources["invoice"]
            .filter(in_month_range("update_date", since, settings.as_of))
            .filter(PAID_FILTER)
        )
        activity = activity.union(paid_invoices.selectExpr("case_id", "0 AS postings"))
    active_cases = activity.groupBy("case_id").agg(F.sum("postings").alias("postings"))
    return checkpoint(get_enriched_cases(sources, settings, active_cases))


def build_position_matches(
    sources: Sources, settings: Settings, how: str = "inner"
) -> DataFrame:
    """Join the month's eligible paid invoices to its payments by position, reading directly from the sources.

    how: 'inner' returns only matches, 'left' keeps unmatched invoices, and 'full' also keeps unmatched payments.
    """
    active_cases = get_active_cases(
        sources, settings, settings.as_of, paying_only=how == "inner"
    )
    payments = sources["payment"].filter(in_month("payment_date", settings.as_of))
    is_eligible = expr("position <= postings") | in_month("update_date", settings.as_of)

    def join_on_position(case_groups: Groups) -> DataFrame:
        invoices = build_invoice_positions(
            case_groups, sources["invoice"], active_cases, settings.markers
        ).filter(is_eligible)
        return invoices.join(
            build_payment_positions(case_groups, payments, active_cases),
            POSITION_KEYS,
            how,
        )

    return with_details(
        apply_per_group(["case_id"], [sources["invoice"], payments], join_on_position),
        settings.as_of,
    )
