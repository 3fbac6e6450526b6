"""Commission fact table: invoices paid in the month with their payment, prorated amount, rate and commission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, when

from duebook.functions.dates import in_month
from duebook.functions.money import prorate
from duebook.operators.joins import attach
from duebook.plans.monthly.cases import (
    select_cases,
    classify_debtors,
    filter_by_client,
    aggregate_promise_maxima,
)
from duebook.plans.monthly.matching import build_position_matches
from duebook.plans.monthly.rates import get_active_bands, apply_commission_rates
from duebook.settings import Settings
from duebook.sources import Sources

# Fact table columns, in the order used by the detail report.
FACT_COLUMNS = [
    "case_id",
    "ref_number",
    "client_ref_number",
    "invoice_id",
    "invoice_number",
    "original_capital_total",
    "actual_capital_total",
    "valor_pago",
    "status_pagamento",
    "competencia",
    "vencimento_original",
    "data_vencimento",
    "codigo_titulo",
    "dpd_invoice",
    "live_dpd",
    "dpd_final",
    "fase",
    "update_date",
    "promise_date",
    "promise_capital",
    "contact_date",
    "case_statute_id",
    "persons_born_number",
    "documento_tipo",
    "payment_id",
    "payment_date",
    "payed_capital_original",
    "payed_capital_proporcional",
    "commission_rate",
    "valor_comissao",
    "payment_insert_date",
    "payment_insert_time",
    "pay_insert_filename",
    "payment_insert_user",
    "data_carga",
]


def filter_to_month(invoices: DataFrame, as_of: date) -> DataFrame:
    """Keep paid invoices that are matched to one of the month's payments or were updated during the month."""
    return invoices.filter(isnotnull("payment_id") | in_month("update_date", as_of))


def credit_invoices(invoices: DataFrame) -> DataFrame:
    """Credit each invoice with its payment, prorated by the invoice's share of the case's total paid that day.

    The remainder is not allocated to any other invoice; `case_cash_reconciliation` reports that amount.
    """
    prorated_amount = prorate(
        "payed_capital_original", "valor_pago", "valor_pago_total_dia"
    )
    return invoices.withColumnRenamed(
        "payed_capital", "payed_capital_original"
    ).withColumn(
        "payed_capital_proporcional", when(isnotnull("update_date"), prorated_amount)
    )


def build_case_details(
    cases: DataFrame, promises: DataFrame, debtors: DataFrame
) -> DataFrame:
    """Join each case to its debtor and to the promises that match on both client and case."""
    with_debtor = cases.select("client_id", "case_id").join(
        debtors.drop("client_id"), "case_id", "left"
    )
    return with_debtor.join(promises, ["client_id", "case_id"], "left").drop(
        "client_id"
    )


def complete_fact(
    priced: DataFrame, case_details: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Join case details to the priced rows derived from `invoices` and return the fact columns plus `client_id`."""
    enriched = attach(priced, case_details, "case_id", skewed_like=invoices)
    return enriched.withColumn("data_carga", lit(as_of)).select(
        "client_id", *FACT_COLUMNS
    )


def build_credited_invoices(
    sources: Sources, settings: Settings, matched_only: bool = False
) -> DataFrame:
    """Build one row per fact invoice, before the rate join fans out. `matched_only` drops those without a payment."""
    return credit_invoices(
        build_position_matches(sources, settings, "inner" if matched_only else "left")
    )


def build_priced_invoices(
    sources: Sources, settings: Settings, matched_only: bool = False
) -> DataFrame:
    """Build the fact rows without the promise and debtor columns, which most analyses do not need."""
    bands = get_active_bands(
        sources["commission_by_dpd"], settings.client_id, settings.as_of
    )
    return apply_commission_rates(
        build_credited_invoices(sources, settings, matched_only), bands
    )


def build_fact(sources: Sources, settings: Settings) -> DataFrame:
    """Build the fact table for the selected clients, including `client_id`, directly from the sources."""
    sources.validate()
    promises = aggregate_promise_maxima(
        filter_by_client(sources["promise"], settings.client_id)
    )
    cases = select_cases(sources, settings)
    debtors = classify_debtors(cases, sources["debtor"], sources["persons"])
    case_details = build_case_details(cases, promises, debtors)
    return complete_fact(
        build_priced_invoices(sources, settings),
        case_details,
        sources["invoice"],
        settings.as_of,
    )
