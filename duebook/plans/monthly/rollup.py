"""Invoice rollup: one row per cleaned invoice, with its totals, status and age.

Two code paths produce the same rows. The monthly build materialises every step and ends with `roll_up`.
All other jobs fuse the steps: `build_invoice_rollup` computes the result from the sources with one
shuffle. Jobs that need additional per-case window functions apply them between its three steps,
`parse_dedup_candidates`, `join_and_deduplicate_invoices` and `with_details`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from duebook.functions.money import to_money
from duebook.functions.phases import phase_label
from duebook.operators.groups import Groups
from duebook.operators.joins import attach
from duebook.operators.sizes import fits_broadcast
from duebook.plans.monthly.cases import get_enriched_cases, apply_with_case_skew_split
from duebook.plans.monthly.invoices import (
    PAID_AMOUNT,
    HAS_TITLE,
    keep_most_overdue,
    parse_description_fields,
    repair_dates,
)
from duebook.settings import Markers, Settings
from duebook.sources import Sources

# Payment status labels used in the reports.
PAID_IN_FULL = "PAGO TOTAL"
PAID_IN_PART = "PAGO PARCIAL"
UNPAID = "EM ABERTO"

# Predicates on source columns that select the invoices a job needs.
ALL_FILTER = "true"
BILLED_FILTER = "original_capital > 0"
PAID_FILTER = "original_capital > actual_capital"
OPEN_FILTER = "actual_capital > 0"

_RAW_DATE_COLUMNS = ("competencia_raw", "vencimento_raw")


def roll_up(deduplicated: DataFrame, as_of: date) -> DataFrame:
    """Aggregate to one row per invoice. Only untitled ones have multiple staged rows, differing only in `live_dpd`."""
    group_columns = [column for column in deduplicated.columns if column != "live_dpd"]
    untitled_groups = deduplicated.filter(f"NOT {HAS_TITLE}").groupBy(*group_columns)
    untitled_invoices = untitled_groups.agg(
        expr("count(*) AS copies"), expr("max(live_dpd) AS live_dpd")
    )
    invoices = (
        deduplicated.filter(HAS_TITLE)
        .selectExpr("*", "1L AS copies")
        .unionByName(untitled_invoices)
    )
    return _summarise(_with_paid_amount(invoices), as_of)


def build_invoice_rollup(
    sources: Sources, settings: Settings, predicate: str = ALL_FILTER
) -> DataFrame:
    """Build the selected clients' rollup from the sources, fusing staging, repair, deduplication and `roll_up`."""
    cases = get_enriched_cases(sources, settings)
    candidates = parse_dedup_candidates(sources["invoice"], settings.markers, predicate)
    if fits_broadcast(cases):
        # A broadcast join has no shuffle to reuse, so partition by title, which also splits skewed cases.
        deduplicated = deduplicate_candidates(
            attach(candidates, cases, "case_id", "inner")
        )
    else:
        deduplicated = apply_with_case_skew_split(
            sources,
            ["invoice"],
            lambda case_groups: join_and_deduplicate_invoices(
                case_groups, candidates, cases
            ),
        )
    return with_details(deduplicated, settings.as_of)


def parse_dedup_candidates(
    invoices: DataFrame, markers: Markers, predicate: str
) -> DataFrame:
    """Parse the description fields of all invoices and flag those matching `predicate` as `wanted`.

    Other invoices still take part in deduplication by title, but their dates are not parsed.
    """
    parsed = parse_description_fields(
        invoices.withColumn("wanted", expr(predicate)), markers
    ).drop("description")
    return parsed.withColumns(
        {column: expr(f"if(wanted, {column}, NULL)") for column in _RAW_DATE_COLUMNS}
    )


def join_and_deduplicate_invoices(
    case_groups: Groups, candidates: DataFrame, cases: DataFrame
) -> DataFrame:
    """Join `candidates` to `cases`, deduplicate using the join's shuffle, and keep the `wanted` rows."""
    return deduplicate_candidates(
        case_groups.arrange_with(case_groups.select(candidates), cases, "inner")
    )


def with_details(deduplicated: DataFrame, as_of: date | Column) -> DataFrame:
    """Add dates, totals, status and age to deduplicated invoices. Apply last to process as few rows as possible."""
    return _summarise(repair_dates(deduplicated), as_of)


def with_age(invoices: DataFrame, as_of: date | Column) -> DataFrame:
    """Compute `days_late`, `dpd_final` and `fase` as of a literal date or a date column.

    If the due date is null, `dpd_final` falls back to the value in the description and then to the
    case's `live_dpd`, but the phase stays empty.
    """
    return invoices.withColumn(
        "days_late", datediff(lit(as_of), "data_vencimento")
    ).withColumns(
        {
            "dpd_final": expr("coalesce(days_late, dpd_invoice, live_dpd)"),
            "fase": phase_label("days_late"),
        }
    )


def deduplicate_candidates(
    candidates: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by title within each `partition_by` group, keep the `wanted` rows and add their paid amount.

    The case's attribute row count is carried as `copies`, which avoids fanning out each invoice
    to one row per attribute and then aggregating it again.
    """
    deduplicated = keep_most_overdue(candidates, within=partition_by).filter("wanted")
    weighted = deduplicated.withColumn(
        "copies", expr(f"if({HAS_TITLE}, 1, nvl(attribute_rows, 1))")
    )
    return _with_paid_amount(weighted.drop("wanted", "attribute_rows"))


def _with_paid_amount(invoices: DataFrame) -> DataFrame:
    return invoices.withColumn("valor_pago", _sum_over_copies(PAID_AMOUNT))


def _summarise(invoices: DataFrame, as_of: date | Column) -> DataFrame:
    status_expr = f"""CASE WHEN invoice_actual_capital = 0 THEN '{PAID_IN_FULL}'
                      WHEN invoice_actual_capital < invoice_original_capital THEN '{PAID_IN_PART}'
                      ELSE '{UNPAID}' END"""
    summarised = invoices.withColumns(
        {
            "actual_capital_total": _sum_over_copies("invoice_actual_capital"),
            "original_capital_total": _sum_over_copies("invoice_original_capital"),
            "valor_pago_invoice": col("valor_pago"),
            "status_pagamento": expr(status_expr),
            "competencia": col("competencia_description"),
            "data_vencimento": col("vencimento_description"),
            # Only untitled invoices have multiple copies, so their concatenated titles contain only separators.
            "codigo_titulo": expr(
                "concat(codigo_titulo, repeat(',', CAST(copies - 1 AS int)))"
            ),
        }
    )
    return with_age(summarised, as_of)


def _sum_over_copies(amount_expr: str) -> Column:
    """Multiply an amount by `copies`, which is equivalent to summing it over the invoice's staged rows."""
    return to_money(f"if(copies = 1, {amount_expr}, copies * ({amount_expr}))")
