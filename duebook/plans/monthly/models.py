"""The twelve tables of the monthly build: their layers, their columns and what each is made from."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duebook.functions.dates import in_month
from duebook.operators.joins import attach, prefilter
from duebook.operators.skew import find_hot_keys
from duebook.plans.monthly import cases, fact, invoices, matching, rates, rollup

if TYPE_CHECKING:
    from duebook.plans.monthly.build import Build

type Recipe = Callable[[Build], DataFrame]
type Redate = Callable[[DataFrame, date], DataFrame]

# The columns of the stored tables, in the order that their readers know.
CASE_COLUMNS = [
    "case_id",
    "ref_number",
    "client_ref_number",
    "case_statute_id",
    "debtor_id",
]
INVOICE_COLUMNS = [
    "case_id",
    "ref_number",
    "client_ref_number",
    "live_dpd",
    "invoice_id",
    "invoice_number",
    "update_date",
    "invoice_original_capital",
    "invoice_actual_capital",
    "codigo_titulo",
]
TEXT_FIELDS = ["competencia_raw", "vencimento_raw", "dpd_invoice"]
PARSED_FIELDS = [
    "dpd_invoice",
    "competencia_description",
    "vencimento_original",
    "vencimento_description",
]
ROLLUP_COLUMNS = [
    "case_id",
    "ref_number",
    "client_ref_number",
    "invoice_id",
    "invoice_number",
    "actual_capital_total",
    "original_capital_total",
    "valor_pago",
    "valor_pago_invoice",
    "status_pagamento",
    "live_dpd",
    "dpd_invoice",
    "competencia",
    "vencimento_original",
    "data_vencimento",
    "update_date",
    "dpd_final",
    "codigo_titulo",
    "fase",
]
PAYMENT_COLUMNS = [
    "case_id",
    "payment_id",
    "payment_date",
    "payed_capital",
    "payment_insert_date",
    "payment_insert_time",
    "pay_insert_filename",
    "payment_insert_user",
]


@dataclass(frozen=True)
class Model:
    """A table that holds the `columns` of what `make` derives from the tables in `needs`.

    Where the table is asked for alone, `shortcut` makes the same rows from the sources in fewer steps.
    Where it was just built for another as-of date, `redate` turns those rows into the ones of the given date.
    """

    layer: str
    columns: Sequence[str]
    make: Recipe
    needs: Sequence[str]
    shortcut: Recipe | None
    redate: Redate | None


# Every table comes after those it needs.
MODELS: dict[str, Model] = {}


def model(
    layer: str,
    columns: Sequence[str],
    needs: Sequence[str] = (),
    shortcut: Recipe | None = None,
    redate: Redate | None = None,
) -> Callable[[Recipe], Recipe]:
    """Declare the table that the decorated function makes and is named after."""

    def declare(make: Recipe) -> Recipe:
        MODELS[make.__name__] = Model(layer, columns, make, needs, shortcut, redate)
        return make

    return declare


def unchanged(rows: DataFrame, as_of: date) -> DataFrame:
    """The `redate` of a table that is the same on every as-of date."""
    return rows


@model("staging", CASE_COLUMNS, redate=unchanged)
def client_cases(build: Build) -> DataFrame:
    return cases.select_cases(build.sources, build.settings)


@model(
    "staging", INVOICE_COLUMNS + TEXT_FIELDS, needs=["client_cases"], redate=unchanged
)
def invoice_fields(build: Build) -> DataFrame:
    attributes = build.sources["case_attribute"]
    return invoices.stage_invoices(
        build.sources["invoice"], build.rows("client_cases"), attributes, build.settings
    )


@model(
    "intermediate",
    INVOICE_COLUMNS + PARSED_FIELDS,
    needs=["invoice_fields"],
    redate=unchanged,
)
def invoice_due_repair(build: Build) -> DataFrame:
    return invoices.repair_dates(build.rows("invoice_fields"))


@model(
    "intermediate",
    INVOICE_COLUMNS + PARSED_FIELDS + ["rn_titulo"],
    needs=["invoice_due_repair"],
    redate=unchanged,
)
def invoice_title_dedup(build: Build) -> DataFrame:
    return invoices.deduplicate_titles(build.rows("invoice_due_repair")).withColumn(
        "rn_titulo", lit(1)
    )


@model(
    "intermediate",
    ["case_id", "case_statute_id", "persons_born_number", "documento_tipo"],
    needs=["client_cases"],
    redate=unchanged,
)
def debtor_documents(build: Build) -> DataFrame:
    return cases.classify_debtors(
        build.rows("client_cases"), build.sources["debtor"], build.sources["persons"]
    )


@model(
    "intermediate",
    ["case_id", "promise_date", "promise_capital", "contact_date"],
    redate=unchanged,
)
def case_promises(build: Build) -> DataFrame:
    return cases.aggregate_promise_maxima(
        cases.filter_by_client(build.sources["promise"], build.client_id)
    )


@model("intermediate", [*rates.BAND_BOUNDS, "commission_rate"])
def active_commission_bands(build: Build) -> DataFrame:
    return rates.get_active_bands(
        build.sources["commission_by_dpd"], build.client_id, build.settings.as_of
    )


@model("intermediate", PAYMENT_COLUMNS, needs=["client_cases"])
def month_payments(build: Build) -> DataFrame:
    return matching.get_month_payments(
        build.sources["payment"], build.rows("client_cases"), build.settings.as_of
    )


@model(
    "intermediate",
    ROLLUP_COLUMNS,
    needs=["invoice_title_dedup"],
    shortcut=lambda build: rollup.build_invoice_rollup(build.sources, build.settings),
    redate=rollup.with_age,
)
def invoice_rollup(build: Build) -> DataFrame:
    return rollup.roll_up(build.rows("invoice_title_dedup"), build.settings.as_of)


@model(
    "intermediate",
    ["case_id", "update_dia", "valor_pago_total_dia"],
    needs=["invoice_rollup"],
    redate=unchanged,
)
def daily_paid_totals(build: Build) -> DataFrame:
    return matching.sum_paid_per_day(build.rows("invoice_rollup"))


@model(
    "intermediate",
    ["invoice_id", *PAYMENT_COLUMNS],
    needs=["invoice_rollup", "month_payments"],
    shortcut=lambda build: matching.build_position_matches(
        build.sources, build.settings
    ),
)
def payment_invoice_match(build: Build) -> DataFrame:
    return matching.match_by_position(
        build.rows("invoice_rollup"), build.rows("month_payments")
    )


@model(
    "marts",
    fact.FACT_COLUMNS,
    needs=[
        "client_cases",
        "invoice_rollup",
        "payment_invoice_match",
        "daily_paid_totals",
        "active_commission_bands",
        "case_promises",
        "debtor_documents",
    ],
    shortcut=lambda build: fact.build_fact(build.sources, build.settings),
)
def commission_fact(build: Build) -> DataFrame:
    as_of = build.settings.as_of
    paid = build.rows("invoice_rollup").filter("valor_pago > 0")
    # The match has found the hot cases. Only they can have too many paid invoices for a task of the joins below.
    crowded = paid.filter(
        find_hot_keys(["case_id"], [build.rows("invoice_rollup")]).match()
    )
    matches = build.rows("payment_invoice_match").drop("client_id", "case_id")
    candidates = prefilter(
        paid, matches, "invoice_id", also=in_month("update_date", as_of)
    )
    matched = candidates.join(matches, "invoice_id", "left")
    totals = build.rows("daily_paid_totals").selectExpr(
        "case_id", "update_dia AS update_date", "valor_pago_total_dia"
    )
    with_totals = attach(
        fact.filter_to_month(matched, as_of),
        totals,
        ["case_id", "update_date"],
        skewed_like=crowded,
    )
    priced = rates.apply_commission_rates(
        fact.credit_invoices(with_totals), build.rows("active_commission_bands")
    )
    details = fact.build_case_details(
        build.rows("client_cases"),
        build.rows("case_promises"),
        build.rows("debtor_documents"),
    )
    return fact.complete_fact(priced, details, crowded, as_of)
