"""Clean invoices: parse descriptions, repair dates and deduplicate by title code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    struct,
    to_date,
    when,
)

from duebook.functions.dates import (
    month_parts_differ,
    parse_day_first,
    parse_month_first,
)
from duebook.functions.descriptions import (
    accrual_text,
    days_past_due,
    due_text,
    title_code,
)
from duebook.operators.joins import attach, prefilter
from duebook.operators.skew import find_hot_keys
from duebook.plans.monthly.cases import INHERITED_COLUMNS, parse_live_dpd
from duebook.settings import Markers, Settings

HAS_TITLE = "coalesce(codigo_titulo, '') <> ''"
PAID_AMOUNT = "invoice_original_capital - invoice_actual_capital"


def parse_description_fields(invoices: DataFrame, markers: Markers) -> DataFrame:
    """Extract the title code, raw accrual date, raw due date and days past due from each description."""
    column_renames = {
        "original_capital": "invoice_original_capital",
        "actual_capital": "invoice_actual_capital",
    }
    return invoices.withColumnsRenamed(column_renames).withColumns(
        {
            "update_date": to_date("update_date"),
            "codigo_titulo": title_code("description", markers),
            "competencia_raw": accrual_text("description", markers),
            "vencimento_raw": due_text("description", markers),
            "dpd_invoice": days_past_due("description", markers),
        }
    )


def repair_dates(invoices: DataFrame) -> DataFrame:
    """Parse the raw accrual and due dates, and repair due dates whose day and month were swapped on import.

    An invoice is normally due in its accrual month, so a raw due date in a different month is parsed
    month-first. If the due date cannot be parsed, fall back to the accrual date parsed month-first. This
    heuristic also corrupts valid due dates in the following month; `suspect_due_repairs` lists those.
    `due_outcome` records which rule produced `vencimento_description`.
    """
    parsed = invoices.select(
        "*",
        parse_day_first("competencia_raw").alias("competencia_description"),
        parse_day_first("vencimento_raw").alias("vencimento_original"),
        month_parts_differ("vencimento_raw", "competencia_raw").alias("_swap"),
    )
    due_date = when(col("_swap"), parse_month_first("vencimento_raw")).otherwise(
        col("vencimento_original")
    )
    return (
        parsed.withColumn("_from_text", due_date)
        .withColumn(
            "vencimento_description",
            coalesce("_from_text", parse_month_first("competencia_raw")),
        )
        .selectExpr(
            "* EXCEPT (_swap, _from_text)",
            """CASE WHEN _from_text IS NOT NULL THEN if(_swap, 'swapped', 'as_written')
                    WHEN vencimento_description IS NOT NULL THEN 'from_accrual'
                    ELSE 'none' END AS due_outcome""",
        )
    )


def stage_invoices(
    invoices: DataFrame, cases: DataFrame, attributes: DataFrame, settings: Settings
) -> DataFrame:
    """Return the parsed invoices for `cases`, repeated for each of the case's live days-past-due rows."""
    cases = cases.select(*INHERITED_COLUMNS)
    parsed = parse_description_fields(
        prefilter(invoices, cases, "case_id"), settings.markers
    ).drop("description")
    live_dpd = parse_live_dpd(attributes, settings.attribute_type).select(
        "case_id", "live_dpd"
    )
    hot_keys = find_hot_keys(["case_id"], [live_dpd])
    is_regular_key = ~hot_keys.match()
    cases_with_dpd = cases.filter(is_regular_key).join(
        live_dpd.filter(is_regular_key), "case_id", "left"
    )
    staged = attach(parsed, cases_with_dpd, "case_id", "inner", skewed_like=invoices)
    if not hot_keys:
        return staged
    # For cases with too many attribute rows for one task, swap the join sides and use invoices as the lookup.
    hot_key_invoices = parsed.filter(~is_regular_key).join(cases, "case_id")
    return staged.unionByName(
        attach(live_dpd.filter(~is_regular_key), hot_key_invoices, "case_id", "inner")
    )


def deduplicate_titles(staged: DataFrame) -> DataFrame:
    """Keep the most overdue row per case and title code. All rows without a title code are kept."""
    # Rows of an invoice with no title code all tie at rank 1. A unique ID breaks ties between identical titled rows.
    tiebreakers = {"_live": col("live_dpd"), "_serial": monotonically_increasing_id()}
    with_tiebreakers = staged.withColumns(
        {name: when(expr(HAS_TITLE), value) for name, value in tiebreakers.items()}
    )
    return keep_most_overdue(with_tiebreakers, *map(desc_nulls_last, tiebreakers)).drop(
        *tiebreakers
    )


def keep_most_overdue(
    df: DataFrame, *tiebreakers: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked rows per case and title code, treating each invoice without a title code as its own group.

    Spark drops lower-ranked rows in each task before the shuffle, so large sets of duplicates never land in one task.
    """
    window = Window.partitionBy(
        "case_id", *within, "codigo_titulo", expr(f"if({HAS_TITLE}, NULL, invoice_id)")
    )
    rank = F.rank().over(
        window.orderBy(desc_nulls_last("dpd_invoice"), "invoice_id", *tiebreakers)
    )
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def most_overdue_invoice_agg(*extra_columns: str) -> Column:
    """Return an aggregate expression that selects, as a struct, the invoice that deduplication keeps for a title."""
    return F.max(
        struct(
            "dpd_invoice",
            bitwise_not("invoice_id").alias("seniority"),
            "invoice_id",
            *extra_columns,
        )
    )
