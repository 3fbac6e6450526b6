"""Audit title deduplication: dropped invoices, missed duplicates and untitled invoices that bypass it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, count, expr, lit

from duebook.functions.money import to_money
from duebook.operators.groups import Groups
from duebook.operators.joins import attach
from duebook.plans.monthly.cases import (
    select_cases,
    parse_live_dpd,
    apply_with_case_skew_split,
    with_client,
)
from duebook.plans.monthly.invoices import (
    PAID_AMOUNT,
    HAS_TITLE,
    parse_description_fields,
    most_overdue_invoice_agg,
)
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def discarded_titles(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each invoice dropped by deduplication with the one retained, flagging payments lost as a result."""
    sources = Sources(spark, source)
    case_clients = select_cases(sources, settings.for_all_clients()).select(
        "case_id", "client_id"
    )

    def find_dropped_invoices(cases: Groups) -> DataFrame:
        invoices = parse_description_fields(
            cases.select(sources["invoice"]), settings.markers
        ).select(
            "case_id",
            "codigo_titulo",
            "invoice_id",
            "dpd_invoice",
            to_money(PAID_AMOUNT).alias("paid"),
        )
        with_retained = cases.overall(
            cases.reusable(invoices),
            ["codigo_titulo"],
            kept=most_overdue_invoice_agg("paid"),
        )
        return cases.attach(
            with_retained.filter(
                f"if({HAS_TITLE}, invoice_id <> kept.invoice_id, false)"
            ),
            case_clients,
            "inner",
        )

    return apply_with_case_skew_split(
        sources, ["invoice"], find_dropped_invoices
    ).selectExpr(
        "client_id",
        "case_id",
        "codigo_titulo",
        "invoice_id",
        "kept.invoice_id AS kept_invoice_id",
        "paid",
        "kept.paid AS kept_paid",
        "nvl(paid, 0) > 0 AND nvl(kept.paid, 0) <= 0 AS hides_payment",
    )


def titles_across_cases(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate titles that deduplication misses because they span cases or differ only in whitespace."""
    sources = Sources(spark, source)
    case_titles = (
        parse_description_fields(sources["invoice"], settings.markers)
        .groupBy("case_id", "codigo_titulo")
        .agg(
            count("*").alias("invoices"), F.min("invoice_id").alias("first_invoice_id")
        )
    )
    client_titles = with_client(
        case_titles,
        select_cases(sources, settings.for_all_clients()),
        "inner",
        sources["invoice"],
    )
    title_counts = client_titles.groupBy(
        "client_id", btrim("codigo_titulo", lit(" \t\r")).alias("title")
    ).agg(
        expr("count(*) AS survivors"),
        expr("count(DISTINCT case_id) AS cases"),
        expr("sum(invoices) AS invoices"),
        expr("min(first_invoice_id) AS first_invoice_id"),
    )
    return title_counts.filter("survivors > 1 AND title <> ''")


def attribute_fanout(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cases with multiple live days-past-due rows, and measure how join fan-out inflates untitled invoice totals."""
    sources = Sources(spark, source)
    duplicate_attributes = (
        parse_live_dpd(sources["case_attribute"], settings.attribute_type)
        .groupBy("case_id")
        .agg(
            expr("count(*) AS attribute_rows"),
            expr("count(DISTINCT case_attribute_value) AS distinct_values"),
        )
        .filter("attribute_rows > 1")
    )
    affected_cases = checkpoint(
        sources["collection_case"]
        .select("case_id", "client_id")
        .join(duplicate_attributes, "case_id")
    )
    invoices = parse_description_fields(sources["invoice"], settings.markers)
    # A title filter would be pushed below the join and parse the descriptions of unaffected cases too.
    untitled_totals = (
        attach(invoices, affected_cases, "case_id", "inner")
        .groupBy("case_id")
        .agg(
            expr(f"count_if(NOT {HAS_TITLE}) AS invoices"),
            expr(
                f"sum(invoice_original_capital) FILTER (WHERE NOT {HAS_TITLE}) AS capital"
            ),
            expr(f"sum({PAID_AMOUNT}) FILTER (WHERE NOT {HAS_TITLE}) AS paid"),
        )
    )
    cases = affected_cases.join(untitled_totals, "case_id", "left")
    return cases.select(
        "case_id",
        "client_id",
        "attribute_rows",
        "distinct_values",
        expr("nvl(invoices, 0) AS untitled_invoices"),
        to_money("nvl(capital, 0) * (attribute_rows - 1)").alias("overstated_capital"),
        to_money("nvl(paid, 0) * (attribute_rows - 1)").alias("overstated_paid"),
    )
