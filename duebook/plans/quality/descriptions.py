"""Data quality checks for parsing free-text invoice descriptions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sort_array, struct

from duebook.functions.descriptions import (
    accrual_text,
    days_past_due,
    due_text,
    extract_line_tags,
    title_code,
)
from duebook.plans.monthly.cases import with_client
from duebook.plans.monthly.invoices import (
    HAS_TITLE,
    parse_description_fields,
    repair_dates,
)
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import PartitionedTable, Warehouse
from duebook.sources import Source, Sources

CLEAN, QUARANTINE = "clean", "quarantine"
QUALITY_FLAGS = {
    "no_title": f"NOT {HAS_TITLE}",
    "no_accrual": "competencia_description IS NULL",
    "no_due": "vencimento_description IS NULL",
    "due_guessed": "due_outcome = 'from_accrual'",
    "no_dpd": "dpd_invoice IS NULL",
}


def get_screened_invoices_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the screened invoices table. Read its partitions with `read([CLEAN])` and `read([QUARANTINE])`.

    Both partitions are written and committed together, so every invoice is in exactly one of them.
    """
    return warehouse.partitioned_table("staging", "screened_invoices", "destination")


def description_quarantine(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine invoices without a usable title, accrual date, due date or days past due, flagging each failed check."""
    invoices = Sources(spark, source)["invoice"]
    parsed = repair_dates(
        parse_description_fields(
            invoices.withColumn("invoice", struct("*")), settings.markers
        )
    )
    flagged = parsed.selectExpr(
        "invoice.*", *(f"{rule} AS {flag}" for flag, rule in QUALITY_FLAGS.items())
    )
    routed = flagged.withColumn(
        "destination",
        expr(f"if({' OR '.join(QUALITY_FLAGS)}, '{QUARANTINE}', '{CLEAN}')"),
    )
    quarantined = (
        get_screened_invoices_table(Warehouse(spark, settings))
        .replace(routed)
        .read([QUARANTINE])
    )
    return quarantined.select("invoice_id", "case_id", *QUALITY_FLAGS)


def description_tag_census(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the leading tags of description lines per client to find spellings the parser misses."""
    sources = Sources(spark, source)
    tags = sort_array(extract_line_tags("description")).alias("tags")
    invoices = sources["invoice"].select("invoice_id", "case_id", tags)
    lines = with_client(invoices, sources["collection_case"]).selectExpr(
        "*", "posexplode_outer(tags) AS (n, tag)"
    )
    # Tags are sorted within each invoice, so counting first occurrences avoids a distinct count of invoices.
    tag_counts = lines.groupBy("client_id", "tag").agg(
        expr("count(*) AS lines"),
        expr("count_if(NOT tag <=> get(tags, n - 1)) AS invoices"),
        expr("min(invoice_id) AS first_invoice_id"),
    )
    return tag_counts.filter("tag <> ''").withColumn(
        "known", col("tag").isin(settings.markers.tags)
    )


def lenient_reading_changes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the invoice fields whose values differ between strict and lenient parsing.

    Lenient parsing mimics SQL on a case-insensitive database that does not check for missing
    markers, so these invoices explain discrepancies between such a system's figures and ours.
    """
    markers_by_mode = {
        "strict": settings.markers,
        "lenient": replace(settings.markers, ignore_case=True, read_unmarked=True),
    }
    parsers = {
        "title": title_code,
        "accrual": accrual_text,
        "due": due_text,
        "dpd": days_past_due,
    }
    comparison_columns = {
        field: struct(
            *(
                parse("description", markers).cast("string").alias(mode)
                for mode, markers in markers_by_mode.items()
            )
        )
        for field, parse in parsers.items()
    }
    invoices = Sources(spark, source)["invoice"].withColumns(comparison_columns)
    field_values = invoices.unpivot(
        ["invoice_id", "case_id"], list(parsers), "field", "value"
    )
    return field_values.filter("NOT value.strict <=> value.lenient").select(
        "invoice_id", "case_id", "field", "value.*"
    )
