"""Jobs that rebuild one or all twelve tables of the monthly build from the sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.monthly.build import Build
from duebook.plans.monthly.models import MODELS
from duebook.plans.monthly.rollup import build_invoice_rollup
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def client_cases(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the client's collection cases, regardless of status."""
    return Build(spark, source, settings).store("client_cases")


def invoice_fields(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stage the client's invoices with the title code, dates and days past due extracted from their descriptions."""
    return Build(spark, source, settings).store("invoice_fields")


def invoice_due_repair(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the staged date strings and repair due dates whose day and month were swapped on import."""
    return Build(spark, source, settings).store("invoice_due_repair")


def invoice_title_dedup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate invoices by case and title code, keeping the most overdue one and all untitled invoices."""
    return Build(spark, source, settings).store("invoice_title_dedup")


def debtor_documents(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Look up the tax number of each case's debtor and classify it as individual (CPF) or company (CNPJ)."""
    return Build(spark, source, settings).store("debtor_documents")


def case_promises(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the client's promises to pay to the maximum promise date, amount and contact date per case."""
    return Build(spark, source, settings).store("case_promises")


def active_commission_bands(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the client's commission bands that are in effect on the as-of date."""
    return Build(spark, source, settings).store("active_commission_bands")


def month_payments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the payments for the client's cases in the as-of month."""
    return Build(spark, source, settings).store("month_payments")


def invoice_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute capital totals, paid amount, payment status, days past due and phase for each cleaned invoice."""
    return Build(spark, source, settings).store("invoice_rollup")


def daily_paid_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the paid amounts by case and invoice update date, as the basis for pro rata allocation."""
    return Build(spark, source, settings).store("daily_paid_totals")


def payment_invoice_match(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each case's nth payment of the month to its nth paid invoice."""
    return Build(spark, source, settings).store("payment_invoice_match")


def commission_fact(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the month's commission fact table: each paid invoice with its payment, share, rate and commission."""
    return Build(spark, source, settings).store("commission_fact")


def invoice_phase(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each cleaned invoice with its phase, based on the days since its repaired due date."""
    return build_invoice_rollup(Sources(spark, source), settings).select(
        "invoice_id", "days_late", "fase"
    )


def warehouse_refresh(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild all twelve tables, each from its materialised dependencies, and return their row counts.

    If a table fails, it and its downstream tables keep their previous versions. The others are still
    rebuilt, then a `BuildError` is raised listing the failed and skipped tables.
    """
    row_counts = (
        df.selectExpr(
            f"'{MODELS[name].layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
        )
        for name, df in Build(spark, source, settings).store_all().items()
    )
    return reduce(DataFrame.union, row_counts)
