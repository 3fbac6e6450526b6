"""Audit due date repairs and discrepancies between the sources of days past due."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from duebook.functions.phases import phase_label
from duebook.plans.monthly.cases import with_client
from duebook.plans.monthly.invoices import parse_description_fields, repair_dates
from duebook.plans.monthly.rollup import build_invoice_rollup
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def due_repair_audit(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count due date repair outcomes (unchanged, swapped, imputed or missing) per client and accrual month."""
    sources = Sources(spark, source)
    repaired = repair_dates(
        parse_description_fields(sources["invoice"], settings.markers)
    ).selectExpr(
        "case_id",
        "trunc(competencia_description, 'month') AS accrual_month",
        "due_outcome AS outcome",
        "vencimento_original <> vencimento_description AS moved",
    )
    group_keys = ["client_id", "accrual_month"]
    by_outcome = with_client(repaired, sources["collection_case"]).groupBy(
        *group_keys, "outcome"
    )
    outcome_counts = by_outcome.agg(
        expr("count(*) AS invoices"), expr("count_if(moved) AS moved")
    )
    return outcome_counts.withColumn(
        "share",
        col("invoices") / F.sum("invoices").over(Window.partitionBy(group_keys)),
    )


def suspect_due_repairs(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List invoices where the repair changed a due date in the month after accrual, which was likely correct."""
    invoices = build_invoice_rollup(Sources(spark, source), settings.for_all_clients())
    suspect_invoices = invoices.filter(
        "trunc(vencimento_original, 'month') = last_day(competencia) + 1 AND data_vencimento <> vencimento_original"
    ).withColumn(
        "days_as_written", datediff(lit(settings.as_of), "vencimento_original")
    )
    return suspect_invoices.select(
        "client_id",
        "invoice_id",
        "vencimento_original",
        "data_vencimento",
        datediff("data_vencimento", "vencimento_original").alias("shift_days"),
        phase_label("days_as_written").alias("fase_as_written"),
        "fase",
    ).withColumn("phase_changed", expr("fase_as_written <> fase"))


def dpd_disagreement(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the three sources of days past due per client, and count overdue invoices with no phase."""
    dpd_source_sql = """CASE WHEN data_vencimento IS NOT NULL THEN 'due_date'
                         WHEN dpd_invoice IS NOT NULL THEN 'description'
                         WHEN live_dpd IS NOT NULL THEN 'live'
                         ELSE 'none' END"""
    invoices = build_invoice_rollup(Sources(spark, source), settings.for_all_clients())
    return invoices.groupBy("client_id", expr(dpd_source_sql).alias("dpd_source")).agg(
        expr("count(*) AS invoices"),
        expr("count(dpd_invoice) AS with_text"),
        expr("avg(abs(bigint(dpd_final) - dpd_invoice)) AS text_gap"),
        expr("count(live_dpd) AS with_live"),
        expr("avg(abs(bigint(dpd_final) - live_dpd)) AS live_gap"),
        expr("count_if(dpd_final > 0 AND fase = '') AS unlabelled"),
    )
