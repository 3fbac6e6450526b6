"""Streaming jobs for imported invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from duebook.plans.monthly.cases import with_client
from duebook.plans.monthly.invoices import (
    HAS_TITLE,
    parse_description_fields,
    repair_dates,
    most_overdue_invoice_agg,
)
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import PartitionedTable, Warehouse
from duebook.sources import Source, Sources
from duebook.streaming.runner import run_micro_batches

STAGING, QUARANTINE = "staging", "quarantine"
INTAKE_COLUMNS = [
    "invoice_id",
    "case_id",
    "client_id",
    "codigo_titulo",
    "dpd_invoice",
    "competencia_description",
    "vencimento_original",
    "vencimento_description",
    "route",
]


def invoice_intake(warehouse: Warehouse) -> PartitionedTable:
    """Return the intake table, whose partitions are read with `read([STAGING])` and `read([QUARANTINE])`.

    Each batch appends to both in a single write and commit, so an interruption never leaves them out of sync.
    """
    return warehouse.partitioned_table("streams", "invoice_intake", "destination")


def stream_invoice_intake(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse and repair the fields of incoming invoices, and quarantine invalid ones with their raw description."""
    sources = Sources(spark, source)
    intake_table = invoice_intake(Warehouse(spark, settings))
    parsed_df = repair_dates(
        parse_description_fields(
            sources.stream("invoice", settings.bytes_per_batch), settings.markers
        )
    )
    route_expr = """CASE WHEN case_known IS NULL THEN 'unknown_case'
                    WHEN vencimento_description IS NULL THEN 'no_due_date'
                    ELSE 'accepted' END"""
    enriched_df = with_client(
        parsed_df, sources["collection_case"], skewed_like=sources["invoice"]
    )
    routed_df = enriched_df.withColumn("route", expr(route_expr)).selectExpr(
        *INTAKE_COLUMNS,
        "if(route = 'accepted', NULL, description) AS description",
        f"if(route = 'accepted', '{STAGING}', '{QUARANTINE}') AS destination",
    )
    return run_micro_batches(
        intake_table, routed_df, intake_table.append, settings
    ).select(INTAKE_COLUMNS)


def stream_title_dedup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate invoices by case and title across imports, keeping the most overdue invoice."""
    dedup_keys = ["case_id", "codigo_titulo"]
    parsed_df = parse_description_fields(
        Sources(spark, source).stream("invoice", settings.bytes_per_batch),
        settings.markers,
    )
    grouped_by_title = parsed_df.filter(f"case_id IS NOT NULL AND {HAS_TITLE}").groupBy(
        dedup_keys
    )
    aggregated_df = grouped_by_title.agg(
        most_overdue_invoice_agg().alias("winner"), count("*").alias("copies")
    )
    target_table = Warehouse(spark, settings).keyed_table(
        "streams", "title_winners", dedup_keys
    )
    updates_df = aggregated_df.select(
        *dedup_keys, "winner.invoice_id", "winner.dpd_invoice", "copies"
    )
    return run_micro_batches(target_table, updates_df, target_table.upsert, settings)
