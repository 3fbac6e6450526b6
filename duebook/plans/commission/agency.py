"""Monthly commission jobs for all clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.monthly.fact import build_fact, build_priced_invoices
from duebook.plans.monthly.reports import summarise_phases, format_summary_report
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import PartitionedTable, Warehouse, clustered_by
from duebook.sources import Source, Sources


def get_agency_fact_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the agency-wide commission fact table, partitioned by client."""
    return warehouse.partitioned_table("marts", "commission_all_clients", "client_id")


def commission_all_clients(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the monthly commission fact table for all clients in one pass, using each client's rate schedule."""
    fact = build_fact(Sources(spark, source), settings.for_all_clients())
    return (
        get_agency_fact_table(Warehouse(spark, settings))
        .replace(clustered_by(fact, "client_id"))
        .read()
    )


def commission_client_rerun(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite one client's partition of the agency fact table after a correction, leaving the others unchanged.

    The as-of date must match the existing table's, to avoid mixing data from two runs.
    """
    table = get_agency_fact_table(Warehouse(spark, settings))
    client_ids = [settings.one_client()]
    existing_row = table.read().select("data_carga").first() if table.exists() else None
    if existing_row and existing_row.data_carga != settings.as_of:
        raise ValueError(
            f"the stored fact is as of {existing_row.data_carga}, not {settings.as_of}"
        )
    return table.replace_partitions(
        build_fact(Sources(spark, source), settings), client_ids
    ).read(client_ids)


def client_statements(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one CSV statement per client, with commission by phase and a total line."""
    warehouse = Warehouse(spark, settings)
    priced = build_priced_invoices(Sources(spark, source), settings.for_all_clients())
    lines = (
        warehouse.table("marts", "client_statements")
        .replace(summarise_phases(priced, ["client_id"]))
        .read()
    )
    sorted_lines = lines.repartition("client_id").sortWithinPartitions(
        "client_id", "line_no"
    )
    warehouse.report("statements").publish(
        format_summary_report(sorted_lines, "client_id"), split_by="client_id"
    )
    return lines
