"""Streaming job for the invoice balance change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import KeyFilter
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources
from duebook.streaming.runner import run_micro_batches


def stream_balance_periods(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain an SCD Type 2 history of invoice balances, however late a change arrives.

    A late change may split, shift or merge periods, so each batch reads the stored changes of only the
    affected invoices and replaces all of their periods.
    """
    warehouse = Warehouse(spark, settings)
    periods_table = warehouse.keyed_table("streams", "balance_periods", ["invoice_id"])
    changes_table = warehouse.table(
        "streams", "balance_changes", sorted_by="invoice_id"
    )

    def upsert_periods(batch_df: DataFrame, batch_id: int | None) -> None:
        invoice_filter = KeyFilter(
            changes_table.append(batch_df, batch_id).last_written(), "invoice_id"
        )
        periods_table.upsert(
            balance_periods(changes_table.read_for(invoice_filter)), batch_id
        )

    changes_df = Sources(spark, source).stream(
        "balance_change", settings.bytes_per_batch
    )
    return run_micro_batches(
        periods_table,
        changes_df.dropna(subset=["invoice_id", "changed_at"]),
        upsert_periods,
        settings,
    )


def balance_periods(changes_df: DataFrame) -> DataFrame:
    """Build versioned periods of constant balance per invoice, breaking timestamp ties by highest `change_id`."""

    def compute_periods(invoice_groups: Groups) -> DataFrame:
        grouped_by_timestamp = invoice_groups.arrange(
            invoice_groups.select(changes_df)
        ).groupBy("invoice_id", "changed_at")
        deduplicated_df = grouped_by_timestamp.agg(
            F.max(struct("change_id", "balance")).balance.alias("balance")
        )
        lagged_df = invoice_groups.previous(
            deduplicated_df, "before", ["changed_at", "balance"]
        )
        period_starts_df = lagged_df.filter(
            "before IS NULL OR NOT before.balance <=> balance"
        ).drop("before")
        versioned_df = invoice_groups.number(
            period_starts_df, "version", ["changed_at"]
        ).withColumn("backwards", -col("version"))
        return invoice_groups.previous(
            versioned_df, "next", ["backwards", "changed_at"]
        )

    return apply_per_group(["invoice_id"], [changes_df], compute_periods).selectExpr(
        "invoice_id",
        "int(version) AS version",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
        "balance",
    )
