"""Streaming jobs for posted payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import in_month
from duebook.functions.money import sum_money
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import KeyFilter, attach
from duebook.plans.monthly.cases import (
    get_enriched_cases,
    apply_with_case_skew_split,
    with_client,
)
from duebook.plans.monthly.fact import credit_invoices
from duebook.plans.monthly.matching import (
    PAYMENT_ORDER,
    POSITION_KEYS,
    build_invoice_positions,
)
from duebook.plans.monthly.rates import get_active_bands, apply_commission_rates
from duebook.plans.monthly.rollup import with_details
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources
from duebook.streaming.runner import run_micro_batches

INVOICE_POSITION_COLUMNS = [
    *POSITION_KEYS,
    "client_id",
    "invoice_id",
    "update_date",
    "valor_pago",
    "valor_pago_total_dia",
    "dpd_final",
]
COMMISSION_COLUMNS = [
    "case_id",
    "invoice_id",
    "payment_id",
    "payment_date",
    "payed_capital_original",
    "payed_capital_proporcional",
    "commission_rate",
    "valor_comissao",
]


def stream_daily_collections(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily payment totals per client, deduplicating redelivered rows however late they arrive.

    Previously seen rows are kept in the state store, where each batch accesses only its own keys. The case
    lookup is also limited to the batch, and the totals table has at most one row per client and day.
    """
    sources = Sources(spark, source)
    totals_table = Warehouse(spark, settings).table("streams", "daily_collections")
    cases_df = sources["collection_case"]

    def update_totals(batch_df: DataFrame, batch_id: int | None) -> None:
        new_payments_df = checkpoint(
            batch_df.select("case_id", "payment_date", "payed_capital")
        )
        partial_totals_df = with_client(
            new_payments_df, KeyFilter(new_payments_df, "case_id").select(cases_df)
        ).selectExpr(
            "client_id",
            "payment_date",
            "1L AS postings",
            "payed_capital AS posted",
            "payed_capital AS largest",
        )
        if totals_table.exists():
            partial_totals_df = partial_totals_df.unionByName(totals_table.read())
        daily_totals_df = partial_totals_df.groupBy("client_id", "payment_date").agg(
            F.sum("postings").alias("postings"),
            sum_money("posted").alias("posted"),
            F.max("largest").alias("largest"),
        )
        totals_table.replace(daily_totals_df, batch_id)

    payments_df = sources.stream("payment", settings.bytes_per_batch).filter(
        "payment_date IS NOT NULL"
    )
    return run_micro_batches(
        totals_table, payments_df.dropDuplicates(), update_totals, settings
    )


def stream_commission(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the client's monthly commission as payments arrive, including out-of-order payments.

    Paid invoice positions are computed and stored once, when the stream first starts. Each batch then reads
    only the affected cases, renumbers their payments and upserts the rows of their invoices. Payments
    only add positions, so a previously matched invoice always gets a new row and no stale rows remain.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, settings)
    layer = f"streams/commission_{settings.one_client()}_{settings.as_of}"
    commission_table = warehouse.keyed_table(layer, "commission", ["invoice_id"])
    payments_table = warehouse.table(layer, "payments", sorted_by="case_id")
    invoice_positions_table = warehouse.table(layer, "invoices", sorted_by="case_id")
    bands = get_active_bands(
        sources["commission_by_dpd"], settings.client_id, settings.as_of
    )
    if not invoice_positions_table.exists():
        invoices_df = sources["invoice"]
        enriched_cases_df = get_enriched_cases(sources, settings)
        invoice_positions_df = apply_with_case_skew_split(
            sources,
            ["invoice"],
            lambda case_groups: build_invoice_positions(
                case_groups, invoices_df, enriched_cases_df, settings.markers
            ),
        )
        invoice_positions_table.replace(
            with_details(invoice_positions_df, settings.as_of).select(
                INVOICE_POSITION_COLUMNS
            )
        )

    def upsert_commission(batch_df: DataFrame, batch_id: int | None) -> None:
        case_filter = KeyFilter(batch_df, "case_id")
        paid_invoices_df = invoice_positions_table.read_for(case_filter)
        matchable_payments_df = attach(
            batch_df,
            paid_invoices_df.filter("position = 1").select("case_id"),
            "case_id",
            "left_semi",
        )
        case_payments_df = payments_table.append(
            matchable_payments_df, batch_id
        ).read_for(case_filter)

        def assign_payment_positions(case_groups: Groups) -> DataFrame:
            return case_groups.number(
                case_groups.select(case_payments_df), "position", PAYMENT_ORDER
            )

        matched_df = paid_invoices_df.join(
            apply_per_group(["case_id"], [case_payments_df], assign_payment_positions),
            POSITION_KEYS,
        )
        commission_table.upsert(
            apply_commission_rates(credit_invoices(matched_df), bands).select(
                COMMISSION_COLUMNS
            ),
            batch_id,
        )

    month_payments_df = sources.stream("payment", settings.bytes_per_batch).filter(
        in_month("payment_date", settings.as_of)
    )
    return run_micro_batches(
        commission_table, month_payments_df, upsert_commission, settings
    )
