"""Backfill and incrementally update a single client's commission history."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, expr, lit, struct

from duebook.functions.dates import in_month_range
from duebook.functions.money import to_money
from duebook.operators.groups import Groups, apply_per_group
from duebook.plans.monthly.cases import filter_by_client
from duebook.plans.monthly.fact import credit_invoices
from duebook.plans.monthly.matching import (
    POSITION_KEYS,
    get_active_cases,
    build_invoice_positions,
    build_payment_positions,
)
from duebook.plans.monthly.rates import apply_commission_rates
from duebook.plans.monthly.rollup import with_details
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings, month_end, month_ends
from duebook.sinks import Warehouse, clustered_by
from duebook.sources import Source, Sources

log = logging.getLogger(__name__)

# Twelve months, plus the same month of the previous year.
HISTORY_MONTHS = 13
HISTORY_COLUMNS = [
    "data_carga",
    "case_id",
    "invoice_id",
    "valor_pago",
    "dpd_final",
    "fase",
    "payment_id",
    "payed_capital_proporcional",
    "commission_rate",
    "valor_comissao",
]
STATE_COLUMNS = ("payment_id", "fase", "commission")


def priced_history(
    sources: Sources, settings: Settings, days: Sequence[date]
) -> DataFrame:
    """Price invoices as of each date in `days` (at most one per month) in a single pass over the sources.

    Invoice positions do not depend on the month. Each invoice is therefore joined to the payments at
    its position, at most one per month, and exploded only into the months in which it counts.
    """
    active_cases = get_active_cases(sources, settings.on(max(days)), since=min(days))
    payments = sources["payment"].filter(
        in_month_range("payment_date", min(days), max(days))
    )
    is_candidate = expr("position <= postings") | in_month_range(
        "update_date", min(days), max(days)
    )

    def match_by_position(groups: Groups) -> DataFrame:
        by_month = expr(
            "map_from_entries(collect_list(struct(month, struct(payment_id, payed_capital))))"
        )
        positions = (
            build_payment_positions(groups, payments, active_cases)
            .groupBy(*POSITION_KEYS)
            .agg(by_month.alias("payments"))
        )
        invoices = build_invoice_positions(
            groups, sources["invoice"], active_cases, settings.markers
        )
        return invoices.filter(is_candidate).join(positions, POSITION_KEYS, "left")

    months_expr = (
        "array_union(nvl(map_keys(payments), array()), array(last_day(update_date)))"
    )
    as_of_by_month = create_map(
        *(lit(value) for day in days for value in (month_end(day), day))
    )
    invoice_months = (
        apply_per_group(["case_id"], [sources["invoice"], payments], match_by_position)
        .withColumn("month", explode(expr(months_expr)))
        .withColumns(
            {
                "data_carga": as_of_by_month[col("month")],
                "payment": expr("payments[month]"),
            }
        )
        .filter("data_carga IS NOT NULL")
    )
    credited = credit_invoices(
        with_details(invoice_months.select("*", "payment.*"), col("data_carga"))
    )
    return apply_commission_rates(
        credited,
        filter_by_client(sources["commission_by_dpd"], settings.client_id),
        valid_on="data_carga",
    )


def commission_backfill(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    first_month: date | None = None,
    last_month: date | None = None,
    months_per_pass: int = HISTORY_MONTHS,
) -> DataFrame:
    """Backfill the client's commission for a range of month ends, partitioned by month.

    Defaults to the last thirteen month ends up to the as-of date. Other partitions are left
    unchanged. Each pass reads the sources once and commits its partitions together with the list
    of pending months, so rerunning the same call resumes an interrupted backfill.
    """
    end_month = last_month or month_end(settings.as_of + timedelta(days=1), -1)
    months = month_ends(
        first_month or month_end(end_month, 1 - HISTORY_MONTHS), end_month
    )
    if not months:
        raise ValueError("the first month lies after the last")
    name = f"commission_history_{settings.one_client()}"
    sources = Sources(spark, source)
    history = Warehouse(spark, settings).partitioned_table("marts", name, "data_carga")
    requested = [str(month) for month in months]
    progress = history.notes()
    pending = (progress.get("asked") == requested and progress["pending"]) or requested
    for batch in batched(pending, months_per_pass):
        days = [date.fromisoformat(month) for month in batch]
        pending = pending[len(batch) :]
        batch_df = priced_history(sources, settings, days).select(HISTORY_COLUMNS)
        history.replace_partitions(
            clustered_by(batch_df, "data_carga"), days, asked=requested, pending=pending
        )
        log.info(
            "stored the months ending %s to %s; %d to go",
            batch[0],
            batch[-1],
            len(pending),
        )
    return history.read(months)


def commission_fact_merge(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge the as-of snapshot into the per-invoice commission table and return the inserts, updates and deletes.

    The first run initializes the table as of the previous month end. The change log is written to the
    as-of date's partition before it is applied, so a rerun with no new changes returns the same log.
    """
    warehouse = Warehouse(spark, settings)
    name = f"invoice_commission_{settings.one_client()}"
    target = warehouse.keyed_table("marts", name, ["invoice_id"])
    change_log = warehouse.partitioned_table("marts", f"{name}_changes", "data_carga")
    initial_dates = [] if target.exists() else [month_end(settings.as_of, -1)]
    priced = priced_history(
        Sources(spark, source), settings, [*initial_dates, settings.as_of]
    )
    per_invoice = priced.groupBy("data_carga", "invoice_id", "payment_id", "fase")
    snapshots = checkpoint(
        per_invoice.agg(to_money("sum(valor_comissao)").alias("commission"))
    )
    for day in initial_dates:
        target.replace(_get_snapshot(snapshots, day))
    changes = checkpoint(
        _diff_snapshots(target.read(), _get_snapshot(snapshots, settings.as_of))
    )
    if not change_log.exists() or not changes.isEmpty():
        change_log.replace_partitions(
            changes.withColumn("data_carga", lit(settings.as_of)), [settings.as_of]
        )
        upserts = changes.filter("new IS NOT NULL").select("invoice_id", "new.*")
        target.upsert(upserts, removed=changes.filter("new IS NULL"))
    return change_log.read([settings.as_of]).selectExpr(
        "invoice_id",
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_type",
        *(
            f"{side}.{column} AS {side}_{column}"
            for column in STATE_COLUMNS
            for side in ("old", "new")
        ),
    )


def _diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return invoices whose `old` and `new` states differ. A state is null if that snapshot lacks the invoice."""

    def to_state_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select("invoice_id", struct(*STATE_COLUMNS).alias(alias))

    return (
        to_state_struct(old, "old")
        .join(to_state_struct(new, "new"), "invoice_id", "full")
        .filter("NOT old <=> new")
    )


def _get_snapshot(snapshots: DataFrame, day: date) -> DataFrame:
    return snapshots.filter(col("data_carga") == day).drop("data_carga")
