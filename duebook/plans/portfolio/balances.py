"""Receivables history per client, derived from the invoice balance change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, product, trunc

from duebook.functions.money import to_money
from duebook.operators.groups import Groups, apply_per_group
from duebook.plans.monthly.cases import select_cases, with_client
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def receivables_roll_forward(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll each client's receivables forward by month: opening, placed, raised, reduced and closing amounts."""
    month_keys = ["client_id", "month_start"]
    changes = get_balance_changes(Sources(spark, source), settings).withColumn(
        "month_start", trunc("day", "month")
    )
    movements = changes.groupBy(month_keys).agg(
        expr("sum(balance) FILTER (WHERE before IS NULL) AS placed"),
        expr("sum(greatest(balance - before, 0)) AS raised"),
        expr("sum(greatest(before - balance, 0)) AS reduced"),
        expr("count_if(balance > 0) - count_if(before > 0) AS opened"),
    )
    # The grain is now one row per client and month, so the date range bounds each window partition.
    movements = checkpoint(movements)
    running_window = Window.partitionBy("client_id").orderBy("month_start")
    date_spine_expr = f"explode(sequence(min(month_start), DATE'{settings.month_start}', INTERVAL 1 MONTH)) AS month_start"
    client_months = (
        movements.groupBy("client_id")
        .agg(expr(date_spine_expr))
        .join(movements, month_keys, "left")
    )
    filled = client_months.withColumns(
        {
            column: to_money(f"nvl({column}, 0)")
            for column in ("placed", "raised", "reduced")
        }
    )
    balances = filled.withColumn(
        "closing", F.sum(expr("placed + raised - reduced")).over(running_window)
    )
    return balances.select(
        *month_keys,
        to_money("closing - placed - raised + reduced").alias("opening"),
        "placed",
        "raised",
        "reduced",
        to_money("closing").alias("closing"),
        F.sum("opened").over(running_window).alias("open_invoices"),
    )


def settlement_curve(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each client's cumulative share of settled invoices by days since placement.

    Uses the Kaplan-Meier estimator: open invoices are right-censored, counting as at risk from
    placement to the as-of date. Settlements that were later reversed are ignored.
    """
    changes_by_invoice = get_balance_changes(Sources(spark, source), settings).groupBy(
        "invoice_id", "client_id"
    )
    invoices = changes_by_invoice.agg(
        expr("max(day) FILTER (WHERE before IS NULL AND balance > 0) AS placed_on"),
        expr("max(day) FILTER (WHERE before > 0) AS last_moved_on"),
        expr("count_if(balance > 0) = count_if(before > 0) AS is_settled"),
    )
    duration_days = expr(
        f"datediff(if(is_settled, last_moved_on, DATE'{settings.as_of}'), placed_on) AS days"
    )
    invoices_by_duration = invoices.filter("placed_on IS NOT NULL").groupBy(
        "client_id", duration_days
    )
    duration_counts = invoices_by_duration.agg(
        count("*").alias("invoices"), count_if("is_settled").alias("settled")
    )
    # The grain is one row per client and duration in days, so the date range bounds each window partition.
    client_window = Window.partitionBy("client_id")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("invoices").over(client_window.orderBy(desc("days")))
    ).filter("settled > 0")
    survival_probability = product(1 - col("settled") / col("at_risk")).over(
        client_window.orderBy("days")
    )
    return risk_table.select(
        "client_id",
        "days",
        "at_risk",
        "settled",
        (1 - survival_probability).alias("settled_share"),
    )


def get_balance_changes(sources: Sources, settings: Settings) -> DataFrame:
    """Return non-null invoice balances up to the as-of date, with client, `day` and previous balance (`before`)."""
    cutoff_filter = f"changed_at < TIMESTAMP_NTZ'{settings.as_of + timedelta(days=1)}'"
    changes = sources["balance_change"].filter(
        f"balance IS NOT NULL AND {cutoff_filter}"
    )
    cases = select_cases(sources, settings.for_all_clients())
    invoice_clients = with_client(sources["invoice"], cases, "inner").select(
        "invoice_id", "client_id"
    )

    def add_previous_balance(invoice_groups: Groups) -> DataFrame:
        client_changes = invoice_groups.attach(
            invoice_groups.select(changes), invoice_clients, "inner"
        )
        return invoice_groups.previous(
            client_changes, "previous", ["changed_at", "change_id", "balance"]
        )

    return apply_per_group(
        ["invoice_id"], [sources["balance_change"]], add_previous_balance
    ).selectExpr(
        "client_id",
        "invoice_id",
        "date(changed_at) AS day",
        "balance",
        "previous.balance AS before",
    )
