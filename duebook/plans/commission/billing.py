"""Reconstruct what each monthly run billed from the postings and balances known at the end of its as-of date.

A month can be priced in two runs. `billed` uses the postings available on its as-of date, including
duplicates, matching that month's fact table. `earned` is the result after a true-up: for a payment posted
after that date, only the latest posting counts. Both use the invoice state as of that date.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    last_day,
    least,
    lit,
    struct,
    to_date,
    when,
)

from duebook.functions.money import to_money
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach
from duebook.operators.sizes import fits_broadcast
from duebook.operators.skew import find_hot_keys
from duebook.plans.cash.ledger import get_current_payments
from duebook.plans.monthly.cases import get_enriched_cases, filter_by_client
from duebook.plans.monthly.fact import credit_invoices
from duebook.plans.monthly.invoices import (
    PAID_AMOUNT,
    HAS_TITLE,
    parse_description_fields,
)
from duebook.plans.monthly.matching import (
    PAYMENT_ORDER,
    POSITION_KEYS,
    number_paid_invoices,
)
from duebook.plans.monthly.rates import apply_commission_rates
from duebook.plans.monthly.rollup import deduplicate_candidates, with_details
from duebook.session import checkpoint, temporary_steps
from duebook.settings import DEFAULTS, Settings, month_end
from duebook.sinks import Warehouse, clustered_by
from duebook.sources import Source, Sources

INVOICE_KEYS = ["client_id", "case_id", "invoice_id"]
POSTED_LATE = "payment_insert_date > billed_on"


def billed_commission_ledger(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    last_month: date | None = None,
) -> DataFrame:
    """Reconstruct each client's billed commission and write it, partitioned by month, as the baseline for corrections.

    The ledger ends at `last_month`, which defaults to the last complete month. Postings and changes
    made after a month ends never alter that month's rows.
    """
    sources = Sources(spark, source)
    end_date = (
        month_end(last_month)
        if last_month
        else month_end(settings.as_of + timedelta(days=1), -1)
    )
    postings = get_billed_postings(sources["payment"], date.min, end_date)
    ledger = Warehouse(spark, settings).partitioned_table(
        "marts", "billed_commission_ledger", "billed_on"
    )
    with temporary_steps(spark):
        credits = compute_monthly_credits(
            sources, settings, postings, affected=postings
        ).drop("run")
        return ledger.replace(clustered_by(credits, "billed_on")).read()


def get_billed_postings(postings: DataFrame, since: date, as_of: date) -> DataFrame:
    """Return the postings available to each monthly run from `since` to `as_of`, with `run` and run date `billed_on`."""
    return (
        _with_billing_date(postings, since, as_of)
        .filter(f"({POSTED_LATE}) IS NOT TRUE")
        .withColumn("run", lit("billed"))
    )


def get_billed_and_earned_postings(
    postings: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Return the postings for both the `billed` and `earned` runs. `differs` flags those counted in only one run."""
    latest = get_current_payments(postings.filter(col("payment_insert_date") >= since))
    last_posted = latest.selectExpr("payment_id", "payment_insert_date AS last_posted")
    with_last_posted = attach(
        get_billed_postings(postings, since, as_of), last_posted, "payment_id"
    )
    billed = with_last_posted.withColumn(
        "differs", expr("nvl(last_posted > billed_on, false)")
    ).drop("last_posted")
    on_time = billed.withColumn(
        "run", expr("explode(if(differs, array('billed'), array('billed', 'earned')))")
    )
    late = (
        _with_billing_date(latest, since, as_of)
        .filter(POSTED_LATE)
        .selectExpr("*", "'earned' AS run", "true AS differs")
    )
    return checkpoint(
        on_time.unionByName(late, allowMissingColumns=True).select(on_time.columns)
    )


def compute_monthly_credits(
    sources: Sources, settings: Settings, postings: DataFrame, affected: DataFrame
) -> DataFrame:
    """Compute each invoice's credit and commission per run in `postings`, for the `affected` cases and months."""
    months_by_case = affected.groupBy("case_id").agg(
        collect_set("billed_on").alias("months")
    )
    cases = checkpoint(
        get_enriched_cases(sources, settings.for_all_clients(), months_by_case)
    )
    parsed = parse_description_fields(sources["invoice"], settings.markers).drop(
        "description"
    )
    # Each run reads its balance and update date from the history, so the current values can be dropped.
    parsed = parsed.drop("invoice_actual_capital", "update_date")
    if fits_broadcast(cases):
        parsed = attach(parsed, cases, "case_id", "left_semi")
    invoices = _trim_unpaid(
        parsed.join(_collect_daily_balances(sources["balance_change"]), "invoice_id")
    )
    tables = [sources["invoice"], postings]
    if find_hot_keys(["case_id"], tables):
        # Hot keys get a separate plan, so checkpoint to avoid computing the join twice.
        invoices = checkpoint(invoices)

    def match_by_position(groups: Groups) -> DataFrame:
        snapshots = _as_they_stood(
            groups.arrange(groups.attach(groups.select(invoices), cases, "inner"))
        )
        paid = number_paid_invoices(
            deduplicate_candidates(snapshots, ["billed_on"]), groups, ["billed_on"]
        )
        case_postings = groups.attach(
            groups.select(postings), cases.select("case_id"), "left_semi"
        )
        return paid.join(
            groups.number(
                case_postings, "position", PAYMENT_ORDER, ["billed_on", "run"]
            ),
            [*POSITION_KEYS, "billed_on"],
        )

    matched = apply_per_group(["case_id"], tables, match_by_position).filter(
        "payment_id IS NOT NULL"
    )
    credited = credit_invoices(with_details(matched, col("billed_on")))
    priced = apply_commission_rates(
        credited,
        filter_by_client(sources["commission_by_dpd"], None),
        valid_on="billed_on",
    )
    credited_amount = col("payed_capital_proporcional").alias("credited")
    per_invoice = priced.groupBy(
        "run",
        "billed_on",
        *INVOICE_KEYS,
        "payment_id",
        "valor_pago",
        "dpd_final",
        credited_amount,
    )
    return per_invoice.agg(to_money("sum(valor_comissao)").alias("commission"))


def _with_billing_date(postings: DataFrame, since: date, as_of: date) -> DataFrame:
    in_range = postings.filter(
        f"payment_date BETWEEN DATE'{since}' AND DATE'{month_end(as_of)}'"
    )
    return in_range.withColumn("billed_on", least(last_day("payment_date"), lit(as_of)))


def _collect_daily_balances(changes: DataFrame) -> DataFrame:
    """Collect each invoice's end-of-day balances into `history`. The array is bounded at one entry per day."""
    valid_changes = changes.dropna(subset=["invoice_id", "changed_at"])
    last_change = F.max(struct("changed_at", "change_id", "balance")).alias("last")
    daily_balances = valid_changes.groupBy(
        "invoice_id", to_date("changed_at").alias("day")
    ).agg(last_change)
    return daily_balances.groupBy("invoice_id").agg(
        collect_list(struct("day", "last.balance")).alias("history")
    )


def _trim_unpaid(invoices: DataFrame) -> DataFrame:
    """Add the `known_since` date and, for never-paid invoices, null out the details that deduplication does not need.

    A never-paid invoice is not credited in any run, but from that date on it can outrank a paid one
    in title deduplication. Without a title code it cannot, so it is dropped.
    """
    ever_paid = expr("array_min(history.balance) < invoice_original_capital")
    detail_columns = [
        "invoice_number",
        "invoice_original_capital",
        "competencia_raw",
        "vencimento_raw",
        "history",
    ]
    candidates = invoices.filter(expr(HAS_TITLE) | ever_paid).withColumn(
        "known_since", array_min("history.day")
    )
    return candidates.withColumns(
        {column: when(ever_paid, col(column)) for column in detail_columns}
    )


def _as_they_stood(invoices: DataFrame) -> DataFrame:
    """Return one row per invoice and run date in `months`, from `known_since` on, with its point-in-time balance."""
    latest_change = expr(
        "array_max(filter(history, change -> change.day <= billed_on))"
    )
    invoice_months = invoices.withColumn("billed_on", explode("months")).filter(
        "billed_on >= known_since"
    )
    as_of_columns = {
        "invoice_actual_capital": col("latest.balance"),
        "update_date": col("latest.day"),
    }
    snapshots = (
        invoice_months.withColumn("latest", latest_change)
        .withColumns(as_of_columns)
        .drop("months", "history", "known_since", "latest")
    )
    return snapshots.withColumn("wanted", expr(f"{PAID_AMOUNT} > 0"))
