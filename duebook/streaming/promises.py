"""Streaming jobs for promises to pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit

from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import KeyFilter
from duebook.operators.timelines import join_as_of
from duebook.plans.monthly.cases import aggregate_promise_maxima
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources
from duebook.streaming.runner import run_micro_batches

PROMISE_KEYS = ["case_id", "contact_date", "promise_date"]


def stream_case_promises(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the maximum promise date, amount and contact date per client and case."""
    target_table = Warehouse(spark, settings).keyed_table(
        "streams", "case_promises", ["client_id", "case_id"]
    )
    updates_df = aggregate_promise_maxima(
        Sources(spark, source).stream("promise", settings.bytes_per_batch)
    )
    return run_micro_batches(target_table, updates_df, target_table.upsert, settings)


def stream_broken_promises(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a call list of promises that fell due without any payment, from the promise and payment streams.

    State is kept in two tables: the payment dates of each case, and the promises with no matching payment
    yet. Each batch reads only the affected cases. The stored list also includes promises that are
    not yet due, so the same stream supports any as-of date.
    """
    sources = Sources(spark, source)
    warehouse = Warehouse(spark, settings)
    unpaid_table = warehouse.keyed_table(
        "streams", "unpaid_promises", PROMISE_KEYS, sorted_by="case_id"
    )
    payment_dates_table = warehouse.table("streams", "paid_days", sorted_by="case_id")
    promises_df = sources.stream("promise", settings.bytes_per_batch).filter(
        "contact_date <= promise_date"
    )
    payments_df = sources.stream("payment", settings.bytes_per_batch).filter(
        "payed_capital > 0"
    )
    events_df = promises_df.select(*PROMISE_KEYS, "promise_capital").unionByName(
        payments_df.select("case_id", "payment_date").dropna(), allowMissingColumns=True
    )

    def update_unpaid_promises(batch_df: DataFrame, batch_id: int | None) -> None:
        new_events_df = checkpoint(batch_df.distinct())
        case_filter = KeyFilter(new_events_df, "case_id")
        payment_dates_df = payment_dates_table.append(
            new_events_df.select("case_id", "payment_date").dropna(), batch_id
        ).read_for(case_filter)
        candidates_df = new_events_df.filter("payment_date IS NULL").drop(
            "payment_date"
        )
        if unpaid_table.exists():
            candidates_df = candidates_df.unionByName(
                unpaid_table.read_for(case_filter)
            )
        flagged_df = checkpoint(_flag_paid_promises(candidates_df, payment_dates_df))
        unpaid_table.upsert(
            flagged_df.filter("NOT paid").drop("paid"),
            batch_id,
            removed=flagged_df.filter("paid"),
        )

    unpaid_df = run_micro_batches(
        unpaid_table,
        events_df.filter("case_id IS NOT NULL"),
        update_unpaid_promises,
        settings,
    )
    due_df = unpaid_df.filter(col("promise_date") <= settings.as_of)
    return due_df.withColumn(
        "days_overdue", datediff(lit(settings.as_of), "promise_date")
    )


def _flag_paid_promises(
    promises_df: DataFrame, payment_dates_df: DataFrame
) -> DataFrame:
    """Deduplicate promises by largest amount, setting `paid` if the case paid between the contact and due dates."""

    def join_latest_payment(case_groups: Groups) -> DataFrame:
        deduplicated_df = promises_df.groupBy(PROMISE_KEYS).agg(
            F.max("promise_capital").alias("promise_capital")
        )
        return join_as_of(
            deduplicated_df,
            payment_dates_df,
            case_groups,
            "promise_date",
            ["payment_date"],
        )

    joined_df = apply_per_group(
        ["case_id"], [promises_df, payment_dates_df], join_latest_payment
    )
    return joined_df.selectExpr(
        "* EXCEPT (payment_date)", "nvl(payment_date >= contact_date, false) AS paid"
    )
