"""Track promises to pay against the payments made on each case."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, lit, struct

from duebook.functions.money import to_money
from duebook.operators.groups import Groups
from duebook.operators.timelines import join_as_of, sum_between
from duebook.plans.cash.ledger import get_current_payments
from duebook.plans.monthly.cases import apply_with_case_skew_split
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources

# Column order matters: it is the sort order used to pick the latest promise.
PROMISE_TERM_COLUMNS = ("contact_date", "promise_date", "promise_capital")


def latest_promise(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest promise per case, flagging cases where per-column maxima would mix different promises."""
    promises = (
        Sources(spark, source)["promise"]
        .dropna(subset=["client_id", "case_id"])
        .distinct()
    )
    cases = promises.groupBy("client_id", "case_id").agg(
        F.max(struct(*PROMISE_TERM_COLUMNS)).alias("latest"),
        count("*").alias("promises"),
        struct(*(F.max(column).alias(column) for column in PROMISE_TERM_COLUMNS)).alias(
            "maxima"
        ),
    )
    return cases.selectExpr(
        "client_id", "case_id", "latest.*", "promises", "NOT latest <=> maxima AS mixed"
    )


def promise_outcomes(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each promise as kept, partially kept, broken or open on the as-of date."""
    sources = Sources(spark, source)
    promises = sources["promise"]
    payments = get_current_payments(sources["payment"])
    return apply_with_case_skew_split(
        sources,
        ["promise", "payment"],
        lambda cases: evaluate_promises(promises, payments, cases, settings.as_of),
    )


def evaluate_promises(
    promises: DataFrame, payments: DataFrame, cases: Groups, as_of: date
) -> DataFrame:
    """Return the distinct, valid promises for `cases` with their `paid` amount and `outcome`.

    Payments count from the contact date to the promise date or `as_of`, whichever is earlier.
    """
    valid_promises = (
        promises.select("case_id", *PROMISE_TERM_COLUMNS)
        .dropna()
        .filter("promise_capital > 0 AND contact_date <= promise_date")
    )
    periods = valid_promises.withColumn("until", least("promise_date", lit(as_of)))
    payment_totals = sum_between(
        periods,
        payments,
        cases,
        ("contact_date", "until"),
        "payment_date",
        "payed_capital",
    )
    outcome_sql = f"""CASE WHEN payed_capital >= promise_capital THEN 'kept'
                       WHEN promise_date > DATE'{as_of}' THEN 'open'
                       WHEN payed_capital > 0 THEN 'partial'
                       ELSE 'broken' END"""
    return payment_totals.select(
        "case_id",
        *PROMISE_TERM_COLUMNS,
        to_money("payed_capital").alias("paid"),
        expr(outcome_sql).alias("outcome"),
    )


def payment_promise_attribution(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each payment to the latest promise on its case as of the payment date."""
    sources = Sources(spark, source)
    payments = get_current_payments(sources["payment"]).select(
        "payment_id", "case_id", "payment_date"
    )

    def attribute_payments(cases: Groups) -> DataFrame:
        return join_as_of(
            payments, sources["promise"], cases, "payment_date", PROMISE_TERM_COLUMNS
        )

    return apply_with_case_skew_split(
        sources, ["promise", "payment"], attribute_payments
    ).selectExpr(
        "*",
        "datediff(payment_date, contact_date) AS days_after_contact",
        "payment_date <= promise_date AS on_time",
    )
