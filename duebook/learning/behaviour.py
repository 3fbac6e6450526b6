"""Predict whether a debtor will pay from the case's payment and promise history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from duebook.functions.dates import in_month, in_month_range
from duebook.learning.classifier import Classifier, bucketize, log_scale
from duebook.operators.groups import Groups
from duebook.plans.cash.ledger import get_current_payments
from duebook.plans.monthly.cases import apply_with_case_skew_split
from duebook.plans.promises.tracking import PROMISE_TERM_COLUMNS, evaluate_promises
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings, month_start
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources

# Debtors mostly pay monthly until they stop, so inactivity of around one month is the most predictive.
INACTIVITY_DAY_EDGES = (7, 14, 21, 28, 35, 42, 60, 90)

PROMISE_KEPT = Classifier(
    "promise_kept",
    label="kept",
    features={
        "amount": log_scale("promise_capital"),
        "days_given": log_scale("least(datediff(promise_date, contact_date), 90)"),
        "status": "string(case_statute_id)",
        "earlier_payments": log_scale("earlier_payments"),
        "earlier_promises": log_scale("earlier_promises"),
        "silence": bucketize(
            "datediff(contact_date, last_payment.payment_date)", *INACTIVITY_DAY_EDGES
        ),
        "amount_over_last": bucketize(
            "double(promise_capital) / last_payment.payed_capital", 0.7, 1.001, 1.5, 3
        ),
        "instalment_due": "add_months(last_payment.payment_date, 1) BETWEEN contact_date AND promise_date",
    },
)

PAYMENT_PROPENSITY = Classifier(
    "payment_propensity",
    label="paid",
    features={
        "status": "string(case_statute_id)",
        "silence": bucketize(
            "datediff(month, last_payment_date)", *INACTIVITY_DAY_EDGES
        ),
        "payments": bucketize("payments", 1, 2, 3, 5, 10),
        "recent_payments": log_scale("recent_payments"),
        "promises": log_scale("promises"),
        "promise_due": bucketize(
            "datediff(last_promise_date, month)", -60, -30, -15, 0, 15, 31
        ),
        "promised_since_paying": "last_contact_date > last_payment_date",
    },
)


def promise_kept_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each promise made and due in the as-of month is kept, with the actual outcome.

    The model is trained on promises that were due before that month.
    """
    examples = checkpoint(build_promise_histories(Sources(spark, source), settings))
    model = PROMISE_KEPT.train(
        examples.filter(col("promise_date") < settings.month_start),
        Warehouse(spark, settings),
    )
    current = examples.filter(
        in_month("contact_date", settings.as_of)
        & in_month("promise_date", settings.as_of)
    )
    return PROMISE_KEPT.score(current, model).select(
        "case_id", *PROMISE_TERM_COLUMNS, "kept", "p_kept"
    )


def build_promise_histories(sources: Sources, settings: Settings) -> DataFrame:
    """Return each promise with its `kept` label and the case's activity before the contact date."""
    # Use raw postings rather than the ledger, where later corrections would leak into historical features.
    postings = sources["payment"].filter("payed_capital > 0")
    payments = postings.selectExpr(
        "case_id",
        "payment_date AS day",
        "struct(payment_date, payed_capital) AS payment",
    )
    contacts = sources["promise"].selectExpr(
        "case_id", "contact_date AS day", "true AS is_contact"
    )
    events = payments.unionByName(contacts, allowMissingColumns=True).dropna(
        subset=["case_id", "day"]
    )

    def build_histories(cases: Groups) -> DataFrame:
        outcomes = evaluate_promises(
            sources["promise"],
            get_current_payments(sources["payment"]),
            cases,
            settings.as_of,
        )
        examples = outcomes.selectExpr(
            "case_id",
            *PROMISE_TERM_COLUMNS,
            "int(outcome = 'kept') AS kept",
            "contact_date AS day",
        )
        # A promise sorts before same-day events (whose `kept` is null), so its running aggregates exclude them.
        timeline = cases.running(
            examples.unionByName(cases.select(events), allowMissingColumns=True),
            order=["day", asc_nulls_last("kept")],
            within=[],
            sums={
                "earlier_payments": expr("int(payment IS NOT NULL)"),
                "earlier_promises": expr("int(is_contact IS NOT NULL)"),
            },
            maxima={"last_payment": col("payment")},
        )
        statuses = sources["collection_case"].select("case_id", "case_statute_id")
        return cases.attach(
            timeline.filter("kept IS NOT NULL").drop("day", "payment", "is_contact"),
            statuses,
        )

    return apply_with_case_skew_split(sources, ["promise", "payment"], build_histories)


def payment_propensity_model(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    training_months: int = 2,
) -> DataFrame:
    """Predict each case's probability of paying in the as-of month, with the actual outcome.

    Cases are scored on their start-of-month snapshots. The model is trained on one labelled snapshot per
    case and month for the previous `training_months`; each snapshot's features cover all earlier history.
    """
    if training_months < 1:
        raise ValueError("the model needs at least one month to learn from")
    months = [month_start(settings.as_of, -lag) for lag in range(training_months + 1)]
    snapshots = checkpoint(build_case_snapshots(Sources(spark, source), months))
    is_current = col("month") == settings.month_start
    model = PAYMENT_PROPENSITY.train(
        snapshots.filter(~is_current), Warehouse(spark, settings)
    )
    return PAYMENT_PROPENSITY.score(snapshots.filter(is_current), model).select(
        "case_id", "paid", "p_paid"
    )


def build_case_snapshots(sources: Sources, months: Sequence[date]) -> DataFrame:
    """Return a snapshot of each case at each month start in `months`, labelled with whether it `paid` that month."""
    payments = (
        sources["payment"].filter("payed_capital > 0").select("case_id", "payment_date")
    )
    events = payments.unionByName(sources["promise"], allowMissingColumns=True)
    activity = events.groupBy("case_id").agg(
        array(*map(_case_snapshot_at, months)).alias("standings")
    )
    return (
        sources["collection_case"]
        .join(activity, "case_id", "left")
        .select("*", posexplode(lit(list(months))).alias("n", "month"))
        .withColumn("standing", expr("standings[n]"))
        .select("case_id", "case_statute_id", "month", "standing.*")
        .fillna(0, ["payments", "recent_payments", "promises", "paid"])
    )


def _case_snapshot_at(month: date) -> Column:
    """Aggregate a case's payments and promises into features as of the start of `month`, plus the `paid` label."""
    paid_before = col("payment_date") < month
    promised_before = col("contact_date") < month
    return struct(
        count_if(paid_before).alias("payments"),
        count_if(
            in_month_range(
                "payment_date", month_start(month, -2), month_start(month, -1)
            )
        ).alias("recent_payments"),
        F.max(when(paid_before, col("payment_date"))).alias("last_payment_date"),
        count_if(promised_before).alias("promises"),
        F.max(when(promised_before, col("contact_date"))).alias("last_contact_date"),
        F.max(when(promised_before, col("promise_date"))).alias("last_promise_date"),
        F.max(in_month("payment_date", month).cast("int")).alias("paid"),
    )
