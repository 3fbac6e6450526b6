"""Payment ledger: repeated and corrected postings deduplicated to the latest record per payment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from duebook.operators.groups import Groups
from duebook.operators.joins import KeyFilter
from duebook.plans.monthly.cases import apply_with_case_skew_split
from duebook.session import checkpoint, temporary_steps
from duebook.settings import DEFAULTS, Settings
from duebook.sinks import KeyedTable, Warehouse
from duebook.sources import SCHEMAS, Source, Sources

# Sort columns that determine the latest posting. Nulls sort lowest.
POSTING_ORDER = (
    "payment_insert_date",
    "payment_insert_time",
    "payment_date",
    "payed_capital",
    "case_id",
)
POSTING_AUDIT_COLUMNS = ("pay_insert_filename", "payment_insert_user")
LEDGER_COLUMNS = [*SCHEMAS["payment"], "first_insert_date"]


def get_current_payments(postings: DataFrame) -> DataFrame:
    """Return the latest record for each payment.

    The file and user audit columns are dropped to reduce shuffle size, as no analysis needs them.
    """
    return _get_latest_postings(_to_ledger_rows(postings), POSTING_ORDER)


def upsert_postings(ledger: KeyedTable, postings: DataFrame) -> None:
    """Upsert a batch of postings into the ledger.

    Existing rows are deduplicated together with the batch, so the upsert is idempotent, batches may arrive
    out of order, and an older posting never overwrites a newer one. Only changed rows are written.
    """
    incoming = _to_ledger_rows(postings)
    order = [*POSTING_ORDER, *POSTING_AUDIT_COLUMNS]
    if not ledger.exists():
        ledger.replace(_get_latest_postings(incoming, order).select(LEDGER_COLUMNS))
        return
    with temporary_steps(postings.sparkSession):
        existing = checkpoint(ledger.read_for(KeyFilter(postings, "payment_id")))
        changed = checkpoint(
            _get_latest_postings(incoming.unionByName(existing), order)
            .select(LEDGER_COLUMNS)
            .subtract(existing)
        )
        if not changed.isEmpty():
            ledger.upsert(changed)


def payment_ledger_upsert(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert postings into the ledger table in two batches: closed months first, then the open month onwards."""
    postings = Sources(spark, source)["payment"]
    ledger = Warehouse(spark, settings).keyed_table(
        "marts", "payment_ledger", ["payment_id"], sorted_by="payment_id"
    )
    posted_on = col("payment_insert_date")
    for batch_filter in (
        posted_on.isNull() | (posted_on < settings.month_start),
        posted_on >= settings.month_start,
    ):
        upsert_postings(ledger, postings.filter(batch_filter))
    return ledger.read()


def payment_reversals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each reversal to its case's latest payment of the opposite amount on or before the reversal date."""
    return match_reversals(Sources(spark, source))


def match_reversals(sources: Sources) -> DataFrame:
    """Match the ledger's negative payments to their originals in one ordered pass per case and absolute amount."""
    is_reversible = (
        "payed_capital > 0 AND case_id IS NOT NULL AND payment_date IS NOT NULL"
    )
    payments = get_current_payments(sources["payment"]).selectExpr(
        "payment_id",
        "case_id",
        "payment_date",
        "payed_capital",
        "abs(payed_capital) AS size",
    )

    def add_original_payment(groups: Groups) -> DataFrame:
        candidate = expr(f"if({is_reversible}, struct(payment_date, payment_id), NULL)")
        order = ["payment_date", desc("payed_capital")]
        return groups.running_max(
            groups.select(payments), order, ["size"], original=candidate
        )

    reversals = apply_with_case_skew_split(
        sources, ["payment"], add_original_payment
    ).filter("payed_capital < 0")
    return reversals.selectExpr(
        "* EXCEPT (size, original)",
        "original.payment_id AS original_payment_id",
        "original.payment_date AS original_date",
        "original.payment_date < trunc(payment_date, 'month') AS earlier_month",
    )


def _to_ledger_rows(postings: DataFrame) -> DataFrame:
    return postings.withColumn("first_insert_date", col("payment_insert_date"))


def _get_latest_postings(df: DataFrame, order: Sequence[str]) -> DataFrame:
    first_insert_date = F.min("first_insert_date").alias("first_insert_date")
    deduplicated = df.groupBy("payment_id").agg(
        F.max(struct(*order)).alias("latest"), first_insert_date
    )
    return deduplicated.select("payment_id", "latest.*", "first_insert_date")
