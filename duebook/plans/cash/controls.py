"""Data quality checks and control totals for payment postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from duebook.functions.money import to_money, sum_money
from duebook.plans.cash.ledger import get_current_payments
from duebook.plans.monthly.cases import with_client
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def duplicate_payment_imports(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find suspected duplicate imports: multiple payment ids with the same case, date and amount."""
    dedup_keys = ["case_id", "payment_date", "payed_capital"]
    postings = (
        Sources(spark, source)["payment"]
        .filter("payed_capital > 0")
        .dropna(subset=dedup_keys)
    )
    # Stack ids and files to deduplicate both at once; two distinct counts would expand each row to three copies.
    imports = (
        postings.selectExpr(
            *dedup_keys,
            "stack(2, payment_id, NULL, NULL, nullif(pay_insert_filename, '')) AS (id, file)",
        )
        .distinct()
        .groupBy(dedup_keys)
        .agg(
            count("id").alias("payments"),
            F.min("id").alias("first_payment_id"),
            count("file").alias("files"),
        )
    )
    return imports.filter("payments > 1").withColumn(
        "excess_capital", to_money("payed_capital * (payments - 1)")
    )


def payment_file_totals(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control totals per bank file and posting date. Manual postings have an empty file name."""
    sources = Sources(spark, source)
    postings = sources["payment"]
    deduplicated = postings.groupBy(postings.columns).agg(count("*").alias("copies"))
    by_file = with_client(
        deduplicated, sources["collection_case"], skewed_like=postings
    ).groupBy(expr("nvl(pay_insert_filename, '') AS file_name"), "payment_insert_date")
    return by_file.agg(
        expr("sum(copies) AS postings"),
        expr("sum(copies - 1) AS repeated_postings"),
        expr("count(DISTINCT payment_id) AS payments"),
        sum_money("copies * greatest(payed_capital, 0)").alias("credits"),
        sum_money("copies * least(payed_capital, 0)").alias("reversals"),
        expr("sum(if(case_known, 0, copies)) AS unknown_case_postings"),
    )


def late_payment_postings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise late-arriving payments: those first posted after month end and missed by that month's commission run."""
    sources = Sources(spark, source)
    dated_payments = get_current_payments(sources["payment"]).dropna(
        subset="payment_date"
    )
    payments = with_client(
        dated_payments, sources["collection_case"], skewed_like=sources["payment"]
    )
    flagged = payments.withColumn(
        "late", expr("first_insert_date > last_day(payment_date)")
    )
    return flagged.groupBy(
        "client_id", trunc("payment_date", "month").alias("payment_month")
    ).agg(
        expr("count(*) AS payments"),
        expr("count_if(late) AS late_payments"),
        sum_money("payed_capital").alias("collected"),
        sum_money("if(late, payed_capital, NULL)").alias("late_collected"),
        expr(
            "max(datediff(first_insert_date, payment_date)) FILTER (WHERE late) AS longest_delay"
        ),
    )
