"""Detect due dates with day and month swapped, using a classifier trained on manually reviewed invoices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from duebook.functions.dates import (
    month_parts_differ,
    parse_day_first,
    parse_month_first,
)
from duebook.learning.classifier import Classifier
from duebook.plans.monthly.invoices import parse_description_fields
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Markers, Settings
from duebook.sinks import Warehouse
from duebook.sources import Source, Sources

DUE_SWAP = Classifier(
    "due_swap",
    label="swapped",
    features={
        "possible_months": "concat(first_number <= 12, second_number <= 12, first_number = second_number)",
        "months_after_accrual": "concat_ws('/', nvl(first_lag, 9), nvl(second_lag, 9))",
        # Due dates cluster on a few days of the month.
        "first_number": "string(least(first_number, 13))",
        "second_number": "string(least(second_number, 13))",
        "agrees_with_dpd": "concat(day_first_agrees, month_first_agrees)",
    },
)


def due_swap_model(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the probability that each due date is month-first, alongside the rule-based prediction.

    Training uses only reviews from before the as-of month, so later ones are held out for evaluation.
    """
    sources = Sources(spark, source)
    reviews = sources["due_date_review"].filter(
        col("review_date") < settings.month_start
    )
    features = checkpoint(build_due_date_features(sources["invoice"], settings.markers))
    model = DUE_SWAP.train(
        features.join(reviews, "invoice_id"), Warehouse(spark, settings)
    )
    return DUE_SWAP.score(features, model).select(
        "invoice_id", "rule_swapped", "p_swapped"
    )


def build_due_date_features(invoices: DataFrame, markers: Markers) -> DataFrame:
    """Build features that distinguish day-first from month-first dates for each invoice with a raw due date."""
    date_parts = (
        parse_description_fields(invoices, markers)
        .filter("vencimento_raw <> ''")
        .select(
            "*",
            month_parts_differ("vencimento_raw", "competencia_raw")
            .cast("int")
            .alias("rule_swapped"),
            _extract_date_part("vencimento_raw", 1).alias("first_number"),
            _extract_date_part("vencimento_raw", 2).alias("second_number"),
            _extract_date_part("competencia_raw", 2).alias("accrual_month"),
            parse_day_first("vencimento_raw").alias("day_first"),
            parse_month_first("vencimento_raw").alias("month_first"),
        )
    )

    # Months from the accrual month to the candidate month: 0, 1, 2 (two or more), or 3 (no accrual month).
    def month_lag_sql(month_column: str) -> str:
        return f"if({month_column} <= 12, least(pmod({month_column} - accrual_month, 12), if(accrual_month IS NULL, 3, 2)), NULL)"

    # An invoice unchanged since import was `dpd_invoice` days past due on its `update_date`.
    def matches_dpd_sql(date_column: str) -> str:
        return f"nvl(datediff(update_date, {date_column}) = dpd_invoice, false)"

    return date_parts.selectExpr(
        "invoice_id",
        "rule_swapped",
        "first_number",
        "second_number",
        f"{month_lag_sql('first_number')} AS first_lag",
        f"{month_lag_sql('second_number')} AS second_lag",
        f"{matches_dpd_sql('day_first')} AS day_first_agrees",
        f"{matches_dpd_sql('month_first')} AS month_first_agrees",
    )


def _extract_date_part(column: str, position: int) -> Column:
    return regexp_extract(column, "^([0-9]{1,2})[^0-9]([0-9]{1,2})", position).try_cast(
        "int"
    )
