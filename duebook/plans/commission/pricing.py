"""Commission rate analyses: alternative pricing dates, rate changes and validation of the current schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr, lag, lead

from duebook.functions.money import apply_rate, to_money, sum_money
from duebook.functions.phases import PHASES, parse_label_rate
from duebook.operators.joins import attach_ranges
from duebook.plans.monthly.cases import select_cases
from duebook.plans.monthly.fact import build_credited_invoices, build_priced_invoices
from duebook.plans.monthly.rates import (
    BAND_BOUNDS,
    get_active_bands,
    apply_commission_rates,
)
from duebook.plans.monthly.rollup import build_invoice_rollup
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources

# The days-past-due range that a rate schedule is expected to cover.
FIRST_DAY = PHASES[0].first_day
LAST_DAY = PHASES[-1].last_day


def commission_on_payment_day(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price each matched payment by its days past due on the payment date and compare with the fact table.

    The rate table is defined relative to the payment date, while the fact table ages every invoice to
    the as-of date. If bands overlap on the payment date, the lowest rate applies.
    """
    sources = Sources(spark, source)
    as_of = f"DATE'{settings.as_of}'"
    credited = build_credited_invoices(
        sources, settings.for_all_clients(), matched_only=True
    )
    scenarios = credited.withColumn(
        "dpd_on_payment_day", datediff("payment_date", "data_vencimento")
    ).selectExpr(
        "*",
        f"stack(2, false, {as_of}, dpd_final, true, payment_date, dpd_on_payment_day) AS (when_paid, day, dpd)",
    )
    invoices = (
        apply_commission_rates(
            scenarios, sources["commission_by_dpd"], days="dpd", valid_on="day"
        )
        .groupBy(
            "client_id",
            "invoice_id",
            "payment_id",
            "dpd_on_payment_day",
            "payed_capital_proporcional",
        )
        .agg(
            expr("min(commission_rate) FILTER (WHERE when_paid) AS payment_day_rate"),
            to_money("sum(valor_comissao) FILTER (WHERE NOT when_paid)").alias(
                "as_of_commission"
            ),
        )
    )
    return invoices.select(
        "client_id",
        "invoice_id",
        "payment_id",
        "dpd_on_payment_day",
        "payment_day_rate",
        apply_rate("payed_capital_proporcional", "payment_day_rate").alias(
            "payment_day_commission"
        ),
        "as_of_commission",
    ).withColumn(
        "difference",
        to_money("nvl(payment_day_commission, 0) - nvl(as_of_commission, 0)"),
    )


def rate_change_impact(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    next_schedule_on: date | None = None,
) -> DataFrame:
    """Compare the month's commission at current rates and at those valid on a later date (default: next January 1)."""
    sources = Sources(spark, source)
    effective_date = next_schedule_on or date(settings.as_of.year + 1, 1, 1)
    credited = build_credited_invoices(
        sources, settings.for_all_clients(), matched_only=True
    )
    # A null date matches no band, so the 'count' scenario counts each invoice once even if bands overlap.
    scenarios = credited.filter("payed_capital_proporcional IS NOT NULL").selectExpr(
        "*",
        f"stack(3, 'count', NULL, 'current', DATE'{settings.as_of}', 'next', DATE'{effective_date}') AS (scenario, day)",
    )
    priced = apply_commission_rates(
        scenarios, sources["commission_by_dpd"], valid_on="day"
    )
    totals = priced.groupBy("client_id", "fase").agg(
        expr("count_if(scenario = 'count') AS invoices"),
        sum_money("if(scenario = 'current', valor_comissao, NULL)").alias(
            "current_commission"
        ),
        sum_money("if(scenario = 'next', valor_comissao, NULL)").alias(
            "next_commission"
        ),
    )
    return totals.withColumn(
        "difference", to_money("next_commission - current_commission")
    )


def phase_rate_mismatch(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the client's commission rows whose applied rate differs from the percentage in their phase label."""
    priced = build_priced_invoices(Sources(spark, source), settings).withColumn(
        "label_rate", parse_label_rate("fase")
    )
    reason_expr = """CASE WHEN label_rate IS NULL THEN 'no_label'
                     WHEN commission_rate IS NULL THEN 'no_rate'
                     ELSE 'different' END"""
    return priced.filter("NOT label_rate <=> commission_rate").select(
        "invoice_id",
        "dpd_final",
        "fase",
        "label_rate",
        "commission_rate",
        expr(reason_expr).alias("reason"),
        apply_rate("payed_capital_proporcional", "label_rate").alias(
            "label_commission"
        ),
        "valor_comissao",
    )


def commission_schedule_check(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find gaps and overlaps in each client's current rate schedule and count the affected invoices."""
    sources = Sources(spark, source)
    settings = settings.for_all_clients()
    bands = get_active_bands(sources["commission_by_dpd"], None, settings.as_of)
    issues = find_band_gaps_and_overlaps(
        select_cases(sources, settings).select("client_id").distinct(), bands
    )
    dpd_counts = (
        build_invoice_rollup(sources, settings)
        .groupBy("client_id", "dpd_final")
        .count()
    )
    affected = attach_ranges(
        dpd_counts,
        issues,
        "client_id",
        "dpd_final",
        ("dpd_from", "dpd_to"),
        how="inner",
    )
    issue_counts = issues.unionByName(affected, allowMissingColumns=True)
    return issue_counts.groupBy(issues.columns).agg(
        expr("nvl(sum(count), 0) AS invoices")
    )


def find_band_gaps_and_overlaps(clients: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each client's maximal days-past-due ranges covered by no band (gap) or by multiple bands (overlap).

    The band count changes only at band boundaries, so only those days are evaluated.
    """
    low, high = BAND_BOUNDS
    clipped = bands.dropna(subset=[low, high]).selectExpr(
        "client_id",
        f"greatest({low}, {FIRST_DAY}) AS low",
        f"least({high}, {LAST_DAY}) AS high",
    )
    client_bands = clipped.filter("low <= high").join(clients, "client_id", "left_semi")
    boundaries = client_bands.selectExpr(
        "client_id", "stack(2, low, 1, high + 1, -1) AS (dpd_from, change)"
    )
    sentinels = clients.selectExpr(
        "client_id", f"stack(2, {FIRST_DAY}, 0, {LAST_DAY + 1}, 0)"
    )
    window = Window.partitionBy("client_id").orderBy("dpd_from")
    coverage = (
        boundaries.union(sentinels)
        .groupBy("client_id", "dpd_from")
        .agg(F.sum(F.sum("change")).over(window).alias("bands"))
    )
    problem_expr = f"CASE WHEN dpd_from > {LAST_DAY} OR bands = 1 THEN 'none' WHEN bands = 0 THEN 'gap' ELSE 'overlap' END"
    classified = coverage.withColumn("problem", expr(problem_expr)).withColumn(
        "before", lag("problem").over(window)
    )
    ranges = classified.filter("NOT problem <=> before").withColumn(
        "dpd_to", lead("dpd_from").over(window) - 1
    )
    return ranges.filter("problem <> 'none'").select(
        "client_id", "dpd_from", "dpd_to", "problem"
    )
