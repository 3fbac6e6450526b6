"""Forecast commission on the currently outstanding debt.

Debt is grouped into cohorts by client and days past due, so row counts after the first aggregation
scale with the date range rather than the number of invoices. Each month a cohort ages, its balance
falls by the client's recent recovery rate for that phase, and the recovered amount earns the
commission rate in effect for its days past due. New placements are not included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, product, when

from duebook.functions.dates import in_month
from duebook.functions.money import sum_money
from duebook.functions.phases import phase_label
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach_ranges
from duebook.plans.monthly.cases import select_cases
from duebook.plans.monthly.fact import credit_invoices
from duebook.plans.monthly.matching import (
    INVOICE_ORDER,
    POSITION_KEYS,
    number_paid_invoices,
    build_payment_positions,
)
from duebook.plans.monthly.rates import BAND_BOUNDS
from duebook.plans.monthly.rollup import build_invoice_rollup
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings, month_end
from duebook.sources import Source, Sources

# Number of invoice-months at which a client's own recovery rate and the pooled rate get equal weight.
CREDIBILITY_INVOICE_COUNT = 100
COHORT_KEYS = ["client_id", "dpd_final"]


def commission_outlook(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    months: int = 12,
    learning_months: int = 3,
) -> DataFrame:
    """Project each client's monthly commission by ageing its open debt through the bands at learned recovery rates.

    Positional matching credits less than is recovered, so the commission is scaled by the share
    credited in the as-of month. `unpriced_recovery` is the recovery not covered by any commission band.
    Recovery rates are estimated from the last `learning_months`, including the as-of month.
    """
    if learning_months < 1:
        raise ValueError("recovery rates need at least one month to learn from")
    sources = Sources(spark, source)
    settings = settings.for_all_clients()
    required_columns = [
        *COHORT_KEYS,
        "case_id",
        *INVOICE_ORDER,
        "update_date",
        "valor_pago",
        "actual_capital_total",
    ]
    invoices = checkpoint(
        build_invoice_rollup(sources, settings).select(required_columns)
    )
    debt = checkpoint(_debt_by_payment_month(invoices, settings, learning_months))
    projection = project_run_off(
        debt, recovery_rates(debt, settings, learning_months), settings, months
    )
    is_effective = expr("month_end BETWEEN date_from AND date_to")
    with_rates = attach_ranges(
        projection,
        sources["commission_by_dpd"],
        "client_id",
        "dpd_at_end",
        BAND_BOUNDS,
        is_effective,
    )
    # Sum the rates of overlapping bands, consistent with the fact table.
    cohorts = with_rates.groupBy(projection.columns).agg(
        F.sum("commission_rate").alias("rate")
    )
    with_credited_share = cohorts.join(
        _credited_shares(invoices, sources, settings), "client_id", "left"
    )
    return with_credited_share.groupBy("client_id", "months_ahead", "month_end").agg(
        sum_money("opening").alias("opening_capital"),
        sum_money("recovery").alias("expected_recovery"),
        sum_money("if(rate IS NULL, recovery, 0)").alias("unpriced_recovery"),
        sum_money("recovery * nvl(credited_share, 1) * rate").alias(
            "expected_commission"
        ),
    )


def recovery_rates(
    debt: DataFrame, settings: Settings, learning_months: int
) -> DataFrame:
    """Aggregate recent monthly opening balances and recoveries per client and phase, with a credibility weight."""
    cohort_months = _expand_cohorts_by_month(
        debt, settings, range(1 - learning_months, 1)
    ).filter("paid_in >= months_ahead")
    totals = cohort_months.groupBy("client_id", "fase").agg(
        expr("sum(invoices) AS invoices"),
        expr("sum(capital) AS exposed"),
        expr("sum(if(paid_in = months_ahead, capital, 0)) AS recovered"),
    )
    return totals.selectExpr(
        "*", f"invoices / (invoices + {CREDIBILITY_INVOICE_COUNT}) AS credibility"
    )


def project_run_off(
    debt: DataFrame, rates: DataFrame, settings: Settings, months: int
) -> DataFrame:
    """Project the `opening` capital and expected `recovery` of each open debt cohort for each future month."""
    pooled_rates = rates.groupBy("fase").agg(
        expr("sum(recovered) / sum(exposed) AS pooled_rate")
    )
    cohort_months = _expand_cohorts_by_month(
        debt.filter("paid_in > 0").select(*COHORT_KEYS, "capital"),
        settings,
        range(1, months + 1),
    )
    blended_rate_sql = "coalesce(credibility * recovered / exposed + (1 - credibility) * pooled_rate, pooled_rate, 0)"
    joined = cohort_months.join(rates, ["client_id", "fase"], "left").join(
        pooled_rates, "fase", "left"
    )
    with_rates = joined.withColumn("rate", expr(blended_rate_sql))
    prior_months_window = (
        Window.partitionBy(COHORT_KEYS)
        .orderBy("months_ahead")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outstanding_share = coalesce(
        product(1 - col("rate")).over(prior_months_window), lit(1.0)
    )
    return with_rates.withColumn(
        "opening", col("capital") * outstanding_share
    ).selectExpr(
        *COHORT_KEYS,
        "months_ahead",
        "month_end",
        "dpd_at_end",
        "opening",
        "opening * rate AS recovery",
    )


def _debt_by_payment_month(
    invoices: DataFrame, settings: Settings, learning_months: int
) -> DataFrame:
    """Aggregate capital by cohort and `paid_in` month offset: 0 is the as-of month, 1 is paid later or unpaid."""
    paid_in_sql = f"int(months_between(trunc(update_date, 'month'), DATE'{settings.month_start}'))"
    unpivot_sql = f"stack(2, if({paid_in_sql} > 0, 1, {paid_in_sql}), valor_pago, 1, actual_capital_total) AS (paid_in, capital)"
    unpivoted = invoices.selectExpr(*COHORT_KEYS, unpivot_sql).filter(
        f"capital > 0 AND paid_in > {-learning_months}"
    )
    return unpivoted.groupBy(*COHORT_KEYS, "paid_in").agg(
        expr("count(*) AS invoices"), expr("double(sum(capital)) AS capital")
    )


def _expand_cohorts_by_month(
    cohorts: DataFrame, settings: Settings, month_offsets: range
) -> DataFrame:
    """Expand cohorts to one row per offset from the as-of month, with opening phase and closing days past due."""
    as_of = settings.as_of
    months_sql = ", ".join(
        f"{n}, DATE'{month_end(as_of, n - 1)}', DATE'{month_end(as_of, n)}'"
        for n in month_offsets
    )
    cohort_months = cohorts.selectExpr(
        "*",
        f"stack({len(month_offsets)}, {months_sql}) AS (months_ahead, eve, month_end)",
    )
    with_dpd = cohort_months.selectExpr(
        "*",
        f"bigint(dpd_final) + datediff(eve, DATE'{as_of}') AS dpd_at_start",
        f"bigint(dpd_final) + datediff(month_end, DATE'{as_of}') AS dpd_at_end",
    )
    return with_dpd.withColumn("fase", phase_label("dpd_at_start"))


def _credited_shares(
    invoices: DataFrame, sources: Sources, settings: Settings
) -> DataFrame:
    """Return each client's ratio of credited to recovered capital in the as-of month, clamped to [0, 1]."""
    paid_invoices = invoices.filter("valor_pago > 0")
    payments = sources["payment"].filter(in_month("payment_date", settings.as_of))

    def match_payments(cases: Groups) -> DataFrame:
        numbered = number_paid_invoices(cases.select(paid_invoices), cases)
        return numbered.join(
            build_payment_positions(cases, payments, select_cases(sources, settings)),
            POSITION_KEYS,
            "left",
        )

    recovered = F.sum(
        when(in_month("update_date", settings.as_of), col("valor_pago"))
    ).alias("recovered")
    by_client = credit_invoices(
        apply_per_group(["case_id"], [paid_invoices, payments], match_payments)
    ).groupBy("client_id")
    totals = by_client.agg(
        sum_money("payed_capital_proporcional").alias("credited"), recovered
    ).filter("recovered > 0")
    return totals.selectExpr(
        "client_id",
        "least(greatest(double(credited) / recovered, 0), 1) AS credited_share",
    )
