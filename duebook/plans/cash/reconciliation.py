"""Monthly cash reconciliation and exception reports for positional matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duebook.functions.money import to_money, sum_money
from duebook.plans.monthly.fact import credit_invoices
from duebook.plans.monthly.matching import POSITION_KEYS, build_position_matches
from duebook.plans.monthly.rates import get_active_bands, apply_commission_rates
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def match_exceptions(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the month's unmatched payments and unmatched paid invoices."""
    matches = build_position_matches(Sources(spark, source), settings, "full")
    return matches.filter("invoice_id IS NULL OR payment_id IS NULL").select(
        *POSITION_KEYS,
        expr(
            "if(invoice_id IS NULL, 'payment_without_invoice', 'invoice_without_payment') AS kind"
        ),
        "payment_id",
        "invoice_id",
        to_money("nvl(valor_pago, payed_capital)").alias("amount"),
        expr("nvl(update_date, payment_date) AS on_date"),
    )


def case_cash_reconciliation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each case's monthly cash against the amounts matched to invoices and credited for commission."""
    sources = Sources(spark, source)
    credited = credit_invoices(build_position_matches(sources, settings, "full"))
    priced = apply_commission_rates(
        credited,
        get_active_bands(
            sources["commission_by_dpd"], settings.client_id, settings.as_of
        ),
    )
    # Overlapping rate bands fan out rows. Sum commission across the duplicates, but count everything else once.
    match_keys = [
        *POSITION_KEYS,
        "invoice_id",
        "payment_id",
        "payed_capital_original",
        "payed_capital_proporcional",
    ]
    matches = priced.groupBy(match_keys).agg(
        F.sum("valor_comissao").alias("commission")
    )
    case_totals = matches.groupBy("case_id").agg(
        expr("count(payment_id) AS payments"),
        sum_money("payed_capital_original").alias("received"),
        expr("count(payment_id, invoice_id) AS matched_payments"),
        sum_money("if(invoice_id IS NULL, NULL, payed_capital_original)").alias(
            "matched"
        ),
        sum_money("payed_capital_proporcional").alias("credited"),
        sum_money("commission").alias("commission"),
    )
    return case_totals.withColumns(
        {
            "unmatched": to_money("received - matched"),
            "not_credited": to_money("matched - credited"),
        }
    )
