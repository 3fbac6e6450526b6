"""Look up commission rates in each client's schedule of days-past-due bands."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.money import apply_rate
from duebook.operators.joins import attach_ranges
from duebook.plans.monthly.cases import filter_by_client

BAND_BOUNDS = ("dpd_on_payment_day_from", "dpd_on_payment_day_to")


def get_active_bands(
    schedules: DataFrame, client_id: int | None, as_of: date
) -> DataFrame:
    """Return the bands in effect on `as_of`, preserving any gaps, overlaps, duplicates and nulls."""
    active_bands = filter_by_client(schedules, client_id).filter(
        f"date_from <= DATE'{as_of}' AND date_to >= DATE'{as_of}'"
    )
    return active_bands.select("client_id", *BAND_BOUNDS, "commission_rate")


def apply_commission_rates(
    credited_invoices: DataFrame,
    bands: DataFrame,
    days: str = "dpd_final",
    valid_on: str | None = None,
) -> DataFrame:
    """Range join invoices to their client's bands on `days`, adding rate and commission (null if unmatched).

    An invoice gets one row per matching band if bands overlap. When `valid_on` names a date column,
    `bands` holds the full schedules and only bands in effect on that date match.
    """
    is_active = expr(f"{valid_on} BETWEEN date_from AND date_to") if valid_on else None
    with_rates = attach_ranges(
        credited_invoices, bands, "client_id", days, BAND_BOUNDS, is_active
    )
    commission = apply_rate("payed_capital_proporcional", "commission_rate")
    return with_rates.drop(*BAND_BOUNDS, "date_from", "date_to").withColumn(
        "valor_comissao", commission
    )
