"""Case-level data for the build: client, live days past due, debtor and promises."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from duebook.functions.descriptions import parse_integer
from duebook.functions.documents import document_type
from duebook.operators.groups import Groups, apply_per_group
from duebook.operators.joins import attach
from duebook.operators.sizes import fits_broadcast
from duebook.operators.skew import (
    repartition_if_needed,
    find_hot_keys,
    estimate_num_partitions,
)
from duebook.settings import Settings
from duebook.sources import Sources

# Columns that an invoice inherits from its case.
INHERITED_COLUMNS = ("case_id", "client_id", "ref_number", "client_ref_number")


def apply_with_case_skew_split(
    sources: Sources, tables: Sequence[str], plan: Callable[[Groups], DataFrame]
) -> DataFrame:
    """Run `plan` separately for regular cases and for skewed cases with too many rows in `tables` for one task."""
    return apply_per_group(["case_id"], [sources[table] for table in tables], plan)


def filter_by_client(df: DataFrame, client_id: int | None) -> DataFrame:
    """Filter to one client, or keep all clients if `client_id` is None. Rows with a null client are always dropped."""
    return df.filter(
        "client_id IS NOT NULL"
        if client_id is None
        else f"client_id = {int(client_id)}"
    )


def select_cases(sources: Sources, settings: Settings) -> DataFrame:
    """Return the cases for the clients selected in `settings`."""
    return filter_by_client(sources["collection_case"], settings.client_id)


def with_client(
    df: DataFrame,
    cases: DataFrame,
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add `client_id` and `case_known` from each row's case. Unmatched rows get nulls, unless `how` is 'inner'."""
    clients = cases.selectExpr("case_id", "client_id", "true AS case_known")
    return attach(df, clients, "case_id", how, skewed_like=skewed_like)


def parse_live_dpd(attributes: DataFrame, attribute_type: int) -> DataFrame:
    """Return attribute rows of the given type with the raw value and the parsed integer `live_dpd`."""
    return attributes.filter(f"case_attribute_type_id = {int(attribute_type)}").select(
        "case_id",
        "case_attribute_value",
        parse_integer("case_attribute_value").alias("live_dpd"),
    )


def aggregate_live_dpd_per_case(
    attributes: DataFrame, attribute_type: int, num_partitions: int | None = None
) -> DataFrame:
    """Return the count of live days-past-due rows and their maximum valid value for each case.

    If `num_partitions` is set, repartition by case into that many partitions, pre-aggregating hot keys first.
    """

    def aggregate_by_case(df: DataFrame) -> DataFrame:
        return df.groupBy("case_id").agg(
            expr("sum(attribute_rows) AS attribute_rows"),
            expr("max(live_dpd) AS live_dpd"),
        )

    live_dpd = parse_live_dpd(attributes, attribute_type).selectExpr(
        "case_id", "1L AS attribute_rows", "live_dpd"
    )
    if num_partitions and (hot_keys := find_hot_keys(["case_id"], [attributes])):
        live_dpd = live_dpd.filter(~hot_keys.match()).unionByName(
            aggregate_by_case(live_dpd.filter(hot_keys.match()))
        )
    return aggregate_by_case(
        repartition_if_needed(live_dpd, ["case_id"], num_partitions)
    )


def get_enriched_cases(
    sources: Sources, settings: Settings, case_subset: DataFrame | None = None
) -> DataFrame:
    """Return the selected cases with the columns invoices inherit: client, reference numbers and live days past due.

    `case_subset` has one row per required case, and its other columns are kept. Large tables are joined
    using the same partition count as the invoices, so the later join to invoices needs no extra shuffle.
    """
    cases = select_cases(sources, settings).select(*INHERITED_COLUMNS)
    attributes = sources["case_attribute"]
    if case_subset is not None:
        cases = cases.join(case_subset, "case_id")
    num_partitions = (
        None
        if fits_broadcast(attributes)
        else estimate_num_partitions(["case_id"], [sources["invoice"], attributes])
    )
    return cases.join(
        aggregate_live_dpd_per_case(
            attributes, settings.attribute_type, num_partitions
        ),
        "case_id",
        "left",
    )


def with_person(
    cases: DataFrame, debtors: DataFrame, persons: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `persons_id` and the tax ID of each case's debtor. Both are null if no person record matches."""
    return attach(
        cases, attach(debtors, persons, "persons_id", "inner"), "debtor_id", how
    )


def classify_debtors(
    cases: DataFrame, debtors: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the tax ID and its type (individual or company) for each case with a known debtor."""
    return with_person(cases, debtors, persons, "inner").select(
        "case_id",
        "case_statute_id",
        "persons_born_number",
        document_type("persons_born_number").alias("documento_tipo"),
    )


def aggregate_promise_maxima(promises: DataFrame) -> DataFrame:
    """Return the promise count and the independent maximum of each promise column per client and case.

    The three maxima may come from different promises; `latest_promise` reports where this happens.
    """
    max_exprs = (
        F.max(column).alias(column)
        for column in ("promise_date", "promise_capital", "contact_date")
    )
    return promises.groupBy("client_id", "case_id").agg(
        *max_exprs, expr("count(*) AS promise_rows")
    )
