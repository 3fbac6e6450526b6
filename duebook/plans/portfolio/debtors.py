"""Debtor exposure and entity resolution across cases and clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from duebook.functions.documents import valid_document_or_null
from duebook.functions.money import sum_money
from duebook.operators.components import connected_components
from duebook.operators.joins import attach
from duebook.plans.monthly.cases import filter_by_client, with_person
from duebook.plans.portfolio.aging import get_open_invoices
from duebook.session import checkpoint
from duebook.settings import DEFAULTS, Settings
from duebook.sources import Source, Sources


def debtor_exposure(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each debtor's open debt across cases and clients, grouped by normalised tax number."""
    sources = Sources(spark, source)
    debt_by_case = (
        get_open_invoices(sources, settings)
        .groupBy("case_id")
        .agg(
            count("*").alias("invoices"),
            F.sum("actual_capital_total").alias("owed"),
            F.max("dpd_final").alias("dpd"),
        )
    )
    cases = (
        filter_by_client(_get_cases_with_tax_number(sources), None)
        .filter("document IS NOT NULL")
        .join(debt_by_case, "case_id", "left")
    )
    return cases.groupBy("document").agg(
        expr("count(DISTINCT persons_id) AS persons"),
        expr("count(*) AS cases"),
        expr("count(DISTINCT client_id) AS clients"),
        expr("nvl(sum(invoices), 0) AS open_invoices"),
        sum_money("owed").alias("open_capital"),
        expr("max(dpd) AS worst_dpd"),
    )


def linked_case_groups(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group cases into connected components, linked transitively by shared debtors, tax numbers or contracts."""
    sources = Sources(spark, source)
    components = connected_components(
        _build_case_edges(_get_cases_with_tax_number(sources))
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_cases = attach(components, groups, "component").withColumnRenamed(
        "node", "case_id"
    )
    cases = sources["collection_case"].join(linked_cases, "case_id", "left")
    return cases.selectExpr(
        "case_id",
        "nvl(group_id, case_id) AS group_id",
        "nvl(group_size, 1) AS group_size",
    )


def _get_cases_with_tax_number(sources: Sources) -> DataFrame:
    persons = sources["persons"].select(
        "persons_id", valid_document_or_null("persons_born_number").alias("document")
    )
    return with_person(sources["collection_case"], sources["debtor"], persons)


def _build_case_edges(cases: DataFrame) -> DataFrame:
    """Link each case to the lowest case ID sharing a key, which yields the same components as linking all pairs."""
    # Cases with the same debtor share a tax number, so the debtor ID is needed only when that is missing.
    debtor_key = "coalesce(document, concat('debtor ', debtor_id))"
    contract_key = "concat('contract ', client_id, ' ', nullif(client_ref_number, ''))"
    case_keys = checkpoint(
        cases.selectExpr(
            "case_id AS b", f"stack(2, {debtor_key}, {contract_key}) AS shared"
        ).dropna()
    )
    min_case_per_key = (
        case_keys.groupBy("shared")
        .agg(F.min("b").alias("a"), count("*").alias("cases"))
        .filter("cases > 1")
    )
    return (
        attach(case_keys, min_case_per_key, "shared", "inner")
        .filter("a <> b")
        .select("a", "b")
    )
