"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from duebook.jobs import JOBS
from duebook.operators import joins, skew
from duebook.operators.joins import KeyFilter, prefilter
from duebook.plans.commission.billing import (
    get_billed_postings,
    compute_monthly_credits,
)
from duebook.plans.monthly.build import Build
from duebook.plans.monthly.cases import get_enriched_cases
from duebook.plans.monthly.fact import build_fact
from duebook.plans.monthly.rollup import build_invoice_rollup
from duebook.sources import Sources
from duebook.streaming.periods import balance_periods
from tests.support import assert_matches_sql, assert_same_rows, create_df, write_tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def many_invoices(tmp_path_factory) -> str:
    """Write source tables with 250 times as many invoices as the `at_scale` rows-per-task setting."""
    paid_fields = {
        "update_date": datetime(2024, 1, 9),
        "original_capital": Decimal(5),
        "actual_capital": Decimal(2),
    }
    invoices = [
        {"invoice_id": n, "case_id": n // 2, **paid_fields} for n in range(3000)
    ]
    cases = [{"case_id": n, "client_id": 7 if n % 10 else 516} for n in range(1500)]
    return write_tables(
        tmp_path_factory.mktemp("many_invoices"),
        collection_case=cases,
        invoice=invoices,
    )


@pytest.fixture
def small_cases(tmp_path) -> str:
    paid_fields = {
        "update_date": datetime(2024, 1, 9),
        "original_capital": Decimal(5),
        "actual_capital": Decimal(2),
    }
    invoices = [
        {"invoice_id": n, "case_id": n or None, **paid_fields} for n in range(30)
    ]
    cases = [{"case_id": n, "client_id": 516} for n in range(30)]
    return write_tables(tmp_path / "source", collection_case=cases, invoice=invoices)


def get_fixed_partition_counts(plan_text: str, last_key: str) -> list[int]:
    """Return the partition count of each shuffle that AQE cannot coalesce and whose keys end with `last_key`."""
    return list(
        map(
            int,
            re.findall(rf"{last_key}#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan_text),
        )
    )


def find_scans(plan_text: str, table: str) -> list[str]:
    return [line for line in plan_text.splitlines() if f"/{table}.parquet" in line]


def find_broadcast_tables(plan_text: str) -> set[str]:
    """Return the tables scanned anywhere below a BroadcastExchange node."""
    tables, broadcast_indent = set(), None
    for line in plan_text.splitlines():
        indent = len(line) - len(line.lstrip(" :+-"))
        if broadcast_indent is not None and indent > broadcast_indent:
            tables.update(re.findall(r"/(\w+)\.parquet", line))
        else:
            broadcast_indent = indent if "BroadcastExchange" in line else None
    return tables


def test_fact_scans_large_tables_once_and_stays_in_jvm(spark, sample, settings, plan):
    plan_text = plan(build_fact(Sources(spark, sample), settings))
    assert (
        len(find_scans(plan_text, "invoice"))
        == len(find_scans(plan_text, "payment"))
        == 1
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_skewed_fact_runs_hot_key_detection_on_invoices_once(
    at_scale, awkward, settings, plan, monkeypatch
):
    sources = Sources(at_scale, awkward)
    search_spy = Mock(wraps=skew._search)
    monkeypatch.setattr(skew, "_search", search_spy)
    plan_text = plan(build_fact(sources, settings))
    assert (
        sum(call.args[1] is sources["invoice"] for call in search_spy.call_args_list)
        == 1
    )
    assert len(find_scans(plan_text, "invoice")) == 1


@pytest.mark.parametrize(("tables", "narrowed"), [("small_cases", 0), ("awkward", 2)])
def test_build_runs_hot_key_detection_on_full_rollup_once(
    request, at_scale, settings, plan, monkeypatch, tables, narrowed
):
    source_dir = request.getfixturevalue(tables)
    search_spy = Mock(wraps=skew._search)
    monkeypatch.setattr(skew, "_search", search_spy)
    fact_df = Build(at_scale, source_dir, settings).store_all()["commission_fact"]
    rollup_plans = [
        plan_text
        for call in search_spy.call_args_list
        if "/invoice_rollup/" in (plan_text := plan(call.args[1]))
    ]
    assert ["EqualTo(case_id,1)" in plan_text for plan_text in rollup_plans] == [
        False
    ] + [True] * narrowed
    assert_matches_sql(fact_df, "commission_fact", source_dir)


def test_filters_are_pushed_down_to_scans(spark, sample, settings, plan):
    plan_text = plan(build_fact(Sources(spark, sample), settings))
    assert all(
        "EqualTo(client_id,516)" in scan
        for scan in find_scans(plan_text, "collection_case")
        + find_scans(plan_text, "promise")
    )
    assert (
        "GreaterThanOrEqual(payment_date,2024-01-01)"
        in find_scans(plan_text, "payment")[0]
    )
    [attribute_scan] = find_scans(
        plan(build_invoice_rollup(Sources(spark, sample), settings)), "case_attribute"
    )
    assert "EqualTo(case_attribute_type_id,560)" in attribute_scan


def test_only_small_lookup_tables_are_broadcast(
    spark, unbroadcast, sample, settings, plan
):
    rollup_df = build_invoice_rollup(Sources(spark, sample), settings)
    assert find_broadcast_tables(plan(rollup_df)) == {
        "collection_case",
        "case_attribute",
    }
    assert (
        find_broadcast_tables(plan(build_fact(Sources(unbroadcast, sample), settings)))
        == set()
    )


def test_join_and_deduplication_share_one_shuffle_per_table(
    unbroadcast, sample, settings, plan
):
    assert (
        plan(build_invoice_rollup(Sources(unbroadcast, sample), settings)).count(
            "Exchange"
        )
        == 3
    )


def test_duplicate_titles_are_dropped_before_shuffle(
    spark, at_scale, awkward, settings, plan
):
    partial_limit_pattern = r"WindowGroupLimit .*Partial"
    assert re.search(
        partial_limit_pattern,
        plan(Build(spark, awkward, settings).rows("invoice_title_dedup")),
    )
    assert re.search(
        partial_limit_pattern,
        plan(build_invoice_rollup(Sources(at_scale, awkward), settings)),
    )


def test_hot_case_is_detected_and_its_filter_is_pushed_down(
    at_scale, awkward, settings, plan
):
    _, hot_key_scan = find_scans(
        plan(build_invoice_rollup(Sources(at_scale, awkward), settings)), "invoice"
    )
    assert "EqualTo(case_id,1)" in hot_key_scan


def test_unused_description_column_is_pruned(spark, sample, plan):
    [scan] = find_scans(plan(JOBS["orphan_references"](spark, sample)), "invoice")
    assert scan.endswith("ReadSchema: struct<case_id:bigint>")


@pytest.mark.parametrize(
    "job",
    [
        "portfolio_aging",
        "dpd_disagreement",
        "approx_dpd_percentiles",
        "commission_schedule_check",
        "phase_migration",
        "recovery_by_vintage",
    ],
)
def test_partitions_scale_with_invoice_count_and_invoices_are_shuffled_once(
    at_scale, many_invoices, plan, job
):
    assert get_fixed_partition_counts(
        plan(JOBS[job](at_scale, many_invoices)), "case_id"
    ) == [256, 256]


@pytest.mark.parametrize(
    "job",
    [
        "dpd_disagreement",
        "approx_dpd_percentiles",
        "commission_schedule_check",
        "phase_migration",
        "recovery_by_vintage",
    ],
)
def test_cases_and_attributes_are_shuffled_once_and_copartitioned_with_invoices(
    at_scale, many_invoices, plan, job
):
    plan_text = plan(JOBS[job](at_scale, many_invoices))
    assert (
        re.findall(r"Exchange hashpartitioning\(case_id#\d+L, (\d+)\)", plan_text)
        == ["256"] * 3
    )


def test_skewed_attributes_are_partially_aggregated_before_repartition(
    at_scale, tmp_path, settings, plan
):
    values = (
        [(0, str(n)) for n in range(300)]
        + [(n, str(n)) for n in range(1, 1200)]
        + [(1, None), (None, "5")]
    )
    type_field = {"case_attribute_type_id": settings.attribute_type}
    attributes = [
        {"case_id": case_id, "case_attribute_value": value, **type_field}
        for case_id, value in values
    ]
    cases = [
        {"case_id": case_id, "client_id": settings.client_id}
        for case_id in (0, 1, 2, 2, 5000, None)
    ]
    sources = Sources(
        at_scale,
        write_tables(tmp_path, collection_case=cases, case_attribute=attributes),
    )
    enriched_df = get_enriched_cases(sources, settings).select(
        "case_id", "attribute_rows", "live_dpd"
    )
    plan_text = plan(enriched_df)
    assert get_fixed_partition_counts(plan_text, "case_id") == [128]
    assert "partial_max" in plan_text.partition("REPARTITION_BY_NUM")[2]
    assert_same_rows(
        enriched_df,
        [
            (0, 300, 299),
            (1, 2, 1),
            (2, 1, 2),
            (2, 1, 2),
            (5000, None, None),
            (None, None, None),
        ],
    )


def test_partitions_scale_with_changes_affected_by_large_batch(at_scale, plan):
    rows = [(max(n, 300), n, n, n) for n in range(1500)]
    changes_df = create_df(
        at_scale, rows, "invoice_id long, change_id long, changed_at long, balance long"
    )
    affected_df = KeyFilter(changes_df.filter("change_id < 1400"), "invoice_id").select(
        changes_df
    )
    assert set(get_fixed_partition_counts(plan(affected_df), "_salt")) == {128}
    assert set(
        get_fixed_partition_counts(
            plan(balance_periods(changes_df.filter("invoice_id > 300"))), "invoice_id"
        )
    ) == {128}
    assert_same_rows(affected_df, rows[:1400])


def test_partitions_scale_with_number_of_rows_to_match(at_scale, many_invoices, plan):
    assert set(
        get_fixed_partition_counts(
            plan(JOBS["nearest_date_match"](at_scale, many_invoices)), "cents"
        )
    ) == {256}


def test_other_clients_invoices_are_filtered_before_shuffle(
    unbroadcast, many_invoices, settings, plan
):
    staged_df = Build(unbroadcast, many_invoices, settings).rows("invoice_fields")
    pre_shuffle_plan = (
        plan(staged_df)
        .partition("/invoice.parquet")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert "BroadcastHashJoin" in pre_shuffle_plan
    assert_same_rows(
        staged_df.select("invoice_id"), [(n,) for n in range(3000) if n // 2 % 10 == 0]
    )


def test_billing_does_not_materialize_invoices_without_hot_cases(
    unbroadcast, awkward, settings, plan
):
    sources = Sources(unbroadcast, awkward)
    postings_df = get_billed_postings(
        sources["payment"], settings.month_start, settings.as_of
    )
    plan_text = plan(
        compute_monthly_credits(sources, settings, postings_df, affected=postings_df)
    )
    assert (
        len(find_scans(plan_text, "invoice"))
        == len(find_scans(plan_text, "balance_change"))
        == 1
    )
    assert not re.search(
        "actual_capital|update_date", find_scans(plan_text, "invoice")[0]
    )


@pytest.mark.parametrize(("words", "most"), [(1, 900), (joins.BITMAP_WORDS, 60)])
def test_prefilter_has_no_false_negatives_regardless_of_bitmap_saturation(
    unbroadcast, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    keys = range(-500, 500, 20)
    df = create_df(unbroadcast, zip([None, *range(-500, 500)]), "key long")
    lookup_df = create_df(unbroadcast, zip([*keys, *keys]), "key int")
    retained_keys = [
        row.key
        for row in prefilter(df, lookup_df, "key", also=df.key.isNull()).collect()
    ]
    assert {None, *keys} <= set(retained_keys) and len(set(retained_keys)) == len(
        retained_keys
    ) <= most
