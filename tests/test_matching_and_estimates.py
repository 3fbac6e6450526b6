"""Test jobs that have no SQL definition against brute-force results or their error tolerance."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import cache
from unittest.mock import Mock

import pytest

from duebook.jobs import JOBS
from duebook.plans.cash import settlements
from tests.brute_force import match_greedily, merge_overlapping, subset_sums
from tests.support import assert_same_rows, run_sql_definition, january, write_tables


@pytest.fixture(
    params=[("spark", "sample"), ("at_scale", "awkward")],
    ids=["sample", "awkward_at_scale"],
)
def scenario(request):
    """Return a Spark session and a source directory."""
    return tuple(map(request.getfixturevalue, request.param))


@pytest.fixture(scope="module")
def invoice_sets(spark):
    """Return a cached function that runs `invoice_set_match` on a source directory and groups rows by payment ID."""

    @cache
    def get_matches_by_payment(source_dir: str) -> dict[int, list]:
        matches = defaultdict(list)
        for row in JOBS["invoice_set_match"](spark, source_dir).collect():
            matches[row.payment_id].append(row)
        return matches

    return get_matches_by_payment


def test_nearest_date_match(scenario):
    columns = ["gap_days", "payment_id", "invoice_id", "case_id", "amount"]
    candidates = [
        tuple(row[name] for name in columns)
        for row in run_sql_definition("nearest_date_candidates", scenario[1])
    ]
    assert_same_rows(
        JOBS["nearest_date_match"](*scenario).select(columns),
        match_greedily(candidates),
    )


def test_linked_case_groups(scenario):
    cases_by_key = defaultdict(list)
    for case in run_sql_definition("case_persons", scenario[1]):
        link_keys = [
            (name, case[name]) for name in ("case_id", "debtor_id", "document")
        ]
        for key in [*link_keys, (case["client_id"], case["client_ref_number"] or None)]:
            if None not in key:
                cases_by_key[key].append(case["case_id"])
    expected = [
        (case, min(group), len(group))
        for group in merge_overlapping(cases_by_key.values())
        for case in group
    ]
    assert_same_rows(JOBS["linked_case_groups"](*scenario), expected)


def test_percentile_rank_error_is_within_one_percent(scenario):
    dpds_by_client = defaultdict(list)
    for invoice in run_sql_definition("cleaned_invoices", scenario[1]):
        if (invoice["actual_capital_total"] or 0) > 0 and invoice[
            "dpd_final"
        ] is not None:
            dpds_by_client[invoice["client_id"]].append(invoice["dpd_final"])
    estimates = JOBS["approx_dpd_percentiles"](*scenario).collect()
    assert len(estimates) == 6 * len(dpds_by_client)
    for client_id, percentile, invoice_count, estimate in estimates:
        assert (
            invoice_count == len(dpds_by_client[client_id])
            and estimate in dpds_by_client[client_id]
        )
        assert (
            100 * sum(dpd < estimate for dpd in dpds_by_client[client_id])
            <= (percentile + 1) * invoice_count
        )
        assert (
            100 * sum(dpd <= estimate for dpd in dpds_by_client[client_id])
            >= (percentile - 1) * invoice_count
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_invoice_sets_sum_to_payment_and_are_disjoint(invoice_sets, request, tables):
    source_dir = request.getfixturevalue(tables)
    invoices = {
        row["invoice_id"]: row
        for row in run_sql_definition("numbered_invoices", source_dir)
    }
    ledger = {
        row["payment_id"]: row
        for row in run_sql_definition("payment_ledger_upsert", source_dir)
    }
    matches = invoice_sets(source_dir)
    assert set(matches) == {
        payment_id
        for payment_id, payment in ledger.items()
        if (payment["payed_capital"] or 0) > 0
    }
    explained = {
        payment_id: rows for payment_id, rows in matches.items() if rows[0].set_size
    }
    assert any(len(rows) > 1 for rows in explained.values())
    for payment_id, rows in explained.items():
        payment, settled = ledger[payment_id], [
            invoices.pop(row.invoice_id) for row in rows
        ]
        assert (
            sum(invoice["valor_pago"] for invoice in settled)
            == payment["payed_capital"]
        )
        assert {invoice["case_id"] for invoice in settled} == {payment["case_id"]}
        assert all(
            abs(invoice["update_date"] - payment["payment_date"]).days <= 5
            for invoice in settled
        )
        assert {row.set_size for row in rows} == {len(rows)}


def test_brute_force_finds_no_subset_for_unexplained_payments(invoice_sets, sample):
    matches = invoice_sets(sample).values()
    matched_ids = {row.invoice_id for rows in matches for row in rows}
    unmatched = defaultdict(list)
    for invoice in run_sql_definition("numbered_invoices", sample):
        if invoice["invoice_id"] not in matched_ids and invoice["update_date"]:
            unmatched[invoice["case_id"]].append(
                (invoice["update_date"], invoice["valor_pago"])
            )
    missed_count = 0
    for payment, *_ in matches:
        if payment.basis == "unexplained" and payment.payment_date:
            candidates = [
                paid
                for day, paid in unmatched[payment.case_id]
                if abs(day - payment.payment_date).days <= 5
            ]
            missed_count += payment.payed_capital in subset_sums(candidates)
    assert missed_count == 0


# Case ID -> (invoices as (amount, day), payments as (amount, day, expected invoice amounts or basis)).
PLANTED_SETS = {
    1: (
        [(10, 10), (25, 10), (7, 20), (40, 10), (11, 28), (13, 28), (17, 28)],
        [
            (75, 9, [10, 25, 40]),
            (7, 20, [7]),
            (24, 28, [11, 13]),
            (17, 27, [17]),
            (7, 1, "unexplained"),
        ]
        + [(99, 10, "unexplained")],
    ),
    2: (
        [(amount, 10) for amount in (101, 203, 307, 409, 503, 601)],
        [(304, 10, [101, 203]), (716, 10, [307, 409]), (1104, 10, [503, 601])],
    ),
    3: ([(100, 10), (250, 11)], [(350, 10, [100, 250])]),
    4: ([(1, 10), (2, 11), (3, 12), (4, 13)], [(5, 12, "ambiguous")]),
    # The second payment has a unique subset. Assigning it leaves one subset for the first and none for the third.
    5: (
        [(10, 10), (20, 11), (30, 12), (40, 13), (101, 14)],
        [(50, 12, [20, 30]), (111, 12, [10, 101]), (121, 12, "unexplained")],
    ),
    6: (
        [(1, 9), *((1000 + 10 * n, 8 + n % 7) for n in range(600))],
        [(1001, 9, [1, 1000]), (20_003, 11, "unexplained"), (20_000, 11, "ambiguous")],
    ),
}


def test_recovers_known_invoice_sets(invoice_sets, tmp_path):
    invoices, payments, expected = [], [], []
    for case_id, (invoice_specs, payment_specs) in PLANTED_SETS.items():
        for amount, day in invoice_specs:
            fields = {
                "update_date": datetime(2024, 1, day),
                "original_capital": Decimal(amount),
            }
            invoices.append(
                {
                    "invoice_id": len(invoices),
                    "case_id": case_id,
                    "actual_capital": Decimal(0),
                    **fields,
                }
            )
        for amount, day, outcome in payment_specs:
            fields = {"payment_date": january(day), "payed_capital": Decimal(amount)}
            payments.append({"payment_id": len(payments), "case_id": case_id, **fields})
            expected.append(outcome)
    cases = [{"case_id": case_id, "client_id": 7} for case_id in PLANTED_SETS]
    matches = invoice_sets(
        write_tables(
            tmp_path, collection_case=cases, invoice=invoices, payment=payments
        )
    )
    actual = [matches[payment_id] for payment_id in range(len(payments))]
    assert [
        sorted(row.valor_pago for row in rows) if rows[0].set_size else rows[0].basis
        for rows in actual
    ] == expected


def test_chain_of_dependent_subsets_is_searched_once(spark, tmp_path, monkeypatch):
    # Every payment after the first has two candidate subsets: its own two invoices, or one of them
    # plus an invoice from the previous payment.
    pairs = [(1000 + 7 * n, 3000) for n in range(8)]
    invoices = [
        {
            "invoice_id": 2 * n + offset,
            "case_id": 1,
            "update_date": datetime(2024, 1, 1 + 2 * n + offset),
        }
        | {"original_capital": Decimal(amount), "actual_capital": Decimal(0)}
        for n, pair in enumerate(pairs)
        for offset, amount in enumerate(pair)
    ]
    payments = [
        {
            "payment_id": n,
            "case_id": 1,
            "payment_date": january(1 + 2 * n),
            "payed_capital": Decimal(sum(pair)),
        }
        for n, pair in enumerate(pairs)
    ]
    cases = [{"case_id": 1, "client_id": 7}]
    source_dir = write_tables(
        tmp_path, collection_case=cases, invoice=invoices, payment=payments
    )
    monkeypatch.setattr(
        settlements,
        "_search_subsets",
        search_spy := Mock(wraps=settlements._search_subsets),
    )
    matched_df = settlements.invoice_set_match(
        spark, source_dir, max_gap_days=1
    ).select("invoice_id", "payment_id", "basis")
    assert_same_rows(matched_df, [(n, n // 2, "subset") for n in range(len(invoices))])
    assert search_spy.call_count == 1


def test_lenient_reading_changes(spark, tmp_path):
    # Synthetic descriptions: well-formed, different marker casing, and missing the last marker.
    dates = "Competencia: 01.07.2023\nVencimento: 03.07.2023"
    texts = [
        f"NN:7\n{dates}\nDPD: 3",
        f"nn:7\n{dates.upper()}\nDPD: 3",
        f"NN:12345\n{dates}",
        None,
    ]
    source_dir = write_tables(
        tmp_path,
        invoice=[
            {"invoice_id": n, "description": text} for n, text in enumerate(texts)
        ],
    )
    changes = [
        (1, "title", "7"),
        (1, "accrual", "01.07.2023"),
        (1, "due", "03.07.2023"),
        (2, "dpd", "12345"),
    ]
    expected = [
        (invoice_id, None, field, None, lenient_value)
        for invoice_id, field, lenient_value in changes
    ]
    assert_same_rows(JOBS["lenient_reading_changes"](spark, source_dir), expected)
