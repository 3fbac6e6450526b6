"""Test billed commission and its corrections against hand-calculated cases. All rates are 10%."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from duebook.jobs import JOBS
from duebook.plans.commission import billing
from tests.support import assert_same_rows, january, write_tables

NOVEMBER = date(2023, 11, 30)
DECEMBER = date(2023, 12, 31)
JANUARY = date(2024, 1, 31)
# (payment ID, case ID, payment day, amount, posting day), where day 1 is January 1.
POSTINGS = [
    # Corrected in February.
    (10, 1, 20, "441.60", 20),
    (10, 1, 20, "447.60", 33),
    # First posted in February.
    (20, 2, 25, "200", 35),
    # Paid in December, posted in January, and then reversed.
    (30, 3, -5, "300", 6),
    (31, 3, 10, "-300", 10),
    # Billed in November, and reversed twice.
    (40, 4, -40, "150", -40),
    (41, 4, 3, "-150", 3),
    (42, 4, 4, "-150", 4),
    # Posted to case 5, and reassigned to case 6 in February.
    (50, 5, 15, "80", 15),
    (50, 6, 15, "80", 36),
    # Payments in two different months, both credited to the case's first invoice.
    (70, 7, -10, "400", -10),
    (71, 7, 10, "400", 10),
]


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    """Write source tables with one invoice of 500 per case: 400 paid by November and the rest in January."""
    case_ids = range(1, 8)
    balances = {
        datetime(2023, 9, 1): 500,
        datetime(2023, 11, 1): 100,
        datetime(2024, 1, 2): 0,
    }
    band = {
        "dpd_on_payment_day_from": 0,
        "dpd_on_payment_day_to": 99,
        "date_from": january(-99),
        "date_to": JANUARY,
    }
    return write_tables(
        tmp_path_factory.mktemp("book"),
        collection_case=[{"case_id": n, "client_id": 7} for n in case_ids],
        invoice=[
            {
                "invoice_id": n,
                "case_id": n,
                "original_capital": Decimal(500),
                "description": "DPD: 5",
            }
            for n in case_ids
        ],
        balance_change=[
            {
                "change_id": 1000 * n + balance,
                "invoice_id": n,
                "changed_at": changed_at,
                "balance": Decimal(balance),
            }
            for n in case_ids
            for changed_at, balance in balances.items()
        ],
        payment=[
            {
                "payment_id": payment_id,
                "case_id": case_id,
                "payed_capital": Decimal(amount),
            }
            | {
                "payment_date": january(payment_day),
                "payment_insert_date": january(posting_day),
            }
            for payment_id, case_id, payment_day, amount, posting_day in POSTINGS
        ],
        commission_by_dpd=[{"client_id": 7, "commission_rate": Decimal("0.1"), **band}],
    )


def test_ledger_uses_postings_and_balances_as_of_each_month_end(spark, book):
    ledger_df = JOBS["billed_commission_ledger"](spark, book, last_month=DECEMBER)
    expected = [(NOVEMBER, 40, 400, 15), (DECEMBER, 70, 400, 40)]
    assert_same_rows(
        ledger_df.select("billed_on", "payment_id", "valor_pago", "commission"),
        expected,
    )


def test_title_dedup_includes_unpaid_invoices_without_detail_columns(
    either_plan, tmp_path, monkeypatch
):
    # Invoice ID -> (description, balances by day). Invoice 1 is superseded by its unpaid duplicate in January.
    histories = {
        1: ("NN: A\nDPD: 5", {-40: 100}),
        2: ("NN: A\nDPD: 9", {1: 500, 2: None}),
        3: (None, {-40: 500}),
        4: (None, {-40: None, 0: 300, 32: 500}),
        5: ("NN: B", {}),
    }
    invoices = [
        {
            "invoice_id": n,
            "case_id": 1,
            "invoice_number": f"F{n}",
            "original_capital": 500,
            "description": text,
        }
        for n, (text, _) in histories.items()
    ]
    changes = [
        {
            "invoice_id": n,
            "changed_at": datetime.fromordinal(january(day).toordinal()),
            "balance": balance,
        }
        for n, (_, balances) in histories.items()
        for day, balance in balances.items()
    ]
    source_dir = write_tables(
        tmp_path,
        collection_case=[{"case_id": 1, "client_id": 7}],
        invoice=[*invoices, *invoices[1:4], invoices[0] | {"case_id": None}],
        balance_change=[*changes, *changes, {"invoice_id": 5, "balance": 0}],
        payment=[
            {"payment_id": day, "case_id": 1, "payment_date": january(day)}
            for day in (-35, -34, -5, 5, 6, 7)
        ],
    )
    monkeypatch.setattr(
        billing, "_as_they_stood", snapshot_spy := Mock(wraps=billing._as_they_stood)
    )
    ledger_df = JOBS["billed_commission_ledger"](either_plan, source_dir)
    expected = [
        (NOVEMBER, 1, -35, 400),
        (DECEMBER, 1, -5, 400),
        (JANUARY, 4, 5, 200),
        (JANUARY, 4, 6, 200),
    ]
    assert_same_rows(
        ledger_df.select("billed_on", "invoice_id", "payment_id", "valor_pago"),
        expected,
    )
    JOBS["overcredited_invoices"](either_plan, source_dir)
    snapshot_input_df = (
        snapshot_spy.call_args.args[0].select("invoice_id", "invoice_number").distinct()
    )
    assert_same_rows(snapshot_input_df, [(1, "F1"), (2, None), (4, "F4")])


def test_true_up_bills_only_deltas_from_late_postings(spark, book):
    corrected = (1, Decimal("44.16"), Decimal("44.76"), Decimal("0.60"))
    expected = [corrected, (2, 0, 20, 20), (5, 8, 0, -8), (6, 0, 8, 8)]
    assert_same_rows(
        JOBS["commission_true_up"](spark, book).drop("client_id"), expected
    )


@pytest.mark.parametrize("closed_months", [1, 2])
def test_clawbacks_separate_monthly_billing_from_true_ups(spark, book, closed_months):
    clawbacks_df = JOBS["commission_clawbacks"](
        spark, book, closed_months=closed_months
    )
    expected = [(3, DECEMBER, 30, 31, 0, 30), (4, NOVEMBER, 40, 41, 15, 0)]
    assert_same_rows(
        clawbacks_df.drop("client_id", "case_id"), expected[:closed_months]
    )


def test_detects_invoice_overcredited_across_two_months(spark, book):
    assert_same_rows(
        JOBS["overcredited_invoices"](spark, book), [(7, 7, 7, 500, 2, 800, 80, 300)]
    )
