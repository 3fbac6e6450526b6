"""Tests that scores and forecasts outperform simple baselines on holdout months without leaking future data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from statistics import fmean

import pytest

from duebook import Settings
from duebook.jobs import JOBS
from duebook.learning.behaviour import build_promise_histories
from duebook.learning.swaps import DUE_SWAP, build_due_date_features
from duebook.plans.promises.tracking import PROMISE_TERM_COLUMNS
from duebook.sinks import Warehouse
from duebook.sources import SCHEMAS, Sources
from tests.brute_force import area_under_curve, compute_run_off
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    january,
    read_rows,
    write_tables,
)

# Per table, the date column that records when each row became available.
EVENT_DATE_COLUMNS = {
    "payment": "payment_date",
    "promise": "contact_date",
    "due_date_review": "review_date",
}


@pytest.fixture(scope="module")
def trained(tmp_path_factory) -> Settings:
    return Settings(warehouse=str(tmp_path_factory.mktemp("trained")))


@pytest.fixture(scope="module")
def scored(spark, sample, trained):
    """Return a cached function that runs a job on the sample tables and collects its rows."""
    return cache(lambda job: JOBS[job](spark, sample, trained).collect())


def write_snapshot_before(cutoff_date: date, folder: str, output_dir) -> str:
    tables = {table: read_rows(folder, table) for table in SCHEMAS}
    for table, column in EVENT_DATE_COLUMNS.items():
        tables[table] = [
            row for row in tables[table] if row[column] and row[column] < cutoff_date
        ]
    return write_tables(output_dir, **tables)


def read_payments_between(folder: str, start_date: date, end_date: date) -> list[dict]:
    payments = [
        row
        for row in read_rows(folder, "payment")
        if row["payment_date"] and row["payed_capital"]
    ]
    return [row for row in payments if start_date <= row["payment_date"] <= end_date]


def test_swap_model_outperforms_rule_and_mean_baselines(scored, sample):
    reviews = read_rows(sample, "due_date_review")
    base_rate = fmean(
        review["swapped"] for review in reviews if review["review_date"] < january(1)
    )
    holdout = {
        review["invoice_id"]: review["swapped"]
        for review in reviews
        if review["review_date"] >= january(1)
    }
    labeled_rows = [
        (row, holdout[row.invoice_id])
        for row in scored("due_swap_model")
        if row.invoice_id in holdout
    ]
    brier_score = fmean((row.p_swapped - label) ** 2 for row, label in labeled_rows)
    assert brier_score < 0.5 * fmean(
        (row.rule_swapped - label) ** 2 for row, label in labeled_rows
    )
    assert brier_score < 0.5 * fmean(
        (base_rate - label) ** 2 for _, label in labeled_rows
    )


def test_reloaded_model_reproduces_scores(spark, scored, sample, trained):
    expected = [(row.invoice_id, row.p_swapped) for row in scored("due_swap_model")]
    features_df = build_due_date_features(
        Sources(spark, sample)["invoice"], trained.markers
    )
    rescored_df = DUE_SWAP.score(features_df, DUE_SWAP.load(Warehouse(spark, trained)))
    assert_same_rows(rescored_df.select("invoice_id", "p_swapped"), expected)


def test_promise_model_outperforms_ranking_by_amount(scored, sample):
    rows = scored("promise_kept_model")
    outcomes = run_sql_definition("promise_outcomes", sample)
    holdout = [
        row
        for row in outcomes
        if row["contact_date"] >= january(1) and row["promise_date"] <= january(31)
    ]
    expected = {
        tuple(row[name] for name in ("case_id", *PROMISE_TERM_COLUMNS)): row["outcome"]
        == "kept"
        for row in holdout
    }
    assert sorted((row[:4], row.kept) for row in rows) == sorted(expected.items())
    labels = [row.kept for row in rows]
    baseline_auc = area_under_curve(labels, [-row.promise_capital for row in rows])
    assert area_under_curve(labels, [row.p_kept for row in rows]) > baseline_auc + 0.1


def test_propensity_model_outperforms_ranking_by_last_payment(scored, sample):
    last_paid = defaultdict(lambda: date.min)
    for payment in read_rows(sample, "payment"):
        if (payment["payed_capital"] or 0) > 0 and (
            payment["payment_date"] or date.max
        ) < january(1):
            last_paid[payment["case_id"]] = max(
                last_paid[payment["case_id"]], payment["payment_date"]
            )
    rows = scored("payment_propensity_model")
    labels = [row.paid for row in rows]
    baseline_auc = area_under_curve(labels, [last_paid[row.case_id] for row in rows])
    assert area_under_curve(labels, [row.p_paid for row in rows]) > baseline_auc + 0.1


def test_forecast_outperforms_three_month_average(scored):
    rows = scored("collections_forecast")
    errors = {
        name: sum(abs(row[name] - float(row.actual)) for row in rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] < 0.8 * errors["baseline"]


@pytest.mark.parametrize(
    "job", ["due_swap_model", "payment_propensity_model", "collections_forecast"]
)
def test_future_data_does_not_leak_into_scores(spark, scored, sample, tmp_path, job):
    result_df = JOBS[job](spark, write_snapshot_before(january(1), sample, tmp_path))
    assert_same_rows(
        result_df.select(result_df.columns[0], result_df.columns[-1]),
        [(row[0], row[-1]) for row in scored(job)],
    )


def test_promise_features_use_only_events_before_contact_date(
    at_scale, awkward, settings
):
    payments = [
        row for row in read_rows(awkward, "payment") if (row["payed_capital"] or 0) > 0
    ]
    promises = read_rows(awkward, "promise")

    def count_prior_events(rows: list[dict], date_column: str, promise) -> int:
        event_dates = [
            row[date_column]
            for row in rows
            if row["case_id"] == promise.case_id and row[date_column]
        ]
        return sum(event_date < promise.contact_date for event_date in event_dates)

    for promise in build_promise_histories(
        Sources(at_scale, awkward), settings
    ).collect():
        assert promise.earlier_payments == count_prior_events(
            payments, "payment_date", promise
        )
        assert promise.earlier_promises == count_prior_events(
            promises, "contact_date", promise
        )


def test_every_invoice_with_raw_due_date_has_score_and_rule_prediction(spark, awkward):
    rows = JOBS["due_swap_model"](spark, awkward).collect()
    invoices = [
        invoice
        for invoice in run_sql_definition("described_invoices", awkward)
        if invoice["vencimento_raw"]
    ]
    assert sorted(row[:2] for row in rows) == sorted(
        (row["invoice_id"], row["months_differ"]) for row in invoices
    )
    assert all(0 <= row.p_swapped <= 1 for row in rows)


def test_edge_case_promises_have_valid_probabilities(spark, awkward):
    rows = JOBS["promise_kept_model"](spark, awkward).collect()
    assert rows and all(0 <= row.p_kept <= 1 for row in rows)


def test_every_case_has_propensity_score_and_paid_label(spark, awkward):
    rows = JOBS["payment_propensity_model"](spark, awkward).collect()
    paid_case_ids = {
        row["case_id"]
        for row in read_payments_between(awkward, january(1), january(31))
        if row["payed_capital"] > 0
    }
    case_ids = [case["case_id"] for case in read_rows(awkward, "collection_case")]
    assert sorted(row[:2] for row in rows) == [
        (case_id, case_id in paid_case_ids) for case_id in case_ids
    ]
    assert all(0 <= row.p_paid <= 1 for row in rows)


def test_every_client_has_forecast_actual_and_baseline(spark, awkward):
    client_by_case = {
        case["case_id"]: case["client_id"]
        for case in read_rows(awkward, "collection_case")
    }

    def sum_client_payments(
        client_id: int, start_date: date, end_date: date
    ) -> Decimal:
        payments = [
            row
            for row in read_payments_between(awkward, start_date, end_date)
            if client_by_case.get(row["case_id"]) == client_id
        ]
        return sum(row["payed_capital"] for row in payments)

    rows = JOBS["collections_forecast"](spark, awkward).collect()
    assert sorted(row.client_id for row in rows) == [7, 8, 516]
    for client_id, actual, baseline, forecast in rows:
        assert actual == sum_client_payments(client_id, january(1), january(31))
        assert baseline == pytest.approx(
            float(sum_client_payments(client_id, date(2023, 10, 1), january(0))) / 3
        )
        assert 0 <= forecast < math.inf


def test_outlook_with_fifty_percent_monthly_recovery_rate(spark, tmp_path):
    # The balance of 800 halved in each of the last three months (400, 200 and 100 paid), leaving 100 outstanding.
    history = [
        (400, 0, datetime(2023, 11, 9)),
        (200, 0, datetime(2023, 12, 9)),
        (100, 0, datetime(2024, 1, 9)),
    ]
    invoices = [
        {
            "invoice_id": n,
            "original_capital": Decimal(billed),
            "actual_capital": Decimal(owed),
            "update_date": day,
        }
        for n, (billed, owed, day) in enumerate([*history, (100, 100, None)])
    ]
    schedule = {
        "client_id": 7,
        "dpd_on_payment_day_from": 1,
        "dpd_on_payment_day_to": 99999,
        "date_from": january(1),
    }
    folder = write_tables(
        tmp_path,
        collection_case=[{"case_id": 1, "client_id": 7}],
        invoice=[
            invoice | {"case_id": 1, "description": "DPD: 3000"} for invoice in invoices
        ],
        payment=[
            {
                "payment_id": 1,
                "case_id": 1,
                "payment_date": january(9),
                "payed_capital": Decimal(80),
            }
        ],
        commission_by_dpd=[
            schedule | {"commission_rate": Decimal("0.4"), "date_to": date(2024, 3, 31)}
        ],
    )
    expected = [
        (7, 1, date(2024, 2, 29), 100, 50, 0, 16),
        (7, 2, date(2024, 3, 31), 50, 25, 0, 8),
        (7, 3, date(2024, 4, 30), 25, Decimal("12.5"), Decimal("12.5"), 0),
    ]
    assert_same_rows(JOBS["commission_outlook"](spark, folder, months=3), expected)


def test_outlook_matches_brute_force_run_off(at_scale, awkward):
    expected = compute_run_off(
        run_sql_definition("cleaned_invoices", awkward),
        read_rows(awkward, "commission_by_dpd"),
        january(31),
    )
    credited = defaultdict(float)
    paid_off = defaultdict(float)
    for invoice in run_sql_definition("credited_history", awkward):
        if invoice["data_carga"] == january(31):
            credited[invoice["client_id"]] += float(
                invoice["payed_capital_proporcional"] or 0
            )
            if january(1) <= (invoice["update_date"] or date.min) <= january(31):
                paid_off[invoice["client_id"]] += float(invoice["valor_pago"])
    rows = JOBS["commission_outlook"](at_scale, awkward).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for client_id, months_ahead, _, *amounts in rows:
        *capital, commission = expected[client_id, months_ahead]
        credited_ratio = min(max(credited[client_id] / paid_off[client_id], 0), 1)
        assert list(map(float, amounts)) == pytest.approx(
            [*capital, commission * credited_ratio], abs=0.01, rel=1e-9
        )


def test_injected_import_errors_have_highest_anomaly_scores(either_plan, tmp_path):
    def invoice(n: int, case_id: int, amount: int, due: str = "10.07.2023") -> dict:
        description = f"NN: {n:06}\nCompetencia: 01.07.2023\nVencimento: {due}"
        return {
            "invoice_id": n,
            "case_id": case_id,
            "original_capital": Decimal(amount),
            "description": description,
        }

    # Synthetic errors: an amount in cents (a normal value only for the other client) and a mistyped year.
    invoices = [invoice(n, 1, 70 + n) for n in range(50)] + [
        invoice(n, 2, 9000) for n in range(50, 80)
    ]
    invoices += [
        invoice(100, 1, 9000),
        invoice(101, 2, 9000, due="10.07.2032"),
        {"invoice_id": 102},
    ]
    cases = [{"case_id": 1, "client_id": 7}, {"case_id": 2, "client_id": 8}]
    folder = write_tables(tmp_path, collection_case=cases, invoice=invoices)
    rows = (
        JOBS["invoice_anomaly_scores"](either_plan, folder)
        .orderBy("score", ascending=False)
        .collect()
    )
    assert len({(row.client_id, row.place) for row in rows}) == len(invoices)
    top_anomalies = {(row.invoice_id, row.place, row.oddest_trait) for row in rows[:2]}
    assert top_anomalies == {(100, 1, "amount"), (101, 1, "due_after_accrual")}
    assert rows[1].score > 5 * rows[2].score
    assert {row.invoice_id: row.score for row in rows}[101] == pytest.approx(
        math.log(30 / 1)
    )


def test_detects_outlier_among_amounts_in_the_millions(spark, tmp_path):
    invoices = [
        {"invoice_id": n, "original_capital": Decimal(10**6 if n else 10**12)}
        for n in range(20)
    ]
    top_row = (
        JOBS["invoice_anomaly_scores"](spark, write_tables(tmp_path, invoice=invoices))
        .orderBy("place")
        .first()
    )
    assert (top_row.invoice_id, top_row.oddest_trait) == (0, "amount")


@pytest.mark.parametrize(
    ("job", "window", "column"),
    [
        ("payment_propensity_model", {"training_months": 4}, "p_paid"),
        ("collections_forecast", {"lookback_months": 2}, "forecast"),
        ("collections_forecast", {"backtest_months": 1}, "forecast"),
        ("commission_outlook", {"learning_months": 6}, "expected_recovery"),
    ],
)
def test_training_window_is_configurable(spark, scored, sample, job, window, column):
    predictions = sorted(
        row[column] for row in JOBS[job](spark, sample, **window).collect()
    )
    assert predictions != pytest.approx(sorted(row[column] for row in scored(job)))
