"""Test the monthly build and its reports against a hand-calculated month."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from duebook.plans.commission.agency import (
    get_agency_fact_table,
    client_statements,
    commission_all_clients,
)
from duebook.plans.commission.agency import commission_client_rerun as rerun_client
from duebook.plans.monthly import reports
from duebook.plans.monthly.build import Build, BuildError
from duebook.plans.monthly.handover import warehouse_catalog
from duebook.plans.monthly.models import MODELS
from duebook.plans.monthly.reports import (
    build_and_publish,
    detail_report,
    publish_reports,
    read_manifest,
)
from duebook.plans.monthly.tables import commission_fact
from duebook.sinks import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql_definition,
    january,
    write_tables,
)


def make_invoice(
    invoice_id: int,
    description: str,
    original_capital: str,
    actual_capital: str,
    updated: int,
) -> dict:
    return {
        "invoice_id": invoice_id,
        "case_id": 1,
        "invoice_number": f"F{invoice_id}",
        "update_date": datetime.fromordinal(january(updated).toordinal()),
        "original_capital": Decimal(original_capital),
        "actual_capital": Decimal(actual_capital),
        "description": description,
    }


def make_band(dpd_from: int, dpd_to: int, rate: str) -> dict:
    bounds = {"dpd_on_payment_day_from": dpd_from, "dpd_on_payment_day_to": dpd_to}
    validity = {"date_from": january(1), "date_to": january(31)}
    return {"client_id": 516, "commission_rate": Decimal(rate), **bounds, **validity}


@pytest.fixture(scope="module")
def month(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("month"),
        collection_case=[{"case_id": 1, "client_id": 516}],
        invoice=[
            make_invoice(
                1,
                "NN: A\nCompetencia: 01.12.2023\nVencimento: 12.10.2023\nDPD: 9",
                "100",
                "0",
                updated=10,
            ),
            make_invoice(2, "NN: A\nDPD: -3", "100", "0", updated=10),
            make_invoice(
                3,
                "Titulo: B\nCompetencia: 01.01.2024\nVencimento: 15.01.2024",
                "500",
                "300",
                updated=10,
            ),
            make_invoice(4, "NN: C\nDPD: 45", "80", "0", updated=20),
            make_invoice(5, "NN: D", "80", "0", updated=-5),
            make_invoice(6, "NN: E", "80", "80", updated=20),
        ],
        payment=[
            {
                "payment_id": 10,
                "case_id": 1,
                "payment_date": january(-2),
                "payed_capital": Decimal("80"),
            },
            {
                "payment_id": 12,
                "case_id": 1,
                "payment_date": january(9),
                "payed_capital": Decimal("100.10"),
            },
            {
                "payment_id": 11,
                "case_id": 1,
                "payment_date": january(10),
                "payed_capital": Decimal("200"),
            },
        ],
        commission_by_dpd=[make_band(1, 30, "0.06"), make_band(31, 60, "0.11")],
    )


def read_csv(path: str) -> list[list[str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_commission_fact_matches_hand_calculated_month(spark, month, settings):
    fact_df = commission_fact(spark, month, settings)
    columns = "invoice_id data_vencimento dpd_final payment_id payed_capital_proporcional valor_comissao".split()
    # Invoice 2 is a duplicate of title A, 5 was paid last month and has no matching payment, and 6 is unpaid.
    expected = [
        (1, date(2023, 12, 10), 52, 12, Decimal("33.37"), Decimal("3.67")),
        (3, date(2024, 1, 15), 16, 11, Decimal("133.33"), Decimal("8.00")),
        (4, None, 45, None, None, None),
    ]
    assert_same_rows(fact_df.select(columns), expected)
    warehouse = Warehouse(spark, settings)
    assert publish_reports(warehouse).collect() == [(3, Decimal("11.67"))]
    assert [read_csv(path) for path in warehouse.report("summary").files()] == [
        [
            [
                "FASE",
                "QTD INVOICES",
                "VALOR PAGO TOTAL (R$)",
                "TAXA COMISSÃO",
                "VALOR COMISSÃO (R$)",
            ],
            ["A - 1 A 30 | 6%", "1", "133.33", "0.0600", "8.00"],
            ["B - 31 A 60 | 11%", "1", "33.37", "0.1100", "3.67"],
            ["TOTAL", "2", "166.70", "", "11.67"],
        ]
    ]


def test_all_built_tables_match_sql_definitions(either_plan, awkward, settings):
    for name, df in Build(either_plan, awkward, settings).store_all().items():
        assert_matches_sql(df, name, awkward)


def test_failed_table_keeps_previous_version_and_blocks_reports(
    spark, month, empty, settings, monkeypatch
):
    def make_failing_df(build):
        return spark.range(1).select(
            *(
                raise_error("id").cast("int").alias(name)
                for name in rollup_model.columns
            )
        )

    first_run = build_and_publish(spark, month, settings).collect()
    rollup_model = MODELS["invoice_rollup"]
    build = Build(spark, empty, settings)
    with monkeypatch.context() as patch, pytest.raises(BuildError) as exc_info:
        patch.setitem(
            MODELS, "invoice_rollup", replace(rollup_model, make=make_failing_df)
        )
        build_and_publish(spark, empty, settings)
    assert list(exc_info.value.failed) == ["invoice_rollup"]
    assert exc_info.value.skipped == [
        "daily_paid_totals",
        "payment_invoice_match",
        "commission_fact",
    ]
    expected_counts = {"month_payments": 0, "invoice_rollup": 5, "commission_fact": 3}
    assert {
        name: build.table(name).read().count() for name in expected_counts
    } == expected_counts
    assert build.warehouse.report("detail").read().count() == 3
    assert (
        build_and_publish(spark, month, settings).collect()
        == first_run
        == [("01/2024", 3, Decimal("11.67"))]
    )


def test_detail_files_contain_all_rows_in_order(either_plan, awkward, settings):
    detail_df = detail_report(either_plan, awkward, settings, rows_per_file=7)
    report = Warehouse(either_plan, settings).report("detail")
    files = [read_csv(path) for path in report.files()]
    assert {tuple(file[0][:3]) for file in files} == {
        ("CASE ID", "REF NUMBER", "CLIENT REF NUMBER")
    }
    assert {len(file[1:]) for file in files[:-1]} == {7} and len(files[-1][1:]) <= 7
    written_rows = [row for file in files for row in file[1:]]
    assert written_rows == sorted(written_rows, key=lambda row: (int(row[0]), row[4]))
    assert_same_rows(detail_df, written_rows)
    assert_same_rows(report.read(), written_rows)


def test_empty_fact_writes_header_only(spark, empty, settings):
    detail_report(spark, empty, settings)
    [[header]] = map(read_csv, Warehouse(spark, settings).report("detail").files())
    assert len(header) == 35


def test_statements_are_partitioned_by_client_and_sorted(spark, awkward, settings):
    client_statements(spark, awkward, settings)
    lines = sorted(
        run_sql_definition("client_statements", awkward),
        key=lambda line: line["line_no"],
    )
    for client_id in (516, 7, 8):
        [path] = (
            Warehouse(spark, settings)
            .report("statements")
            .files(f"client_id={client_id}")
        )
        expected = [
            (line["fase"], str(line["valor_comissao"]))
            for line in lines
            if line["client_id"] == client_id
        ]
        assert [(row[0], row[-1]) for row in read_csv(path)[1:]] == expected


def test_client_rerun_leaves_other_clients_unchanged(spark, awkward, month, settings):
    other_client_rows = (
        commission_all_clients(spark, awkward, settings)
        .filter("client_id <> 516")
        .collect()
    )
    rerun_rows = rerun_client(spark, month, settings).collect()
    assert len(rerun_rows) == 3
    assert_same_rows(
        get_agency_fact_table(Warehouse(spark, settings)).read(),
        other_client_rows + rerun_rows,
    )
    with pytest.raises(ValueError, match="as of 2024-01-31"):
        rerun_client(spark, month, settings.on(january(40)))


def test_catalog_tables_reflect_only_latest_run(spark, month, settings):
    catalog_df = warehouse_catalog(spark, month, settings)
    expected = []
    for name, model in MODELS.items():
        table_df, rows = spark.table(f"{model.layer}.{name}"), run_sql_definition(
            name, month
        )
        assert_matches_sql(table_df, name, month)
        for position, (column, dtype) in enumerate(table_df.dtypes, start=1):
            null_count = sum(row[column] is None for row in rows)
            expected.append(
                (model.layer, name, position, column, dtype, len(rows), null_count)
            )
    assert_same_rows(catalog_df, expected)


def test_manifest_updates_only_after_both_reports_are_published(
    spark, month, settings, monkeypatch
):
    def get_manifest_entries() -> list[tuple]:
        files = read_manifest(warehouse).collect()
        assert [len(read_csv(file.path)) - 1 for file in files] == [
            file.row_count for file in files
        ]
        return [
            (file.report, file.mes_ref, file.first_row, file.row_count)
            for file in files
        ]

    warehouse = Warehouse(spark, settings)
    commission_fact(spark, month, settings.on(january(0)))
    publish_reports(warehouse)
    commission_fact(spark, month, settings)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(reports, "publish_summary", Mock(side_effect=ConnectionError))
        publish_reports(warehouse)
    # No commission band is valid in December, so that summary contains only the total row.
    assert get_manifest_entries() == [
        ("detail", "12/2023", 1, 2),
        ("summary", "12/2023", 1, 1),
    ]
    publish_reports(warehouse, rows_per_file=2)
    assert get_manifest_entries() == [
        ("detail", "01/2024", 1, 2),
        ("detail", "01/2024", 3, 1),
        ("summary", "01/2024", 1, 3),
    ]


def test_single_client_table_rejects_all_clients_setting(spark, month, settings):
    with pytest.raises(ValueError, match="one client"):
        commission_fact(spark, month, settings.for_all_clients())
