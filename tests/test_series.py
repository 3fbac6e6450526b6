"""Test that a job building several as-of dates computes date-independent tables only once."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from duebook.plans.monthly.build import Build
from duebook.plans.monthly.handover import report_manifest, warehouse_catalog
from duebook.plans.monthly.models import MODELS
from duebook.sinks import Table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_matches_sql,
    assert_same_rows,
    january,
    write_tables,
)

MONTH_SCOPED_TABLES = {
    "active_commission_bands",
    "month_payments",
    "payment_invoice_match",
    "commission_fact",
}


@pytest.fixture(scope="module")
def repeated(tmp_path_factory) -> str:
    """Write the edge-case tables with every third row duplicated, so that even IDs are not unique."""
    tables = {
        table: rows + rows[::3] for table, rows in generate_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("repeated"), **tables)


@pytest.fixture
def writes(monkeypatch) -> dict[str, list[set[str]]]:
    """Record the inputs (stored tables or source directory) of each write to a monthly table."""
    inputs_by_table = {name: [] for name in MODELS}
    original_replace = Table.replace

    def record_write(table, df, **metadata):
        inputs_by_table[Path(table.log.path).name].append(
            {Path(file).parents[1].name for file in df.inputFiles()}
        )
        return original_replace(table, df, **metadata)

    monkeypatch.setattr(Table, "replace", record_write)
    return inputs_by_table


@pytest.mark.parametrize("job", [report_manifest, warehouse_catalog])
def test_second_month_writes_all_tables_but_recomputes_only_month_scoped_ones(
    spark, awkward, writes, job
):
    job(spark, awkward)
    assert {
        name for name, (_, second_inputs) in writes.items() if second_inputs != {name}
    } == MONTH_SCOPED_TABLES


@pytest.mark.parametrize(
    ("session", "tables"),
    [("spark", "repeated"), ("at_scale", "repeated"), ("spark", "empty")],
)
def test_later_build_in_series_matches_standalone_build(
    request, settings, session, tables
):
    spark = request.getfixturevalue(session)
    source_dir = request.getfixturevalue(tables)
    series = []
    standalone_tables = Build(spark, source_dir, settings).store_all()
    Build(spark, source_dir, settings.on(january(-30))).store_all(series)
    for name, df in Build(spark, source_dir, settings).store_all(series).items():
        assert df.schema == standalone_tables[name].schema
        assert_same_rows(df, standalone_tables[name].collect())


def test_tables_are_not_reused_when_source_files_or_settings_change(
    spark, tmp_path, settings
):
    cases = [{"case_id": 1, "client_id": 516}, {"case_id": 2, "client_id": 7}]
    series = []
    source_dir = write_tables(tmp_path / "source", collection_case=cases)
    Build(spark, source_dir, settings.on(january(0))).store_all(series)
    add_file(source_dir, "invoice", [{"invoice_id": n, "case_id": n} for n in (1, 2)])
    for run_settings in (settings, replace(settings, client_id=7)):
        stored_tables = Build(spark, source_dir, run_settings).store_all(series)
        assert_matches_sql(
            stored_tables["invoice_rollup"], "invoice_rollup", source_dir, run_settings
        )
