"""Test each job against its SQL definition on realistic, edge-case and empty tables, under both query plans."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from duebook.definitions import definitions
from duebook.jobs import JOBS
from duebook.settings import DEFAULTS, Settings
from tests.support import assert_matches_sql, run_sql_definition

JOBS_WITH_SQL = [name for name in JOBS if name in definitions()]
# Exclude the catalog job because it lists columns even for empty tables.
JOBS_WITHOUT_SQL = [
    name for name in JOBS if name not in definitions() and name != "warehouse_catalog"
]
# (session fixture, source fixture, settings). "awkward" uses another client and attribute, and a mid-month as-of date.
SCENARIOS = {
    "sample": ("spark", "sample", DEFAULTS),
    "awkward": (
        "spark",
        "awkward",
        Settings(client_id=7, attribute_type=112, as_of=date(2024, 1, 11)),
    ),
    "awkward_at_scale": ("at_scale", "awkward", DEFAULTS),
    "empty": ("spark", "empty", DEFAULTS),
}


@pytest.fixture(scope="module")
def comparisons(
    request, spark, at_scale, sample, awkward, empty
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a single job leaves most cores idle."""
    fixtures = {
        "spark": spark,
        "at_scale": at_scale,
        "sample": sample,
        "awkward": awkward,
        "empty": empty,
    }

    def compare(scenario: str, job: str) -> None:
        session_fixture, source_fixture, settings = SCENARIOS[scenario]
        result_df = JOBS[job](
            fixtures[session_fixture], fixtures[source_fixture], settings
        )
        if job in JOBS_WITH_SQL:
            assert_matches_sql(result_df, job, fixtures[source_fixture], settings)
        else:
            assert result_df.collect() == []

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    runs = [
        (params.get("scenario", "empty"), params["job"]) for params in selected_params
    ]
    with ThreadPoolExecutor(8) as pool:
        yield {run: pool.submit(compare, *run) for run in runs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_definition_returns_no_rows_for_empty_tables(comparisons, job):
    comparisons["empty", job].result()


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("scenario", SCENARIOS)
def test_job_matches_sql_definition(comparisons, scenario, job):
    comparisons[scenario, job].result()


def test_every_sql_definition_returns_rows_for_edge_case_tables(awkward):
    assert [job for job in JOBS_WITH_SQL if not run_sql_definition(job, awkward)] == []
