"""Test incremental jobs with out-of-order batches, replays and crashes at commit boundaries."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from duebook.jobs import JOBS
from duebook.plans.cash.ledger import upsert_postings
from duebook.plans.commission import history
from duebook.session import get_checkpoint_dir
from duebook.sinks import Warehouse
from duebook.sinks.commits import CommitLog
from duebook.sources import Sources
from tests.awkward import generate_edge_case_tables
from tests.support import add_file, assert_matches_sql, assert_same_rows, write_tables

# Streaming job -> (source tables, last table committed in each micro-batch).
STREAMS = {
    "stream_invoice_intake": (["invoice"], "invoice_intake"),
    "stream_title_dedup": (["invoice"], "title_winners"),
    "stream_daily_collections": (["payment"], "daily_collections"),
    "stream_commission": (["payment"], "commission"),
    "stream_case_promises": (["promise"], "case_promises"),
    "stream_broken_promises": (["promise", "payment"], "unpaid_promises"),
    "stream_balance_periods": (["balance_change"], "balance_periods"),
}


@contextmanager
def stop_at_commit(monkeypatch, table: str, after: bool):
    """Simulate a crash immediately before or after the job's next commit to `table`."""
    original_commit = CommitLog.commit

    def commit_with_failure(log: CommitLog, *args, **kwargs) -> None:
        should_fail = log.path.endswith(f"/{table}")
        if after or not should_fail:
            original_commit(log, *args, **kwargs)
        if should_fail:
            raise ConnectionError("machine lost")

    expected_failure = pytest.raises(
        (ConnectionError, StreamingQueryException), match="machine lost"
    )
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(CommitLog, "commit", commit_with_failure)
        yield


@pytest.mark.parametrize("job", STREAMS)
def test_stream_is_exactly_once_across_batches_and_crashes(
    spark, tmp_path, settings, monkeypatch, job
):
    (stream_sources, last_table), tables = STREAMS[job], generate_edge_case_tables()
    source_dir = write_tables(
        tmp_path / "source",
        **tables | {name: tables[name][0::3] for name in stream_sources},
    )
    JOBS[job](spark, source_dir, settings)
    for name in stream_sources:
        add_file(source_dir, name, tables[name][1::3])
    for after in (False, True):
        with stop_at_commit(monkeypatch, last_table, after):
            JOBS[job](spark, source_dir, settings)
    for name in stream_sources:
        add_file(source_dir, name, tables[name][2::3])
    checkpoints_before = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert_matches_sql(
        JOBS[job](spark, source_dir, replace(settings, bytes_per_batch=1)),
        job,
        source_dir,
    )
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == checkpoints_before


def test_polling_stream_ingests_new_files_until_stopped(spark, tmp_path, settings):
    promises = generate_edge_case_tables()["promise"]
    source_dir = write_tables(tmp_path / "source", promise=promises[:100])
    table = Warehouse(spark, settings).table("streams", "case_promises")

    def await_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not table.holds(batch_id):
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            JOBS["stream_case_promises"],
            spark,
            source_dir,
            replace(settings, poll_every="100 milliseconds"),
        )
        try:
            await_batch(0)
            add_file(source_dir, "promise", promises[100:])
            await_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_sql(future.result(), "stream_case_promises", source_dir)


def test_ledger_upsert_is_order_independent_and_idempotent(spark, awkward, settings):
    postings_df = Sources(spark, awkward)["payment"]
    ledger = Warehouse(spark, settings).keyed_table("marts", "ledger", ["payment_id"])
    for bucket in (2, 0, 1, 0):
        upsert_postings(ledger, postings_df.filter(f"pmod(hash(*), 3) = {bucket}"))
    assert_matches_sql(ledger.read(), "payment_ledger_upsert", awkward)
    commit_before_replay = ledger.log.latest()
    upsert_postings(ledger, postings_df)
    assert (
        ledger.log.latest() == commit_before_replay
        and commit_before_replay["version"] == 3
    )


def test_backfill_resumes_with_unfinished_months(
    spark, awkward, empty, settings, monkeypatch
):
    with stop_at_commit(monkeypatch, "commission_history_516", after=True):
        history.commission_backfill(spark, awkward, settings, months_per_pass=11)
    month_batches = []
    original_fn = history.priced_history
    monkeypatch.setattr(
        history,
        "priced_history",
        lambda *args: month_batches.append(args[-1]) or original_fn(*args),
    )
    backfill_df = history.commission_backfill(spark, awkward, settings)
    assert month_batches == [[date(2023, 12, 31), date(2024, 1, 31)]]
    assert_matches_sql(backfill_df, "commission_backfill", awkward)

    history.commission_backfill(
        spark, empty, settings, date(2023, 12, 1), date(2023, 12, 1)
    )
    table = Warehouse(spark, settings).partitioned_table(
        "marts", "commission_history_516", "data_carga"
    )
    assert_same_rows(
        table.read(), backfill_df.filter("data_carga <> '2023-12-31'").collect()
    )


@pytest.mark.parametrize("after", [False, True])
def test_merge_recovers_changes_after_crash_and_is_idempotent(
    spark, awkward, settings, monkeypatch, after
):
    history.commission_fact_merge(spark, awkward, settings.on(date(2023, 12, 31)))
    with stop_at_commit(monkeypatch, "invoice_commission_516", after):
        history.commission_fact_merge(spark, awkward, settings)
    assert_matches_sql(
        history.commission_fact_merge(spark, awkward, settings),
        "commission_fact_merge",
        awkward,
    )
    log = Warehouse(spark, settings).table("marts", "invoice_commission_516").log
    merge_commit = log.latest()
    history.commission_fact_merge(spark, awkward, settings)
    assert log.latest() == merge_commit
