"""Test the CLI, month-end date helpers, and checkpoint storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from duebook.cli import main
from duebook.jobs import JOBS, get_job_summary
from duebook.session import (
    checkpoint,
    set_defaults,
    get_checkpoint_dir,
    temporary_steps,
)
from duebook.settings import Settings, month_end, month_ends
from duebook.sinks import Warehouse
from tests.support import assert_matches_sql, run_sql_definition


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    } == set(JOBS)


def test_job_docs_are_up_to_date():
    docs = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"`{name}`" not in docs or get_job_summary(job) not in docs
    ] == []


def test_cli_runs_job_and_publishes_stored_fact(spark, awkward, tmp_path):
    settings = Settings(
        client_id=7, as_of=date(2023, 12, 31), warehouse=str(tmp_path / "warehouse")
    )
    warehouse_args = ["--warehouse", settings.warehouse]
    output_path = str(tmp_path / "result")
    main(
        [
            "commission_fact",
            "--source",
            awkward,
            *warehouse_args,
            "--client",
            "7",
            "--as-of",
            "2023-12-31",
            "--output",
            output_path,
        ]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), "commission_fact", awkward, settings
    )
    main(["publish", *warehouse_args, "--rows-per-file", "1"])
    files = Warehouse(spark, settings).report("detail").files()
    assert len(files) == len(run_sql_definition("commission_fact", awkward, settings))


def test_job_parameters_are_exposed_as_cli_options(spark, awkward, capsys):
    main(["heavy_cases", "--source", awkward, "--one-in", "2"])
    assert "|516      |1 " in capsys.readouterr().out


def test_month_ends_handle_year_boundaries_and_leap_days():
    assert month_ends(date(2023, 12, 5), date(2024, 2, 1)) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert month_end(date(2024, 3, 31), -13) == date(2023, 2, 28)


def test_checkpoint_writes_to_configured_directory(spark):
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_checkpoints_are_deleted_unless_retained(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_steps(spark) as retain:
        retained_df = retain(checkpoint(checkpoint(spark.range(3))))
    assert (
        len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        and retained_df.count() == 3
    )


def test_missing_checkpoint_dir_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    assert set_defaults(session, {configured_key: "77", unset_key: "1m"}) == [unset_key]
    assert (session.conf.get(configured_key), session.conf.get(unset_key)) == (
        spark.conf.get(configured_key),
        "1m",
    )
