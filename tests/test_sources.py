"""Tests for source table reads, schema validation, and JDBC extract and export."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from duebook.cli import main
from duebook.jobs import JOBS
from duebook.sources import BUILD_SOURCES, SchemaError, Sources
from duebook.sources.database import extract_tables, read_table
from tests.support import assert_matches_sql, assert_same_rows

STATEMENTS = (
    "CREATE TABLE attributes (case_id int, case_attribute_type_id smallint, case_attribute_value varchar(9))",
    "INSERT INTO attributes VALUES (1, 560, '5'), (1, 560, '5'), (NULL, 112, ''), (900, NULL, NULL)",
    """CREATE TABLE postings (payment_id int, case_id int, payment_date timestamp, payed_capital decimal(19, 4),
       payment_insert_date date, payment_insert_time time, pay_insert_filename varchar(9),
       payment_insert_user varchar(9), unused int)""",
    "INSERT INTO postings VALUES (1, 2, '2024-01-31 23:59:59', 12.5, '2024-02-01', '08:05:00', NULL, 'clerk', 0)",
    """CREATE TABLE bills (invoice_id int, case_id int, invoice_number int, update_date timestamp,
       original_capital decimal(9, 2), actual_capital decimal(9, 2), description varchar(9))""",
    "INSERT INTO bills VALUES (1, 2, 3, '2024-01-31 23:59:59', 9.99, NULL, 'NN: ç')",
    "CREATE TABLE debtors (debtor_id int, persons_id int)",
)


@pytest.fixture(scope="module")
def jdbc(spark, tmp_path_factory) -> dict[str, str]:
    """Create an in-memory database in the driver JVM using Spark's bundled Derby and return its JDBC options."""
    java = spark._jvm.java
    url = "jdbc:derby:memory:agency"
    java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for statement in STATEMENTS:
        connection.createStatement().execute(statement)
    connection.close()
    return {"url": url}


def test_schema_validation_reports_all_mismatches(spark, awkward, tmp_path):
    payments_df = Sources(spark, awkward)["payment"].drop("payment_date")
    payments_df.withColumn("case_id", col("case_id").cast("string")).write.parquet(
        str(tmp_path / "payment.parquet")
    )
    with pytest.raises(SchemaError) as exc_info:
        JOBS["source_load_check"](spark, str(tmp_path))
    for message in (
        "table invoice is missing",
        "payment.case_id is string",
        "payment.payment_date is missing",
    ):
        assert message in str(exc_info.value)


@pytest.mark.parametrize(
    "job",
    ["commission_fact", "detail_report", "phase_summary_report", "stream_commission"],
)
def test_renamed_column_fails_job_before_any_write(
    spark, awkward, tmp_path, settings, job
):
    shutil.copytree(
        awkward,
        invalid_dir := tmp_path / "broken",
        ignore=shutil.ignore_patterns("payment.parquet"),
    )
    renamed_df = Sources(spark, awkward)["payment"].withColumnRenamed(
        "payed_capital", "paid_capital"
    )
    renamed_df.write.parquet(str(invalid_dir / "payment.parquet"))
    JOBS[job](spark, awkward, settings)
    paths_before = set(Path(settings.warehouse).rglob("*"))
    with pytest.raises(SchemaError, match="payment.payed_capital is missing"):
        JOBS[job](spark, str(invalid_dir), settings)
    assert set(Path(settings.warehouse).rglob("*")) == paths_before


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "promise.parquet").mkdir()
    assert JOBS["stream_case_promises"](spark, str(tmp_path)).isEmpty()


def test_job_accepts_dataframes_as_sources(spark, awkward):
    tables = {
        table: Sources(spark, awkward)[table].withColumn("unused", lit(0))
        for table in BUILD_SOURCES
    }
    assert_matches_sql(JOBS["invoice_phase"](spark, tables), "invoice_phase", awkward)


def test_extract_preserves_all_rows_and_casts_to_declared_types(spark, jdbc, tmp_path):
    table_names = {
        "case_attribute": "attributes",
        "payment": "postings",
        "invoice": "bills",
        "debtor": "debtors",
    }
    extract_tables(spark, jdbc, table_names, str(tmp_path), connections=3)
    sources = Sources(spark, str(tmp_path)).validate(table_names)
    assert_same_rows(
        sources["case_attribute"],
        [(1, 560, "5"), (1, 560, "5"), (None, 112, ""), (900, None, None)],
    )
    expected_payment = (
        1,
        2,
        date(2024, 1, 31),
        Decimal("12.5"),
        date(2024, 2, 1),
        "08:05:00",
        None,
        "clerk",
    )
    assert_same_rows(sources["payment"], [expected_payment])
    expected_invoice = (
        1,
        2,
        "3",
        datetime(2024, 1, 31, 23, 59, 59),
        Decimal("9.99"),
        None,
        "NN: ç",
    )
    assert_same_rows(sources["invoice"], [expected_invoice])
    assert sources["debtor"].isEmpty()


def test_jdbc_read_is_partitioned_and_validates_schema(spark, jdbc):
    assert (
        read_table(
            spark, jdbc, "case_attribute", "attributes", connections=3
        ).rdd.getNumPartitions()
        == 3
    )
    with pytest.raises(SchemaError, match="debtors.persons_born_number is missing"):
        read_table(spark, jdbc, "persons", "debtors")


def test_export_overwrites_previously_exported_rows(spark, jdbc, awkward, settings):
    fact_rows = JOBS["commission_fact"](spark, awkward, settings).collect()
    for _ in range(2):
        main(
            [
                "export",
                "--url",
                jdbc["url"],
                "--warehouse",
                settings.warehouse,
                "--table",
                "commission_fact",
            ]
        )
    # JDBC dates use the hybrid Julian/Gregorian calendar, which skips from 4 to 15 October 1582.
    expected = [
        [date(1582, 10, 15) if value == date(1582, 10, 10) else value for value in row]
        for row in fact_rows
    ]
    assert_same_rows(spark.read.jdbc(jdbc["url"], "marts.commission_fact"), expected)
