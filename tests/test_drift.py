from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from duebook.sources import SchemaError, Sources
from duebook.sources.drift import SENTINEL_VALUES, find_suspect_files
from duebook.sources.schemas import SCHEMAS
from tests.support import ARROW_TYPES, add_file, write_tables


def add_file_missing_column(folder, table: str, column: str) -> None:
    """Write a one-row file without `column`, named to sort last so Spark does not infer the schema from it."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in SCHEMAS[table].items()
            if name != column
        }
    )
    pq.write_table(
        pa.Table.from_pylist([{}], schema),
        f"{folder}/{table}.parquet/without [{column}].parquet",
    )


@pytest.mark.parametrize("table", ["invoice", "commission_by_dpd"])
def test_distinguishes_missing_columns_from_all_null_columns_of_any_type(
    spark, tmp_path, table
):
    add_file(tmp_path, table, [{}])
    for column in SCHEMAS[table]:
        add_file_missing_column(tmp_path, table, column)
    files = find_suspect_files(spark, f"{tmp_path}/{table}.parquet", SCHEMAS[table])
    assert {file.rsplit("/", 1)[1] for file in files} == {
        f"without [{column}].parquet" for column in SCHEMAS[table]
    }


def test_every_declared_type_has_a_sentinel_value():
    assert {dtype for columns in SCHEMAS.values() for dtype in columns.values()} == set(
        SENTINEL_VALUES
    )


def test_validation_accepts_sentinel_value_but_rejects_missing_column(spark, tmp_path):
    source_dir = write_tables(tmp_path)
    add_file(source_dir, "payment", [{"payment_id": int(SENTINEL_VALUES["bigint"])}])
    Sources(spark, source_dir).validate(["payment"])
    add_file_missing_column(source_dir, "payment", "payed_capital")
    with pytest.raises(
        SchemaError,
        match=r"payment.payed_capital is missing.*without \[payed_capital\]",
    ):
        Sources(spark, source_dir).validate(["payment"])
