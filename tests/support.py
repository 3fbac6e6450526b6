"""Helpers for building source tables from Python rows and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duebook.definitions import build_definition_sql
from duebook.settings import DEFAULTS, Settings
from duebook.sources import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(9,4)": pa.decimal128(9, 4),
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def january(day: int) -> date:
    """Return the date for a 1-based day of the default as-of month. Out-of-range days roll into other months."""
    return date(2023, 12, 31) + timedelta(days=day)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, so Spark has size statistics and needs no Python worker to read it."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all source tables. Omitted tables are empty and omitted columns are null."""
    for table in SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def add_file(folder: Path | str, table: str, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a source table, so Spark never reads a partial file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()


def run_sql_definition(
    name: str, folder: str, settings: Settings = DEFAULTS
) -> list[dict]:
    """Run a SQL definition against the tables in `folder` and return its rows as dicts."""
    dtypes, rows = _execute_sql_definition(name, folder, settings)
    return [dict(zip(dict(dtypes), row)) for row in rows]


def assert_matches_sql(
    result_df: DataFrame, name: str, folder: str, settings: Settings = DEFAULTS
) -> None:
    """Assert that the columns, types and rows of `result_df` match a SQL definition."""
    dtypes, rows = _execute_sql_definition(name, folder, settings)
    assert result_df.dtypes == dtypes
    assert_same_rows(result_df, rows)


def assert_same_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order but counting duplicates. Only floats are compared with a tolerance."""
    (actual_rows, actual_floats), (expected_rows, expected_floats) = _split(
        result_df.collect()
    ), _split(expected)
    extra = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert (
        not extra and not missing
    ), f"surplus rows {list(extra)[:3]}, missing rows {list(missing)[:3]}"
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)


def _split(rows: Iterable[Sequence]) -> tuple[list[tuple], list[float]]:
    def mask_floats(row: Sequence) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    rows = sorted(rows, key=lambda row: hash(mask_floats(row)))
    return list(map(mask_floats, rows)), [
        value for row in rows for value in row if isinstance(value, float)
    ]


def _execute_sql_definition(
    name: str, folder: str, settings: Settings
) -> tuple[list[tuple[str, str]], list[tuple]]:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(Path(folder, f"{table}.parquet")))
        rows = connection.execute(build_definition_sql(name, settings)).fetchall()
        duckdb_types = [
            (column, str(dtype).lower()) for column, dtype, *_ in connection.description
        ]
    return [
        (column, SPARK_TYPES.get(dtype, dtype)) for column, dtype in duckdb_types
    ], rows
