"""Detect schema drift: files that lack a column present in the table's other files.

Spark infers a table's schema from one file and reads columns missing from other files as nulls. Here,
missing columns default to a sentinel value instead, and the scan filters on it. Parquet statistics then
prune the files that have the column, usually from their footers alone.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# For each declared type, a value near the limit of its range.
SENTINEL_VALUES = {
    "bigint": "-9223372036854775001",
    "int": "-2147483001",
    "decimal(18,2)": "-9999999999999001.01",
    "decimal(9,4)": "-99001.0001",
    "date": "DATE '9998-07-06'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9998-07-06 05:04:03'",
    "string": "'\U0010fffd'",
}


def find_suspect_files(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> list[str]:
    """Return the non-empty files that lack a column in `column_types` or actually contain a sentinel value."""
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    )
    for field in schema:
        field.metadata = {"EXISTS_DEFAULT": SENTINEL_VALUES[column_types[field.name]]}
    df = spark.read.schema(schema).parquet(path)
    predicate_groups = {}
    for name, dtype in column_types.items():
        # Scan timestamp_ntz separately: its predicates are not pushed down and would block pushdown of the rest.
        predicate_groups.setdefault(dtype == "timestamp_ntz", []).append(
            f"{name} = {SENTINEL_VALUES[dtype]}"
        )
    suspect_dfs = (
        df.filter(" OR ".join(predicates)).select("_metadata.file_path")
        for predicates in predicate_groups.values()
    )
    return sorted(
        unquote(file)
        for (file,) in reduce(DataFrame.union, suspect_dfs).distinct().collect()
    )
