"""Extract the source tables from the agency's database, so it is read once instead of by every job."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from duebook.sources.reader import SchemaError, table_path
from duebook.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

CONNECTIONS = 16
JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


def extract_tables(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    names: Mapping[str, str],
    folder: str,
    connections: int = CONNECTIONS,
) -> None:
    """Extract source tables over JDBC and write them to `folder` as Parquet.

    `names` maps each source table to its database table or view. `jdbc_options` is passed to Spark's
    JDBC reader and must include `url`. Existing extracts are never overwritten, so each needs a new folder.
    """
    for table, db_table in names.items():
        read_table(spark, jdbc_options, table, db_table, connections).write.parquet(
            table_path(folder, table)
        )
        log.info("extracted %s from %s", table, db_table)


def read_table(
    spark: SparkSession,
    jdbc_options: Mapping[str, str],
    table: str,
    db_table: str,
    connections: int = CONNECTIONS,
) -> DataFrame:
    """Read `db_table` with the declared schema of `table`, range-partitioned on the first declared column."""

    def read_jdbc(**options) -> DataFrame:
        return spark.read.load(
            format="jdbc", **{**JDBC_DEFAULTS, **jdbc_options, **options}
        )

    df = read_jdbc(dbtable=db_table)
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    if errors := [
        f"{db_table}.{column} is missing"
        for column in SCHEMAS[table]
        if column not in actual_types
    ]:
        raise SchemaError("; ".join(errors))
    partition_column = next(iter(SCHEMAS[table]))
    lower_bound, upper_bound = read_jdbc(
        query=f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {db_table}"
    ).first()
    if lower_bound != upper_bound:
        df = read_jdbc(
            dbtable=db_table,
            partitionColumn=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=connections,
        )
    return df.select(
        [
            _cast_column(column, actual_types[column], dtype)
            for column, dtype in SCHEMAS[table].items()
        ]
    )


def _cast_column(column: str, source_type: str, target_type: str) -> Column:
    # JDBC returns TIME values as timestamps on 1970-01-01.
    if source_type.startswith("timestamp") and target_type == "string":
        return date_format(column, "HH:mm:ss").alias(column)
    return col(column).cast(target_type).alias(column)
