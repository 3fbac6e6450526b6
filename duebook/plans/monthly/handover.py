"""Demonstrate that catalog table names and the report manifest always resolve to the latest run."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from duebook.plans.monthly.build import Build
from duebook.plans.monthly.models import MODELS
from duebook.plans.monthly.reports import (
    ROWS_PER_FILE,
    build_and_publish,
    read_manifest,
)
from duebook.settings import DEFAULTS, Settings, month_end
from duebook.sinks import Warehouse
from duebook.sources import Source


def warehouse_catalog(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh the warehouse for the previous and then the current month, and profile every column via the catalog.

    Unlike other jobs, this one registers its tables in the catalog even on a trial run.
    """
    settings = replace(settings, warehouse=Warehouse(spark, settings).root)
    series: list[Build] = []
    for as_of in (month_end(settings.as_of, -1), settings.as_of):
        Build(spark, source, settings.on(as_of)).store_all(series)
    return reduce(
        DataFrame.union,
        (_profile_table(spark, model.layer, name) for name, model in MODELS.items()),
    )


def report_manifest(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Publish reports for the previous and then the current month, and list the files in the resulting manifest."""
    settings = replace(settings, reports=Warehouse(spark, settings).reports)
    series: list[Build] = []
    for as_of in (month_end(settings.as_of, -1), settings.as_of):
        build_and_publish(
            spark, source, settings.on(as_of), rows_per_file, series=series
        )
    return read_manifest(Warehouse(spark, settings)).drop("path")


def _profile_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    df = spark.table(f"{layer}.{name}")
    counts = df.selectExpr(
        "count(*) AS row_count",
        *(f"count({column}) AS {column}" for column in df.columns),
    )
    stack_rows = [
        f"{position}, '{column}', '{data_type}', row_count, row_count - {column}"
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return counts.selectExpr(
        f"'{layer}' AS layer",
        f"'{name}' AS table_name",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, column_name, data_type, row_count, null_rows)",
    )
