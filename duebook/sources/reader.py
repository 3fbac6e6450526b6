"""Read source tables, as batches or streams, with their declared schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from duebook.sources.drift import find_suspect_files
from duebook.sources.schemas import BUILD_SOURCES, SCHEMAS, get_schema_ddl

# A folder with one Parquet file or folder `<table>.parquet` per table, or DataFrames keyed by table name.
Source = str | Mapping[str, DataFrame]


def table_path(folder: str, table: str) -> str:
    return f"{str(folder).rstrip('/')}/{table}.parquet"


class SchemaError(ValueError):
    """A source table is missing, lacks a declared column or has a column of the wrong type."""


class Sources:
    """The source tables of one run, accessed by name: `sources["invoice"]`.

    Each table is validated against its declared schema on first use, because Spark would read a
    missing column as nulls. Its files are listed once, so all steps of a run see the same rows.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._tables: dict[str, DataFrame] = {}
        self._with_unchecked_files: set[str] = set()

    def __getitem__(self, table: str) -> DataFrame:
        if errors := self._load(table):
            raise SchemaError("; ".join(errors))
        return self._tables[table]

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. to restrict a job to a subset of cases."""
        sources = Sources(self.spark, self._source)
        sources._tables, sources._with_unchecked_files = (
            self._tables | overrides,
            self._with_unchecked_files,
        )
        return sources

    def stream(self, table: str, bytes_per_batch: int) -> DataFrame:
        """Stream the table's existing and new files in micro-batches of about `bytes_per_batch`."""
        if errors := self._load(table, may_be_empty=True):
            raise SchemaError("; ".join(errors))
        if isinstance(self._source, Mapping):
            return self[table]
        # Spark can only stream a single file through a glob pattern; the same pattern also matches a folder.
        pattern = (
            _escape_glob(table_path(self._source, table)).removesuffix("t") + "[t]"
        )
        return (
            self.spark.readStream.schema(get_schema_ddl(table))
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(pattern)
        )

    def validate(self, tables: Iterable[str] = BUILD_SOURCES) -> Sources:
        """Load `tables` concurrently and raise a single `SchemaError` listing any schema mismatches.

        Regular access only checks the schema inferred from one file. This also detects columns missing from others.
        """
        validate_table = inheritable_thread_target(self.spark)(
            lambda table: self._load(table) or self._check_files(table)
        )
        with ThreadPoolExecutor() as pool:
            errors = [
                error
                for table_errors in pool.map(validate_table, tables)
                for error in table_errors
            ]
        if errors:
            raise SchemaError("; ".join(errors))
        return self

    def _check_files(self, table: str) -> list[str]:
        """Check a loaded table for schema drift and return the errors of the first file that lacks a column."""
        if table in self._with_unchecked_files:
            for file in find_suspect_files(
                self.spark, table_path(self._source, table), SCHEMAS[table]
            ):
                if errors := _find_schema_mismatches(
                    table, self.spark.read.parquet(_escape_glob(file))
                ):
                    return [f"{error}, in {file}" for error in errors]
            self._with_unchecked_files.discard(table)
        return []

    def _load(self, table: str, may_be_empty: bool = False) -> list[str]:
        """Load and memoize the table if it matches its declared schema. Return any validation errors."""
        if table in self._tables:
            return []
        if (df := self._as_stored(table, may_be_empty)) is None:
            return [f"table {table} is missing"]
        if not (errors := _find_schema_mismatches(table, df)):
            self._tables[table] = (
                df if df.columns == list(SCHEMAS[table]) else df.select(*SCHEMAS[table])
            )
            if not isinstance(self._source, Mapping) and len(df._jdf.inputFiles()) > 1:
                self._with_unchecked_files.add(table)
        return errors

    def _as_stored(self, table: str, may_be_empty: bool) -> DataFrame | None:
        if isinstance(self._source, Mapping):
            return self._source.get(table)
        path = table_path(self._source, table)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            use_declared_schema = (
                may_be_empty and error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            )
            return (
                self.spark.read.schema(get_schema_ddl(table)).parquet(path)
                if use_declared_schema
                else None
            )


def _find_schema_mismatches(table: str, df: DataFrame) -> list[str]:
    actual_types = dict(df.dtypes)
    return [
        f"{table}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
