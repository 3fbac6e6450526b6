"""Materialize a single table of the monthly build, or all tables in dependency order."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from duebook.plans.monthly.models import MODELS
from duebook.settings import Settings
from duebook.sinks import Table, Warehouse
from duebook.sources import Source, Sources
from duebook.sources.schemas import BUILD_SOURCES

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when tables fail to build. Failed tables and their downstream tables keep their previous versions."""

    def __init__(self, failed: dict[str, BaseException], skipped: Sequence[str]):
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed = failed
        self.skipped = list(skipped)


class Build:
    """Builds the tables for one client and one as-of date."""

    def __init__(self, spark: SparkSession, source: Source, settings: Settings):
        self.spark = spark
        self.client_id = settings.one_client()
        self.sources = Sources(spark, source)
        self.settings = settings
        self.warehouse = Warehouse(spark, settings)
        self._stored: dict[str, DataFrame] = {}
        self._redated: dict[str, DataFrame] = {}

    def table(self, name: str) -> Table:
        return self.warehouse.table(MODELS[name].layer, name)

    def rows(self, name: str) -> DataFrame:
        """Return a table's rows with `client_id`, read from storage if this build wrote them and computed otherwise."""
        model = MODELS[name]
        if name in self._stored:
            return self._stored[name]
        if name in self._redated:
            return self._redated[name]
        if model.shortcut and not self._has_needs_of(name):
            return model.shortcut(self)
        return model.make(self)

    def store(self, name: str) -> DataFrame:
        """Overwrite a table, register it in the catalog and return its new contents."""
        df = self.rows(name).select(*MODELS[name].columns)
        stored = (
            self.table(name).replace(df, month=f"{self.settings.as_of:%m/%Y}").read()
        )
        # Downstream steps reuse this DataFrame instance, so they share its hot key detection results.
        self._stored[name] = stored.withColumn(
            "client_id", lit(self.client_id).cast("bigint")
        )
        self.warehouse.register(MODELS[name].layer, name)
        log.info("replaced %s/%s", MODELS[name].layer, name)
        return stored

    def store_all(self, series: list[Build] | None = None) -> dict[str, DataFrame]:
        """Validate the sources, then overwrite each table as soon as its dependencies are written.

        Jobs that build several dates pass a shared `series` list, and each build appends itself on success.
        The next build still writes every table but reuses results that do not depend on the date.
        """
        self.sources.validate()
        self._redated = self._redate(series[-1]) if series else {}
        futures: dict[str, Future] = {}

        def store_after_dependencies(name: str) -> None:
            wait([futures[dependency] for dependency in MODELS[name].needs])
            if self._has_needs_of(name):
                self.store(name)

        self._stored.clear()
        with ThreadPoolExecutor(len(MODELS)) as pool:
            for name in MODELS:
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(store_after_dependencies),
                    name,
                )
        if failed := {
            name: future.exception()
            for name, future in futures.items()
            if future.exception()
        }:
            skipped = [
                name
                for name in MODELS
                if name not in failed and name not in self._stored
            ]
            raise BuildError(failed, skipped) from next(iter(failed.values()))
        if series is not None:
            series.append(self)
        return {name: self._stored[name].drop("client_id") for name in MODELS}

    def _redate(self, previous: Build) -> dict[str, DataFrame]:
        """Derive reusable tables from the `previous` build. Empty if anything besides the as-of date changed."""
        as_of = self.settings.as_of
        same_sources = all(
            _has_same_plan_and_files(self.sources[table], previous.sources[table])
            for table in BUILD_SOURCES
        )
        if not same_sources or previous.settings.on(as_of) != self.settings:
            return {}
        return {
            name: model.redate(previous.rows(name), as_of)
            for name, model in MODELS.items()
            if model.redate
        }

    def _has_needs_of(self, name: str) -> bool:
        return all(dependency in self._stored for dependency in MODELS[name].needs)


def _has_same_plan_and_files(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames have the same logical plan and input files, without scanning the data."""
    return left.sameSemantics(right) and set(left.inputFiles()) == set(
        right.inputFiles()
    )
