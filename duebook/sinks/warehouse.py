"""Warehouse directory layout."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from duebook.session import new_scratch_path
from duebook.settings import Settings
from duebook.sinks.commits import CommitLog
from duebook.sinks.reports import Report
from duebook.sinks.tables import KeyedTable, PartitionedTable, Table

if TYPE_CHECKING:
    from pyspark.ml import PipelineModel


class Warehouse:
    """Access to tables under `<layer>/<name>`, trained models under `models/<name>`, and reports."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.is_trial = not settings.warehouse
        self.root = str(settings.warehouse or new_scratch_path(spark, "trial")).rstrip(
            "/"
        )
        self.reports = str(settings.reports or f"{self.root}/reports").rstrip("/")

    def table(self, layer: str, name: str, sorted_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}", sorted_by=sorted_by)

    def register(self, layer: str, name: str) -> None:
        """Register the table's current snapshot as the catalog view `<layer>.<name>`, except in trial runs.

        The snapshot must consist of a single directory, as written by `Table.replace`.
        """
        if self.is_trial:
            return
        commit_log = self.table(layer, name).log
        [folder] = commit_log.current()["folders"]
        database_path = f"{self.root}/{layer}".replace("'", r"\'")
        data_path = commit_log.locate(folder).replace("`", "``")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{database_path}'"
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{data_path}`"
        )

    def partitioned_table(self, layer: str, name: str, column: str) -> PartitionedTable:
        return PartitionedTable(self.spark, f"{self.root}/{layer}/{name}", column)

    def keyed_table(
        self, layer: str, name: str, keys: Sequence[str], sorted_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{layer}/{name}", keys, sorted_by=sorted_by
        )

    def report(self, name: str) -> Report:
        return Report(self.spark, f"{self.reports}/{name}")

    def store_model(self, name: str, model: PipelineModel) -> None:
        commit_log = CommitLog(self.spark, f"{self.root}/models/{name}")
        prev_commit = commit_log.latest()
        folder = commit_log.new_folder(prev_commit)
        model.save(commit_log.locate(folder))
        commit_log.commit(prev_commit, [folder])

    def model_folder(self, name: str) -> str:
        """Return the path of the latest committed model version, for use with `PipelineModel.load`."""
        commit_log = CommitLog(self.spark, f"{self.root}/models/{name}")
        return commit_log.locate(commit_log.current()["folders"][0])
