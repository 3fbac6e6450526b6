"""Parquet tables with atomic overwrite, append and upsert."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from duebook.operators.joins import KeyFilter, join_null_safe
from duebook.sinks.commits import CommitLog

# Sorted tables use small row groups because data skipping works at row group granularity.
SKIPPABLE_BYTES = 4 << 20


class Table:
    """A Parquet table with atomic writes.

    A write with a `batch` ID is skipped if that batch is already committed, which makes replaying
    a micro-batch after a restart idempotent. Each append writes a new directory, and the table is
    compacted into one once there are `max_folders`. Files are sorted by the `sorted_by` column
    so that `read_for` can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_folders: int | None = 1000,
        sorted_by: str | None = None,
    ):
        self.spark = spark
        self.log = CommitLog(spark, path)
        self.max_folders = max_folders
        self.sorted_by = sorted_by

    def exists(self) -> bool:
        return bool(self.log.latest())

    def holds(self, batch: int | None) -> bool:
        """Return whether the micro-batch has already been committed."""
        return batch is not None and batch <= self.log.latest().get("batch", -1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(lambda df: df)

    def read_for(self, key_filter: KeyFilter) -> DataFrame:
        """Read the rows of the current snapshot that match `key_filter`."""
        return self._read(key_filter.select)

    def last_written(self) -> DataFrame:
        """Read the rows added by the latest write."""
        commit = self.log.current()
        return self._scan(commit, commit["folders"][-1:])

    def replace(self, df: DataFrame, batch: int | None = None, **notes) -> Self:
        """Overwrite the table with `df`, which may be derived from it, and record `notes` in the commit."""
        return (
            self
            if self.holds(batch)
            else self._store(self.log.latest(), [], df, batch, notes=notes)
        )

    def notes(self) -> dict:
        """Return the notes recorded in the latest commit."""
        return self.log.latest().get("notes", {})

    def append(self, df: DataFrame, batch: int | None = None, **metadata) -> Self:
        """Append `df` and record `metadata` in the commit."""
        if self.holds(batch):
            return self
        prev_commit = self.log.latest()
        if self.max_folders and len(prev_commit.get("folders", [])) >= self.max_folders:
            prev_commit = self.replace(self.read()).log.latest()
        return self._store(
            prev_commit, prev_commit.get("folders", []), df, batch, **metadata
        )

    def _read(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commit = self.log.current()
        return apply_filter(self._scan(commit, commit["folders"]))

    def _store(
        self,
        prev_commit: dict,
        kept: list[str],
        df: DataFrame,
        batch: int | None,
        **metadata,
    ) -> Self:
        """Write `df` and commit it together with the existing directories in `kept`."""
        new_folders = self._write(df, self.log.new_folder(prev_commit))
        metadata.setdefault("schema", df.schema.jsonValue())
        metadata["batch"] = prev_commit.get("batch", -1) if batch is None else batch
        self.log.commit(prev_commit, kept + new_folders, **metadata)
        return self

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        writer = df.write
        if self.sorted_by:
            sorted_df = clustered_by(df, self.sorted_by).sortWithinPartitions(
                self.sorted_by
            )
            writer = sorted_df.write.option("parquet.block.size", SKIPPABLE_BYTES)
        writer.parquet(self.log.locate(folder))
        return [folder]

    def _scan(
        self, commit: dict, folders: Sequence[str], **extra_columns: str
    ) -> DataFrame:
        schema = StructType.fromJson(commit["schema"])
        for name, data_type in extra_columns.items():
            schema.add(name, data_type)
        return self.spark.read.schema(schema).parquet(*map(self.log.locate, folders))


class PartitionedTable(Table):
    """A table partitioned by `column`. Partitions can be read or overwritten individually and are never compacted."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        super().__init__(spark, path, max_folders=None)
        self.column = column

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the whole table, or scan only the given partitions."""
        commit = self.log.current()
        selected = None if partition_values is None else set(map(str, partition_values))
        return self._scan(
            commit,
            [
                f
                for f in commit["folders"]
                if selected is None or _parse_partition_value(f) in selected
            ],
        )

    def replace_partitions(
        self, df: DataFrame, partition_values: Sequence, **notes
    ) -> Self:
        """Overwrite only the given partitions with their rows from `df`, clearing any that have no rows in it.

        `notes` are committed atomically with the data, so a job can use them to track its progress.
        """
        prev_commit = self.log.latest()
        replaced = set(map(str, partition_values))
        retained = [
            folder
            for folder in prev_commit.get("folders", [])
            if _parse_partition_value(folder) not in replaced
        ]
        return self._store(
            prev_commit,
            retained,
            df.filter(col(self.column).isin(list(partition_values))),
            None,
            notes=notes,
        )

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df.withColumn("part", col(self.column)).write.parquet(
            self.log.locate(folder), partitionBy="part"
        )
        return [f"{folder}/{name}" for name in self.log.names(folder)]


class KeyedTable(Table):
    """A merge-on-read table with upserts and deletes by key, at a cost proportional to the size of the change.

    Changes are appended and merged at read time until the table is compacted. Key matching is
    null-safe. A key may have multiple rows, which are replaced or deleted together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        max_folders: int = 16,
        sorted_by: str | None = None,
    ):
        super().__init__(spark, path, max_folders, sorted_by)
        self.keys = list(keys)

    def _read(self, apply_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commit = self.log.current()
        if len(commit["folders"]) == 1:
            return apply_filter(self._scan(commit, commit["folders"]))
        changes = apply_filter(
            self._scan(commit, commit["folders"][1:], _change="long")
        )
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max("_change").alias("_newest")
        )
        all_versions = apply_filter(
            self._scan(commit, commit["folders"], _change="long", _removed="boolean")
        )
        snapshot = join_null_safe(all_versions, latest_versions, self.keys).filter(
            "_change <=> _newest AND _removed IS NULL"
        )
        return snapshot.drop("_change", "_newest", "_removed")

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> Self:
        """Delete the keys in `removed`, then upsert `df`, replacing all existing rows with matching keys."""
        prev_commit = self.log.latest()
        if not prev_commit:
            return self.replace(df, batch)
        changes = df
        if removed is not None:
            changes = df.unionByName(
                removed.selectExpr(*self.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        changes = changes.withColumn(
            "_change", lit(prev_commit["version"]).cast("long")
        )
        return self.append(changes, batch, schema=df.schema.jsonValue())


def clustered_by(df: DataFrame, column: str) -> DataFrame:
    """Rebalance `df` by `column` so that a small partition is written as one file and a large one by many tasks."""
    return df.hint("rebalance", col(column))


def _parse_partition_value(partition_dir: str) -> str:
    return partition_dir.rpartition("part=")[2]
