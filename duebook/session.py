"""Spark session defaults, and checkpointing to shared storage so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # The monthly run alone generates several hundred classes; Spark caches 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These affect performance only, and the cluster configuration takes precedence.
TUNING_DEFAULTS = {
    # Treat a join partition as skewed at twice the median size instead of the default five times.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Prefer a shuffled hash join to a sort-merge join when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile methods above this size, which description parsing can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Checkpoint directories created within the innermost `temporary_steps` block.
_active_checkpoint_dirs: ContextVar[list[str] | None] = ContextVar(
    "open_steps", default=None
)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the project defaults, overridden by `conf`."""
    builder = SparkSession.builder.appName("duebook").config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, TUNING_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply `defaults` to unset session config keys, and return the keys that were set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply `defaults` to unset session config keys for the duration of the block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    A temporary folder stands in only where the setting is missing and Spark runs on one machine.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory without creating it."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize `rows` in the checkpoint directory for reuse by multiple steps.

    Writing Parquet enables column pruning and gives Spark accurate size statistics.
    Filters on the `partition_by` columns also benefit from partition pruning.
    The data is deleted when the enclosing `temporary_steps` block exits, or otherwise on application exit.
    """
    return _checkpoint_to_parquet(_active_checkpoint_dirs.get(), rows, *partition_by)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's checkpoints on exit. Yields a `checkpoint` function for results that must outlive it."""
    outer_checkpoint = partial(_checkpoint_to_parquet, _active_checkpoint_dirs.get())
    folders = []
    token = _active_checkpoint_dirs.set(folders)
    try:
        yield outer_checkpoint
    finally:
        _active_checkpoint_dirs.reset(token)
        for folder in folders:
            fs, path = get_file_system(spark, folder), hadoop_path(spark, folder)
            fs.cancelDeleteOnExit(path)
            fs.delete(path, True)


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the checkpoint directory, to be deleted on application exit."""
    folder = new_scratch_path(spark, prefix)
    fs = get_file_system(spark, folder)
    path = hadoop_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def _checkpoint_to_parquet(
    folders: list[str] | None, rows: DataFrame, *partition_by: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = create_temp_dir(spark, "step")
    if folders is not None:
        folders.append(folder)
    rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop file system for `path` (local disk, HDFS or an object store)."""
    return hadoop_path(spark, path).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
