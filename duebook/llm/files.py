"""File I/O helpers for tasks that use storage shared by all executors."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from duebook.llm.arrays import to_list_array
from duebook.session import get_file_system, hadoop_path


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return `folder` as a fully qualified URI on the file system Spark resolves it to."""
    return (
        get_file_system(spark, folder)
        .makeQualified(hadoop_path(spark, folder))
        .toString()
    )


def require_unused_folder(spark: SparkSession, folder: str, marker: str) -> str:
    """Return the qualified `folder`, raising `FileExistsError` if it contains a file or directory named `marker`."""
    if get_file_system(spark, folder).exists(hadoop_path(spark, f"{folder}/{marker}")):
        raise FileExistsError(f"{folder} already holds {marker}")
    return qualify_path(spark, folder)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or plain path to a file system and a path within it."""
    if is_mounted(path):
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path)


def is_mounted(path: str) -> bool:
    """Return whether `path` is on a locally mounted file system, which supports memory mapping."""
    return urlparse(path).scheme in ("", "file")


def can_memory_map(paths: Sequence[str], limit: int) -> bool:
    """Return whether tasks can memory-map all `paths` within a total of `limit` bytes."""
    return (
        all(map(is_mounted, paths))
        and sum(os.path.getsize(locate(path)[1]) for path in paths) <= limit
    )


def write_file(path: str, content: bytes | np.ndarray | pa.Buffer) -> None:
    """Write to a unique temp file and rename it, so failed or duplicate tasks leave no partial file at `path`."""
    filesystem, target = locate(path)
    folder, name = target.rsplit("/", 1)
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, target)


def read_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if possible and otherwise read into memory."""
    filesystem, source = locate(path)
    with (
        pa.memory_map(source)
        if is_mounted(path)
        else filesystem.open_input_file(source)
    ) as stream:
        return stream.read_buffer()


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named arrays to an uncompressed Arrow IPC file."""
    batch = pa.record_batch(
        {name: to_list_array([len(values)], values) for name, values in arrays.items()}
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write(batch)
    write_file(path, stream.getvalue())


def read_arrays(path: str) -> dict[str, np.ndarray]:
    """Read the arrays written by `write_arrays` as zero-copy views of the file buffer."""
    batch = pa.ipc.open_file(read_file(path)).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}
