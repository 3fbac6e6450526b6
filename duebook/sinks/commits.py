"""Atomic dataset replacement on any file system that Spark can write to.

Spark's overwrite mode clears a directory before writing, so a failure loses the old data, and a
table cannot be rebuilt from itself. Instead, each write goes to a new directory, and a small commit
file then lists the directories that make up the dataset. Readers use the latest commit, so they see the
old version until the new one is complete. Nothing is deleted; `superseded` lists what can be cleaned up.
"""

from __future__ import annotations

import json
from functools import partial
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from duebook.session import get_file_system, hadoop_path


class CommitLog:
    """The commit log for the dataset at `path`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = partial(hadoop_path, spark)
        self._files = get_file_system(spark, self.path)
        self._seen_version = 0

    def locate(self, name: str) -> str:
        return f"{self.path}/{name}"

    def new_folder(self, prev_commit: dict) -> str:
        """Return a data directory name for the next commit, with a random suffix to avoid reusing an aborted write's."""
        return f"v{prev_commit.get('version', 0) + 1:06d}-{uuid4().hex[:8]}"

    def latest(self) -> dict:
        """Return the latest commit, or an empty dict if there is none."""
        if not (version := self._newest_version()):
            return {}
        stream = self._files.open(self._commit_file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def current(self) -> dict:
        """Return the latest commit, raising FileNotFoundError if there is none."""
        commit = self.latest()
        if not commit:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return commit

    def commit(self, prev_commit: dict, folders: list[str], **metadata) -> None:
        """Commit `folders` as the dataset version following `prev_commit`."""
        version = prev_commit.get("version", 0) + 1
        commit_path = self._commit_file(version)
        temp_path = self._hadoop_path(self.locate(f"_commits/{uuid4().hex}.draft"))
        stream = self._files.create(temp_path)
        try:
            stream.write(
                json.dumps(
                    {"version": version, "folders": folders, **metadata}
                ).encode()
            )
        finally:
            stream.close()
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise RuntimeError(
                f"{self.path} was changed by another job during this write"
            )

    def names(self, folder: str = "") -> list[str]:
        """List the names of the data files and directories directly inside `folder`."""
        entries = (
            self._files.globStatus(self._hadoop_path(self.locate(f"{folder}/[^_.]*")))
            or []
        )
        return [entry.getPath().getName() for entry in entries]

    def superseded(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, which a retention job may remove."""
        active_folders = {
            folder.split("/")[0] for folder in self.latest().get("folders", [])
        }
        return [
            self.locate(name) for name in self.names() if name not in active_folders
        ]

    def _newest_version(self) -> int:
        """Find the latest version by exponential search from the last one seen.

        Versions are contiguous, so no directory listing is needed.
        """
        version, step = self._seen_version, 1
        while self._files.exists(self._commit_file(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._files.exists(self._commit_file(version + step))
        self._seen_version = version
        return version

    def _commit_file(self, version: int) -> JavaObject:
        return self._hadoop_path(self.locate(f"_commits/{version:012d}.json"))
