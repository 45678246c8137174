"""Folders and small metadata files on any file system accessible to Spark."""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._path)

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to the folder."""
        statuses = self._files.globStatus(self._new_path(self._path, pattern)) or []
        prefix_length = len(self.location) + 1
        return [status.getPath().toString()[prefix_length:] for status in statuses]


class OwnedFolder(Folder):
    """A uniquely named folder created by this run, and therefore safe for it to delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._path)


class JsonLog(Folder):
    """A log of immutable JSON entries numbered from 1. The latest entry is the current state."""

    def newest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest sequence number and its entry, or `(0, {})` if the log is empty."""
        seq_num = self._highest_number()
        return seq_num, self.read(seq_num) if seq_num else {}

    def read(self, seq_num: int) -> dict[str, Any]:
        """Read the entry with the given sequence number."""
        stream = self._files.open(self._note(seq_num))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def claim(self, seq_num: int, entry: dict[str, Any]) -> bool:
        """Atomically write the entry at `seq_num`. Return False if another writer already has."""
        temp_path = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        try:
            return self._move_if_free(temp_path, self._note(seq_num))
        finally:
            self._files.delete(temp_path, False)

    def _move_if_free(self, temp_path, target_path) -> bool:
        """Publish the temporary file unless the target exists, and return whether it succeeded.

        An HDFS rename fails if the target exists. A local rename would overwrite it, so a hard link
        is used instead.
        """
        uri = self._files.resolvePath(temp_path).toUri()
        if uri.getScheme() != "file":
            return not self._files.exists(target_path) and self._files.rename(
                temp_path, target_path
            )
        try:
            os.link(uri.getPath(), Path(uri.getPath()).with_name(target_path.getName()))
        except FileExistsError:
            return False
        return True

    def _highest_number(self) -> int:
        """Find the latest sequence number by exponential search, without listing the folder.

        Relies on sequence numbers having no gaps.
        """
        highest, step = 0, 1
        while step:
            if self._exists(highest + step):
                highest, step = highest + step, step * 2
            else:
                step //= 2
        return highest

    def _exists(self, seq_num: int) -> bool:
        return self._files.exists(self._note(seq_num))

    def _note(self, seq_num: int):
        return self._new_path(self._path, f"{seq_num:08d}.json")
