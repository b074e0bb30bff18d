"""Utilities for small files and folders on any Hadoop-compatible file system."""

import json
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. No part of the failed write is visible."""


class Location:
    """A path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this folder that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, text: str) -> bool:
        """Create a file in this folder atomically via rename. Return False if it already exists."""
        temp_file = self / f"draft-{uuid4().hex}"
        target = self / name
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        is_available = not target.exists()
        if is_available and self._file_system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            return True
        self._file_system.delete(temp_file._hadoop_path, False)
        return False

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []


class TemporaryFolder(Location):
    """A uniquely named folder under `parent`, and the only kind of folder this library deletes.

    It is deleted when the application exits, or earlier by calling `remove`.
    """

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.path}/ledgermart-{uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)


@dataclass(frozen=True)
class Version:
    """An entry in a `VersionLog`. Version 0 represents an empty log."""

    number: int
    content: dict[str, Any]


class VersionLog:
    """An atomic commit log of numbered JSON files. The highest number is the current version."""

    def __init__(self, folder: Location):
        self._folder = folder / "_versions"

    def current(self) -> Version:
        """Return the latest version."""
        name = self._folder.last_name("*.json")
        if name is None:
            return Version(0, {})
        return self.at(int(name.removesuffix(".json")))

    def at(self, number: int) -> Version:
        """Return the version with the given number."""
        return Version(
            number, json.loads((self._folder / f"{number:012d}.json").read_text())
        )

    def commit(self, base_version: Version, content: dict[str, Any]) -> Version:
        """Commit the version after `base_version`. Raise `ConcurrentWriteError` if it exists."""
        number = base_version.number + 1
        if not self._folder.create_file(f"{number:012d}.json", json.dumps(content)):
            raise ConcurrentWriteError(
                f"version {number} already exists in {self._folder.path}"
            )
        return Version(number, content)
