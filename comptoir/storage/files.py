"""File listing and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(path).toString()

    def _path(self, name: str) -> Any:
        return self._new_path(f"{self.uri}/{name}")

    def _statuses(self, pattern: str) -> Any:
        return self._fs.globStatus(self._path(pattern)) or []

    def _name(self, status: Any) -> str:
        return status.getPath().toString().removeprefix(f"{self.uri}/")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._name(status) for status in self._statuses(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob pattern, or None."""
        statuses = self._statuses(pattern)
        return self._name(statuses[len(statuses) - 1]) if statuses else None

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._path(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a small JSON file atomically. Raises FileExistsError if it already exists."""
        target_path = self._path(name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")

    def create_folder(self, name: str) -> str:
        """Create a subfolder if it does not exist, and return its URI."""
        self._fs.mkdirs(self._path(name))
        return f"{self.uri}/{name}"

    def create_for_this_run(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        location = self.create_folder(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._new_path(location))
        return location

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        location = self.create_folder(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield location
        finally:
            self._fs.delete(self._new_path(location), True)
