"""List and move files, and read and write small JSON files, on any file system Spark supports.

Deletion is deliberately unsupported. Old data is removed only by Spark's own overwrite.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

# By Spark's convention, files that start with an underscore or a dot are not data files.
DATA_FILE_GLOB = "[!_.]*"


@dataclass(frozen=True)
class FileEntry:
    """A file or folder. ``modified`` is in epoch milliseconds."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> Iterator[FileEntry]:
        """Yield the entries that match a glob pattern, sorted by name."""
        for status in self._system.globStatus(self._path(pattern)) or ():
            yield FileEntry(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )

    def data_files(self, folder: str) -> Iterator[FileEntry]:
        return self.glob(f"{folder}/{DATA_FILE_GLOB}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"cannot move {source} to {target}")

    def write_json(self, path: str, content: dict[str, Any]) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> dict[str, Any] | None:
        """Parse a JSON file. Return None if it is missing or invalid, as after a partial write."""
        if not self.exists(path):
            return None
        stream = self._system.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()
