"""Folder operations on the cluster's configured file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._path = self._system.makeQualified(self._new_path(path))

    @property
    def absolute(self) -> str:
        """The fully qualified path, which resolves to the same location in every session."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The full, percent-encoded URI, including the scheme."""
        return self._path.toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._new_path(self._path, name))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._new_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> str:
        """Atomically write a small new file and return its path."""
        temp_name = f".{uuid4().hex}"
        with closing(
            self._system.create(self._new_path(self._path, temp_name), False)
        ) as stream:
            stream.write(content)
        return self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> str:
        """Rename a file or subfolder and return its new path. Fails if the target already exists."""
        path = self._new_path(self._path, new_name)
        if self._system.exists(path):
            raise FileExistsError(path.toString())
        if not self._system.rename(self._new_path(self._path, name), path):
            raise OSError(f"{name} could not be renamed to {path.toString()}")
        return path.toString()

    def last_first(self, pattern: str, holding: str | None = None) -> Iterator[str]:
        """Yield names matching a glob in descending order. With `holding`, only subfolders containing that file."""
        statuses = self._system.globStatus(
            self._new_path(self._path, f"{pattern}/{holding}" if holding else pattern)
        )
        for index in reversed(range(len(statuses or ()))):
            path = statuses[index].getPath()
            yield (path.getParent() if holding else path).getName()


class TemporaryFolder(Folder):
    """A folder created by this process and deleted on exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class VersionedRecord:
    """A small JSON value stored in a folder. Each change writes a new numbered file, preserving earlier versions."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> Any:
        """Return the latest value, or None before the first write."""
        name = self._newest()
        return name and json.loads(self._folder.read(name))

    def write(self, value: Any) -> None:
        name = self._newest()
        content = json.dumps(value, indent=1, sort_keys=True).encode()
        if name is None or self._folder.read(name) != content:
            next_version = int(name.removesuffix(".json")) + 1 if name else 1
            self._folder.write(f"{next_version:010d}.json", content)

    def _newest(self) -> str | None:
        return next(self._folder.last_first("[0-9]*.json"), None)
