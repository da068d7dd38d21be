"""Directory utilities and a log of small JSON records for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

Record = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has already committed a record at the same path."""


class Folder:
    """A directory accessed with the session's Hadoop config, giving one API for local disk, HDFS and object stores."""

    def __init__(self, spark: SparkSession, url: str):
        self.url = str(url).rstrip("/")
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.url).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def has_folder(self, name: str) -> bool:
        return self._files.isDirectory(self._path(name))

    def children(self, name: str) -> list[str]:
        statuses = self._files.listStatus(self._path(name)) if self.has(name) else []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{name}.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            raise ConcurrentWriteError(f"{self.url}/{name} was written by someone else")

    def temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        name = self._new_child()
        self._files.deleteOnExit(self._path(name))
        return f"{self.url}/{name}"

    @contextmanager
    def scoped_child(self) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = self._new_child()
        try:
            yield f"{self.url}/{name}"
        finally:
            self._files.delete(self._path(name), True)

    def _new_child(self) -> str:
        name = f"annalake-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(name))
        return name

    def _path(self, name: str) -> Any:
        return self._hadoop_path(f"{self.url}/{name}")


class RecordLog:
    """An append-only log of JSON files, numbered consecutively from 1."""

    def __init__(self, folder: Folder, name: str):
        self._folder = folder
        self._name = name
        self._length = 0

    def __len__(self) -> int:
        """Count records by exponential search from the cached length, which avoids listing a large directory."""
        length, step = self._length, 1
        while step:
            if self._folder.has(self._file(length + step)):
                length += step
                step *= 2
            else:
                step //= 2
        self._length = length
        return length

    def __iter__(self) -> Iterator[Record]:
        return (
            self.get(sequence_number) for sequence_number in range(1, len(self) + 1)
        )

    def get(self, sequence_number: int) -> Record:
        return json.loads(self._folder.read_text(self._file(sequence_number)))

    def latest(self) -> Record | None:
        length = len(self)
        return self.get(length) if length else None

    def put(self, sequence_number: int, record: Record) -> None:
        """Append a record, raising ``ConcurrentWriteError`` if another writer has used its sequence number."""
        self._folder.publish_text(self._file(sequence_number), json.dumps(record))

    def _file(self, sequence_number: int) -> str:
        return f"{self._name}/{sequence_number:010d}.json"
