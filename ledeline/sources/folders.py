"""Read and write small metadata files on any file system or object store that Spark supports."""

from __future__ import annotations

import bisect
import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, with ``s3a:`` rewritten to ``s3:`` for non-Hadoop libraries."""
        qualified_uri = (
            self._files.makeQualified(self._hadoop_path(self.path))
            .toUri()
            .toASCIIString()
        )
        return re.sub("^s3a:", "s3:", qualified_uri)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._files.exists(self._child(name))

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob."""
        return len(self._files.globStatus(self._child(pattern)) or [])

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``year_half=*/page_day=*``."""
        depth = pattern.count("/") + 1
        if not (statuses := self._files.globStatus(self._child(pattern))):
            return []
        # Concatenate the paths in the JVM, because per-path Py4J calls take seconds for thousands of folders.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0")
        )

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job.")


def _entry_filename(version: int) -> str:
    return f"{version:012d}.json"


class Journal:
    """A versioned JSON record stored as numbered files, where the highest version is current.

    An interrupted save leaves the previous version current. Writes use optimistic concurrency control:
    if two jobs open the same version, only the first to save succeeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number = self._last_number()
        self.current: dict[str, Any] = (
            json.loads(self._folder.read_text(_entry_filename(self._number)))
            if self._number
            else {}
        )

    def _last_number(self) -> int:
        """Find the latest version by binary search, as streaming jobs write too many entries to list."""
        bound = 1
        while self._folder.has(_entry_filename(bound)):
            bound *= 2
        return bisect.bisect_left(
            range(1, bound),
            True,
            key=lambda version: not self._folder.has(_entry_filename(version)),
        )

    def save(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version."""
        self._folder.create_text(
            _entry_filename(self._number + 1), json.dumps(record, sort_keys=True)
        )
        self._number += 1
        self.current = record
