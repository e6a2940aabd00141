"""Direct binary file I/O from Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ledeline.sources.folders import Folder


class FileStore:
    """A directory shared by all executors. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._root = fs.FileSystem.from_uri(Folder(spark, path).uri())

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> FileStore:
        """Create the directory, raising ``FileExistsError`` if it exists and is not empty."""
        if Folder(spark, path).count("*"):
            raise FileExistsError(f"{path} is not empty.")
        store = cls(spark, path)
        store._files.create_dir(store._root)
        return store

    def sizes(self) -> dict[str, int]:
        """List files recursively and return their sizes in bytes, keyed by relative path."""
        file_infos = self._files.get_file_info(
            fs.FileSelector(self._root, recursive=True)
        )
        return {
            posixpath.relpath(info.path, self._root): info.size
            for info in file_infos
            if info.is_file
        }

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(f"{self._root}/{name}")

    @contextlib.contextmanager
    def publish(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so that failed tasks can be retried safely."""
        temp_path = f"{self._root}/.{uuid.uuid4().hex}.draft"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self._files.move(temp_path, f"{self._root}/{name}")
