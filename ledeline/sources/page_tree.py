"""Read and write captured pages as a crawler-style directory tree, with one file per URL.

A file's path encodes its URL: ``http://host/2010/a.htm`` is stored at ``http%3A+/+/host+/2010+/a.htm``. Each ``/``
in the URL becomes ``+/``. Unsafe characters are percent-encoded, as is a leading ``.`` or ``_``, which would hide
the file from Spark. Names too long for a file system are split across subfolders.
"""

from __future__ import annotations

import functools
import uuid
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    translate,
    url_decode,
    url_encode,
)

from ledeline.sources.folders import Folder
from ledeline.sources.schemas import BINARY, STRING, build_schema
from ledeline.sources.tables import empty_dataframe
from ledeline.workspace import materialize_as_parquet

SAVED_PAGES = build_schema(url=STRING, html=BINARY)

# Root folder of the URL-encoded paths. It cannot collide with an encoded name, as "@" is always escaped.
_ROOT_DIR = "@pages"
_MAX_NAME_LENGTH = 200

_FOLDERS_PER_TASK = 2000
_TASKS_PER_CORE = 4
_FILES_PER_BATCH = 256
_BYTES_PER_TASK = 64 * 2**20


def url_to_path(url: Column) -> Column:
    """Encode a URL as a file path relative to the tree's root folder."""
    encoded = url_encode(url)
    for old, new in (("+", "%20"), ("*", "%2A"), ("%2F", "+/"), ("._", ".%5F")):
        encoded = replace(encoded, lit(old), lit(new))
    chunked = regexp_replace(encoded, f"([^/]{{{_MAX_NAME_LENGTH}}})(?=[^/])", "$1/")
    escaped = regexp_replace(
        regexp_replace(chunked, r"(^|/)\.", "$1%2E"), "(^|/)_", "$1%5F"
    )
    return regexp_replace(escaped, r"\+/\z", "%2F")


def path_to_url(path: Column) -> Column:
    """Decode a page's URL from its full file path."""
    return url_decode(translate(substring_index(path, f"/{_ROOT_DIR}/", -1), "+/", "/"))


def save_page_tree(pages: DataFrame, path: str) -> int:
    """Write each page (``url``, ``html``; one row per URL) to a file on the executors and return the file count.

    Each file is written to a temporary path and then renamed, so task failures and retries are safe.
    """
    root_uri = f"{Folder(pages.sparkSession, path).uri()}/{_ROOT_DIR}"

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            file_paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in {file_path.rpartition("/")[0] for file_path in file_paths}:
                fs.create_dir(parent)
            for file_path, body in zip(file_paths, batch["html"]):
                temp_path = f"{file_path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
                with fs.open_output_stream(temp_path) as file:
                    file.write(body.as_buffer())
                fs.move(temp_path, file_path)
            yield pa.record_batch({"saved": [len(file_paths)]})

    page_files = pages.select(url_to_path(col("url")).alias("name"), "html")
    return (
        page_files.mapInArrow(write_batches, "saved bigint")
        .agg(F.sum("saved"))
        .first()[0]
        or 0
    )


def _list_files(
    spark: SparkSession, files: pyarrow.fs.FileSystem, root: str
) -> DataFrame:
    """List the ``path`` and ``size`` of every non-hidden file under ``root``, in parallel on the executors.

    Each task walks a limited number of folders and returns the unvisited ones to be redistributed in the next round.
    """

    def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = deque(
            folder for batch in batches for folder in batch["path"].to_pylist()
        )
        for _ in range(_FOLDERS_PER_TASK):
            entries = (
                files.get_file_info(pyarrow.fs.FileSelector(queue.popleft()))
                if queue
                else []
            )
            visible = [
                entry for entry in entries if not entry.base_name.startswith((".", "_"))
            ]
            queue += [entry.path for entry in visible if not entry.is_file]
            if file_rows := [
                {"path": entry.path, "size": entry.size}
                for entry in visible
                if entry.is_file
            ]:
                yield pa.RecordBatch.from_pylist(file_rows)
        yield pa.record_batch(
            {
                "path": pa.array(queue, pa.string()),
                "size": pa.nulls(len(queue), pa.int64()),
            }
        )

    listings = []
    folders = spark.range(1).select(lit(root).alias("path"))
    n_folders = 1
    while n_folders:
        n_tasks = min(
            n_folders, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        entries = materialize_as_parquet(
            folders.repartition(n_tasks).mapInArrow(
                walk_folders, "path string, size bigint"
            )
        )
        listings.append(entries.where(col("size").isNotNull()))
        folders = entries.where(col("size").isNull())
        n_folders = folders.count()
    return functools.reduce(DataFrame.union, listings)


def load_page_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read every file in a tree as raw bytes with its decoded URL, without collecting the listing to the driver."""
    if not Folder(spark, path).has(_ROOT_DIR):
        return empty_dataframe(spark, SAVED_PAGES)
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{Folder(spark, path).uri()}/{_ROOT_DIR}"
    )

    def read_file(file_path: str) -> bytes:
        with fs.open_input_file(file_path) as file:
            return file.read()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                file_paths = batch["path"][start : start + _FILES_PER_BATCH]
                yield pa.record_batch(
                    {
                        "path": file_paths,
                        "html": [*map(read_file, file_paths.to_pylist())],
                    }
                )

    listing = _list_files(spark, fs, root)
    n_bytes = listing.agg(F.sum("size")).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)
    pages = listing.repartition(n_tasks).mapInArrow(
        read_batches, "path string, html binary"
    )
    return pages.select(path_to_url(col("path")).alias("url"), "html")
