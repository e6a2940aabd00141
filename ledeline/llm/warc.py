"""Write pages as WARC files (ISO 28500), and scan WARC files for records while tolerating corruption."""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledeline.llm.arrays import lengths_to_bounds
from ledeline.llm.files import FileStore
from ledeline.llm.words import rebatch_by_bytes
from ledeline.workspace import materialize_as_parquet

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"

# A record starts with either a gzip member header or an uncompressed WARC version line.
_RECORD_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d+\r\n")
_MAX_RECORD_START_BYTES = 16
_HEADER_FIELD = re.compile(
    rb"\r\n(content-length|warc-record-id|warc-target-uri):[ \t]*([^\r\n]*)",
    re.IGNORECASE,
)

_READ_BYTES = 1 << 14
_HEADER_BYTES = 1 << 20
_RECORDS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
    }
)


def _build_resource_record(
    id_seed: str, url: str | None, body: bytes | None, date: str
) -> bytes:
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, id_seed + target_uri).urn}>\r\n"
        f"WARC-Date: {date}\r\nWARC-Target-URI: {target_uri}\r\n"
        f"Content-Type: text/html\r\nContent-Length: {len(body or b'')}"
    )
    return b"".join([header.encode(), _BLANK_LINE, body or b"", _BLANK_LINE])


def write_warc(
    pages: DataFrame, path: str, archived_at: datetime, gzip_level: int | None = 1
) -> DataFrame:
    """Write each row (``page_id``, ``url``, ``html``) as a record and return its ``file``, ``offset`` and ``length``.

    Each partition is written to one file under ``path``, which must be new or empty. Records are dated
    ``archived_at`` (UTC) and compressed individually unless ``gzip_level`` is None. A null body is written as empty,
    a null url becomes ``about:blank``, a null id stays null, and duplicate rows are all written. Other columns are
    ignored, and empty input produces no files.
    """
    store = FileStore.create(pages.sparkSession, path)
    date = f"{archived_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches)
        if (first_batch := next(rebatched, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():07d}.warc{'' if gzip_level is None else '.gz'}"
        with store.publish(filename) as file:
            for batch in itertools.chain([first_batch], rebatched):
                start = file.tell()
                indexed_pages = enumerate(
                    zip(batch["url"].to_pylist(), batch["text"].to_pylist())
                )
                records = [
                    _build_resource_record(
                        f"{date} {filename} {start} {i} ", *page, date
                    )
                    for i, page in indexed_pages
                ]
                if gzip_level is not None:
                    records = [
                        zlib.compress(record, gzip_level, _GZIP_WBITS)
                        for record in records
                    ]
                file.write(b"".join(records))
                lengths = [*map(len, records)]
                locations = dict(
                    file=[filename] * len(batch),
                    offset=start + lengths_to_bounds(lengths)[:-1],
                    length=lengths,
                )
                yield pa.record_batch({"page_id": batch["page_id"], **locations})

    bodies_df = pages.select(
        col("page_id").cast("long"), "url", col("html").cast("binary").alias("text")
    )
    return materialize_as_parquet(
        bodies_df.mapInArrow(
            write_partition, "page_id long, file string, offset long, length long"
        )
    )


def _read_gzip_record(file: BinaryIO) -> tuple[int, bytes] | None:
    """Return the current gzip member's end offset and leading decompressed bytes, or None if truncated or corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    head = b""
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            return None
        try:
            head += decompressor.decompress(compressed)[: _HEADER_BYTES - len(head)]
        except zlib.error:
            return None
    return file.tell() - len(decompressor.unused_data), head


def _read_plain_record(file: BinaryIO, file_size: int) -> tuple[int, bytes] | None:
    """Return the current uncompressed record's end offset and header, or None if its header or length is invalid."""
    header = b""
    while not header.endswith(_BLANK_LINE) and (
        line := file.readline(_HEADER_BYTES - len(header))
    ):
        header += line
    length = _parse_header_fields(header).get("content-length", "")
    if (
        _RECORD_START.search(header, 1)
        or not re.fullmatch("[0-9]{1,18}", length)
        or file.tell() + int(length) > file_size
    ):
        return None
    file.seek(int(length), io.SEEK_CUR)
    return (file.tell(), header) if file.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _parse_header_fields(head: bytes) -> dict[str, str]:
    fields = _HEADER_FIELD.findall(head, 0, max(head.find(_BLANK_LINE), 0))
    return {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in fields
    }


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _READ_BYTES):
        file.seek(start)
        if match := _RECORD_START.search(
            file.read(_READ_BYTES + _MAX_RECORD_START_BYTES)
        ):
            return start + match.start()
    return file_size


def _sha256(file: BinaryIO, start: int, end: int) -> str:
    digest = hashlib.sha256()
    file.seek(start)
    for offset in range(start, end, _READ_BYTES):
        digest.update(file.read(min(_READ_BYTES, end - offset)))
    return digest.hexdigest()


def scan_file(
    file: BinaryIO, file_size: int
) -> Iterator[tuple[int, int, str, str | None, str | None]]:
    """Yield (offset, length, SHA-256, record id, target URI) for each record, covering every byte of the file.

    Unparseable bytes, up to the next possible record start, are yielded as one record with no id or URI. An empty
    file also yields one such record.
    """
    offset = 0
    while True:
        file.seek(offset)
        signature = _RECORD_START.match(file.read(_MAX_RECORD_START_BYTES))
        file.seek(offset)
        record = signature and (
            _read_plain_record(file, file_size)
            if signature[0].startswith(b"WARC")
            else _read_gzip_record(file)
        )
        end, head = record or (
            _find_next_record_start(file, offset + 1, file_size),
            b"",
        )
        identifiers = map(
            _parse_header_fields(head).get, ("warc-record-id", "warc-target-uri")
        )
        yield offset, end - offset, _sha256(file, offset, end), *identifiers
        if (offset := end) >= file_size:
            return


def scan_warc(spark: SparkSession, path: str) -> DataFrame:
    """Run ``scan_file`` on every ``*.warc`` and ``*.warc.gz`` under ``path``. Each task streams one ``file``."""
    store = FileStore(spark, path)
    files = sorted(
        (name, size)
        for name, size in store.sizes().items()
        if name.endswith((".warc", ".warc.gz"))
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for filename, file_size in (
            files[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with io.BufferedReader(store.open(filename), 1 << 22) as file:
                records = ((filename, *record) for record in scan_file(file, file_size))
                while chunk := list(itertools.islice(records, _RECORDS_PER_BATCH)):
                    yield pa.record_batch([*zip(*chunk)], _RECORD_SCHEMA)

    schema = "file string, offset long, length long, digest string, record_id string, target_uri string"
    return spark.range(len(files), numPartitions=max(len(files), 1)).mapInArrow(
        scan_partition, schema
    )
