"""Store a tokenized corpus as grammar-compressed binary shards with random access by token offset.

A shard directory contains ``*.repair`` files and the Parquet table ``manifest``, which lists each ``file`` with its
``n_documents``, ``n_tokens``, ``n_rules``, ``n_bytes`` and ``start`` (the token count of all preceding files). The
manifest is written last, so a directory without one is incomplete.

A file consists of ``MAGIC``, the six ``Grammar`` arrays and the three ``Shard`` arrays. Each array is stored as its
item size and length (64-bit integers), then its unsigned items, padded to a multiple of eight bytes. All values are
little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from ledeline.llm.arrays import RaggedArray
from ledeline.llm.encoding import ENCODING_BATCH_BYTES, END_ID, broadcast_encoder
from ledeline.llm.files import FileStore
from ledeline.llm.grammar import Grammar, compress
from ledeline.llm.words import rebatch_by_bytes
from ledeline.operators.ordering import running_totals
from ledeline.workspace import materialize_as_parquet

MAGIC = b"REPAIR01"
_ARRAY_HEADER, _HEADER_BYTES = "<QQ", 16
_SHARDS_PER_TASK = 8


class Shard(NamedTuple):
    """A compressed shard. Document ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``; ``no_id`` marks null ids."""

    grammar: Grammar
    doc_ids: np.ndarray
    no_id: np.ndarray
    bounds: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize the shard to its binary file format."""
        parts = [MAGIC]
        for array in (
            *self.grammar,
            self.doc_ids.view(np.uint64),
            self.no_id,
            self.bounds,
        ):
            item_size = np.min_scalar_type(int(array.max(initial=0))).itemsize
            payload = array.astype(f"<u{item_size}").tobytes()
            parts += [
                struct.pack(_ARRAY_HEADER, item_size, len(array)),
                payload,
                bytes(-len(payload) % 8),
            ]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> Shard:
        """Deserialize a shard as a view over ``content``, which may be memory-mapped."""
        if content[: len(MAGIC)] != MAGIC:
            raise ValueError("This is not a token shard.")
        arrays, offset = [], len(MAGIC)
        while offset < len(content):
            item_size, length = struct.unpack_from(_ARRAY_HEADER, content, offset)
            arrays.append(
                np.frombuffer(content, f"<u{item_size}", length, offset + _HEADER_BYTES)
            )
            offset += _HEADER_BYTES + item_size * length + -item_size * length % 8
        *grammar_arrays, doc_ids, null_mask, bounds = arrays
        return cls(
            Grammar(*grammar_arrays),
            doc_ids.astype(np.int64),
            null_mask.astype(bool),
            bounds.astype(np.int64),
        )

    def document(self, index: int) -> np.ndarray:
        """Return one document's token ids without decoding the others."""
        return self.grammar.decode(*self.bounds[index : index + 2])


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_bytes: int = ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, write shards in ascending ``doc_id`` order and return the manifest.

    Each shard has its own grammar and holds whole documents totaling about ``shard_bytes`` of text, or one larger
    document. Texts are shuffled once, and a task holds one shard in memory at a time. ``path`` must be new or empty.

    A null text is treated as empty and encodes to just ``end_id``. Null ids sort first. Rows that share an id,
    including duplicate rows, are all written, ordered by text hash. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    store = FileStore.create(spark, path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, batch in enumerate(rebatch_by_bytes(batches, shard_bytes)):
            token_ids = get_encoder().encode(batch["text"], end_id)
            doc_ids = batch["doc_id"]
            null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
            shard = Shard(
                compress(token_ids.values),
                doc_ids.fill_null(0).to_numpy(),
                null_mask,
                token_ids.bounds,
            )
            filename = f"{partition_id:07d}-{shard_index:05d}.repair"
            with store.publish(filename) as file:
                n_bytes = file.write(shard.to_bytes())
            stats = dict(
                n_documents=len(batch),
                n_tokens=len(token_ids.values),
                n_rules=len(shard.grammar.left),
            )
            yield pa.RecordBatch.from_pylist(
                [
                    dict(
                        part=partition_id,
                        number=shard_index,
                        file=filename,
                        **stats,
                        n_bytes=n_bytes,
                    )
                ]
            )

    keyed_df = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = keyed_df.orderBy("doc_id", "tie").drop("tie")
    schema = "part long, number long, file string, n_documents long, n_tokens long, n_rules long, n_bytes long"
    shards_df = materialize_as_parquet(sorted_df.mapInArrow(write_partition, schema))
    offsets_df = running_totals(
        shards_df, [], col("part"), ["number"], {"end": col("n_tokens")}
    )
    manifest_df = offsets_df.withColumn("start", col("end") - col("n_tokens")).drop(
        "part", "number", "end"
    )
    manifest_df.write.parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Decode a directory of shards into one row per document.

    The columns are ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``, ``ids``
    (little-endian unsigned 32-bit integers) and ``file``.
    """
    store = FileStore(spark, path)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with store.open(entry["file"]) as file:
                shard = Shard.from_bytes(file.read())
            token_ids = RaggedArray(
                shard.grammar.decode(0, entry["n_tokens"]), shard.bounds
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard.doc_ids, mask=shard.no_id),
                    "start": entry["start"] + token_ids.bounds[:-1],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_binary().cast(pa.binary()),
                    "file": pa.repeat(entry["file"], token_ids.n_rows),
                }
            )

    manifest_df = spark.read.parquet(f"{path}/manifest").select(
        "file", "start", "n_tokens"
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest_df.count() // _SHARDS_PER_TASK
    )
    schema = "doc_id long, start long, n_tokens long, ids binary, file string"
    return manifest_df.repartition(n_partitions).mapInArrow(read_shards, schema)
