"""Tokenize texts with a per-worker cache that avoids re-encoding repeated words.

Texts are split into chunks at boundaries that no token can span, so the token ids match those of the whole text.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ledeline.llm.arrays import RaggedArray, lengths_to_bounds, concat_ranges
from ledeline.llm.words import span_hashes, text_batch_slices

END_ID = 1

# Bytes of text to pass to an encoder per batch.
ENCODING_BATCH_BYTES = 4 << 20
_SLOT_BITS = 22
_MAX_CACHED_IDS = 8 << 20

ChunkEncoder = Callable[[list[str]], RaggedArray]

# Tokenizer pipeline steps whose effects never cross the chunk boundaries from ``split_into_chunks``.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SPACES, _STOPS = b" \n", b".,"
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _pipeline_steps(step: dict | None, sequence_key: str) -> list[dict]:
    return step.get(sequence_key, [step]) if step else []


def supports_chunking(config: dict) -> bool:
    """Return whether chunking is known to preserve a tokenizer's output. If not, texts are encoded whole."""
    *splits, last_step = _pipeline_steps(config["pre_tokenizer"], "pretokenizers") or [
        {}
    ]
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and splits == ([] if last_step["use_regex"] else [_WORD_SPLIT])
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _pipeline_steps(config["normalizer"], "normalizers")
        )
        and all(map(_is_chunk_safe_token, config["added_tokens"]))
    )


def _is_chunk_safe_token(token: dict) -> bool:
    """Check that an added token matches literally in any context, is not a plain word and has no chunk delimiter."""
    has_options = token["single_word"] or token["lstrip"] or token["rstrip"]
    has_delimiter = set(token["content"].encode()) & set(_SPACES + _STOPS)
    return not (has_options or has_delimiter or _PLAIN_WORD.fullmatch(token["content"]))


def split_into_chunks(text: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split UTF-8 texts where a space or newline follows a visible character, or a period or comma follows a letter.

    Returns the chunks and each text's chunk offsets. Less common scripts are not split, which only affects speed.
    """
    data = text.values
    positions = (
        np.flatnonzero(
            np.logical_or.reduce([data[2:] == byte for byte in _SPACES + _STOPS])
        )
        + 2
    )
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    lowercased = prev_byte | 0x20
    after_letter = (lowercased >= ord("a")) & (lowercased <= ord("z")) | (
        lead_byte == 0xC3
    ) & (lowercased != "÷".encode()[1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= 0x20, after_visible, after_letter
    )
    is_boundary[text.bounds] = True
    bounds = np.flatnonzero(is_boundary)
    return RaggedArray(data, bounds), np.searchsorted(bounds, text.bounds)


def _bytes_to_unicode() -> dict[int, int]:
    """Map bytes to the byte-level alphabet: visible bytes map to themselves, the rest to code points from 256."""
    alphabet = set(map(ord, ByteLevel.alphabet()))
    fallback_code_points = itertools.count(256)
    return {
        byte: byte if byte in alphabet else next(fallback_code_points)
        for byte in range(256)
    }


def library_encoder(definition: str) -> ChunkEncoder:
    """Build a chunk encoder backed by the tokenizers library that does not add special tokens, truncate or pad.

    A plain word is a single pre-token, so it is passed directly to the model, which is three times as fast.
    """
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    byte_map = _bytes_to_unicode()
    tokenizer.no_truncation()
    tokenizer.no_padding()
    use_fast_path = supports_chunking(config)
    tokenize = tokenizer.model.tokenize
    do_lowercase = {"type": "Lowercase"} in _pipeline_steps(
        config["normalizer"], "normalizers"
    )
    strip_chars = (
        " "
        if _WORD_SPLIT in _pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        else ""
    )

    def encode(chunks: list[str]) -> RaggedArray:
        ids, bounds = [], [0]
        for chunk in chunks:
            if use_fast_path and _PLAIN_WORD.fullmatch(chunk):
                word = (chunk.lower() if do_lowercase else chunk).lstrip(strip_chars)
                ids += [
                    token.id
                    for token in tokenize(
                        word.encode().decode("latin-1").translate(byte_map)
                    )
                ]
            else:
                ids += tokenizer.encode(chunk, add_special_tokens=False).ids
            bounds.append(len(ids))
        return RaggedArray(np.array(ids, "<u4"), np.array(bounds))

    return encode


class TextEncoder:
    """Encodes batches of texts using a bounded cache of token ids keyed by 64-bit chunk hash."""

    def __init__(
        self, definition: str, method: Callable[[str], ChunkEncoder] = library_encoder
    ):
        self._encode_chunks = method(definition)
        self._cuts = supports_chunking(json.loads(definition))
        self._forget(_SLOT_BITS)

    def _forget(self, slot_bits: int) -> None:
        self._hashes = np.zeros(1 << slot_bits, np.uint64)
        self._spans = np.zeros((1 << slot_bits, 2), np.uint32)
        self._ids = np.empty(0, "<u4")
        self._n_known = 0

    def _claim_slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert non-zero hashes by linear probing. Return their slots and one input index per new hash."""
        slot_mask = len(self._hashes) - 1
        slots = hashes.view(np.int64) >> 8 & slot_mask
        pending = np.flatnonzero(self._hashes.take(slots) != hashes)
        inserted = [pending[:0]]
        while len(pending):
            insertable = pending[self._hashes[slots[pending]] == 0]
            inserted.append(
                insertable[np.unique(slots[insertable], return_index=True)[1]]
            )
            self._hashes[slots[inserted[-1]]] = hashes[inserted[-1]]
            pending = pending[self._hashes[slots[pending]] != hashes[pending]]
            slots[pending] = slots[pending] + 1 & slot_mask
        return slots, np.concatenate(inserted)

    def _learn(self, chunks: pa.Array, slots: np.ndarray) -> None:
        batches = (
            chunks[rows].to_numpy(zero_copy_only=False)
            for rows in text_batch_slices(chunks)
        )
        decoded_batches = (
            [chunk.decode(errors="replace") for chunk in batch] for batch in batches
        )
        encoded = RaggedArray.concatenate([*map(self._encode_chunks, decoded_batches)])
        self._spans[slots] = np.stack(
            [len(self._ids) + encoded.bounds[:-1], encoded.lengths], axis=1
        )
        self._ids = np.concatenate([self._ids, encoded.values])
        self._n_known += len(slots)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Encode any uncached chunks, then return each chunk's cache offset and the token counts grouped by text."""
        text = RaggedArray.of_bytes(texts)
        chunks, bounds = (
            split_into_chunks(text)
            if self._cuts
            else (text, np.arange(text.n_rows + 1))
        )
        if (
            self._n_known + chunks.n_rows > 0.7 * len(self._hashes)
            or len(self._ids) > _MAX_CACHED_IDS
        ):
            self._forget(max(_SLOT_BITS, chunks.n_rows.bit_length() + 1))
        slots, misses = self._claim_slots(
            span_hashes(text.values, chunks.bounds[:-1], chunks.bounds[1:])
            | np.uint64(1)
        )
        if len(misses):
            self._learn(chunks.to_binary().take(misses), slots[misses])
        starts, lengths = self._spans.take(slots, axis=0).T
        return starts, RaggedArray(lengths.astype(np.int64), bounds)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Nulls are treated as empty strings."""
        return self._look_up(texts)[1].reduce()

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``. Nulls are treated as empty strings."""
        starts, lengths = self._look_up(texts)
        ids = self._ids.take(concat_ranges(starts, lengths.values))
        bounds = lengths_to_bounds(lengths.reduce())
        return RaggedArray(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )


def broadcast_encoder(
    spark: SparkSession,
    path: str,
    method: Callable[[str], ChunkEncoder] = library_encoder,
) -> Callable[[], TextEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get their worker's encoder.

    Workers retain broadcast values across tasks, so the encoder and its cache are reused.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = TextEncoder(worker_state["definition"], method)
        return worker_state["encoder"]

    return get_encoder
