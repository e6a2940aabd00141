"""Token counting with vectorized byte-pair encoding (BPE).

All pre-tokens in a batch are stored in one ragged array of symbols. In each iteration, every pre-token merges all
occurrences of its own lowest-ranked pair. Those with no merges left drop out; their remaining symbols are the tokens.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from ledeline.llm.arrays import RaggedArray, lengths_to_bounds, drop_overlapping_pairs
from ledeline.llm.encoding import (
    ENCODING_BATCH_BYTES,
    supports_chunking,
    broadcast_encoder,
)
from ledeline.llm.words import batched_text_udf

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def _check_byte_level(config: dict) -> None:
    model = config["model"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, _MODEL_OPTIONS))
    )
    if not (
        is_plain_bpe
        and supports_chunking(config)
        and config["pre_tokenizer"]["type"] == "ByteLevel"
    ):
        raise ValueError("Array merging needs a plain byte-level BPE tokenizer.")


class VectorizedBPE:
    """Byte-level BPE encoder, vectorized over a batch of strings."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocabulary = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._no_rank = len(merges)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int64
        )
        self._pairs, self._ranks = np.unique(
            [*pairs, np.iinfo(np.int64).max], return_index=True
        )

        alphabet = ByteLevel.alphabet()
        self._letter_ids = np.zeros(max(map(ord, alphabet)) + 1, np.int64)
        self._letter_ids[[*map(ord, alphabet)]] = [
            vocabulary[char] for char in alphabet
        ]
        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def __call__(self, strings: list[str]) -> RaggedArray:
        """Return the token ids of each string."""
        symbols, bounds = self._pre_tokens(strings)
        tokens = self.merge(symbols)
        return RaggedArray(tokens.values.astype("<u4"), tokens.bounds[bounds])

    def _pre_tokens(self, strings: list[str]) -> tuple[RaggedArray, list[int]]:
        """Return the pre-tokens (one symbol per byte, or one per added token) and each string's offset into them."""
        pre_tokens, added_token_ids, bounds = [], {}, [0]
        for string in strings:
            for segment in self._around_added.split(string):
                if segment in self._added:
                    added_token_ids[len(pre_tokens)] = self._added[segment]
                    pre_tokens.append("?")
                else:
                    pre_tokens += [
                        pre_token
                        for pre_token, _ in self._splitter.pre_tokenize_str(segment)
                    ]
            bounds.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        symbols = RaggedArray(
            self._letter_ids[code_points], lengths_to_bounds([*map(len, pre_tokens)])
        )
        symbols.values[symbols.bounds[[*added_token_ids]]] = [*added_token_ids.values()]
        return symbols, bounds

    def _pair_ranks(self, symbols: RaggedArray) -> np.ndarray:
        """Return the merge rank of the pair starting at each symbol."""
        pairs = symbols.values << 32 | np.roll(symbols.values, -1)
        indices = np.searchsorted(self._pairs, pairs)
        ranks = np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )
        ranks[symbols.bounds[1:] - 1] = self._no_rank
        return ranks

    def merge(self, symbols: RaggedArray) -> RaggedArray:
        """Apply BPE merges to non-empty symbol sequences until no mergeable pair remains."""
        active_rows = np.arange(symbols.n_rows)
        finished_tokens = [symbols.take(active_rows[:0])]
        finished_rows = [active_rows[:0]]
        while len(active_rows):
            ranks = self._pair_ranks(symbols)
            lengths = symbols.lengths
            min_ranks = np.minimum.reduceat(ranks, symbols.bounds[:-1])
            can_merge = min_ranks < self._no_rank
            finished_tokens.append(symbols.take(np.flatnonzero(~can_merge)))
            finished_rows.append(active_rows[~can_merge])

            keep_mask = np.repeat(can_merge, lengths)
            positions = drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols.values[positions] = self._merged[ranks[positions]]
            keep_mask[positions + 1] = False
            remaining = symbols.where(keep_mask)
            symbols = RaggedArray(
                remaining.values, lengths_to_bounds(remaining.lengths[can_merge])
            )
            active_rows = active_rows[can_merge]
        return RaggedArray.concatenate(finished_tokens).take(
            np.argsort(np.concatenate(finished_rows))
        )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for each untruncated ``text``.

    Counts match the tokenizers library for a byte-level BPE file: no special tokens are added, and a special token
    that appears in a text counts as one token. No shuffle is required.

    A null text is treated as empty. Each row is counted independently, including duplicate rows and regardless of
    its other columns. Existing columns with the three output names are overwritten and all others are preserved.
    """
    _check_byte_level(json.loads(Path(tokenizer_path).read_text(encoding="utf-8")))
    get_encoder = broadcast_encoder(
        documents.sparkSession, tokenizer_path, VectorizedBPE
    )
    count_udf = batched_text_udf(
        lambda texts: pa.array(get_encoder().count(texts)), "long", ENCODING_BATCH_BYTES
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    counts_df = documents.withColumns(
        {"n_bytes": n_bytes, "n_tokens": count_udf("text")}
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
