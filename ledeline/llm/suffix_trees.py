"""The two layers of a word-level, prefix-partitioned suffix tree (after Mansour, Allam, Skiadopoulos and Kalnis, 2011).

The top layer is a set of variable-length prefixes, each just long enough for its suffixes to fit in memory. The
subtrees below are built top-down, one group at a time, and only as deep as the minimum repeat length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from ledeline.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    run_bounds,
    mix64,
    sort_with_indices,
)

PREFIX_SLOTS = 1 << 24


class PrefixPartition(NamedTuple):
    """A partitioning of suffixes by variable-length prefix.

    ``crowded[d]`` holds the hash slots of the ``d + 1``-word prefixes that are oversized (have too many suffixes).
    There are ``PREFIX_SLOTS`` slots regardless of corpus size. A prefix whose slot collides with an oversized one is
    extended unnecessarily, which is harmless.
    """

    crowded: tuple[np.ndarray, ...] = ()

    @staticmethod
    def slots(prefix_hashes: np.ndarray) -> np.ndarray:
        """Map each prefix hash to its slot."""
        return (prefix_hashes >> np.uint64(32)).astype(np.int32) & (PREFIX_SLOTS - 1)

    def prefixes(
        self, words: np.ndarray, suffixes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest prefix that is not oversized, capped at ``depth`` words.

        Also returns the indices of the suffixes whose prefix is oversized at every length counted so far.
        """
        hashes = mix64(words[suffixes])
        active = np.arange(len(suffixes))
        for length, oversized_slots in enumerate(self.crowded, 1):
            slots = self.slots(hashes[active])
            active = active[
                oversized_slots.take(
                    np.searchsorted(oversized_slots, slots), mode="clip"
                )
                == slots
            ]
            if length < depth:
                hashes[active] = mix64(
                    hashes[active] * GOLDEN_GAMMA + words[suffixes[active] + length]
                )
        return hashes, active


def find_nodes_at_depth(
    words: np.ndarray, suffixes: np.ndarray, depth: int
) -> RaggedArray:
    """Build the tree of the given suffixes of ``words`` to ``depth`` words. Each must be at least that long.

    At every level each node splits its suffixes by their next word, and singletons become leaves. For each of the
    highest internal nodes at or below ``depth``, returns the indices into ``suffixes`` of the leaves under it.
    """
    symbols, vocabulary = pd.factorize(words)
    nodes = RaggedArray(np.arange(len(suffixes)), lengths_to_bounds([len(suffixes)]))
    for level in range(depth):
        edges, order = sort_with_indices(
            nodes.owners() * len(vocabulary) + symbols[suffixes[nodes.values] + level]
        )
        sizes = np.diff(run_bounds(edges))
        nodes = RaggedArray(
            nodes.values[order.compress(np.repeat(sizes > 1, sizes))],
            lengths_to_bounds(sizes[sizes > 1]),
        )
    return nodes


def find_duplicate_suffixes(nodes: RaggedArray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes that share a node with a suffix from a document with a smaller id."""
    node_doc_ids = RaggedArray(doc_ids[nodes.values], nodes.bounds)
    return nodes.values[
        node_doc_ids.values > np.repeat(node_doc_ids.reduce(np.minimum), nodes.lengths)
    ]
