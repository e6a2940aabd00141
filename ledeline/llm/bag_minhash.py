"""BagMinHash (Ertl, 2018): signatures whose per-slot match rate estimates the weighted Jaccard similarity of two bags.

A bag is the multiset of a text's word shingles, weighted by count. Each unit of a shingle's weight is a Poisson process
of rate 1 whose points are assigned to random signature slots, and each slot keeps its earliest point. Units are grouped
into levels, (0, 1], (1, 2], (2, 4], (4, 8] and so on, with one process per level whose points are distributed among
its units. A weight of w therefore needs log w processes, each of which stops once it exceeds the signature's maximum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledeline.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    mix64,
)
from ledeline.llm.words import Words, text_batch_slices, window_hashes

# A batch has at most 4,096 texts, so the text index and the shingle hash fit into one sort key.
_SHINGLE_BITS = np.uint64(52)
_POINTS_PER_STEP = 40_000
_SHINGLES_PER_PRODUCT = 2048


def _batch_shingle_bags(texts: pa.Array, width: int) -> RaggedArray:
    words = Words(texts)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    counts = np.maximum(words.counts - width + 1, 1)
    shingles = window_hashes(padded, width)[
        concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), counts)
    ]
    row_prefixes = (
        np.repeat(np.arange(len(texts), dtype=np.uint64), counts) << _SHINGLE_BITS
    )
    return RaggedArray(
        np.sort(row_prefixes | shingles >> (np.uint64(64) - _SHINGLE_BITS))
        ^ row_prefixes,
        lengths_to_bounds(counts),
    )


def shingle_bags(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Return each text's sorted shingle hashes, including duplicates. Short or empty texts produce one shingle."""
    return RaggedArray.concatenate(
        [_batch_shingle_bags(texts[batch], width) for batch in text_batch_slices(texts)]
    )


def minhash_signatures(bags: RaggedArray, n_slots: int, seed: int = 0) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each bag. Bags must be sorted and non-empty."""
    bag_ids = bags.owners()
    shingle_bounds = run_bounds(bags.values, bag_ids)
    weights = np.diff(shingle_bounds)
    n_levels = np.frexp(weights - 1)[1] + 1
    shingle_indices = np.repeat(shingle_bounds[:-1], n_levels)
    levels = concat_ranges(0, n_levels)
    lower_bounds = 1 << levels >> 1
    rates = np.maximum(lower_bounds, 1)

    # Each point is assigned to a random unit in its level and accepted if the shingle's weight covers that unit.
    accept_probs = (np.repeat(weights, n_levels) - lower_bounds) / rates
    states = mix64(
        mix64(bags.values[shingle_indices] ^ np.uint64(seed)) + levels.view(np.uint64)
    )
    bag_ids, times = bag_ids[shingle_indices], np.zeros(len(states))
    signatures = np.full((bags.n_rows, n_slots), np.inf)
    while len(states):
        n_points = 1 + min(_POINTS_PER_STEP // len(states), n_slots)
        counters = (
            states + GOLDEN_GAMMA * np.arange(1, n_points + 1, dtype=np.uint64)[:, None]
        )
        draws = mix64(counters)
        points = (
            np.log(((draws >> np.uint64(24)).view(np.int64) + 1) * 0.5**40) / -rates
        )
        points[0] += times
        np.cumsum(points, axis=0, out=points)
        states, times = counters[-1], points[-1].copy()

        partial = np.flatnonzero(accept_probs < 1)
        points[:, partial] = np.where(
            mix64(draws[:, partial]) * 0.5**64 < accept_probs[partial],
            points[:, partial],
            np.inf,
        )
        slots = bag_ids * n_slots + ((draws.view(np.int64) & 0xFFFFFF) * n_slots >> 24)
        np.minimum.at(signatures.reshape(-1), slots.ravel(), points.ravel())
        active = np.flatnonzero(times < signatures.max(axis=1).take(bag_ids))
        states, times, bag_ids, rates, accept_probs = (
            column.take(active)
            for column in (states, times, bag_ids, rates, accept_probs)
        )
    return signatures.astype(np.float32).view(np.uint32)


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit hash for each LSH band of each signature."""
    hashes = np.arange(1, n_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        hashes = mix64(hashes + values)
    return hashes


def pairwise_weighted_jaccard(
    bags: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between each bag in ``left`` and every other bag in ``right``.

    Numbering each shingle's occurrences turns bags into sets, whose intersection sizes are a product of indicator
    matrices. Only items shared by at least two bags, one of them in ``left``, need a column, so the result is not
    valid for a bag compared with itself.
    """
    bag_ids = bags.owners()
    items = bags.values + GOLDEN_GAMMA * concat_ranges(
        0, np.diff(run_bounds(bags.values, bag_ids))
    ).view(np.uint64)
    order = np.argsort(items)
    postings = RaggedArray(bag_ids[order], run_bounds(items[order]))
    left_counts = RaggedArray(
        np.bincount(left, minlength=bags.n_rows)[postings.values], postings.bounds
    ).reduce()
    shared = np.flatnonzero((postings.lengths > 1) & (left_counts > 0))
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(shared), _SHINGLES_PER_PRODUCT):
        columns = postings.take(shared[start : start + _SHINGLES_PER_PRODUCT])
        indicators = np.zeros((bags.n_rows, columns.n_rows), np.float32)
        indicators[columns.values, columns.owners()] = 1
        intersections += indicators[left] @ indicators[right].T
    return intersections / (
        bags.lengths[left, None] + bags.lengths[right] - intersections
    )
