"""Re-Pair grammar compression (Larsson and Moffat, 1999) of token ids, with random-access decoding.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol. An occurrence that is more frequent
than both pairs it overlaps would be replaced before them, so all such occurrences are replaced in a single pass.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledeline.llm.arrays import lengths_to_bounds, drop_overlapping_pairs

# Storing a rule costs three symbols (left, right and length), so it only saves space with four or more uses.
MIN_USES = 4

SAMPLE_STEP = 256
_SLOT_BITS = 17


class Grammar(NamedTuple):
    """A grammar-compressed stream of token ids.

    Symbol ``s`` is either the token id ``terminals[s]`` or the rule ``left[r] right[r]``, where
    ``r = s - len(terminals)``. ``lengths`` holds each symbol's expanded length, ``sequence`` is the compressed
    stream, and ``samples`` holds the decoded offset of every ``SAMPLE_STEP``-th symbol in that stream.
    """

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    samples: np.ndarray

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols that overlap the range."""
        ids = np.empty(stop - start, "<u4")
        if start == stop:
            return ids
        first, last = np.searchsorted(self.samples, [start, stop - 1], "right")
        symbols = self.sequence[(first - 1) * SAMPLE_STEP : last * SAMPLE_STEP].astype(
            np.int64
        )
        bounds = lengths_to_bounds(self.lengths[symbols]) + (
            int(self.samples[first - 1]) - start
        )
        if bounds[0] > 0 or bounds[-1] < len(ids):
            raise IndexError(f"The ids {start} to {stop} are not all in this grammar.")
        offsets = bounds[:-1]
        needs_trimming = bounds[0] < 0 or bounds[-1] > len(ids)
        while len(symbols):
            if needs_trimming:
                overlaps = (offsets < len(ids)) & (offsets + self.lengths[symbols] > 0)
                symbols = symbols[overlaps]
                offsets = offsets[overlaps]
            is_rule = symbols >= len(self.terminals)
            terminal_idx = np.flatnonzero(~is_rule)
            nonterminal_idx = np.flatnonzero(is_rule)
            ids[offsets[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            rules = symbols[nonterminal_idx] - len(self.terminals)
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.int64
            )
            offsets = np.concatenate(
                [offsets, offsets + self.lengths[symbols[: len(rules)]]]
            )
        return ids


def _select_pairs(
    symbols: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offsets to replace in one pass, the new rule index for each, and each rule's symbol pair.

    Pairs are counted in a hash table. On a collision, only one pair per slot is selected and the others are deferred
    to the next pass, which uses a new hash function.
    """
    bits = min(len(symbols).bit_length() + 6, _SLOT_BITS)
    a, b = rng.integers(1 << 32, size=2, dtype=np.uint32) | np.uint32(1)
    slots = ((symbols[:-1] * a + symbols[1:] * b) >> np.uint32(32 - bits)).astype(
        np.int64
    )
    # Break ties on the slot's low bits so that every copy of a passage is paired the same way.
    counts = np.arange(1 << bits, dtype=np.int32) & 0xF
    np.add.at(counts, slots, np.int32(1 << 4))
    priority = counts.take(slots)
    is_candidate = priority >= MIN_USES << 4
    is_candidate[1:] &= priority[1:] >= priority[:-1]
    is_candidate[:-1] &= priority[:-1] >= priority[1:]
    offsets = drop_overlapping_pairs(np.flatnonzero(is_candidate))
    slots = slots.take(offsets)

    pairs = (
        np.stack([symbols.take(offsets), symbols[1:].take(offsets)], axis=1)
        .view(np.uint64)
        .ravel()
    )
    table = np.empty(len(counts), np.uint64)
    table[slots] = pairs
    matches = np.flatnonzero(table.take(slots) == pairs)
    slots = slots.take(matches)
    rule_slots = np.flatnonzero(np.bincount(slots) >= MIN_USES)
    slot_to_rule = np.full(len(counts), -1, np.int32)
    slot_to_rule[rule_slots] = np.arange(len(rule_slots))
    rules = slot_to_rule.take(slots)
    selected = np.flatnonzero(rules >= 0)
    return (
        offsets.take(matches.take(selected)),
        rules.take(selected),
        table[rule_slots].view(np.uint32).reshape(-1, 2),
    )


def compress(ids: np.ndarray, min_gain: float = 0.02) -> Grammar:
    """Compress token ids into a grammar, stopping once a pass saves at most a ``min_gain`` fraction of the symbols."""
    is_used = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_used)
    symbols = (np.cumsum(is_used, dtype=np.uint32) - 1).take(ids)
    left = symbols[:0]
    right = symbols[:0]
    lengths = np.ones(len(terminals), np.int64)
    rng = np.random.default_rng(0)
    while len(symbols) >= 2 * MIN_USES:
        offsets, rules, pairs = _select_pairs(symbols, rng)
        symbols[offsets] = rules + len(lengths)
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[1:][offsets] = False
        symbols = symbols.compress(keep_mask)
        new_left, new_right = pairs.T
        left = np.concatenate([left, new_left])
        right = np.concatenate([right, new_right])
        lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])
        if len(offsets) <= min_gain * len(symbols):
            break
    return Grammar(
        terminals,
        left,
        right,
        lengths,
        symbols,
        lengths_to_bounds(lengths[symbols])[:-1:SAMPLE_STEP],
    )
