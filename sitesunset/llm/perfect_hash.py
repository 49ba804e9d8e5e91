"""A minimal perfect hash of 64-bit keys, as a cascade of bit arrays (Limasset et al., 2017).

Each level hashes the remaining keys into a bit array and sets the bits that have no collision.
A key's slot is the rank of its bit (the number of set bits before it), so n keys map to exactly
the slots 0 to n - 1.
"""

from __future__ import annotations

import numpy as np

from sitesunset.llm.batches import offsets, splitmix64

# Bits per remaining key at each level. This gives about 3.3 bits per key across all levels.
_BITS_PER_KEY = 2
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class PerfectHash:
    """A minimal perfect hash table.

    `words` holds the concatenated bit arrays, `levels` the number of 64-bit words per level, and
    `keys` the keys in slot order.
    """

    def __init__(self, words: np.ndarray, levels: np.ndarray, keys: np.ndarray):
        self.words = words
        self.levels = levels
        self.keys = keys
        self._bits = words.view(np.uint64)
        self._bits_before = offsets(np.bitwise_count(self._bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash of the distinct `keys`. Order and duplicates do not affect the result."""
        remaining = keys = np.unique(keys)
        levels = []
        while len(remaining):
            n_bits = 64 * (_BITS_PER_KEY * len(remaining) // 64 + 1)
            positions = _bit_positions(remaining, len(levels), n_bits)
            collision_free = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<i8"))
            remaining = remaining[~collision_free[positions]]
        level_sizes = np.array([len(words) for words in levels], np.int64)
        table = cls(
            np.concatenate([keys[:0], *levels]), level_sizes, np.empty_like(keys)
        )
        table.keys[table._unverified_slots(keys)] = keys
        return table

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 if the key is not in the table."""
        slots = self._unverified_slots(keys)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[self.keys[slots[hits]] != keys[hits]]] = -1
        return slots

    def _unverified_slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        remaining = np.arange(len(keys))
        for level, (word_offset, n_words) in enumerate(
            zip(offsets(self.levels), self.levels)
        ):
            if not len(remaining):
                break
            positions = _bit_positions(keys[remaining], level, 64 * int(n_words))
            word_idx = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).view(np.uint64)
            words = self._bits[word_idx]
            is_set = words & mask != 0
            rank = self._bits_before[word_idx] + np.bitwise_count(
                words & (mask - np.uint64(1))
            )
            slots[remaining[is_set]] = rank[is_set]
            remaining = remaining[~is_set]
        return slots


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    seed = np.uint64((level + 1) * _GOLDEN_RATIO % 2**64)
    return (splitmix64(keys.view(np.uint64) + seed) % np.uint64(n_bits)).view(np.int64)
