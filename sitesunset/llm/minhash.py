"""Shingle sets, MinHash signatures, and near-duplicate search within a single task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import comb

import numpy as np

from sitesunset.llm.batches import (
    Texts,
    Words,
    offsets,
    concat_ranges,
    splitmix64,
    tokenize_whitespace,
)


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for MinHash near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least `percent`
    percent. The false negative probability is at most `miss_chance` for a pair exactly at that
    threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 64
    miss_chance: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The minimum number of equal signature coordinates for a candidate pair.

        The collision count is binomial, and this threshold cuts off its lower tail.
        """
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_chance for probability in cdf))

    @property
    def prefix_length(self) -> int:
        """The prefix filter length.

        A pair that reaches `min_collisions` has a collision in any subset of this many coordinates.
        """
        return self.coordinates - self.min_collisions + 1

    def shingle_sets(self, texts: Texts) -> Words:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = tokenize_whitespace(texts)
        remaining = np.repeat(words.bounds[1:], words.counts) - np.arange(
            len(words.hashes)
        )
        shingles = np.zeros_like(words.hashes)
        for shift in range(self.shingle_words):
            shingles = splitmix64(
                shingles + np.roll(words.hashes, -shift) * (remaining > shift)
            )
        sets = []
        for start, stop in pairwise(words.bounds.tolist()):
            hashes = np.sort(
                shingles[start:stop][: max(stop - start - self.shingle_words + 1, 1)]
            )
            sets.append(
                np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            )
        return Words(np.concatenate(sets), offsets([len(hashes) for hashes in sets]))

    def signatures(self, sets: Words) -> np.ndarray:
        """Return one signature row per set. Each entry hashes a coordinate with its min-hash."""
        seeds = splitmix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64)
        ) | np.uint64(1)
        nonempty = sets.counts > 0
        starts = sets.bounds[:-1][nonempty]
        minima = np.zeros((len(nonempty), self.coordinates), np.uint64)
        minima[nonempty] = np.transpose(
            [np.minimum.reduceat(sets.hashes * s, starts) for s in seeds]
        )
        return splitmix64(minima + seeds).view(np.int64)

    def similar(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= self.percent * (summed_sizes - overlaps)

    def spanning_links(
        self,
        texts: Texts,
        is_probe: np.ndarray,
        is_indexed: np.ndarray,
        components: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the similarity links from probe texts to indexed texts.

        Texts with the same label in `components` are already connected. Connected pairs are not
        compared, so there are fewer links than texts. Every text must contain at least one word.
        """
        sets = self.shingle_sets(texts)
        starts, sizes = sets.bounds[:-1], sets.counts
        _, shingle_ids, doc_freqs = np.unique(
            sets.hashes, return_inverse=True, return_counts=True
        )
        n_shared = np.add.reduceat(doc_freqs[shingle_ids] > 1, starts)
        index = PostingLists(self.signatures(sets), is_indexed, self.min_collisions)
        components = components.copy()
        pending = is_indexed.copy()
        in_probe = np.zeros(len(doc_freqs), bool)
        for probe in np.flatnonzero(is_probe):
            pending[probe] = False
            can_match = self.similar(
                np.minimum(n_shared, n_shared[probe]), sizes + sizes[probe]
            )
            candidates = index.matches(
                probe, pending & can_match & (components != components[probe])
            )
            if not len(candidates):
                continue
            probe_shingles = shingle_ids[starts[probe] : starts[probe] + sizes[probe]]
            in_probe[probe_shingles] = True
            hits = in_probe[
                shingle_ids[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            in_probe[probe_shingles] = False
            overlaps = np.add.reduceat(hits, offsets(sizes[candidates])[:-1])
            matches = candidates[
                self.similar(overlaps, sizes[candidates] + sizes[probe])
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from ((probe, neighbor) for neighbor in matches[first_indices])


class PostingLists:
    """Inverted index from each (coordinate, value) pair to the sorted ids of the indexed texts.

    Collisions are counted as in DivideSkip (Li, Lu and Lu, ICDE 2008): a probe's shortest lists
    (its prefix) are merged in full, and the longer lists are binary-searched only for the
    candidates found in the prefix.
    """

    def __init__(
        self, signatures: np.ndarray, is_indexed: np.ndarray, min_collisions: int
    ):
        keys, list_ids = np.unique(signatures, return_inverse=True)
        self._size = len(signatures)
        self._min_collisions = min_collisions
        self._lists = list_ids.reshape(signatures.shape)
        entries = (
            self._lists[is_indexed] * self._size + np.flatnonzero(is_indexed)[:, None]
        )
        self._entries = np.sort(entries, axis=None)
        self._starts = np.searchsorted(
            self._entries, np.arange(len(keys) + 1) * self._size
        )
        self._lengths = np.diff(self._starts)

    def matches(self, probe: int, mask: np.ndarray) -> np.ndarray:
        """Return the texts in `mask` that have at least `min_collisions` collisions with `probe`."""
        if not mask.any():
            return np.flatnonzero(mask)
        list_ids = self._lists[probe][np.argsort(self._lengths[self._lists[probe]])]
        prefix, suffix = np.split(list_ids, [len(list_ids) - self._min_collisions + 1])
        merged = (
            self._entries[concat_ranges(self._starts[prefix], self._lengths[prefix])]
            % self._size
        )
        collisions = np.bincount(merged, minlength=self._size)
        candidates = np.flatnonzero(mask & (collisions > 0))
        targets = suffix[:, None] * self._size + candidates
        found = self._entries.take(np.searchsorted(self._entries, targets), mode="clip")
        return candidates[
            collisions[candidates] + (found == targets).sum(axis=0)
            >= self._min_collisions
        ]
