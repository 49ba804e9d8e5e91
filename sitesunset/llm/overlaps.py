"""Exact n-gram matching to locate verbatim overlaps between texts and items."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from sitesunset.llm.batches import Words, offsets, concat_ranges

_HIT_BATCH_SIZE = 2**19
_NGRAM_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _Postings:
    """Index of (item, key) entries, ordered by item."""

    def __init__(self, items: np.ndarray, keys: np.ndarray):
        unique_keys, self._terms = np.unique(keys, return_inverse=True)
        self._keys = pd.Index(unique_keys)
        self._item_starts = np.searchsorted(items, items)

    def hits(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of entry indices paired with each position of the entry's key in `keys`.

        Hits are ordered by entry, then by position. An item is never split across batches.
        """
        terms = self._keys.get_indexer(keys)
        positions = np.flatnonzero(terms >= 0)
        positions = positions[np.argsort(terms[positions], kind="stable")]
        counts = np.bincount(terms[positions], minlength=len(self._keys))
        hit_starts = offsets(counts)[self._terms]
        counts = counts[self._terms]
        batch_ids = offsets(counts)[self._item_starts] // _HIT_BATCH_SIZE
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(counts)]
        ):
            batch = np.arange(start, stop)
            if counts[batch].any():
                yield np.repeat(batch, counts[batch]), positions[
                    concat_ranges(hit_starts[batch], counts[batch])
                ]


class NgramMatcher:
    """Finds the items' `ngram_size`-word n-grams in texts. Shorter items must match in full."""

    def __init__(self, items: Words, ngram_size: int):
        sizes = np.minimum(items.counts, ngram_size)
        self._indexes = []
        for n in np.unique(sizes[sizes > 0]):
            ngrams = pd.DataFrame(
                dict(zip(("item", "start", "key"), _hash_ngrams(items, n)))
            )
            ngrams = ngrams[sizes[ngrams["item"]] == n].drop_duplicates(["item", "key"])
            item_ids, starts, keys = (ngrams[name].to_numpy() for name in ngrams)
            self._indexes.append((n, item_ids, starts, _Postings(item_ids, keys)))

    def find(self, texts: Words) -> Iterator[list[int]]:
        """Yield the text index, item index and implied item start offset (in words) of each match."""
        for n, item_ids, item_starts, postings in self._indexes:
            text_ids, starts, keys = _hash_ngrams(texts, n)
            for entries, positions in postings.hits(keys):
                matches = (
                    text_ids[positions],
                    item_ids[entries],
                    starts[positions] - item_starts[entries],
                )
                yield from np.unique(np.column_stack(matches), axis=0).tolist()


def _hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and hash of every word n-gram within each text."""
    counts = np.maximum(words.counts - n + 1, 0)
    hashes = words.hashes
    for shift in range(1, n):
        hashes = hashes[:-1] * _NGRAM_HASH_MULTIPLIER + words.hashes[shift:]
    text_ids = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(words.bounds[:-1], counts)
    return text_ids, positions - words.bounds[text_ids], hashes[positions]
