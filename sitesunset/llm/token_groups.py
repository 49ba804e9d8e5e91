"""Task-local token alignment between two vocabularies, computed once per distinct word.

Both tokenizers split at the space before a word, so no token group crosses a word boundary. The
alignment of a text is therefore the concatenation of the alignments of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitesunset.llm.batches import Texts, offsets, concat_ranges
from sitesunset.llm.vocabularies import WHITESPACE_LEAD_BYTES, Vocabulary

CACHE_BYTES = 2**27
_WORDS_PER_CALL = 64
_SPACE = ord(" ")
_MAY_BE_BLANK = np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))
_MARKS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """Token links sorted by `word`. `pair` packs both ids into one integer; `times` is its count."""

    word: np.ndarray
    pair: np.ndarray
    times: np.ndarray


class AlignedWords:
    """Aligned token groups for a batch of words, built from A and B token `ids` and `token_sizes`.

    A word length of 0 marks a word that failed to round-trip through one of the tokenizers.
    """

    def __init__(
        self,
        word_lengths: np.ndarray,
        ids: list[np.ndarray],
        token_sizes: list[np.ndarray],
    ):
        token_ends = [sizes.cumsum() for sizes in token_sizes]
        group_ends = np.intersect1d(*token_ends, assume_unique=True)
        self.spelt = word_lengths > 0
        self._ids = ids
        self._groups = [np.searchsorted(group_ends, ends) for ends in token_ends]
        self._words = np.searchsorted(word_lengths.cumsum(), group_ends)

    def counts(self) -> dict[str, np.ndarray]:
        """Return the token counts (`n_a`, `n_b`) and group count (`n_groups`) of each word."""
        word_indices = [*(self._words[groups] for groups in self._groups), self._words]
        totals = (
            np.bincount(indices, minlength=len(self.spelt)) for indices in word_indices
        )
        return dict(zip(("n_a", "n_b", "n_groups"), totals))

    def links(self, b_vocab_size: int) -> TokenLinks:
        """Pair the distinct A and B ids in each group, so repeated characters yield few links."""
        (a_group, a, a_counts), (b_group, b, b_counts) = map(
            _count_ids_per_group, self._groups, self._ids
        )
        b_group_sizes = np.bincount(b_group)
        left = np.repeat(np.arange(len(a)), b_group_sizes[a_group])
        right = concat_ranges(offsets(b_group_sizes)[a_group], b_group_sizes[a_group])
        pairs = a[left] * b_vocab_size + b[right]
        pair_counts = a_counts[left] * b_counts[right]
        return TokenLinks(self._words[a_group[left]], pairs, pair_counts)

    def listing(self) -> pa.Array:
        """Format the token groups of each word as `a1,a2|b1;a3|b2,b3`."""
        side_keys = np.concatenate([2 * self._groups[0], 2 * self._groups[1] + 1])
        order = np.argsort(side_keys, kind="stable")
        side_keys = side_keys[order]
        ids = pa.array(np.concatenate(self._ids)[order]).cast(pa.string())
        words = self._words[side_keys // 2]
        separators = np.where(np.diff(side_keys, append=-1) == 0, 0, 1 + side_keys % 2)
        separators[np.diff(words, append=-1) != 0] = _MARKS.index("")
        delimited_ids = pc.binary_join_element_wise(
            ids, pa.array(_MARKS).take(separators), ""
        )
        return pc.binary_join(self.per_word(words, delimited_ids), "")

    def per_word(self, words: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
        """Group `values` into one list per word. They must be sorted by their index in `words`."""
        lengths = np.bincount(words, minlength=len(self.spelt))
        return pa.ListArray.from_arrays(offsets(lengths), values)


class WordCache:
    """Task-local cache of the `describe` result for each word, limited to about `CACHE_BYTES`."""

    def __init__(
        self, a: Vocabulary, b: Vocabulary, describe: Callable[[AlignedWords], dict]
    ):
        self._vocabularies = (a, b)
        self._encoders = (a.load(), b.load())
        self._sizes = [
            np.array([len(token) for token in vocab.token_bytes]) for vocab in (a, b)
        ]
        self._describe = describe
        self._known = self._nothing = self._learn(pa.array([], pa.large_binary()))

    def look_up(self, texts: Texts) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the `describe` result for each word in `texts`, and the word count of each text.

        A text yields no words if it is empty, or if any part fails to round-trip through a tokenizer.
        """
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._nothing
        words, text_indices = split_words(texts)
        encoded = words.dictionary_encode()
        distinct, positions = encoded.dictionary, np.full(len(encoded.dictionary), -1)
        # Build the hash table from the batch's words, since the cache is much larger.
        matches = pc.index_in(self._known["word"], distinct)
        hits = self._known.filter(matches.is_valid())
        positions[matches.drop_null().to_numpy()] = np.arange(len(hits))
        misses = self._learn(distinct.filter(positions < 0))
        positions[positions < 0] = len(hits) + np.arange(len(misses))
        self._known = pa.concat_tables([self._known, misses])
        entries, positions = (
            pa.concat_tables([hits, misses]),
            positions[encoded.indices.to_numpy()],
        )
        in_valid_text = ~np.isin(
            text_indices, text_indices[~entries["spelt"].to_numpy()[positions]]
        )
        results = entries.drop_columns(["word", "spelt"])
        columns = [
            column.combine_chunks().take(positions[in_valid_text])
            for column in results.columns
        ]
        n_words = np.bincount(text_indices[in_valid_text], minlength=len(texts))
        return pa.record_batch(columns, results.schema), n_words

    def _learn(self, words: pa.Array) -> pa.Table:
        encoded = [([], [], []), *self._encode(list(_batch_words(words.to_pylist())))]
        lengths, *ids = (
            np.fromiter(chain(*column), np.int64) for column in zip(*encoded)
        )
        aligned = AlignedWords(
            lengths,
            ids,
            [sizes[token_ids] for sizes, token_ids in zip(self._sizes, ids)],
        )
        return pa.table(
            {"word": words, "spelt": aligned.spelt, **self._describe(aligned)}
        )

    def _encode(self, batches: list[list[bytes]]) -> Iterator[tuple[list[int], ...]]:
        """Yield the word lengths of each batch and its token ids in both vocabularies."""
        a, b = self._vocabularies
        joined = [b"".join(batch) for batch in batches]
        texts = [text.decode(errors="replace") for text in joined]
        for batch, text, a_ids, b_ids in zip(
            batches, joined, *(encode(texts) for encode in self._encoders)
        ):
            if a.spell(a_ids) == text == b.spell(b_ids):
                yield list(map(len, batch)), a_ids, b_ids
            elif len(batch) > 1:
                yield from self._encode([[word] for word in batch])
            else:
                yield [0], [], []


def split_words(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words that keep their leading space, and return each word's text index.

    Each non-empty text is prefixed with a space. Whitespace other than a single space before a word
    stays inside a word, because its encoding may depend on what follows.
    """
    prefixed = [b" " + text if text else b"" for text in texts]
    joined = b"".join(prefixed)
    text_offsets = offsets([len(text) for text in prefixed])
    data = np.frombuffer(joined, np.uint8)
    spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
    is_boundary = np.zeros(len(joined) + 1, bool)
    is_boundary[
        spaces[(data[spaces - 1] != _SPACE) & ~_MAY_BE_BLANK[data[spaces + 1]]]
    ] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(word_offsets, text_offsets))
    )
    return (
        pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers),
        text_indices,
    )


def _batch_words(words: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Batch words for one encoder call each, preserving the boundaries found by `split_words`."""
    batch = []
    for word in words:
        would_merge = batch and (
            batch[-1][-1] == _SPACE or word[1] in WHITESPACE_LEAD_BYTES
        )
        if would_merge or len(batch) == _WORDS_PER_CALL:
            yield batch
            batch = []
        batch.append(word)
    if batch:
        yield batch


def _count_ids_per_group(
    groups: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 2**32 - 1, counts
