"""TF-IDF passage vectors over a benchmark vocabulary, reduced to a latent space by randomized SVD."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitesunset.execution import materialize, short_lived_intermediates
from sitesunset.llm.batches import (
    Batches,
    Words,
    offsets,
    tokenize_alphanumeric,
    concat_ranges,
    iter_text_chunks,
    total,
)

STRIDE = 16
# Short items are matched against shorter windows. Each stride must divide the next.
STRIDES = (4, 8, STRIDE)
_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_SLAB_SIZE = 128
_VECTOR_BATCH_SIZE = 2**10
_PASSAGE_BATCH_SIZE = 2**13
_PASSAGES_PER_TASK = 2**20


class Windows(NamedTuple):
    """Sliding windows of `2 * stride` words. `length` is the L2 norm of each latent vector."""

    stride: int
    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    direction: np.ndarray

    def where(self, selection: np.ndarray | slice) -> Windows:
        return Windows(self.stride, *(column[selection] for column in self[1:]))

    def covering(self, text_id: int, start: int, stop: int) -> Windows:
        """Return the windows of text `text_id` that overlap the word range [`start`, `stop`)."""
        first, end = np.searchsorted(self.owner, [text_id, text_id + 1])
        n_skipped = min(max(start // self.stride - 1, 0), end - first - 1)
        return self.where(
            slice(first + n_skipped, min(first - (-stop // self.stride), end))
        )


class Passages(NamedTuple):
    """Texts split into rows of `STRIDE` terms. Passages span two consecutive rows, so they overlap.

    A term is a word's vocabulary index; -1 marks out-of-vocabulary words and padding.
    """

    rows: np.ndarray
    first_row: np.ndarray
    owner: np.ndarray
    first_words: np.ndarray
    n_words: np.ndarray

    @classmethod
    def cut(cls, terms: np.ndarray, words: Words) -> Passages:
        n_rows = np.maximum(-(-words.counts // STRIDE), 2)
        bounds = offsets(n_rows)
        rows = np.full(bounds[-1] * STRIDE, -1, np.int32)
        rows[concat_ranges(bounds[:-1] * STRIDE, words.counts)] = terms
        first_row = concat_ranges(bounds[:-1], n_rows - 1)
        text_ids = np.repeat(np.arange(len(n_rows)), n_rows - 1)
        return cls(
            rows.reshape(-1, STRIDE),
            first_row,
            text_ids,
            bounds[:-1] * STRIDE,
            words.counts,
        )

    @property
    def terms(self) -> np.ndarray:
        return np.hstack([self.rows[self.first_row], self.rows[self.first_row + 1]])

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared norm of each passage's TF-IDF vector. `idf[-1]` must be zero."""
        terms = np.sort(self.terms)
        run_starts = np.flatnonzero(np.diff(terms, prepend=np.int32(-2)) > 0)
        tfidf = np.diff(run_starts, append=terms.size) * idf[terms.ravel()[run_starts]]
        return np.bincount(run_starts // terms.shape[1], tfidf**2)

    def windows(self, vectors: np.ndarray, strides: Sequence[int]) -> Iterator[Windows]:
        """Yield the texts' windows in the latent space for each stride. `strides` must be ascending."""
        half_sums = self._sums(vectors, strides[0])
        for prev_stride, stride in zip([strides[0], *strides], strides):
            if stride > prev_stride:
                half_sums = half_sums.reshape(
                    -1, stride // prev_stride, half_sums.shape[1]
                ).sum(axis=1)
            counts = np.maximum(-(-self.n_words // stride) - 1, 1)
            text_ids = np.arange(len(counts)).repeat(counts)
            indices = concat_ranges(self.first_words // stride, counts)
            sums = half_sums[indices] + half_sums[indices + 1]
            norms = np.sqrt(np.vecdot(sums, sums) + np.float32(1e-12))
            sums /= norms[:, None]
            yield Windows(
                stride,
                text_ids,
                indices * stride - self.first_words[text_ids],
                norms,
                sums,
            )

    def _sums(self, vectors: np.ndarray, stride: int) -> np.ndarray:
        chunks = np.split(self.rows, range(_SLAB_SIZE, len(self.rows), _SLAB_SIZE))
        term_blocks = (chunk.reshape(-1, stride).T for chunk in chunks)
        return np.concatenate(
            [vectors.take(block, axis=0).sum(axis=0) for block in term_blocks]
        )


def compute_idf(texts: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Return each term's IDF over the passages of all `texts`, with a trailing 0 for term -1."""

    def count_doc_freqs(batches: Batches) -> Iterator[np.ndarray]:
        for _, chunk in iter_text_chunks(batches):
            words = tokenize_alphanumeric(chunk)
            terms = np.sort(
                Passages.cut(vocabulary.get_indexer(words.hashes), words).terms
            )
            distinct_terms = terms[np.diff(terms, prepend=np.int32(-1)) > 0]
            yield np.append(
                np.bincount(distinct_terms, minlength=len(vocabulary)), len(terms)
            )

    doc_freqs = total(texts.select("text"), count_doc_freqs, (len(vocabulary) + 1,))
    return np.append(np.log((doc_freqs[-1] + 2) / (doc_freqs[:-1] + 1)), 0)


def fit_latent_vectors(
    texts: DataFrame, vocabulary: pd.Index, idf: np.ndarray, rank: int
) -> np.ndarray:
    """Return IDF-weighted term vectors from the top right singular vectors of the passage matrix.

    `texts` must have `text` and `mass` columns. The matrix A has one row per passage: its TF-IDF
    vector, scaled so that its squared norm equals the text's `mass`. The texts are scanned once to
    materialize A as a DataFrame. Tasks then run a few power iterations, multiplying a thin random
    basis by A'A (Halko, Martinsson and Tropp, SIAM Review 2011).
    """
    vocab_size = len(vocabulary)
    n_components = min(rank + _OVERSAMPLING, vocab_size)
    row_dtype = np.dtype(
        [("terms", np.min_scalar_type(-vocab_size - 1), STRIDE), ("scale", np.float32)]
    )

    def apply_idf(basis: np.ndarray) -> np.ndarray:
        return (np.pad(basis, [(0, 1), (0, 0)]) * idf[:, None]).astype(np.float32)

    def sum_products(
        product_fn: Callable, basis: np.ndarray, n_output_rows: int
    ) -> np.ndarray:
        vectors = apply_idf(basis)

        def compute_products(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                rows = np.frombuffer(b"".join(batch["rows"].to_pylist()), row_dtype)
                for start in range(0, len(rows) - 1, _PASSAGE_BATCH_SIZE):
                    yield product_fn(
                        rows[start : start + _PASSAGE_BATCH_SIZE + 1], vectors
                    )

        return total(matrix, compute_products, (n_output_rows, n_components))

    basis = np.linalg.qr(
        np.random.default_rng(0).standard_normal((vocab_size, n_components))
    )[0]
    with short_lived_intermediates():
        matrix = _materialize_passages(texts, vocabulary, idf, row_dtype)
        for _ in range(_POWER_ITERATIONS):
            basis = np.linalg.qr(
                sum_products(_multiply_by_gram, basis, vocab_size) * idf[:-1, None]
            )[0]
        rotation = np.linalg.eigh(sum_products(_projected_gram, basis, n_components))[
            1
        ][:, ::-1]
    return apply_idf(basis @ rotation[:, :rank])


def _materialize_passages(
    texts: DataFrame, vocabulary: pd.Index, idf: np.ndarray, row_dtype: np.dtype
) -> DataFrame:
    """Materialize each text's term rows as a binary `rows` column, packed with `row_dtype`.

    A row's scale is the text's `mass` divided by the squared norm of the passage starting at that
    row, or 0 if no passage starts there.
    """

    def pack_rows(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            words = tokenize_alphanumeric(chunk)
            passages = Passages.cut(vocabulary.get_indexer(words.hashes), words)
            mass = batch["mass"].to_numpy()[passages.owner]
            rows = np.zeros(len(passages.rows), row_dtype)
            rows["terms"] = passages.rows
            rows["scale"][passages.first_row] = mass / (
                passages.squared_lengths(idf) + 1e-12
            )
            bounds = np.append(passages.first_words // STRIDE, len(rows))
            packed = [rows[start:stop].tobytes() for start, stop in pairwise(bounds)]
            yield pa.record_batch({"rows": packed, "n_rows": np.diff(bounds)})

    matrix = materialize(texts.mapInArrow(pack_rows, "rows binary, n_rows long"))
    # Limit the partition count: each task emits a full-size product regardless of its input size.
    n_partitions = (matrix.agg(F.sum("n_rows")).first()[0] or 0) // _PASSAGES_PER_TASK
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return matrix.select("rows").coalesce(max(n_partitions, parallelism))


def _project_passages(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the term `vectors` over each pair of consecutive rows."""
    in_vocab = rows["terms"] >= 0
    row_sums = _segment_sums(vectors, rows["terms"][in_vocab], in_vocab.sum(axis=1))
    return row_sums[:-1] + row_sums[1:]


def _multiply_by_gram(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each term, sum the scaled projections of the passages in which it occurs."""
    projections = _project_passages(rows, vectors)
    projections *= rows["scale"][:-1, None]
    # Each row belongs to the passage it starts and to the previous one.
    row_sums = np.empty((len(rows), projections.shape[1]), projections.dtype)
    row_sums[0], row_sums[-1] = projections[0], projections[-1]
    np.add(projections[:-1], projections[1:], out=row_sums[1:-1])
    terms = rows["terms"].ravel()
    in_vocab = np.flatnonzero(terms >= 0)
    rows_by_term = in_vocab[np.argsort(terms[in_vocab], kind="stable")] // STRIDE
    return _segment_sums(
        row_sums, rows_by_term, np.bincount(terms[in_vocab], minlength=len(vectors) - 1)
    )


def _projected_gram(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the sum of the scaled outer products of the passage projections."""
    projections = _project_passages(rows, vectors)
    projections *= np.sqrt(rows["scale"][:-1, None])
    return projections.T @ projections


def _segment_sums(
    vectors: np.ndarray, indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum `vectors[indices]` over consecutive segments whose lengths are given by `counts`."""
    sums = np.zeros((len(counts), vectors.shape[1]), vectors.dtype)
    starts = offsets(counts)
    for count in np.unique(counts[counts > 0]).tolist():
        segments = np.flatnonzero(counts == count)
        batch_size = max(_VECTOR_BATCH_SIZE // count, 1)
        segment_indices = indices[starts[segments] + np.arange(count)[:, None]]
        for start in range(0, len(segments), batch_size):
            batch = slice(start, start + batch_size)
            sums[segments[batch]] = vectors.take(segment_indices[:, batch], axis=0).sum(
                axis=0
            )
    return sums
