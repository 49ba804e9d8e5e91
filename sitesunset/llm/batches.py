"""Arrow batch helpers for text: size-bounded chunking, token hashing and distributed array sums."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Texts = Sequence[bytes]

CHUNK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64
_PIECE_CELLS = 16
_SPACE_BYTE = ord(" ")
_PREFIX_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def _build_lowercase_table(is_separator: Callable[[bytes], bool]) -> bytes:
    all_bytes = (bytes([code]) for code in range(256))
    return b"".join(b" " if is_separator(byte) else byte.lower() for byte in all_bytes)


_WHITESPACE_SPLIT_TABLE = _build_lowercase_table(bytes.isspace)
_PUNCTUATION_SPLIT_TABLE = _build_lowercase_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)
# Whitespace and punctuation in Latin-1 and in the general, CJK and full-width punctuation blocks.
_UNICODE_PUNCTUATION = re.compile(
    r"[\x80-\xbf\u2000-\u206f\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]"
)
# Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPTS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]+"
)
# Those scripts take 3 or 4 bytes per character, so text with only these bytes can skip the regex.
_NARROW_BYTES = bytes(range(0xE0))
# UTF-8 sequence length, indexed by leading byte.
_UTF8_SEQUENCE_LENGTHS = 1 + np.searchsorted(
    [0xC0, 0xE0, 0xF0], np.arange(256), side="right"
)


class Words(NamedTuple):
    """64-bit token hashes for a batch of texts. Text i has `hashes[bounds[i]:bounds[i + 1]]`.

    `stems` holds the hashes of the tokens' fixed-length prefixes, if requested.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    stems: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def tokenize_whitespace(texts: Texts) -> Words:
    """Split on ASCII whitespace, lowercase ASCII letters and hash the tokens."""
    return _hash_words([text.translate(_WHITESPACE_SPLIT_TABLE) for text in texts])


def tokenize_alphanumeric(texts: Texts, stem_length: int = 0) -> Words:
    """Hash case-folded alphanumeric tokens. In unspaced scripts, each character is a token."""

    def normalize(text: bytes) -> bytes:
        if not text.isascii():
            cleaned = _UNICODE_PUNCTUATION.sub(
                " ", text.decode(errors="replace").casefold()
            )
            text = cleaned.encode()
            if text.translate(None, _NARROW_BYTES):
                text = _UNSPACED_SCRIPTS.sub(
                    lambda match: f" {' '.join(match[0])} ", cleaned
                ).encode()
        return text.translate(_PUNCTUATION_SPLIT_TABLE)

    return _hash_words([normalize(text) for text in texts], stem_length)


def _hash_words(texts: Texts, stem_length: int = 0) -> Words:
    """Hash space-delimited tokens in 8-byte blocks."""
    joined = b" ".join([*texts, b" " * 8])
    byte_values = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(byte_values != _SPACE_BYTE, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _PREFIX_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return splitmix64(splitmix64(blocks) + remaining.astype(np.uint64))

    def hash_tokens(lengths: np.ndarray) -> np.ndarray:
        hashes = hash_blocks(starts, lengths)
        long_idx = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_idx] - 1) // 8
        idx = np.repeat(long_idx, extra_blocks)
        offset = 8 * concat_ranges(np.ones_like(long_idx), extra_blocks)
        np.add.at(hashes, idx, hash_blocks(starts[idx] + offset, lengths[idx] - offset))
        return hashes

    stem_ends = starts
    for _ in range(stem_length):
        stem_ends = np.minimum(
            stem_ends + _UTF8_SEQUENCE_LENGTHS[byte_values[stem_ends]], ends
        )
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in texts]))
    stems = hash_tokens(stem_ends - starts) if stem_length else None
    return Words(hash_tokens(ends - starts), bounds, stems)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments of these lengths, plus the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each pair of start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(matrix: np.ndarray) -> pa.Array:
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_cols, matrix.ravel())


def to_matrix(list_array: pa.Array) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def to_utf8_texts(column: pa.Array) -> Texts:
    """Convert a string array to UTF-8 bytes, treating nulls as empty strings."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield slices of about `chunk_bytes` with their `text` values. Texts are never split."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(np.diff(ends // chunk_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            chunk = batch.slice(start, stop - start)
            yield chunk, to_utf8_texts(chunk["text"])


def map_texts(
    df: DataFrame, func: Callable[[Texts], Sequence], output_ddl: str
) -> DataFrame:
    """Replace the `text` column with the arrays returned by `func`, as declared in `output_ddl`."""
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])

    def map_partition(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            passthrough_cols = chunk.select(passthrough_schema.names).columns
            yield pa.record_batch([*passthrough_cols, *func(texts)], schema.names)

    return df.mapInArrow(map_partition, schema)


def total(
    df: DataFrame,
    compute_terms: Callable[[Batches], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays `compute_terms` yields for all partitions of `df`.

    Partial sums are merged in a shuffle, so the driver collects one array regardless of task count.
    """
    size = int(np.prod(shape))
    num_blocks = size // _PIECE_CELLS + 1

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(num_blocks * _PIECE_CELLS)
        for term in compute_terms(batches):
            partial_sum[:size] += term.ravel()
        partial_sum = partial_sum.reshape(num_blocks, _PIECE_CELLS)
        nonzero_idx = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            {"piece": nonzero_idx, "cells": to_list_array(partial_sum[nonzero_idx])}
        )

    sums = array(*(F.sum(col("cells")[i]) for i in range(_PIECE_CELLS))).alias("cells")
    sums_df = (
        df.mapInArrow(sum_partition, "piece long, cells array<double>")
        .groupBy("piece")
        .agg(sums)
    )
    collected = sums_df.toArrow()
    result = np.zeros((num_blocks, _PIECE_CELLS))
    if len(collected):
        result[collected["piece"].to_numpy()] = to_matrix(collected["cells"])
    return result.ravel()[:size].reshape(shape)
