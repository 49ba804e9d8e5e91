"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

A latent space is fitted by randomized SVD of TF-IDF passage vectors, ignoring case and punctuation.
Overlapping windows of each document are compared with those of the benchmark items in that space.
Shorter items use shorter windows so that surrounding words do not dilute the match. Where cosine
similarity is high, the span around the window is verified against the item by longest common
subsequence and by searching for the item's answer.

Retrieval finds paraphrases but can have false negatives. To guarantee that verbatim copies are
found, spans that share a long n-gram with an item, or contain a whole short item, are also verified.

The benchmark is split into blocks of bounded size, each with its own latent space. Several blocks
share two corpus scans, one for word counts and one for the search, and each block rereads the
corpus to fit its space. Only possible duplicate texts are shuffled, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    floor,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.execution import fits_broadcast, materialize
from sitesunset.llm.batches import (
    Batches,
    Words,
    to_utf8_texts,
    tokenize_alphanumeric,
    iter_text_chunks,
)
from sitesunset.llm.corpus import to_keyed_rows, row_key, split_by_bloom_filter
from sitesunset.llm.expressions import uniform
from sitesunset.llm.overlaps import NgramMatcher
from sitesunset.llm.passages import (
    STRIDE,
    STRIDES,
    Passages,
    Windows,
    compute_idf,
    fit_latent_vectors,
)

CLOSING_WORDS = 3
# A window sharing just one word with an item can have high cosine similarity, but its vector norm
# is much smaller.
MIN_LENGTH_RATIO = 0.6
_COSINE_BATCH_SIZE = 2**20
_EVIDENCE_SCHEMA = (
    "item_id long, in_order double, in_any_order double, has_answer boolean, verbatim_words long, "
    "cosine double"
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Search parameters and thresholds for leak detection.

    Overlap is the IDF-weighted fraction of an item's words found in a span of a document. An item
    has leaked if a single span has an in-order overlap of at least `min_in_order`, contains the
    answer and has an unordered overlap of at least `min_reworded`, or shares `min_verbatim_words`
    consecutive words with the item.

    IDF is computed over the whole corpus. The latent space is fitted on the benchmark and all
    distinct corpus texts, with equal total weight for the two. If `sample_rows` is set, the fit
    uses a sample of about that many documents instead. Each task holds the indexes of
    `blocks_per_scan` benchmark blocks of about `block_bytes` each.
    """

    rank: int = 128
    min_cosine: float = 0.55
    min_in_order: float = 0.65
    min_reworded: float = 0.55
    min_verbatim_words: int = 13
    sample_rows: int | None = None
    block_bytes: int = 2**19
    blocks_per_scan: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `item_id` and the evidence columns for each leak.

    The evidence is `in_order`, `in_any_order`, `has_answer`, `verbatim_words` and `cosine`.
    `benchmark` has `item_id`, `text` and optionally `answer`, which defaults to the item's last
    words. Null texts and texts without words never match, on either side. Duplicate items count
    once, while duplicate documents are each reported. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    return _detect_leaks(docs, benchmark, config).select("key.doc_id", "*").drop("key")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the strongest leak's evidence for each row.

    Leaks are ranked by `in_order`, then by the other evidence columns, then by largest `item_id`.
    """
    evidence = struct(*StructType.fromDDL(_EVIDENCE_SCHEMA).names[1:], "item_id")
    leaks_by_key = _detect_leaks(docs, benchmark, config).groupBy("key")
    # The set is bounded by the benchmark size. A distinct count would add a shuffle and sort three
    # times.
    n_items = size(collect_set("item_id")).cast("long")
    leaks_by_key = leaks_by_key.agg(
        n_items.alias("n_items"), F.max(evidence).alias("leak")
    )
    return skew_join(docs.select(row_key()), leaks_by_key, "key", "left").selectExpr(
        "key.doc_id",
        "leak IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "leak.*",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, unchanged.

    If there are too many leaks to broadcast, a Bloom filter keeps clean rows out of the shuffle.
    """
    leaked_keys = materialize(
        _detect_leaks(docs, benchmark, config).select("key").distinct()
    )
    rows = to_keyed_rows(docs)
    candidates, clean = (
        (rows, rows.limit(0))
        if fits_broadcast(leaked_keys)
        else split_by_bloom_filter(rows, leaked_keys)
    )
    return clean.union(skew_join(candidates, leaked_keys, "key", "left_anti")).select(
        "row.*"
    )


def _detect_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    texts = docs.select(row_key(), "text")
    training_texts = _prepare_training_texts(texts, config)
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
    items = materialize(items.distinct())
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "text", "answer")) + 8)
    ).first()[0]
    n_blocks = ceil((total_bytes or 1) / config.block_bytes)
    items = items.withColumn("block", pmod(xxhash64(*items.columns), lit(n_blocks)))
    scan_col = floor(col("block") / config.blocks_per_scan)
    return union_by_name(
        materialize(
            _search_blocks(
                texts, training_texts, items.where(scan_col == scan_id), config
            )
        )
        for scan_id in range(ceil(n_blocks / config.blocks_per_scan))
    )


def _prepare_training_texts(texts: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Deduplicate texts and add a `mass` weight. A Bloom filter avoids shuffling unique texts."""
    if config.sample_rows is not None:
        texts = texts.where(uniform("key") < config.sample_rows / max(texts.count(), 1))
    hashed = texts.select(xxhash64("text").alias("key"), "text")
    hash_counts = materialize(
        hashed.groupBy("key", F.length("text").alias("length")).count()
    )
    possible_duplicates, unique_texts = split_by_bloom_filter(
        hashed, hash_counts.where("count > 1").select("key")
    )
    return unique_texts.union(possible_duplicates.distinct()).select(
        "text", _normalized_weight(hash_counts, col("length"))
    )


def _search_blocks(
    texts: DataFrame,
    training_texts: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    evidence_schema = StructType.fromDDL(_EVIDENCE_SCHEMA)
    schema = StructType([texts.schema["key"], *evidence_schema])
    items_table = items.toArrow()
    words = tokenize_alphanumeric(to_utf8_texts(items_table["text"]))
    if not len(words.hashes):
        return texts.sparkSession.createDataFrame([], schema)
    full_vocabulary = pd.Index(np.unique(words.hashes))
    idf = compute_idf(texts, full_vocabulary)

    def build_index(block_id: int) -> _BenchmarkIndex:
        block = items_table.filter(pc.field("block") == block_id)
        block_words = tokenize_alphanumeric(to_utf8_texts(block["text"]))
        vocabulary = pd.Index(np.unique(block_words.hashes))
        weights = np.append(idf[full_vocabulary.get_indexer(vocabulary)], 0)
        fit_input = items.where(col("block") == block_id)
        fit_input = fit_input.select(
            "text", _normalized_weight(fit_input, F.length("text"))
        ).union(training_texts)
        vectors = fit_latent_vectors(fit_input, vocabulary, weights, config.rank)
        return _BenchmarkIndex(block, block_words, vocabulary, weights, vectors, config)

    block_ids = np.unique(items_table["block"].to_numpy()[words.counts > 0]).tolist()
    # Build sequentially: each fit materializes the corpus passages, and `full_vocabulary` is not
    # thread-safe.
    indexes = [build_index(block_id) for block_id in block_ids]
    arrow_types = to_arrow_schema(evidence_schema).types

    def search_partition(batches: Batches) -> Batches:
        for batch, chunk in iter_text_chunks(batches):
            chunk_words = tokenize_alphanumeric(chunk)
            if leaks := [
                leak for index in indexes for leak in index.leaks(chunk_words)
            ]:
                rows, *columns = zip(*leaks)
                keys = batch["key"].take(list(rows))
                yield pa.record_batch(
                    [keys, *map(pa.array, columns, arrow_types)], schema.names
                )

    return texts.mapInArrow(search_partition, schema)


def _normalized_weight(df: DataFrame, length: Column) -> Column:
    return lit(1 / (df.agg(F.sum(length)).first()[0] or 1)).alias("mass")


def max_weight_common_subsequence(
    item: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of `item` and `text`."""
    scores = np.zeros(len(text) + 1)
    for word, weight in zip(item, weights):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * (text == word))
        )
    return float(scores[-1])


def longest_common_run(item: np.ndarray, text: np.ndarray) -> int:
    """Return the length of the longest contiguous word sequence shared by `item` and `text`."""
    run_lengths = np.zeros(len(text) + 1, np.int32)
    longest = 0
    for word in item:
        run_lengths[1:] = (run_lengths[:-1] + 1) * (text == word)
        longest = max(longest, run_lengths.max())
    return int(longest)


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    shares: np.ndarray
    answer: np.ndarray

    @property
    def step(self) -> int:
        """The stride, in words, between the candidate spans searched for this item."""
        return (STRIDE + len(self.words) // 4) // 2

    @property
    def width(self) -> int:
        return max(len(self.words), 2 * STRIDE) + 5 * self.step

    def stretch_around(self, start: int) -> int:
        """Return the candidate span's offset for a match at `start`. Nearby starts share a span."""
        return max(start // self.step - 2, 0) * self.step

    def check(self, span: np.ndarray, config: LeakSearchConfig) -> tuple | None:
        """Return the leak evidence for `span`, or None if it does not meet the thresholds."""
        sorted_span = np.sort(span)
        is_present = (
            sorted_span.take(np.searchsorted(sorted_span, self.words), mode="clip")
            == self.words
        )
        in_any_order = float(self.shares @ is_present)
        may_be_verbatim = b"\1" * config.min_verbatim_words in is_present.tobytes()
        if (
            in_any_order < min(config.min_in_order, config.min_reworded)
            and not may_be_verbatim
        ):
            return None
        in_order = max_weight_common_subsequence(
            self.words[is_present], self.shares[is_present], span
        )
        ngrams = sliding_window_view(
            np.pad(span, (0, len(self.answer))), len(self.answer)
        )
        has_answer = bool((ngrams == self.answer).all(axis=1).any())
        verbatim_words = longest_common_run(self.words, span)
        is_copied = (
            in_order >= config.min_in_order
            or verbatim_words >= config.min_verbatim_words
        )
        if is_copied or has_answer and in_any_order >= config.min_reworded:
            return (
                round(in_order, 6),
                round(in_any_order, 6),
                has_answer,
                verbatim_words,
            )
        return None


class _BenchmarkIndex:
    """Search index for one benchmark block, holding its passage embeddings and n-gram index."""

    def __init__(
        self,
        items: pa.Table,
        words: Words,
        vocabulary: pd.Index,
        weights: np.ndarray,
        vectors: np.ndarray,
        config: LeakSearchConfig,
    ):
        term_ids = vocabulary.get_indexer(words.hashes)
        answers = tokenize_alphanumeric(to_utf8_texts(items["answer"]))
        self._vocabulary = vocabulary
        self._vectors = vectors
        self._search = config
        # Use the largest window size that each item nearly fills.
        strides = np.take(
            STRIDES, np.searchsorted(STRIDES[1:], words.counts / 1.75, side="right")
        )
        self._strides = strides.tolist()
        has_words = words.counts > 0
        self._windows = {
            windows.stride: windows.where(
                (has_words & (strides == windows.stride))[windows.owner]
            )
            for windows in Passages.cut(term_ids, words).windows(
                vectors, np.unique(strides[has_words])
            )
        }
        self._items = []
        answer_hashes = np.split(answers.hashes, answers.bounds[1:-1])
        for item_id, (start, stop), answer in zip(
            items["item_id"], pairwise(words.bounds), answer_hashes
        ):
            item_words = words.hashes[start:stop]
            item_weights = weights[term_ids[start:stop]]
            answer = answer if len(answer) else item_words[-CLOSING_WORDS:]
            self._items.append(
                _BenchmarkItem(
                    item_id.as_py(),
                    item_words,
                    item_weights / (item_weights.sum() or 1),
                    answer,
                )
            )
        self._shared_runs = NgramMatcher(words, config.min_verbatim_words)

    def leaks(self, words: Words) -> Iterator[tuple]:
        """Yield the row index, item ID and strongest evidence for each item found in a text."""
        passages = Passages.cut(self._vocabulary.get_indexer(words.hashes), words)
        windows_by_stride = {
            windows.stride: windows
            for windows in passages.windows(self._vectors, list(self._windows))
        }
        candidates = chain(
            *map(self._close, windows_by_stride.values()), self._shared_runs.find(words)
        )
        spans = {
            (row, item_index, self._items[item_index].stretch_around(start))
            for row, item_index, start in candidates
        }
        best_evidence = {}
        for row, item_index, span_start in spans:
            item = self._items[item_index]
            text = words.hashes[slice(*words.bounds[row : row + 2])]
            if match := item.check(
                text[span_start : span_start + item.width], self._search
            ):
                span_windows = windows_by_stride[self._strides[item_index]].covering(
                    row, span_start, span_start + item.width
                )
                item_windows = self._windows[span_windows.stride].covering(
                    item_index, 0, len(item.words)
                )
                cosine = max(
                    float(cosines.max())
                    for _, cosines in _iter_cosine_batches(span_windows, item_windows)
                )
                best_evidence[row, item_index] = max(
                    best_evidence.get((row, item_index), ()), (*match, round(cosine, 4))
                )
        for (row, item_index), evidence in best_evidence.items():
            yield row, self._items[item_index].item_id, *evidence

    def _close(self, windows: Windows) -> Iterator[tuple]:
        """Yield the row index, item index and estimated item start for each similar window pair."""
        item_windows = self._windows[windows.stride]
        for offset, cosines in _iter_cosine_batches(windows, item_windows):
            flat_indices = np.flatnonzero(
                cosines >= self._search.min_cosine
            ) + offset * len(item_windows.owner)
            text_window_ids, item_window_ids = np.divmod(
                flat_indices, len(item_windows.owner)
            )
            has_min_norm = (
                windows.length[text_window_ids]
                >= MIN_LENGTH_RATIO * item_windows.length[item_window_ids]
            )
            text_window_ids = text_window_ids[has_min_norm]
            item_window_ids = item_window_ids[has_min_norm]
            starts = (
                windows.start[text_window_ids] - item_windows.start[item_window_ids]
            )
            rows = windows.owner[text_window_ids]
            item_indices = item_windows.owner[item_window_ids]
            yield from zip(rows.tolist(), item_indices.tolist(), starts.tolist())


def _iter_cosine_batches(
    left: Windows, right: Windows
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the pairwise cosine similarity matrix in batches of rows, each with its row offset."""
    batch_size = max(_COSINE_BATCH_SIZE // len(right.owner), 1)
    for offset in range(0, len(left.owner), batch_size):
        yield offset, left.direction[offset : offset + batch_size] @ right.direction.T
