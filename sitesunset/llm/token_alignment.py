"""Align the output of two tokenizers, A and B, and count how often their tokens correspond.

Both encode the text with a leading space. Tokens are split into groups at the byte offsets where
both tokenizers end a token, and every A token is linked to every B token in its group. The count of
an id pair is the number of documents in which the two ids are linked.

The first pass collects the distinct pairs, shards them by A id and builds a minimal perfect hash
per shard. Counts are stored as dense vectors indexed by that hash and summed by tree aggregation.
The second pass aligns the documents again and looks up their links. Text is never shuffled.

A text has no tokens if it is null or empty, or if either tokenization does not reproduce it byte
for byte. Texts are never truncated. Duplicate rows are counted separately, other columns are
ignored, and empty input produces no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    explode,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    spark_partition_id,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize
from sitesunset.llm.batches import Batches, offsets, iter_text_chunks
from sitesunset.llm.perfect_hash import PerfectHash
from sitesunset.llm.token_groups import AlignedWords, WordCache
from sitesunset.llm.vocabularies import Vocabulary

MAX_RESIDENT_PAIRS = 2**22
MERGE_FAN_IN = 16
# Approximate upper bound on pairs per shard, which holds regardless of corpus size.
_PAIRS_PER_SHARD = 2**24
_CHUNK_BYTES = 2**20
_LINKS_PER_BATCH = 2**22
_HASH_COLUMNS = ("words", "levels", "pairs")
_TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class Tokenizers:
    """The two vocabularies. An id pair is encoded as the integer `a_id * len(b) + b_id`."""

    a: Vocabulary
    b: Vocabulary

    def by_shard(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group `pairs` by shard, yielding each non-empty shard's id and its indices into `pairs`."""
        n_shards = ceil(len(self.a) * len(self.b) / _PAIRS_PER_SHARD)
        shard_ids = (pairs // len(self.b) % n_shards).astype(np.uint16)
        order = np.argsort(shard_ids, kind="stable")
        for shard_id, (start, stop) in enumerate(
            pairwise(offsets(np.bincount(shard_ids)))
        ):
            if start < stop:
                yield shard_id, order[start:stop]


@dataclass(frozen=True)
class LinkCounts:
    """Link counts for a corpus. `shards` is a materialized table of per-shard hashes and counts."""

    tokenizers: Tokenizers
    shards: DataFrame

    def pairs(self) -> DataFrame:
        """Return `a_id`, `b_id`, `count` and `is_best` (top count for the A id, including ties)."""
        b_size = len(self.tokenizers.b)
        id_exprs = (f"pair DIV {b_size} AS a_id", f"pair % {b_size} AS b_id")
        return self._listed().selectExpr(*id_exprs, "count", "best = 1 AS is_best")

    def align(
        self,
        docs: DataFrame,
        transform_groups: Callable[[Column], Column] = lambda groups: groups,
        max_resident_pairs: int = MAX_RESIDENT_PAIRS,
    ) -> DataFrame:
        """Align each row's text and return its link statistics.

        The columns are `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `n_best`, `count_sum` and
        `groups`. `n_best` is the number of links whose pair has `is_best` set, and `count_sum` sums
        the counts of all links; pairs missing from the counted corpus have a count of 0. `groups`
        lists the ids as `a1,a2|b1;a3|b2,b3`. It is several times longer than the text, so
        `transform_groups` can shrink it before anything is materialized. A text without tokens
        gets zero totals and empty `groups`.

        Up to `max_resident_pairs` of the most frequent pairs are sent to every task. Counts for
        rarer pairs are looked up with a join, which gives the same result.
        """
        min_count = self._least_resident_count(max_resident_pairs)
        aligned = _align_with_resident_pairs(
            docs, self.tokenizers, self._resident(min_count)
        )
        aligned = aligned.withColumn("groups", transform_groups(col("groups")))
        if min_count == 1:
            return aligned.drop("absent")
        aligned = materialize(aligned.withColumn("row", monotonically_increasing_id()))
        rare_pairs = self._listed().where(col("count") < min_count)
        rare_links = skew_join(
            aligned.select("row", inline("absent")), rare_pairs, "pair"
        ).groupBy("row")
        rare_totals = rare_links.agg(
            *(expr(f"sum(times * {name}) AS {name}") for name in ("best", "count"))
        )
        total_exprs = {
            "n_best": "n_best + nvl(best, 0)",
            "count_sum": "count_sum + nvl(count, 0)",
        }
        return aligned.join(rare_totals, "row", "left").selectExpr(
            "doc_id",
            *(f"{total_exprs.get(name, name)} AS {name}" for name in _TOTAL_COLUMNS),
            "groups",
        )

    def _listed(self) -> DataFrame:
        zipped = inline(arrays_zip("pairs", "counts", "best"))
        return self.shards.select(zipped).toDF("pair", "count", "best")

    def _least_resident_count(self, max_pairs: int) -> int:
        """Return the smallest power-of-two count threshold that keeps at most `max_pairs` pairs."""
        bits = length(F.bin("col")).alias("bits")
        histogram = (
            self.shards.select(explode("counts")).groupBy(bits).count().collect()
        )
        histogram.sort(reverse=True)
        cumulative = zip(histogram, accumulate(row["count"] for row in histogram))
        return next(
            (2**row.bits for row, n_pairs in cumulative if n_pairs > max_pairs), 1
        )

    def _resident(self, min_count: int) -> pa.Table:
        def keep_frequent(shard: pa.Table) -> pa.Table:
            full_index = _load_perfect_hash(shard)
            counts = _flatten_column(shard, "counts")
            frequent_index = PerfectHash.build(full_index.keys[counts >= min_count])
            slots = full_index.slots(frequent_index.keys)
            return _build_shard_row(
                shard,
                frequent_index,
                counts=counts[slots],
                best=_flatten_column(shard, "best")[slots],
            )

        shards = self.shards
        if min_count > 1:
            shards = shards.groupBy("shard").applyInArrow(keep_frequent, shards.schema)
        return shards.toArrow()


def count_links(
    docs: DataFrame, tokenizers: Tokenizers, fan_in: int = MERGE_FAN_IN
) -> LinkCounts:
    """Count links over the full `text` of every row, merging `fan_in` partial results per task."""
    b_size = len(tokenizers.b)

    def merge_pairs(group: pa.Table) -> pa.Table:
        return _build_row(
            group,
            ["shard", "node"],
            pairs=_sorted_unique(_flatten_column(group, "pairs")),
        )

    def build_hash(group: pa.Table) -> pa.Table:
        return _build_shard_row(
            group, PerfectHash.build(_flatten_column(group, "pairs"))
        )

    def scatter_counts(group: pa.Table, shard: pa.Table) -> pa.Table:
        index = _load_perfect_hash(shard)
        counts = np.zeros_like(index.keys)
        np.add.at(
            counts,
            index.slots(_flatten_column(group, "pairs")),
            _flatten_column(group, "counts"),
        )
        return _build_row(shard, ["shard", "node"], counts=counts)

    def merge_counts(group: pa.Table) -> pa.Table:
        return _build_row(group, ["shard", "node"], counts=_sum_counts(group))

    def finalize_shard(group: pa.Table, shard: pa.Table) -> pa.Table:
        index = _load_perfect_hash(shard)
        counts = _sum_counts(group)
        a_ids = index.keys // b_size
        max_counts = np.zeros(a_ids.max() + 1, np.int64)
        np.maximum.at(max_counts, a_ids, counts)
        return _build_shard_row(
            shard, index, counts=counts, best=counts == max_counts[a_ids]
        )

    def group_by_parent(nodes: DataFrame):
        return nodes.withColumn("node", expr(f"node DIV {fan_in}")).groupBy(
            "shard", "node"
        )

    def tree_reduce(nodes: DataFrame, n_nodes: int, merge_fn: Callable, column: str):
        """Merge nodes level by level until at most `fan_in` remain per shard, then group by shard."""
        while n_nodes > fan_in:
            nodes = group_by_parent(nodes).applyInArrow(
                merge_fn, _build_schema(["shard", "node"], column)
            )
            n_nodes = ceil(n_nodes / fan_in)
        return nodes.groupBy("shard")

    partial_counts = materialize(
        _count_partition_links(docs, tokenizers).withColumn(
            "node", spark_partition_id()
        )
    )
    n_tasks = (partial_counts.agg(F.max("node")).first()[0] or 0) + 1
    pairs_by_shard = tree_reduce(
        partial_counts.drop("counts"), n_tasks, merge_pairs, "pairs"
    )
    hashes = materialize(
        pairs_by_shard.applyInArrow(
            build_hash, _build_schema(["shard"], *_HASH_COLUMNS)
        )
    )

    n_leaves = ceil(n_tasks / fan_in)
    leaf_hashes = hashes.selectExpr(
        "*", f"explode(sequence(0L, {n_leaves - 1})) AS node"
    )
    leaves = group_by_parent(partial_counts).cogroup(
        leaf_hashes.groupBy("shard", "node")
    )
    count_vectors = leaves.applyInArrow(
        scatter_counts, _build_schema(["shard", "node"], "counts")
    )
    roots = tree_reduce(count_vectors, n_leaves, merge_counts, "counts").cogroup(
        hashes.groupBy("shard")
    )
    shards = roots.applyInArrow(
        finalize_shard, _build_schema(["shard"], *_HASH_COLUMNS, "counts", "best")
    )
    return LinkCounts(tokenizers, materialize(shards))


def _count_partition_links(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Return distinct `pairs` and their partial `counts` per `shard` and batch within a partition."""
    b_size = len(tokenizers.b)
    n_pairs = len(tokenizers.a) * b_size

    def extract_word_pairs(words: AlignedWords) -> dict:
        links = words.links(b_size)
        return {"pairs": words.per_word(links.word, links.pair)}

    def count_pairs(buffer: list[np.ndarray]) -> Batches:
        pairs, counts = np.unique(np.concatenate(buffer), return_counts=True)
        for shard_id, indices in tokenizers.by_shard(pairs):
            key = pa.table({"shard": [shard_id]})
            yield from _build_row(
                key, ["shard"], pairs=pairs[indices], counts=counts[indices]
            ).to_batches()

    def count_partition(batches: Batches) -> Batches:
        cache = WordCache(tokenizers.a, tokenizers.b, extract_word_pairs)
        buffer = []
        for _, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            words, n_words = cache.look_up(texts)
            doc_indices = (
                np.arange(len(texts))
                .repeat(n_words)
                .repeat(words["pairs"].value_lengths())
            )
            buffer.append(
                _sorted_unique(doc_indices * n_pairs + _flatten_column(words, "pairs"))
                % n_pairs
            )
            if sum(map(len, buffer)) >= _LINKS_PER_BATCH:
                yield from count_pairs(buffer)
                buffer.clear()
        if buffer:
            yield from count_pairs(buffer)

    return docs.select("text").mapInArrow(
        count_partition, _build_schema(["shard"], "pairs", "counts")
    )


def _align_with_resident_pairs(
    docs: DataFrame, tokenizers: Tokenizers, resident: pa.Table
) -> DataFrame:
    """Return each row's totals over the `resident` pairs, `groups`, and unmatched (`absent`) links."""

    def align_partition(batches: Batches) -> Batches:
        shards = {}
        for row_idx, shard_id in enumerate(resident["shard"].to_pylist()):
            shard = resident.slice(row_idx, 1)
            shards[shard_id] = (
                _load_perfect_hash(shard),
                _flatten_column(shard, "counts"),
                _flatten_column(shard, "best"),
            )

        def compute_word_stats(words: AlignedWords) -> dict:
            word_indices, pairs, occurrences = words.links(len(tokenizers.b))
            counts, best = np.zeros((2, len(pairs)), np.int64)
            for shard_id, indices in tokenizers.by_shard(pairs):
                if shard_id in shards:
                    index, shard_counts, shard_best = shards[shard_id]
                    slots = index.slots(pairs[indices])
                    indices = indices[slots >= 0]
                    slots = slots[slots >= 0]
                    counts[indices], best[indices] = (
                        shard_counts[slots],
                        shard_best[slots],
                    )
            n_links = np.bincount(word_indices, minlength=len(words.spelt))
            is_absent = counts == 0
            absent_links = pa.StructArray.from_arrays(
                [pairs[is_absent], occurrences[is_absent]], ["pair", "times"]
            )
            return {
                **words.counts(),
                "n_links": _segment_sums(occurrences, n_links),
                "n_best": _segment_sums(occurrences * best, n_links),
                "count_sum": _segment_sums(occurrences * counts, n_links),
                "groups": words.listing(),
                "absent": words.per_word(word_indices[is_absent], absent_links),
            }

        cache = WordCache(tokenizers.a, tokenizers.b, compute_word_stats)
        for chunk, texts in iter_text_chunks(batches, _CHUNK_BYTES):
            words, n_words = cache.look_up(texts)
            doc_offsets = offsets(n_words)
            absent = words["absent"]
            columns = {
                "doc_id": chunk["doc_id"],
                **{
                    name: _segment_sums(words[name].to_numpy(), n_words)
                    for name in _TOTAL_COLUMNS
                },
                "groups": pc.binary_join(
                    pa.ListArray.from_arrays(doc_offsets, words["groups"]), ";"
                ),
                "absent": pa.ListArray.from_arrays(
                    absent.offsets.take(doc_offsets), absent.values
                ),
            }
            yield pa.record_batch(columns)

    totals_ddl = ", ".join(f"{name} long" for name in ("doc_id", *_TOTAL_COLUMNS))
    schema = (
        f"{totals_ddl}, groups string, absent array<struct<pair: long, times: long>>"
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_partition, schema
    )


def _build_schema(keys: list[str], *array_cols: str) -> str:
    return ", ".join(
        [
            *(f"{key} long" for key in keys),
            *(f"{name} array<long>" for name in array_cols),
        ]
    )


def _build_row(group: pa.Table, keys: list[str], **arrays: np.ndarray) -> pa.Table:
    """Build a single-row table with the `keys` of `group` and a list column for each of `arrays`."""
    row = group.select(keys).slice(0, 1)
    for name, values in arrays.items():
        list_array = pa.ListArray.from_arrays([0, len(values)], values.astype(np.int64))
        row = row.append_column(name, list_array)
    return row


def _build_shard_row(
    group: pa.Table, index: PerfectHash, **arrays: np.ndarray
) -> pa.Table:
    hash_arrays = dict(zip(_HASH_COLUMNS, (index.words, index.levels, index.keys)))
    return _build_row(group, ["shard"], **hash_arrays, **arrays)


def _load_perfect_hash(shard: pa.Table) -> PerfectHash:
    return PerfectHash(*(_flatten_column(shard, name) for name in _HASH_COLUMNS))


def _flatten_column(rows: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    return pc.list_flatten(rows[column]).to_numpy()


def _sum_counts(group: pa.Table) -> np.ndarray:
    return _flatten_column(group, "counts").reshape(len(group), -1).sum(axis=0)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.diff(offsets(values)[offsets(lengths)])
