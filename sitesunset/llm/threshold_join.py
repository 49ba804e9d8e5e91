"""An exact inner-product join of integer vectors, based on L2AP (Anastasiu and Karypis, 2014).

Queries and rows are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed by one task. The task builds an inverted index of the queries, omitting trailing
dimensions whose norm is too small to reach the threshold. Each row accumulates partial scores over
the posting lists. A pair is pruned as soon as the suffix norms show it cannot reach the threshold.

A same-label search first hashes labels into buckets called lanes and only pairs blocks within a
lane. Each row is then shuffled once, regardless of the total number of query blocks, unless its own
lane has more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from sitesunset.algorithms.joins import count_by
from sitesunset.execution import materialize
from sitesunset.llm.batches import offsets, concat_ranges

HIT_COLUMNS = ("query_id", "window_id", "vec_id", "score")
# Caps the broadcast table of lane sizes. Larger lanes are simply split into more blocks.
MAX_LANES = 2**16
_COGROUP_KEYS = ("lane", "query_block", "row_block")
# Dimensions are split into this many bands, with suffix norms computed at each band boundary.
_NUM_BANDS = 16
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 256, 1024
# Round norms up so that floating-point error never prunes a valid pair.
_ROUND_UP_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class ThresholdJoin:
    """Searches `rows` (materialized `vec_id`, `label` and `vector`) in blocks of `block_rows`."""

    rows: DataFrame
    n_rows: int
    dimensions: int
    block_rows: int

    def hits(
        self, queries: DataFrame, n_queries: int, size: int, same_label: bool
    ) -> DataFrame:
        """Return the top `size` matches per query, score window and row block, as `HIT_COLUMNS`.

        `queries` has the same columns as `rows` plus `windows`, a non-empty array of `window_id`
        and inclusive score bounds `low` and `high`. A query is compared with the other rows of its
        label if `same_label` is set, and with the rows of all other labels otherwise. Ties are
        broken by the smaller id.
        """
        tasks = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        padded_dim = ceil(max(self.dimensions, 1) / _NUM_BANDS) * _NUM_BANDS

        def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            matches = _search_block(
                query_block, row_block, padded_dim, size, same_label
            )
            return pa.table(
                list(np.hstack([np.empty((len(HIT_COLUMNS), 0), np.int64), *matches])),
                HIT_COLUMNS,
            )

        # These partitions are small but compute-heavy, so Spark must not coalesce them.
        grouped_queries, grouped_rows = (
            df.repartition(tasks, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
            for df in self.deal(queries, n_queries, same_label, tasks)
        )
        schema = ", ".join(f"{name} long" for name in HIT_COLUMNS)
        return grouped_queries.cogroup(grouped_rows).applyInArrow(search, schema)

    def deal(
        self, queries: DataFrame, n_queries: int, same_label: bool, tasks: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the queries and rows, each replicated once per block pair it belongs to."""
        query_blocks = ceil(n_queries / self.block_rows) or 1
        row_blocks = max(
            ceil(self.n_rows / self.block_rows), ceil(tasks / query_blocks)
        )
        n_lanes = min(2 * query_blocks - 1, MAX_LANES) if same_label else 1
        lane = pmod(xxhash64("label"), lit(n_lanes)).cast("int")
        queries, rows = (df.withColumn("lane", lane) for df in (queries, self.rows))
        if n_lanes == 1:
            block_counts = {
                "query_blocks": lit(query_blocks),
                "row_blocks": lit(row_blocks),
            }
            queries, rows = queries.withColumns(block_counts), rows.withColumns(
                block_counts
            )
        else:
            lane_counts = count_by(["lane"], n_queries=queries, n_rows=rows).where(
                "n_queries > 0"
            )
            block_counts = lane_counts.where("n_rows > 0").selectExpr(
                "lane",
                f"int(ceil(n_queries / {self.block_rows})) AS query_blocks",
                f"int(ceil(n_rows / {self.n_rows} * {row_blocks})) AS row_blocks",
            )
            block_counts = broadcast(materialize(block_counts))
            queries, rows = queries.join(block_counts, "lane"), rows.join(
                block_counts, "lane"
            )
        return _replicate_across_blocks(
            queries, "query", "row"
        ), _replicate_across_blocks(rows, "row", "query")


def _replicate_across_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
    block_cols = {
        f"{side}_block": expr(f"int(pmod(xxhash64(vec_id), {side}_blocks))"),
        f"{other_side}_block": expr(f"explode(sequence(0, {other_side}_blocks - 1))"),
    }
    return df.withColumns(block_cols).drop("query_blocks", "row_blocks")


class PrefixIndex:
    """An inverted index over the leading bands of a batch of query vectors.

    Only the first `cuts[query]` bands of a query are indexed. The remaining suffix alone cannot
    reach the query's threshold against any row whose norm is at most `max_row_norm`.
    """

    def __init__(
        self, vectors: np.ndarray, thresholds: np.ndarray, max_row_norm: float
    ):
        self._bands = vectors.reshape(len(vectors), _NUM_BANDS, -1)
        self._norms = suffix_norms(vectors)
        self.cuts = (self._norms[:, :-1] * max_row_norm >= thresholds[:, None]).sum(
            axis=1
        )
        band_width = self._bands.shape[2]
        self._postings = []
        # Adjacent dimensions that index the same queries are stored and read together.
        for start, stop in pairwise(np.union1d(0, self.cuts)):
            dimensions = slice(start * band_width, stop * band_width)
            indexed_queries = np.flatnonzero(self.cuts >= stop)
            self._postings.append(
                (dimensions, indexed_queries, vectors[indexed_queries, dimensions])
            )

    def probe(
        self, rows: np.ndarray, pair_mask: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, row indices and scores of the matching pairs in `pair_mask`.

        A pair matches if its score is between the query's `low` and `high`, inclusive. `low` must
        not be below the thresholds that the index was built with.
        """
        partial_scores = np.zeros(pair_mask.shape)
        row_norms = suffix_norms(rows)
        for dimensions, indexed_queries, values in self._postings:
            partial_scores[indexed_queries] += values @ rows[:, dimensions].T
        unindexed_norms = self._norms[np.arange(len(self.cuts)), self.cuts]
        upper_bound = partial_scores + unindexed_norms[:, None] * row_norms.T[self.cuts]
        query, row = np.nonzero(pair_mask & (upper_bound >= low[:, None]))
        score = partial_scores[query, row]
        row_bands = rows.reshape(len(rows), _NUM_BANDS, -1)
        for band in range(min(self.cuts.min(), _NUM_BANDS - 1), _NUM_BANDS):
            pending = np.flatnonzero(self.cuts[query] <= band)
            score[pending] += np.vecdot(
                self._bands[query[pending], band], row_bands[row[pending], band]
            )
            next_band = np.maximum(self.cuts[query], band + 1)
            suffix_bound = self._norms[query, next_band] * row_norms[row, next_band]
            is_candidate = (score + suffix_bound >= low[query]) & (
                score - suffix_bound <= high[query]
            )
            query = query[is_candidate]
            row = row[is_candidate]
            score = score[is_candidate]
        return query, row, score.astype(np.int64)


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm from each band onward, followed by 0 for the empty suffix."""
    squares = np.square(vectors).reshape(len(vectors), _NUM_BANDS, -1).sum(axis=2)
    reverse_cumsum = np.pad(squares[:, ::-1].cumsum(axis=1), [(0, 0), (1, 0)])
    return np.sqrt(reverse_cumsum[:, ::-1]) * _ROUND_UP_FACTOR


def _search_block(
    queries: pa.Table, rows: pa.Table, padded_dim: int, size: int, same_label: bool
) -> Iterator[np.ndarray]:
    if not (len(queries) and len(rows)):
        return
    # Sort by label so that most pairs of query and row batches have no label in common.
    queries = queries.sort_by("label")
    ids, labels, vectors = _unpack_vectors(rows.sort_by("label"), padded_dim)
    max_row_norm = np.sqrt(np.vecdot(vectors, vectors).max()) * _ROUND_UP_FACTOR
    for query_start in range(0, len(queries), _QUERIES_AT_ONCE):
        query_batch = queries.slice(query_start, _QUERIES_AT_ONCE)
        query_ids, query_labels, query_vectors = _unpack_vectors(
            query_batch, padded_dim
        )
        top_k = _TopKBuffer(query_batch["windows"], size)
        index = PrefixIndex(query_vectors, top_k.bounds()[0], max_row_norm)
        for row_start in range(0, len(ids), _ROWS_AT_ONCE):
            row_slice = slice(row_start, row_start + _ROWS_AT_ONCE)
            pair_mask = (query_labels[:, None] == labels[row_slice]) == same_label
            if pair_mask.any():
                pair_mask &= query_ids[:, None] != ids[row_slice]
                query, row, score = index.probe(
                    vectors[row_slice], pair_mask, *top_k.bounds()
                )
                top_k.offer(query, ids[row_slice][row], score)
        yield top_k.hits(query_ids)


class _TopKBuffer:
    """Tracks the top-k rows per query window. A full window raises its `low` to its k-th score."""

    def __init__(self, windows: pa.ChunkedArray, size: int):
        self._counts = pc.list_value_length(windows).to_numpy()
        self._starts = offsets(self._counts)[:-1]
        fields = pc.list_flatten(windows).flatten()
        self._ids, self._low, self._high = (field.to_numpy().copy() for field in fields)
        self._size = size
        self._best = np.empty((3, 0), np.int64)

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum score accepted by any window of each query."""
        low = np.minimum.reduceat(self._low, self._starts)
        return low, np.maximum.reduceat(self._high, self._starts)

    def offer(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        window = concat_ranges(self._starts[query], self._counts[query])
        vec_id, score = (
            np.repeat(values, self._counts[query]) for values in (vec_id, score)
        )
        in_range = (self._low[window] <= score) & (score <= self._high[window])
        candidates = np.hstack(
            [self._best, [window[in_range], vec_id[in_range], score[in_range]]]
        )
        window, _, score = candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        rank = np.arange(len(window)) - np.searchsorted(window, window) + 1
        self._low[window[rank == self._size]] = score[rank == self._size]
        self._best = candidates[:, rank <= self._size]

    def hits(self, query_ids: np.ndarray) -> np.ndarray:
        window, vec_id, score = self._best
        return np.stack(
            [query_ids.repeat(self._counts)[window], self._ids[window], vec_id, score]
        )


def _unpack_vectors(
    table: pa.Table, padded_dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, labels and vectors, with the vectors zero-padded to `padded_dim`."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), padded_dim))
    vectors[np.arange(padded_dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors
