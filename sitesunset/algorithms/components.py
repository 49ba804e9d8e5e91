"""Connected components by iterative graph contraction.

Each iteration labels every node with a node from its component and merges nodes that share a label.
With new random priorities each time, the graph shrinks by a constant factor per iteration, so the
iteration count is logarithmic even for one long chain (Bögeholz, Brand and Todor, ICDE 2020). Each
task first finds the local components in a bounded chunk of edges, much like a map-side combine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from sitesunset.algorithms.joins import skew_join
from sitesunset.execution import materialize

CHUNK_EDGES = 1_000_000

Batches = Iterator[pa.RecordBatch]


def component_labels(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return `node` and its component `label` for each node with an edge to another node.

    `edges` has two string columns. Two nodes share a label if and only if a path connects them. The
    label is an arbitrary node of their component.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"))
    label_history = []
    while True:
        labels = materialize(_label_chunks(edges, len(label_history), chunk_edges))
        label_history.append(labels)
        edges = materialize(_contract_edges(edges, labels))
        if edges.isEmpty():
            break
    final_labels = label_history.pop()
    for labels in reversed(label_history):
        joined = skew_join(labels, final_labels.toDF("label", "final"), "label", "left")
        final_labels = materialize(
            joined.select("node", coalesce("final", "label").alias("label"))
        )
    return final_labels


def _label_chunks(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
    )
    candidates = ranked.mapInArrow(
        _make_chunk_labeller(chunk_edges), "node string, rank long, label string"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("rank", "label"))["label"].alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(edges, labels.toDF(endpoint, f"label_{endpoint}"), endpoint)
    cross_edges = edges.where("label_a != label_b")
    return cross_edges.selectExpr(
        "least(label_a, label_b) AS a", "greatest(label_a, label_b) AS b"
    ).distinct()


def _make_chunk_labeller(chunk_edges: int) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function. It is nested so executors need not import this package."""

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [*chunk["a"].chunks, *chunk["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[codes] = np.concatenate(
            [chunk["rank_a"].to_numpy(), chunk["rank_b"].to_numpy()]
        )
        by_rank = np.argsort(ranks)
        a, b = np.split(np.argsort(by_rank)[codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        label_idx = by_rank[root]
        columns = {
            "node": nodes.take(by_rank),
            "rank": ranks[label_idx],
            "label": nodes.take(label_idx),
        }
        return pa.record_batch(columns)

    def label_chunks(batches: Batches) -> Batches:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            while num_rows >= chunk_edges:
                table = pa.Table.from_batches(buffer)
                yield label_chunk(table.slice(0, chunk_edges))
                buffer = table.slice(chunk_edges).to_batches()
                num_rows = num_rows - chunk_edges
        if num_rows:
            yield label_chunk(pa.Table.from_batches(buffer))

    return label_chunks
