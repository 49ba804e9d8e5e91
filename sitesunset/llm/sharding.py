"""Sharding by vector bin packing (the dot-product heuristic of Panigrahy et al., 2011).

Rows with identical text form a group. Its demand vector holds its bytes, tokens and rows, each as a
fraction of the per-shard target. Groups are assigned largest first, each to the shard whose
residual capacity has the highest dot product with its demand.

The heuristic is sequential, so it is parallelized over independent buckets called lanes. The few
heavy groups are packed first, in a single lane. The rest are hash-partitioned into lanes of bounded
size, and each lane fills its share of the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from sitesunset.algorithms.joins import skew_join
from sitesunset.algorithms.timeline import SortOrder, running_sum, add_range_slices
from sitesunset.execution import materialize
from sitesunset.llm.corpus import deduplicate_by_key, row_key
from sitesunset.llm.expressions import WORD_PATTERN, count_matches, empty_if_null

GROUPS_PER_LANE = 20_000
DEMAND_DIMENSIONS = ("bytes", "tokens", "rows")
# Minimum demand of a heavy group, which caps the heavy lane at 3,072 groups per shard.
_HEAVY_GROUP_THRESHOLD = 1 / 1024
_PARTS_PER_SHARD = 16


def plan_shards(
    docs: DataFrame, n_shards: int, groups_per_lane: int = GROUPS_PER_LANE
) -> DataFrame:
    """Return `doc_id`, `size`, `n_tokens`, `text_crc32`, `shard`, `slot` and `group_split` per row.

    `size` is the text's UTF-8 byte length plus one for a separator, and tokens are words. Null text
    is treated as empty. `slot` is the row's zero-based position in its shard, in shuffled order,
    and each duplicate row gets its own slot. If the three demands conflict, balancing bytes takes
    priority.

    Identical texts go to the same shard regardless of their count. A group is split only if its
    bytes alone exceed a shard's capacity and it has at least one row per shard. This applies even
    if its rows share an id, and `group_split` flags those rows. Groups with equal demand are
    assigned in digest order, and ties between shards are broken by a seeded permutation. Other
    columns are ignored, and empty input produces empty output.
    """
    return _build_plan(docs.select("doc_id", "text"), n_shards, groups_per_lane).drop(
        "key"
    )


def assign_shards(
    docs: DataFrame, n_shards: int, groups_per_lane: int = GROUPS_PER_LANE
) -> DataFrame:
    """Add `shard` and `slot` as in `plan_shards`, replacing existing columns with those names."""
    docs = docs.drop("shard", "slot")
    assignments = _build_plan(docs, n_shards, groups_per_lane).select(
        "key", "shard", "slot"
    )
    rows = deduplicate_by_key(docs.select(_whole_row_key(), struct("*").alias("row")))
    return rows.join(assignments, "key").select("row.*", "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields slot order."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the bin index for each demand.

    Only bins with enough free bytes are eligible. If there are none, the one with the most is used.
    """
    residual = capacity.astype(float)
    bins = np.zeros(len(demands), np.int32)
    for idx in np.argsort(-demands.sum(axis=1), kind="stable"):
        demand, free_bytes = demands[idx], residual[:, 0]
        best_bin = np.where(
            free_bytes >= demand[0], residual @ demand, -np.inf
        ).argmax()
        bins[idx] = (
            best_bin if free_bytes[best_bin] >= demand[0] else free_bytes.argmax()
        )
        residual[bins[idx]] -= demand
    return bins


def _whole_row_key() -> Column:
    return row_key(rest=xxhash64(to_json(struct("*").dropFields("text"))))


def _seeded_hash(salt: str) -> Column:
    return xxhash64(lit(salt), "key.doc_id", "key.text_hash", "copy")


def _numbered(
    rows: DataFrame, key: str, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a zero-based row number per key. Skewed keys are sorted across multiple tasks."""
    numbered = running_sum(
        add_range_slices(rows, key, order), key, order, lit(1), output_col
    )
    return numbered.withColumn(output_col, col(output_col) - 1)


def _build_plan(docs: DataFrame, n_shards: int, groups_per_lane: int) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    text = empty_if_null("text")
    doc_stats = materialize(
        docs.select(
            _whole_row_key(),
            monotonically_increasing_id().alias("row_no"),
            unhex(md5(text)).alias("digest"),
            (octet_length(text).cast("long") + 1).alias("size"),
            count_matches(text, WORD_PATTERN).alias("n_tokens"),
            crc32(text).alias("text_crc32"),
        )
    )
    doc_stats = materialize(
        _numbered(doc_stats, "key", ["row_no"], "copy").drop("row_no")
    )
    aggregates = (F.sum("size"), F.sum("n_tokens"), count("*"))
    totals = doc_stats.agg(*aggregates).first()
    demands = [
        (aggregate * n_shards / (total or 1)).alias(name)
        for name, aggregate, total in zip(DEMAND_DIMENSIONS, aggregates, totals)
    ]
    unsplit_groups = doc_stats.groupBy("digest").agg(
        *demands, count("*").alias("copies")
    )
    oversized = unsplit_groups.where((col("bytes") > 1) & (col("copies") >= n_shards))
    n_parts = F.ceil(greatest(*DEMAND_DIMENSIONS) * _PARTS_PER_SHARD).alias("n_parts")
    # Safe to broadcast: each demand sums to `n_shards`, so fewer than `n_shards` groups are oversized.
    rows = doc_stats.join(
        broadcast(oversized.select("digest", n_parts)), "digest", "left"
    )
    rows = rows.withColumn(
        "part", pmod(_seeded_hash("part"), coalesce("n_parts", lit(1)))
    )

    groups = materialize(rows.groupBy("digest", "part").agg(*demands))
    assignments = _assign_groups_to_shards(
        groups, n_shards, ceil(groups.count() / groups_per_lane) or 1
    )
    assigned = materialize(
        skew_join(rows, assignments, ["digest", "part"]).drop("digest")
    )
    assigned = _numbered(assigned, "shard", [_seeded_hash("slot"), "key"], "slot")
    assignment_cols = ("shard", "slot", col("n_parts").isNotNull().alias("group_split"))
    return assigned.select(
        "key", "key.doc_id", "size", "n_tokens", "text_crc32", *assignment_cols
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, n_lanes: int
) -> DataFrame:
    is_heavy = greatest(*DEMAND_DIMENSIONS) > max(
        1 / (8 * n_lanes), _HEAVY_GROUP_THRESHOLD
    )
    full_capacity = np.ones((n_shards, len(DEMAND_DIMENSIONS)))
    heavy = materialize(_pack_lanes(groups.where(is_heavy), 1, lambda _: full_capacity))
    residual = full_capacity.copy()
    for shard, *load in heavy.groupBy("shard").sum(*DEMAND_DIMENSIONS).collect():
        residual[shard] = np.maximum(1 - np.round(load, 9), 1e-9)
    shares = residual / residual.sum(axis=0)
    light = _pack_lanes(
        groups.where(~is_heavy), n_lanes, lambda demand: shares * demand
    )
    return heavy.union(light).select("digest", "part", "shard")


def _pack_lanes(
    groups: DataFrame, n_lanes: int, capacity_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Pack each lane and add `shard`. `capacity_fn` maps a lane's total demand to shard capacities."""

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("digest", "ascending"), ("part", "ascending")])
        demands = np.column_stack([lane[name].to_numpy() for name in DEMAND_DIMENSIONS])
        capacity = capacity_fn(demands.sum(axis=0))
        # Seed tie-breaking by lane, otherwise every lane would put its largest group in shard 0.
        order = np.random.default_rng(lane["lane"][0].as_py()).permutation(
            len(capacity)
        )
        shard_ids = pa.array(order[pack_bins(demands, capacity[order])], pa.int32())
        return lane.append_column("shard", shard_ids)

    bucketed = groups.withColumn("lane", pmod(xxhash64("digest", "part"), lit(n_lanes)))
    schema = bucketed.withColumn("shard", lit(None).cast("int")).schema
    return bucketed.groupBy("lane").applyInArrow(pack_lane, schema.toNullable())
