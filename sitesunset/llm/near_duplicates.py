"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated into a single set.
2. Each set is added to the posting list of every (coordinate, value) pair in its signature. Two
   sets that reach the match threshold share a list in their prefixes, i.e. their shortest lists.
3. Posting lists with the same anchor (their most central set) are merged into a candidate group.
   Copies of a text share many lists, so they usually end up together in just one group.
4. Each task takes a group, counts collisions using prefix filtering and skip merging, verifies the
   matches on the full sets and returns a spanning forest. Candidate pairs are never shuffled.

Oversized groups, which span more than one block, are split first. Their members are compared with
the anchor, which connects most of them in linear time. They are then regrouped by their rarest
shingles, excluding shingles shared only by already connected sets. Groups that are still too large
are compared block by block, skipping pairs of blocks that are both connected to the anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    struct,
    when,
)

from sitesunset.algorithms.components import component_labels
from sitesunset.algorithms.joins import skew_join, union_by_name
from sitesunset.execution import materialize
from sitesunset.llm.batches import Texts, to_list_array, to_utf8_texts, map_texts
from sitesunset.llm.corpus import (
    to_keyed_rows,
    deduplicate_by_key,
    row_key,
    split_by_bloom_filter,
)
from sitesunset.llm.minhash import MinHashConfig

BLOCK_SHINGLES = 500_000
_SET_OVERHEAD = 200


def find_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when it
    equals the row's `doc_id`. A text with fewer words than the shingle size yields one shingle. A
    null text or one without words has no shingles and matches nothing. Duplicate rows get the same
    result. Rows that share only their id are separate documents, and a null id counts as the
    smallest only if the component has no other id. Other columns are ignored, and empty input
    produces empty output.

    `block_shingles` controls memory usage per task and does not affect the result.
    """
    return _assign_components(docs, method, block_shingles).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    method: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows of `docs` marked `kept`, unchanged and deduplicated by id and text."""
    key_counts = (
        _assign_components(docs, method, block_shingles).groupBy("key", "kept").count()
    )
    duplicate_keys = materialize(key_counts.where("NOT kept OR count > 1"))
    candidates, unaffected = split_by_bloom_filter(to_keyed_rows(docs), duplicate_keys)
    retained = deduplicate_by_key(candidates).join(
        duplicate_keys.where("NOT kept"), "key", "left_anti"
    )
    return unaffected.union(retained).select("row.*")


def _assign_components(
    docs: DataFrame, method: MinHashConfig, block_shingles: int
) -> DataFrame:
    texts = docs.select(row_key(), "text")
    signatures = materialize(_compute_signatures(texts, method))
    sets = materialize(_deduplicate_shingle_sets(signatures))
    postings = sets.select("set_id", "n_shingles", explode("signature").alias("list"))
    threshold = lit(method.min_collisions)
    members = _groups(
        postings, known="set_id", scale=lit(1), needed=lambda _: threshold
    )
    member_texts = _get_representative_texts(
        sets.join(members.select("set_id").distinct(), "set_id"), texts
    )
    links = _find_links(members, member_texts, method, block_shingles)

    linked_sets = sets.join(_label_link_components(links), "set_id")
    min_ids = linked_sets.groupBy("class").agg(F.min("first_id").alias("linked_id"))
    linked_sets = skew_join(linked_sets, min_ids, "class").select(
        "fingerprint", "linked_id"
    )
    id_lookup = sets.select("fingerprint", "first_id").join(
        linked_sets, "fingerprint", "left"
    )
    component_id = coalesce("linked_id", "first_id", "key.doc_id")
    return skew_join(signatures, id_lookup, "fingerprint", "left").select(
        "key",
        "key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key.doc_id")).alias("kept"),
    )


def _compute_signatures(texts: DataFrame, method: MinHashConfig) -> DataFrame:
    def hash_batch(batch: Texts) -> tuple:
        sets = method.shingle_sets(batch)
        fingerprints = [
            blake2b(sets.hashes[start:stop], digest_size=16).digest()
            for start, stop in pairwise(sets.bounds)
        ]
        return (
            sets.counts,
            pa.array(fingerprints),
            to_list_array(method.signatures(sets)),
        )

    return map_texts(
        texts, hash_batch, "n_shingles long, fingerprint binary, signature array<long>"
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    grouped = signatures.where("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    return grouped.agg(
        F.min("key").alias("key"),
        F.min("key.doc_id").alias("first_id"),
        first("signature").alias("signature"),
    ).withColumn("set_id", monotonically_increasing_id())


def _get_representative_texts(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with the `set_id` and one `text` for each set."""
    set_keys = materialize(sets.select("key", "set_id"))
    candidates, _ = split_by_bloom_filter(texts, set_keys)
    return materialize(deduplicate_by_key(candidates).join(set_keys, "key").drop("key"))


def _label_link_components(links: DataFrame) -> DataFrame:
    """Map each linked `set_id` to `class`, the id of its connected component's representative."""
    labels = component_labels(links.selectExpr("string(a)", "string(b)"))
    return labels.selectExpr("bigint(node) AS set_id", "bigint(label) AS class")


def _groups(
    postings: DataFrame, known: str, scale: Column, needed: Callable[[Column], Column]
) -> DataFrame:
    """Build candidate groups from posting lists using prefix filtering.

    Returns `anchor`, `set_id`, `n_shingles`, `class` and `core`, which is true when the set is in
    the same class as the anchor.

    A set shares at least `needed(size)` lists with any match of at least that size, so the shortest
    shared list is not among its `needed - 1` longest. A line or passage common to many documents
    therefore only enters the prefix of documents that consist largely of it. Sets with the same
    value in the column named by `known` are already connected. A set's centrality is the total
    length of its shared lists divided by `scale`.
    """
    list_lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).where("length > 1")
    )
    set_window = Window.partitionBy("set_id")
    ranked = skew_join(postings, list_lengths, "list").withColumns(
        {
            "class": col(known),
            "centrality": F.sum("length").over(set_window) / scale,
            "rank": row_number().over(set_window.orderBy(desc("length"), "list")),
        }
    )
    prefixes = materialize(ranked.where(col("rank") >= needed(lit(0))))
    list_stats = prefixes.groupBy("list").agg(
        F.max(struct("centrality", "set_id", "class")).alias("leader"),
        F.min("n_shingles").alias("smallest"),
        (F.min("class") < F.max("class")).alias("is_open"),
    )
    with_anchors = skew_join(prefixes, list_stats.where("is_open"), "list")
    members = with_anchors.where(col("rank") >= needed(col("smallest"))).selectExpr(
        "leader.set_id AS anchor",
        "set_id",
        "n_shingles",
        "class",
        "class = leader.class AS core",
    )
    return materialize(members.distinct())


def _find_links(
    members: DataFrame, texts: DataFrame, method: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return enough links (`a`, `b`) between matching sets to span every connected component."""

    def build_tasks(groups: DataFrame, group_texts: DataFrame) -> DataFrame:
        return _assign_block_tasks(
            groups.join(group_texts.select("set_id", "text"), "set_id")
        )

    members = _add_block_counts(members, block_shingles)
    oversized = members.where("n_blocks > 1")
    if oversized.isEmpty():
        return _compare(build_tasks(members, texts), method)
    oversized_texts = materialize(
        oversized.select("set_id", "n_shingles").distinct().join(texts, "set_id")
    )
    anchor_links = materialize(
        _find_anchor_links(
            oversized.join(oversized_texts, ["set_id", "n_shingles"]), method
        )
    )
    labeled_texts = oversized_texts.join(
        _label_link_components(anchor_links), "set_id", "left"
    )
    regrouped = _add_block_counts(
        _group_by_rare_shingles(labeled_texts, method), block_shingles
    )
    remaining_anchors = (
        members.join(oversized_texts, "set_id", "left_anti").select("anchor").distinct()
    )
    remaining_members = skew_join(members, remaining_anchors, "anchor", "left_semi")
    task_dfs = (
        build_tasks(regrouped, oversized_texts),
        build_tasks(remaining_members, texts),
    )
    return union_by_name(
        [anchor_links, *(_compare(task_df, method) for task_df in task_dfs)]
    )


def _add_block_counts(members: DataFrame, block_shingles: int) -> DataFrame:
    """Add block counts for each group: total (`n_blocks`), core (`n_core`), non-core (`n_open`)."""

    def count_blocks(condition: Column, name: str) -> Column:
        weight = least(col("n_shingles") + _SET_OVERHEAD, lit(block_shingles))
        return ceil(F.sum(when(condition, weight).otherwise(0)) / block_shingles).alias(
            name
        )

    is_core = col("core")
    counts = members.groupBy("anchor").agg(
        count_blocks(lit(True), "n_blocks"),
        count_blocks(is_core, "n_core"),
        count_blocks(~is_core, "n_open"),
    )
    return materialize(skew_join(members, counts.where("n_open > 0"), "anchor"))


def _find_anchor_links(oversized: DataFrame, method: MinHashConfig) -> DataFrame:
    """Return all links between the anchor of each oversized group and that group's members."""
    member_block = "pmod(xxhash64(set_id), n_blocks)"
    blocks_expr = (
        f"IF(set_id = anchor, sequence(0, n_blocks - 1), array({member_block}))"
    )
    task_df = oversized.withColumn("block", explode(expr(blocks_expr))).selectExpr(
        "struct(anchor, block) AS task",
        "set_id",
        "text",
        "class",
        "set_id = anchor AS probing",
        "set_id != anchor AS posted",
    )
    return _compare(task_df, method)


def _group_by_rare_shingles(
    labeled_texts: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Apply `_groups` to shingle posting lists, pruning false positives that signatures cannot."""

    def extract_shingles(batch: Texts) -> tuple:
        sets = method.shingle_sets(batch)
        return (pa.ListArray.from_arrays(sets.bounds, sets.hashes.view(np.int64)),)

    def min_overlap(other_size: Column) -> Column:
        size = col("n_shingles")
        percent = method.percent
        return greatest(
            size * percent / 100, (size + other_size) * percent / (100 + percent)
        )

    postings = map_texts(
        labeled_texts, extract_shingles, "shingles array<long>"
    ).selectExpr(
        "set_id",
        "n_shingles",
        "nvl(class, set_id) AS class",
        "explode(shingles) AS list",
    )
    return _groups(
        postings, known="class", scale=sqrt("n_shingles"), needed=min_overlap
    )


def _assign_block_tasks(members: DataFrame) -> DataFrame:
    """Replicate each member into one `task` per block that its block must be compared with.

    Core blocks are numbered last.
    """
    block_expr = """CASE WHEN n_blocks = 1 THEN 0
        WHEN core THEN n_open + pmod(xxhash64(set_id), n_core)
        ELSE pmod(xxhash64(set_id), n_open) END AS block"""
    n_other_blocks = "IF(core OR n_blocks = 1, n_open, n_open + n_core)"
    block_pairs = members.selectExpr(
        "*", block_expr, f"explode(sequence(0, {n_other_blocks} - 1)) AS other"
    )
    return block_pairs.selectExpr(
        "struct(anchor, least(block, other), greatest(block, other)) AS task",
        "set_id",
        "text",
        "class",
        "block <= other AS probing",
        "block >= other AS posted",
    )


def _compare(seated: DataFrame, method: MinHashConfig) -> DataFrame:
    def find_task_links(task: pa.Table) -> pa.Table:
        columns = (task[name].to_numpy() for name in ("probing", "posted", "class"))
        index_pairs = list(method.spanning_links(to_utf8_texts(task["text"]), *columns))
        a, b = task["set_id"].to_numpy()[
            np.array(index_pairs, np.int64).reshape(-1, 2).T
        ]
        return pa.table({"a": a, "b": b})

    return seated.groupBy("task").applyInArrow(find_task_links, "a long, b long")
