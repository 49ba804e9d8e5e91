"""Exact Jaccard set-similarity join that avoids an all-pairs comparison.

With elements in a global order, two sets can only be similar if their prefixes share an element
(prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008). Frequent elements sort last, so they tend not
to generate candidates. Small sets with only frequent elements are joined on element pairs instead.
Join keys that are still skewed are split into blocks. Very large sets are processed in chunks, and
identical sets are deduplicated before comparison.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    least,
    log2,
    sort_array,
)

from sitesunset.algorithms.joins import count_by, block_join, skew_join
from sitesunset.execution import materialize, run_concurrently

# Elements with at most this many rows are cheap to join on and count as rare (popularity 0).
CHEAP_POPULARITY = 64
# An element's rank holds its hash in this many low bits and its log frequency in the bits above.
HASH_BITS = 57
ELEMENTS_PER_CHUNK = 50_000
COPIES_PER_BLOCK = 1_000
SETS_PER_BLOCK = 500
# Maximum prefix length for joining on element pairs.
PAIRED_PREFIX = 16


def find_similar_sets(
    rows: DataFrame,
    ids: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    elements_per_chunk: int = ELEMENTS_PER_CHUNK,
) -> DataFrame:
    """Return every pair of sets in `ids` whose Jaccard similarity is at least `threshold`.

    `rows` holds (set id, element) pairs; duplicates are ignored. The result has `id_a` < `id_b`,
    the number of `shared` elements and the `similarity`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = rows.toDF("id", "element").dropna()
    chunks = materialize(_build_ranked_chunks(rows, elements_per_chunk))
    sets = materialize(
        _group_identical_sets(chunks.join(ids.toDF("id"), "id", "left_semi"), min_size)
    )
    unique_sets = sets.where("id = original")
    candidates = materialize(
        _generate_candidate_pairs(
            _build_prefixes(chunks, unique_sets, threshold), threshold
        )
    )
    self_pairs = unique_sets.where("copies > 1").selectExpr(
        "id AS id_a", "id AS id_b", "size AS shared", "1.0D AS similarity"
    )
    return _expand_duplicate_pairs(
        _verify_candidates(candidates, rows, threshold).unionByName(self_pairs), sets
    )


def _build_ranked_chunks(rows: DataFrame, elements_per_chunk: int) -> DataFrame:
    """Encode each set as its sorted element `ranks`, chunking large sets by rank range."""

    def compute_log_counts(column: str, base_count: int, output_col: str) -> DataFrame:
        hot_keys = count_by([column], rows=rows).where(col("rows") > base_count)
        log_count = ceil(log2(col("rows") / base_count)).cast("int")
        return materialize(hot_keys.select(column, log_count.alias(output_col)))

    frequent_elements, large_sets = run_concurrently(
        rows.sparkSession,
        [
            lambda: compute_log_counts("element", CHEAP_POPULARITY, "popularity"),
            lambda: compute_log_counts("id", elements_per_chunk, "chunk_bits"),
        ],
    )
    rank = expr(
        f"shiftleft(coalesce(popularity, 0L), {HASH_BITS}) "
        f"| shiftrightunsigned(xxhash64(element), {64 - HASH_BITS})"
    )
    return (
        skew_join(
            skew_join(rows, frequent_elements, "element", "left"),
            large_sets,
            "id",
            "left",
        )
        .withColumn("rank", rank)
        .groupBy(
            "id",
            expr(f"coalesce(shiftright(rank, {HASH_BITS} - chunk_bits), 0) AS chunk"),
        )
        .agg(sort_array(collect_set("rank")).alias("ranks"))
        .selectExpr(
            "*",
            "size(ranks) AS length",
            "xxhash64(ranks) AS low",
            "hash(ranks) AS high",
        )
        .selectExpr(
            "*",
            "aggregate(ranks, 0L, (m, r) -> m ^ shiftleft(1L, int(r & 63))) AS mask",
        )
    )


def _group_identical_sets(chunks: DataFrame, min_size: int) -> DataFrame:
    """Return each set's `size`, its number of `copies` and their canonical id, `original`.

    Sets are duplicates if their sizes and 96-bit fingerprints match. Each element flips one bit of
    the set's `mask`, so the Hamming distance between two masks is a lower bound on the size of the
    sets' symmetric difference.
    """
    dedup_keys = ["size", "low", "high", "mask"]
    sets = chunks.groupBy("id").agg(F.sum("length"), *map(bit_xor, dedup_keys[1:]))
    sets = sets.toDF("id", *dedup_keys).where(col("size") >= min_size)
    groups = sets.groupBy(*dedup_keys).agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    return skew_join(sets, groups, dedup_keys).select(
        "id", "size", "mask", "original", "copies"
    )


def _build_prefixes(
    chunks: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each set's prefix ranks, with the number of elements `remaining` from each rank on.

    The prefix is long enough to contain the first two elements shared with any similar set.
    """
    num, denom = threshold.as_integer_ratio()
    suffix_length = F.sum("length").over(
        Window.partitionBy("id").orderBy(desc("chunk"))
    )
    offsets = chunks.select("id", "chunk", suffix_length.alias("onwards")).join(
        sets, "id"
    )
    offsets = offsets.withColumn(
        "wanted", expr(f"onwards + 1 - (size * {num} - 1) DIV {denom}")
    )
    prefix = "slice(ranks, 1, CAST(least(wanted, length) AS INT))"
    return (
        chunks.drop("mask")
        .join(offsets.where("wanted > 0"), ["id", "chunk"])
        .selectExpr(
            "id", "size", "mask", "onwards", f"posexplode({prefix}) AS (position, rank)"
        )
        .selectExpr("rank", "id", "size", "mask", "onwards - position AS remaining")
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of sets `a` and `b`, where `b` is at least as large as `a`.

    Both sets must have enough elements remaining from their first shared element on (positional
    filtering). The bound is tighter for the smaller set, which prunes the many pairs that share only
    a core of frequent elements. Rare elements are joined beyond that bound, so that pairs with too
    few matches can be pruned before verification. A small `a` whose first shared element is frequent
    is joined to `b` on their first two shared elements.
    """
    num, denom = threshold.as_integer_ratio()
    prefixes = materialize(prefixes)
    is_rare = f"shiftright(rank, {HASH_BITS}) = 0"
    in_short_prefix = f"remaining * {num + denom} >= size * {2 * num}"
    in_long_prefix = f"remaining * {denom} >= size * {num}"
    max_paired_size = PAIRED_PREFIX * denom // max(denom - num, 1)
    is_paired = f"size * {2 * num} > {num + denom} AND size * {denom} <= {max_paired_size * num}"
    rank_pairs = _build_rank_pairs(
        prefixes.where(f"size <= {max_paired_size} AND NOT {is_rare}")
    )

    prefixes_a = prefixes.where(f"{is_rare} OR {in_short_prefix} AND NOT ({is_paired})")
    side_a = prefixes_a.union(rank_pairs.where(f"{is_paired} AND {in_short_prefix}"))
    side_a = side_a.toDF("rank", "id_a", "size_a", "mask_a", "remaining_a")
    side_b = prefixes.union(rank_pairs).where(in_long_prefix)
    side_b = side_b.toDF("rank", "id_b", "size_b", "mask_b", "remaining_b")
    matches = block_join(side_a, side_b, "rank", SETS_PER_BLOCK).where(
        "IF(size_a = size_b, id_a < id_b, size_a < size_b) "
        f"AND size_a * {denom} >= size_b * {num} "
        f"AND bit_count(mask_a ^ mask_b) * {num + denom} <= (size_a + size_b) * {denom - num}"
    )
    pairs = matches.groupBy("id_a", "size_a", "id_b", "size_b").agg(
        count("*").alias("met"),
        F.max(least("remaining_a", "remaining_b")).alias("room"),
        bool_or(col("rank") < 0).alias("met_in_twos"),
    )
    # Shared elements that the join missed all lie in the unjoined suffix of the same set.
    suffix_sizes_a = (
        prefixes_a.groupBy("id").agg(F.min("remaining") - 1).toDF("id_a", "rest_a")
    )
    count_bound = f"met + greatest(rest_a, (size_b * {num} - 1) DIV {denom})"
    max_overlap = expr(f"least(room, IF(met_in_twos, room, {count_bound}))")
    candidates = skew_join(pairs, suffix_sizes_a, "id_a", "left").where(
        _is_similar(max_overlap, threshold)
    )
    return candidates.select("id_a", "id_b")


def _build_rank_pairs(prefixes: DataFrame) -> DataFrame:
    """Hash each pair of a set's ranks to a negative `rank`, with its maximum remaining overlap."""
    second_ranks = prefixes.selectExpr(
        "id", "rank AS second", "remaining + 1 AS remaining"
    )
    rank_pairs = (
        prefixes.drop("remaining").join(second_ranks, "id").where("rank < second")
    )
    rank = expr("xxhash64(rank, second) | shiftleft(1L, 63)")
    return materialize(rank_pairs.withColumn("rank", rank).select(*prefixes.columns))


def _verify_candidates(
    candidates: DataFrame, rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidates on the actual elements, so hash collisions cannot cause false matches."""
    pairs_by_id = candidates.selectExpr("*", "explode(array(id_a, id_b)) AS id")
    elements = skew_join(
        rows, pairs_by_id.select("id").distinct(), "id", "left_semi"
    ).distinct()
    return (
        skew_join(elements, pairs_by_id, "id")
        .groupBy("id_a", "id_b", "element")
        .agg(expr("bool_or(id = id_a) AS in_a"), expr("bool_or(id = id_b) AS in_b"))
        .groupBy("id_a", "id_b")
        .agg(
            count_if("in_a").alias("size_a"),
            count_if("in_b").alias("size_b"),
            expr("count_if(in_a AND in_b) AS shared"),
        )
        .where(_is_similar(col("shared"), threshold))
        .selectExpr(
            "id_a",
            "id_b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
    )


def _is_similar(overlap: Column, threshold: Fraction) -> Column:
    """Check similarity with integer arithmetic, so pairs exactly at the threshold are included."""
    num, denom = threshold.as_integer_ratio()
    return overlap * (num + denom) >= (col("size_a") + col("size_b")) * num


def _expand_duplicate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of canonical sets to all their duplicates, partitioned by block."""
    num_blocks = f"CAST(ceil(copies / {COPIES_PER_BLOCK}) AS INT)"
    duplicates = sets.where("copies > 1")
    all_blocks = duplicates.where("id = original").selectExpr(
        "id AS id_b", f"explode(sequence(0, {num_blocks} - 1)) AS block"
    )
    duplicates_a = duplicates.selectExpr("original AS id_a", "id AS copy_a")
    duplicates_b = duplicates.selectExpr(
        "original AS id_b", f"pmod(hash(id), {num_blocks}) AS block", "id AS copy_b"
    )
    expanded_a = pairs.join(all_blocks, "id_b", "left").join(
        duplicates_a, "id_a", "left"
    )
    pair_ids = "coalesce(copy_a, id_a), coalesce(copy_b, id_b)"
    # Fix the partition count, because a small input here can expand to a huge number of rows.
    num_partitions = pairs.sparkSession.sparkContext.defaultParallelism
    return (
        expanded_a.repartition(num_partitions, "id_b", "block")
        .join(duplicates_b, ["id_b", "block"], "left")
        .where("block IS NULL OR copy_b IS NOT NULL")
        .where("id_a != id_b OR copy_a < copy_b")
        .selectExpr(
            f"least({pair_ids}) AS id_a",
            f"greatest({pair_ids}) AS id_b",
            "shared",
            "similarity",
        )
    )
