"""Bloom filter prefiltering that keeps non-matching rows out of a join's shuffle.

A key list that is too large to broadcast often still matches only a small part of a table. Its
Bloom filter has a bounded size, so every task can use it to split off non-matching rows at scan
time. Spark's runtime filters only apply to joins that drop those rows; a delete must keep them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from sitesunset.execution import fits_broadcast, materialize

# Maximum number of 64-bit blocks in the Bloom filter. The false positive rate is 3% at 16 million
# keys and rises beyond that. There are no false negatives.
MAX_BLOCKS = 2**21
_KEYS_PER_BLOCK, _BITS_PER_KEY = 2, 4
_BLOCKS_PER_PAGE = 1_024


def split_by_key_filter(
    rows: DataFrame, keys: DataFrame, where: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into candidates that may match `keys` and satisfy `where`, and the rest.

    Returns `(rows, None)` if either side can be broadcast, as there is no large shuffle to avoid.
    """
    if fits_broadcast(keys) or fits_broadcast(rows):
        return rows, None
    may_match = lit(True) if where is None else where.eqNullSafe(True)
    # Only use the Bloom filter if types match: equal values of different types hash differently.
    if set(keys.dtypes) <= set(rows.dtypes):
        may_match &= build_key_filter(keys)
    return rows.where(may_match), rows.where(~may_match)


def join_with_prefilter(
    rows: DataFrame,
    keys: DataFrame,
    join_fn: Callable[[DataFrame], DataFrame],
    where: Column | None = None,
) -> DataFrame:
    """Compute `join_fn(rows)`, skipping the join for rows that cannot match.

    `join_fn` must leave a row unchanged unless it matches `keys` and satisfies `where`. Rows that
    `split_by_key_filter` rules out bypass the join and get null in any columns it adds.
    """
    candidates, unmatched = split_by_key_filter(rows, keys, where)
    joined = join_fn(candidates)
    return (
        joined
        if unmatched is None
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def build_key_filter(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that tests the same-named columns for membership in `keys`.

    It is always true for a match, with occasional false positives. The filter is materialized, so
    every consumer gets the same result even if the source of `keys` changes.
    """
    num_blocks = min(keys.count() // _KEYS_PER_BLOCK + _BLOCKS_PER_PAGE, MAX_BLOCKS)
    block_idx = pmod(xxhash64(*keys.columns), lit(num_blocks))
    bitmask = _bits(keys.columns)
    empty_blocks = keys.sparkSession.range(num_blocks).selectExpr(
        "id AS at", "0L AS bits"
    )
    blocks = (
        empty_blocks.union(keys.select(block_idx, bitmask))
        .groupBy("at")
        .agg(bit_or("bits").alias("bits"))
    )
    ordered_bits = sort_array(collect_list(struct("at", "bits")))["bits"]
    pages = (
        blocks.groupBy(expr(f"at DIV {_BLOCKS_PER_PAGE}"))
        .agg(ordered_bits)
        .toDF("at", "bits")
    )
    bloom_filter = materialize(pages.agg(flatten(ordered_bits).alias("bits")))
    return bloom_filter.scalar()[block_idx].bitwiseAND(bitmask).eqNullSafe(bitmask)


def _bits(key: list[str]) -> Column:
    bitmask, one = lit(0), lit(1).cast("long")
    for seed in range(_BITS_PER_KEY):
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", one, F.hash(lit(seed), *key))
        )
    return bitmask
